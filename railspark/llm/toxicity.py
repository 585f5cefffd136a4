"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other. Each is a logistic regression
on the words of a text, on the beginnings of longer words, so that unseen forms
of a known word count too, and on the probabilities of all earlier categories.
In training these probabilities are out-of-fold predictions, so a later model sees
them as unsure as they will be on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.llm.words import words_of


STEMS = (4, 5)  # bytes


def features_of(text: str | None) -> set[bytes]:
    """The distinct words of a text and, marked by ``*``, the beginnings of longer ones."""
    words = set(words_of(text))
    stems = [{w[:n] for w in words if len(w) > n} for n in STEMS]
    return words.union(*[{s + b"*" for s in own} for own in stems])


@dataclass(frozen=True)
class Link:
    """One classifier: the weight of each feature, those of the earlier
    categories' probabilities, and the intercept."""

    category: str
    weights: Mapping[bytes, float]
    earlier: np.ndarray
    bias: float

    def probability(self, held: set[bytes], before: list[float]) -> float:
        score = self.bias + float(self.earlier @ before) + sum(self.weights[f] for f in self.weights.keys() & held)
        return float(1 / (1 + np.exp(-score)))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a logistic regression with a ridge penalty, the intercept last."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _train(
    rows: np.ndarray, columns: np.ndarray, size: int, before: np.ndarray, y: np.ndarray, use: np.ndarray, features: int, ridge: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chosen columns, weights fitted on the rows in ``use``, and the inputs of all
    rows. The columns are those whose presence tells most about ``y`` (chi-square)."""
    held = np.bincount(columns[use[rows]], minlength=size)
    true = np.bincount(columns[use[rows] & (y[rows] > 0)], minlength=size)
    share = np.clip(y[use].mean(), 1e-6, 1 - 1e-6)
    told = (true - held * share) ** 2 / (held * share * (1 - share) * (1 - held / use.sum()) + 1e-9)
    chosen = np.sort(np.argsort(-told, kind="stable")[:features])
    x = _matrix(rows, columns, chosen, before)
    return chosen, _fit(x[use], y[use], ridge), x


def _matrix(rows: np.ndarray, columns: np.ndarray, chosen: np.ndarray, before: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(chosen, columns), max(len(chosen) - 1, 0))
    hit = chosen[at] == columns if len(chosen) else np.zeros(len(columns), bool)
    x = np.zeros((len(before), len(chosen)))
    x[rows[hit], at[hit]] = 1
    return np.hstack([x, before])


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: Mapping[str, str], id_col: str = "doc_id", text_col: str = "text",
    sample: int = 5_000, features: int = 256, folds: int = 5, min_docs: int = 3, ridge: float = 0.05,
) -> list[Link]:
    """Train on at most ``sample`` labelled documents, those with the smallest
    hash of their id.

    ``categories`` names the conditions on ``labels`` that make a document
    positive, in the order of the chain. Labels without an id or with a NULL
    condition are ignored. A category with fewer than two examples of either
    kind gets the probability that it had in the sample. Features of fewer than
    ``min_docs`` documents are not used.
    """
    marks = labels.select(labels[id_col].alias("id"), *[F.expr(c).cast("double").alias(f"y{i}") for i, c in enumerate(categories.values())])
    drawn = marks.dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample)
    names = [f"y{i}" for i in range(len(categories))]

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(features_of(t.as_py())) for t in batch.column("text")], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([found, *[batch.column(c) for c in ["id", "fold", *names]]], ["held", "id", "fold", *names])

    fold = F.pmod(F.xxhash64(docs[text_col]), F.lit(folds))  # equal texts share a fold
    marked = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), fold.alias("fold")).join(drawn, "id")
    columns = ", ".join(f"{c} double" for c in names)
    found = marked.mapInArrow(held, f"held array<binary>, id {dict(marked.dtypes)['id']}, fold long, {columns}").toArrow()  # sample rows
    found = found.sort_by("id").combine_chunks()
    lists = found["held"].combine_chunks()
    coded = lists.flatten().dictionary_encode()
    column = coded.indices.to_numpy()
    row = np.repeat(np.arange(len(found)), lists.value_lengths().to_numpy())
    common = np.bincount(column, minlength=len(coded.dictionary)) >= min_docs
    number = np.cumsum(common) - 1
    row, column = row[common[column]], number[column[common[column]]]
    vocabulary = coded.dictionary.filter(pa.array(common)).to_pylist()
    truth = {c: found[y].to_numpy() for c, y in zip(categories, names, strict=True)}
    return _chain(row, column, vocabulary, truth, found["fold"].to_numpy(), features, ridge)


def _chain(
    rows: np.ndarray, columns: np.ndarray, vocabulary: list[bytes], truth: Mapping[str, np.ndarray], fold: np.ndarray, features: int, ridge: float
) -> list[Link]:
    """Fit one model after the other. ``rows`` and ``columns`` say which text holds which feature."""
    before, links = np.zeros((len(fold), 0)), []
    for category, y in truth.items():
        if min(y.sum(), (1 - y).sum()) < 2:
            share = float(np.clip(y.mean() if len(y) else 0, 1e-6, 1 - 1e-6))
            links.append(Link(category, {}, np.zeros(before.shape[1]), float(np.log(share / (1 - share)))))
            before = np.hstack([before, np.full((len(fold), 1), share)])
            continue
        args = (rows, columns, len(vocabulary), before, y)
        chosen, w, _ = _train(*args, np.ones(len(fold), bool), features, ridge)
        n = len(chosen)
        links.append(Link(category, {vocabulary[c]: float(v) for c, v in zip(chosen, w, strict=False)}, w[n:-1], float(w[-1])))
        unseen = np.zeros(len(fold))
        for k in np.unique(fold):
            _, w, x = _train(*args, fold != k, features, ridge)
            unseen[fold == k] = 1 / (1 + np.exp(-(x[fold == k] @ w[:-1] + w[-1])))
        before = np.hstack([before, unseen[:, None]])
    return links


def category_probabilities(text: Column, chain: list[Link]) -> Column:
    """A struct with the probability of each category of ``chain``. NULL counts as empty."""

    @F.pandas_udf(", ".join(f"`{link.category}` double" for link in chain))
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for held in map(features_of, texts):
            row: list[float] = []
            for link in chain:
                row.append(link.probability(held, row))
            found.append(row)
        return pd.DataFrame(found, columns=[link.category for link in chain], dtype=float)

    return predict(text)


def score_toxicity(docs: DataFrame, chain: list[Link], id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``p_<category>`` for each link of
    the chain, and ``rejected``: whether the last category's probability is
    over ``threshold``. Other columns are not read."""
    found = docs.select(docs[id_col].alias("id"), category_probabilities(docs[text_col], chain).alias("p"))
    names = [link.category for link in chain]
    return found.select(
        F.col("id").alias(id_col), *[F.col("p")[c].alias(f"p_{c}") for c in names], (F.col("p")[names[-1]] > threshold).alias("rejected")
    )


def drop_toxic(docs: DataFrame, chain: list[Link], text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`score_toxicity` would not reject, with all columns."""
    return docs.where(category_probabilities(docs[text_col], chain)[chain[-1].category] <= threshold)

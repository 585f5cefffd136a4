"""Quality rules for texts, and what they say about the hosts that texts come from.

Every document is measured and checked against rules. A host (site, source) of
which too large a share breaks a rule loses all its documents. With few
documents that share says little, so each host's rate is shrunk towards that of
all hosts: by a beta prior whose strength is read from how much the hosts
differ (method of moments), one prior per rule.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.session import ensure_checkpoint_dir

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A document that breaks one of these goes, whatever its host.
BASE_RULES = {
    "few_words": "n_words < 50",
    "repetition": "100 * n_repeat_words > 50 * n_words",
}

# These count against the host only.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "repeated_lines": "10 * n_dup_lines > n_words",
}


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``MEASURES`` of a text: words, code points in them, signs of markup,
    lines equal to an earlier one, and words in repeated runs of three words."""
    raw = (text or "").encode()
    words = raw.split()
    blank = len(raw) - len(raw.translate(None, b" \t\n\x0b\x0c\r"))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    symbols = len(raw) - len(raw.translate(None, b"#*$%&|<>"))
    return len(words), len(text or "") - blank, symbols, len(lines) - len(set(lines)), repeated


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``id, host`` and the ``MEASURES`` of every row of ``docs``."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*[measure(x.as_py()) for x in batch.column("text")], strict=True) if batch.num_rows else [()] * len(MEASURES)
            numbers = [pa.array(x, pa.int64()) for x in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("host"), *numbers], ["id", "host", *MEASURES])

    rows = docs.select(docs[id_col].alias("id"), docs[host_col].alias("host"), docs[text_col].alias("text"))
    types = dict(rows.dtypes)
    return rows.mapInArrow(measured, f"id {types['id']}, host {types['host']}, " + ", ".join(f"{m} long" for m in MEASURES))


def host_rates(measured: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """``host, rule, docs, fails, rate``: for each host (NULL left out) the share
    of documents that break each rule, shrunk towards the share among all.

    With N documents on H hosts, m of them failing in all, the variance between
    hosts gives a correlation r, and the prior weighs as much as 1/r - 1
    documents, at least one. Hosts that differ no more than chance would make
    them share m / N.
    """
    counts = measured.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("docs"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()]
    )
    each = counts.unpivot(["host", "docs"], list(rules), "rule", "fails")
    overall = each.groupBy("rule").agg(
        F.count(F.lit(1)).alias("h"), F.sum("docs").alias("n"), F.sum(F.col("docs").cast("double") ** 2).alias("squares"),
        (F.sum("fails") / F.sum("docs")).alias("m"), F.sum(F.col("fails").cast("double") ** 2 / F.col("docs")).alias("s"),
    )
    prior = overall.select(
        "rule", "m",
        F.expr("(s - n * m * m - (h - 1) * m * (1 - m)) / nullif((n - squares / n - (h - 1)) * m * (1 - m), 0)").alias("r"),
    ).select("rule", "m", F.when(F.col("r") > 0, F.greatest(1 / F.col("r") - 1, F.lit(1.0))).alias("weight"))
    shrunk = F.coalesce((F.col("fails") + F.col("m") * F.col("weight")) / (F.col("docs") + F.col("weight")), F.col("m"))
    return each.join(prior, "rule").select("host", "rule", "docs", "fails", shrunk.alias("rate"))


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    base_rules: Mapping[str, str] = BASE_RULES, host_rules: Mapping[str, str] = HOST_RULES, max_rate: float = 0.5,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, the ``MEASURES``, ``base_failed``,
    ``host_rate`` and ``kept``.

    ``kept`` is false for a document that breaks one of ``base_rules``, and for
    all documents of a host whose shrunk rate for any rule exceeds
    ``max_rate``; ``host_rate`` is the highest of these rates. NULL and empty
    texts have no words. Documents without a host are judged by themselves
    (``host_rate`` NULL). Rows that repeat an id are judged one by one. Other
    columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = measure_texts(docs, id_col, text_col, host_col).checkpoint()
    rates = host_rates(measured, {**base_rules, **host_rules})
    hosts = rates.groupBy("host").agg(F.max("rate").alias("host_rate"))
    failed = F.expr(" OR ".join(f"({rule})" for rule in base_rules.values()))
    return measured.join(hosts, "host", "left").select(
        F.col("id").alias(id_col), *MEASURES, failed.alias("base_failed"), "host_rate",
        (~failed & (F.coalesce("host_rate", F.lit(0.0)) <= max_rate)).alias("kept"),
    )

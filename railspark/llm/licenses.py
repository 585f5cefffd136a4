"""Finding licence statements in texts through a positional index of rare words.

Each document is split into words once; the positions of those words that any
licence wording uses are kept as its postings. Document frequencies of these
words over the whole corpus tell which word of each key phrase is rarest. A
document is then looked up by its rarest licence words only: each occurrence
fixes where the wording would have to start, the other postings are intersected
at their relative positions, and the key phrase must stand there complete.

Main path: DataFrame functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.session import ensure_checkpoint_dir

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Wording:
    """A licence statement. ``key`` must occur word for word; ``full`` is the
    usual sentence around it, whose share found there is the score. ``base``
    wordings are those whose places are counted."""

    label: str
    key: str
    full: str
    base: bool = False


WORDINGS = (
    Wording("mit", "under the mit license", "released under the mit license", base=True),
    Wording("apache-2", "apache license version 2", "licensed under the apache license version 2 0", base=True),
    Wording("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0", base=True),
    Wording("gpl-3", "gnu general public license version 3", "this work is licensed under the gnu general public license version 3"),
    Wording("gpl-2", "gnu general public license version 2", "this work is licensed under the gnu general public license version 2"),
    Wording("gpl-3", "gnu general public license as published by the free software foundation either version 3", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"),
    Wording("gpl-2", "gnu general public license as published by the free software foundation either version 2", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license"),
    Wording("gpl-3", "gnu general public license as published by the free software foundation version 3", "under the terms of the gnu general public license as published by the free software foundation version 3 of the license"),
    Wording("gpl-2", "gnu general public license as published by the free software foundation version 2", "under the terms of the gnu general public license as published by the free software foundation version 2 of the license"),
    Wording("gpl-3", "gnu general public license v3", "licensed under the gnu general public license v3 0"),
    Wording("gpl-2", "gnu general public license v2", "licensed under the gnu general public license v2 0"),
    Wording("mpl-2", "mozilla public license v 2 0", "subject to the terms of the mozilla public license v 2 0"),
    Wording("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Wording("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Wording("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Wording("all-rights-reserved", "all rights reserved", "all rights reserved"),
)


def _places(postings: Column, w: Wording, anchor: int) -> Column:
    """``struct(start, score)`` of every place where the key phrase of ``w`` is
    complete, looked up by its word number ``anchor``."""
    key, full = w.key.split(), w.full.split()
    lead = next(i for i in range(len(full)) if full[i : i + len(key)] == key)
    n = len(key)

    def place(x: Column, i: Column) -> Column:
        first = i - anchor  # index from 0 of the posting that would open the phrase
        here = F.slice(postings, F.greatest(first + 1, F.lit(1)), n)
        complete = (first >= 0) & (F.transform(here, lambda p: p["word"]) == F.array(*map(F.lit, key))) & (
            F.element_at(here, -1)["pos"] - here[0]["pos"] == n - 1
        )
        start = x["pos"] - anchor
        around = F.slice(postings, F.greatest(first + 1 - lead, F.lit(1)), len(full) + lead)
        aligned = F.filter(
            around,
            lambda p: (p["pos"] - start + lead).between(0, len(full) - 1)
            & (F.get(F.array(*map(F.lit, full)), p["pos"] - start + lead) == p["word"]),
        )
        return F.when(x["word"] == key[anchor], F.when(complete, F.struct(start.cast("long").alias("start"), (F.size(aligned) / len(full)).alias("score"))))

    return F.filter(F.transform(postings, place), lambda p: p.isNotNull())


def license_postings(docs: DataFrame, wordings=WORDINGS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, postings``: the positions of every licence word, in order."""
    vocabulary = sorted({x for w in wordings for x in w.full.split()})
    words = docs.select(
        docs[id_col].alias("id"),
        F.array_remove(F.split(F.lower(F.coalesce(docs[text_col], F.lit(""))), BETWEEN_WORDS), "").alias("words"),
    )
    found = F.transform("words", lambda x, i: F.when(x.isin(vocabulary), F.struct(i.alias("pos"), x.alias("word"))))
    return words.select("id", F.size("words").cast("long").alias("n_words"), F.filter(found, lambda p: p.isNotNull()).alias("postings"))


def scan_licenses(docs: DataFrame, wordings=WORDINGS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col, n_words, n_base, first_word,
    last_word, base_labels, labels, score``.

    ``n_base`` counts the places of all base phrases; ``first_word`` and
    ``last_word`` are their smallest and largest start in words from 0, NULL
    when there is none. Labels are distinct, sorted and comma-joined ('' for
    none). ``score`` is the largest share of a usual sentence found around its
    key phrase, 0 without one. NULL texts have no words; other columns are not
    read; rows that repeat an id are judged one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    index = license_postings(docs, wordings, id_col, text_col).checkpoint()
    held = F.array_distinct(F.transform("postings", lambda p: p["word"]))
    frequency = {  # at most one row per word of the wordings
        r["word"]: r["n"] for r in index.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    places = []
    for w in wordings:
        key = w.key.split()
        anchor = min(range(len(key)), key=lambda i: frequency.get(key[i], 0))  # rarest in the corpus: highest IDF
        places.append(_places(F.col("postings"), w, anchor))
    found = index.select("id", "n_words", *[p.alias(f"at{i}") for i, p in enumerate(places)])
    base = [i for i, w in enumerate(wordings) if w.base]
    starts = F.transform(F.concat(*[F.col(f"at{i}") for i in base]), lambda p: p["start"])
    scores = F.transform(F.concat(*[F.col(f"at{i}") for i in range(len(wordings))]), lambda p: p["score"])

    def labels(of) -> Column:
        named = F.array_compact(F.array(*[F.when(F.size(f"at{i}") > 0, wordings[i].label) for i in of]))
        return F.array_join(F.array_sort(F.array_distinct(named)), ",")

    return found.select(
        F.col("id").alias(id_col), "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(range(len(wordings))).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )

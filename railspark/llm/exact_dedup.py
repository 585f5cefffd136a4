"""Exact duplicates of whole texts, with the most frequent texts handled apart.

A text copied into a third of all documents would send a third of all rows to
one task of a plain group-by. So a Misra-Gries sketch (``freqItems``) first
names the few digests that can be that frequent; their groups are counted
exactly, and the small table of their winners is broadcast, which settles their
rows where they lie. Only the other digests, none of them frequent, are shuffled.

Main path: DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.session import ensure_checkpoint_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent_share: float = 0.001
) -> DataFrame:
    """One row per row of ``docs``: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without ASCII white space. Of equal
    texts the one with the most code points stays, then the one with the
    smallest id (NULL last). A NULL text counts as empty, so NULL, empty and
    blank texts form one group. Rows that repeat an id are judged alike. Other
    columns of ``docs`` are not read.

    ``frequent_share``: digests above this share of all rows are surely found by
    the sketch; at most ``1 / frequent_share`` rows are broadcast, whatever the
    size of the input.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(
        docs[id_col].alias("id"),
        F.length(text).alias("size"),
        F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("digest"),
    ).checkpoint()

    sketch = rows.stat.freqItems(["digest"], frequent_share)
    candidates = F.broadcast(sketch.select(F.explode("digest_freqItems").alias("digest")))
    winners = _winners(rows.join(candidates, "digest", "left_semi")).where("group_size > 1").checkpoint()
    frequent = rows.join(F.broadcast(winners), "digest")
    others = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    judged = frequent.unionByName(others.join(_winners(others), "digest"))
    return judged.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _winners(rows: DataFrame) -> DataFrame:
    """``digest, keep_id, group_size``; copies are combined before the shuffle."""
    best = F.min(F.struct(-F.col("size"), F.col("id").isNull(), "id"))
    return rows.groupBy("digest").agg(best["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size"))

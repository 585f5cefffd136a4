"""Mixing text sources to target weights by weighted fair queueing.

Every source sends its documents in shuffled order. A document's virtual finish
time is the number of words its source has sent by its end, divided by the
source's weight; sorting all documents by it interleaves the sources in
proportion to their weights at every point of the mix. The mix is cut where the
total budget is spent. A source that runs out is sent again, up to
``max_epochs`` times; what it cannot deliver falls to the others by weight.

Main path: DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.operators.sequence import running_total
from railspark.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROWS_PER_PIECE = 20_000


def source_targets(sources: DataFrame, weights: Sequence[float], budget_share: float, max_epochs: int) -> DataFrame:
    """Weight and target of every source of ``sources (source, source_size)``.

    Sources in code-point order, NULL last, take the ``weights`` in turn. The
    budget is ``budget_share`` of all words; a target stops at ``max_epochs``
    times its source, and the excess is shared again by weight. ``level`` is the
    virtual time at which the budget is spent.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("full_at", "rank")
    s = (
        sources.withColumn("rank", F.row_number().over(order) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("rank", F.lit(len(weights))) + 1))
        .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
    )
    spent = F.coalesce(F.sum("most").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    s = s.withColumn("if_open", (F.col("budget") - spent) / open_weight)
    level = F.coalesce(
        F.max(F.when(F.col("if_open") <= F.col("full_at"), F.col("if_open"))).over(everything),
        F.max("full_at").over(everything),
    )
    s = s.withColumn("level", level)
    return s.withColumn("target", F.least("most", F.col("weight") * F.col("level"))).select(
        "source", "rank", "source_size", "weight", "target", "level"
    )


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget_share: float = 1.5,
    max_epochs: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """The schedule: one row per document, in order of its first virtual finish time.

    Columns: ``id_col, size, source_size, target, taken, copies, finish,
    source_col, text_hash, spacing``. ``copies`` (0 to ``max_epochs``) is how often the mix
    takes the document and ``taken`` the words that makes. The document at the
    cut is taken when at least half of it lies before the cut, so a source is
    off its target by at most half a document. ``spacing`` is the virtual time
    between two copies.

    The shuffle is a hash of id, text and ``seed``: reruns agree. NULL texts
    have size 0 and NULL sources form one source. Rows equal in id, source and
    text are one document whose size is their sum. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    inner = F.btrim(docs[text_col], F.lit(WHITE_SPACE))
    size = F.when(inner != "", F.size(F.split(inner, f"[{WHITE_SPACE}]+"))).otherwise(0).cast("long")
    sized = (
        docs.select(
            docs[id_col].alias("id"), docs[source_col].alias("source"), F.xxhash64(docs[text_col]).alias("text_hash"), size.alias("size")
        )
        .groupBy("id", "source", "text_hash")
        .agg(F.sum("size").alias("size"))
        .checkpoint()
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")).checkpoint()
    n_docs = sources.agg(F.sum("n")).first()[0] or 0
    bits = max(1, (n_docs // ROWS_PER_PIECE).bit_length())
    targets = source_targets(sources.select("source", "source_size"), weights, budget_share, max_epochs)
    queued = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "id", sized["source"], "text_hash", "size", "rank", "source_size", "weight", "target",
        F.xxhash64("id", "text_hash", F.lit(seed)).alias("turn"),
    )
    queued = running_total(
        queued, ["rank"], [F.col("turn"), F.col("id"), F.col("text_hash")],
        F.shiftright("turn", 64 - bits), value=F.col("size"), out="sent",
    )
    middle = F.col("sent") - F.col("size") / 2
    copies = sum(
        (F.when(middle + F.lit(float(e)) * F.col("source_size") <= F.col("target"), 1).otherwise(0) for e in range(max_epochs)),
        F.lit(0),
    )
    plan = queued.withColumn("copies", copies).withColumn("finish", F.col("sent") / F.col("weight"))
    return plan.sort("finish", "turn").select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies", "finish",
        F.col("source").alias(source_col), "text_hash", (F.col("source_size") / F.col("weight")).alias("spacing"),
    )


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", time_col: str | None = None, **options) -> DataFrame:
    """The mixed documents themselves, sorted by virtual finish time, with the
    columns of ``docs``; a document taken twice comes twice. ``time_col`` names
    a further column for that time, so that the order outlives storage. See
    :func:`mixing_plan`."""
    plan = mixing_plan(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options).where("copies > 0").select(
        F.col(id_col).alias("_mix_id"), F.col(source_col).alias("_mix_source"), F.col("text_hash").alias("_mix_text"),
        F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda e: F.col("finish") + e * F.col("spacing")).alias("_mix_times"),
    )
    taken = docs.join(
        plan,
        docs[id_col].eqNullSafe(plan["_mix_id"])
        & docs[source_col].eqNullSafe(plan["_mix_source"])
        & (F.xxhash64(docs[text_col]) == plan["_mix_text"]),
    )
    timed = taken.select(*[docs[c] for c in docs.columns], F.explode("_mix_times").alias("_mix_time")).sort("_mix_time")
    return timed.withColumnRenamed("_mix_time", time_col) if time_col else timed.drop("_mix_time")

"""Streams of metric samples: ingestion with de-duplication, closed gauge
windows and sliding-window counter rates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railspark.operators import metrics as mt
from railspark.session import ensure_checkpoint_dir
from railspark.sources.publish import _exists
from railspark.streaming.sinks import batch_applied, event_time, mark_applied, upsert_buckets, wall_clock


def ingest_samples(
    spark: SparkSession,
    feeds: Sequence[DataFrame],
    keys: Sequence[str],
    tiebreak: str,
    delay: str,
    target: str,
    checkpoint: str,
    tags: dict[str, str] | None = None,
) -> StreamingQuery:
    """Merge sample feeds, tag them, and keep one sample per ``keys``: the one
    with the smallest ``tiebreak``.

    Repeats are folded by a streaming aggregation whose state is bounded by
    the watermark on ``ts`` (``delay`` behind the newest sample); a sample
    behind the watermark is dropped. Each micro-batch's updated keys are
    upserted into the stored samples table, so a later repeat with a smaller
    tiebreak still wins and a replayed batch changes nothing.
    """
    merged = feeds[0]
    for f in feeds[1:]:
        merged = merged.unionByName(f)
    for k, v in (tags or {}).items():
        merged = merged.withColumn(k, F.lit(v))
    cols = [c for c in merged.columns if c not in keys and c != tiebreak]
    agg = (
        merged.withColumn("_t", event_time("ts"))
        .withWatermark("_t", delay)
        .groupBy("_t", *keys)
        .agg(F.min_by(F.struct(tiebreak, *cols), F.col(tiebreak)).alias("_s"))
        .select(*keys, "_s.*")
    )

    def keep_smallest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.min_by(F.struct(tiebreak, *cols), F.col(tiebreak)).alias("_s")
        ).select(*keys, "_s.*")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_applied(spark, target, batch_id):
            return
        upsert_buckets(spark, batch, target, list(keys), keep_smallest, batch_id)

    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def gauge_windows(
    samples: DataFrame,
    series: Sequence[str],
    window: str,
    delay: str,
    tiebreak: str,
) -> DataFrame:
    """Newest value of every series in each tumbling ``window``, emitted in
    append mode once the watermark (``delay`` behind the newest sample)
    passes the window's end."""
    return (
        samples.withColumn("_t", event_time("ts"))
        .withWatermark("_t", delay)
        .groupBy(F.window("_t", window).alias("w"), *series)
        .agg(F.max_by("value", F.struct("ts", tiebreak)).alias("value"))
        .select(*series, wall_clock(F.col("w.start")).alias("window_start"), "value")
    )


def run_to_table(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append a stream's rows to a Parquet table, with checkpointed progress."""
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )


def _parse(v: str | None) -> dt.datetime | None:
    return None if v is None else dt.datetime.fromisoformat(v)


def _on_grid(t: dt.datetime, step_s: int) -> dt.datetime:
    """The last step at or before ``t``; steps are counted from 1970."""
    return t - (t - dt.datetime(1970, 1, 1)) % dt.timedelta(seconds=step_s)


def windowed_rates(
    spark: SparkSession,
    samples: DataFrame,
    series: Sequence[str],
    range_s: int,
    step_s: int,
    delay_s: int,
    tiebreak: str,
    store: str,
    target: str,
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Counter rates over sliding windows ``(end - range, end]`` with ends on
    the ``step`` grid, each window emitted once, after the watermark (newest
    sample minus ``delay``) has passed its end.

    Each micro-batch appends its samples (later than the watermark so far) to
    a day-partitioned sample store, then evaluates :func:`mt.rate` for the
    windows that closed with this batch, over the stored days those windows
    need. ``prepare`` derives the counter series from the stored samples
    (for example running sums). The watermark and the last emitted window are
    kept per batch id next to the output, so a replayed batch writes the same
    rows again.
    """
    ensure_checkpoint_dir(spark)
    cols = [*series, "ts", "value", tiebreak]

    def state_of(batch_id: int) -> tuple[dt.datetime | None, dt.datetime | None]:
        path = f"{target}/_state"
        if not _exists(spark, path):
            return None, None
        prev = spark.read.json(path).where(F.col("batch_id") < batch_id)
        row = prev.orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not row:
            return None, None
        r = row[0]
        return _parse(r.max_ts), _parse(r.last_end)

    def apply(batch: DataFrame, batch_id: int) -> None:
        max_ts, last_end = state_of(batch_id)
        b = batch.select(*cols)
        if max_ts is not None:
            horizon = max_ts - dt.timedelta(seconds=delay_s)
            b = b.where(F.col("ts") > F.lit(horizon).cast("timestamp_ntz"))
        b = b.withColumn("day", F.to_date("ts")).checkpoint()
        if not batch_applied(spark, target, batch_id):
            b.write.mode("append").partitionBy("day").parquet(store)
        new_max = b.agg(F.max("ts")).first()[0]
        if new_max is not None and (max_ts is None or new_max > max_ts):
            max_ts = new_max
        if max_ts is None:
            return
        watermark = max_ts - dt.timedelta(seconds=delay_s)
        stored = spark.read.parquet(store)
        if last_end is None:
            first_ts = stored.agg(F.min("ts")).first()[0]
            first_end = _on_grid(first_ts, step_s) + dt.timedelta(seconds=step_s)
        else:
            first_end = last_end + dt.timedelta(seconds=step_s)
        last_close = _on_grid(watermark, step_s)
        if first_end <= last_close:
            lo = (first_end - dt.timedelta(seconds=range_s)).date()
            days = stored.where(
                (F.col("day") >= F.lit(lo)) & (F.col("day") <= F.lit(last_close.date()))
            ).drop("day").distinct()
            counters = prepare(days) if prepare else days
            rates = mt.rate(counters, series, first_end, last_close, step_s, range_s, tiebreak)
            rates.withColumnRenamed("step", "window_end").write.mode("overwrite").parquet(
                f"{target}/batch={batch_id}"
            )
            last_end = last_close
        spark.createDataFrame(
            [(batch_id, max_ts.isoformat(), last_end.isoformat() if last_end else None)],
            "batch_id long, max_ts string, last_end string",
        ).write.mode("append").json(f"{target}/_state")
        mark_applied(spark, target, batch_id)

    return (
        samples.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

"""Backups that store only what has changed since the last one.

A table is cut into ranges of its key. Every snapshot lists all ranges with a
digest of their rows and the snapshot that stores them; a range whose digest is
the same as before is listed but not written again. Snapshots are published table
sets (see :mod:`railspark.sources.publish`) with the tables ``changed``, the rows
written, and ``ranges``, the list. One without a manifest does not count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.sources.publish import read_published, write_set
from railspark.sources.snapshots import list_snapshots, snapshot_name

RANGES = "key_range long, rows long, digest string, stored_in string"


def key_range(key: str, span: int) -> Column:
    return F.floor(F.col(key) / span).cast("long").alias("key_range")


def back_up(spark: SparkSession, rows: DataFrame, root: str, at: str | dt.datetime, key: str, span: int = 100, partial: bool = False) -> DataFrame:
    """Store ``rows`` as the snapshot of ``at`` under ``root``, and return
    ``snapshot, key_range, rows`` of the ranges that had to be written.

    ``key`` identifies a row and is never NULL. With ``partial``, ``rows`` need
    only hold the ranges that may have changed, each as a whole; the others stay
    as they were. Otherwise ranges without rows are gone. Snapshots are taken in
    order of time.
    """
    name, before = snapshot_name(at), list_snapshots(spark, root)
    if before and before[-1] >= name:
        raise ValueError(f"{before[-1]} was taken already")
    known = read_published(spark, f"{root}/{before[-1]}", "ranges") if before else spark.createDataFrame([], RANGES)
    # Dealt out once: ranges are told apart and written where they then lie.
    cut = rows.withColumn("key_range", key_range(key, span)).repartition("key_range").persist()
    line = F.md5(F.to_json(F.struct(F.col(key), F.struct(*rows.columns)), {"ignoreNullFields": "false"}))
    now = cut.groupBy("key_range").agg(F.count(F.lit(1)).alias("rows"), F.sha2(F.array_join(F.array_sort(F.collect_list(line)), "\n"), 256).alias("digest"))
    old = known.select("key_range", F.col("digest").alias("old_digest"), F.col("stored_in").alias("old_place"))
    same = F.col("digest").eqNullSafe(F.col("old_digest"))
    listed = now.join(old, "key_range", "left").select("key_range", "rows", "digest", F.when(same, F.col("old_place")).otherwise(name).alias("stored_in"))
    if partial:
        listed = listed.unionByName(known.join(now, "key_range", "left_anti"))
    changed = listed.where(F.col("stored_in") == name).select("key_range")
    stored = cut.join(changed, "key_range", "left_semi").sortWithinPartitions("key_range", key)
    write_set(spark, {"changed": stored, "ranges": listed}, f"{root}/{name}", compression="gzip")
    cut.unpersist()
    return read_published(spark, f"{root}/{name}", "ranges").where(F.col("stored_in") == name).select(F.lit(name).alias("snapshot"), "key_range", "rows")


def restore(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The whole table as it was in snapshot ``name``."""
    ranges = read_published(spark, f"{root}/{name}", "ranges")
    parts = []
    for place in [r[0] for r in ranges.select("stored_in").distinct().collect()] or [name]:  # snapshots at most
        own = ranges.where(F.col("stored_in") == place).select("key_range")
        parts.append(read_published(spark, f"{root}/{place}", "changed").join(own, "key_range", "left_semi"))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole.drop("key_range")


def unneeded(spark: SparkSession, root: str, keep: int) -> list[str]:
    """The snapshots older than the newest ``keep`` that none of these needs a
    range of. Their folders can be deleted; the other old ones must stay."""
    names = list_snapshots(spark, root)
    kept = names[-keep:] if keep else []
    places = {r[0] for name in kept for r in read_published(spark, f"{root}/{name}", "ranges").select("stored_in").distinct().collect()}
    return [name for name in names if name not in places and name not in kept]

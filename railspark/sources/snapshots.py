"""Table-set snapshots: export, restore, compare and retention.

A snapshot is a published table set (see :mod:`railspark.sources.publish`)
named ``db_backup_<yyyy-MM-dd_HH-mm-ss>`` under a snapshot folder, written
gzip-compressed. Only snapshots with a manifest count: a failed export is
never listed, restored or allowed to push a good snapshot out of retention.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railspark.schema import write_order
from railspark.sources.publish import MANIFEST, _exists, read_published, write_set

PREFIX = "db_backup_"


def snapshot_name(at: str | dt.datetime) -> str:
    t = at if isinstance(at, dt.datetime) else dt.datetime.fromisoformat(at)
    return PREFIX + t.strftime("%Y-%m-%d_%H-%M-%S")


def snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str, at: str | dt.datetime
) -> DataFrame:
    """Export every table, gzip-compressed, as snapshot ``root/<name>``; the
    manifest is written last. Returns ``snapshot, table_name, rows``."""
    name = snapshot_name(at)
    order = write_order(list(tables))
    manifest = write_set(spark, tables, f"{root.rstrip('/')}/{name}", order, compression="gzip")
    return manifest.select(F.lit(name).alias("snapshot"), "table_name", "rows")


def list_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete snapshots under ``root`` (those with a manifest),
    oldest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [
        s.getPath().getName()
        for s in fs.listStatus(path)
        if s.isDirectory() and s.getPath().getName().startswith(PREFIX)
    ]
    return sorted(n for n in names if _exists(spark, f"{root}/{n}/{MANIFEST}"))


def restore(spark: SparkSession, root: str, name: str, table: str) -> DataFrame:
    """One table of a snapshot, exactly as exported; refuses a snapshot
    without manifest."""
    return read_published(spark, f"{root.rstrip('/')}/{name}", table)


def diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``before`` missing from ``after`` (``side = 'removed'``) and
    rows of ``after`` missing from ``before`` (``'added'``), comparing all
    columns with NULL equal to NULL and keeping multiplicities."""
    cols = before.columns
    removed = before.exceptAll(after.select(*cols)).select(F.lit("removed").alias("side"), *cols)
    added = after.select(*cols).exceptAll(before).select(F.lit("added").alias("side"), *cols)
    return removed.unionByName(added)


def retain_latest(df: DataFrame, version: str, n: int = 3) -> DataFrame:
    """Per version: whether it is among the ``n`` latest, and its row count.

    Versions are first counted (one row per version), so the ranking window
    runs over the small list of versions, not over the rows.
    """
    if n < 1:
        raise ValueError("retention must keep at least one version (n >= 1)")
    counts = df.groupBy(version).agg(F.count(F.lit(1)).alias("rows"))
    ranked = counts.withColumn("_r", F.row_number().over(Window.orderBy(F.col(version).desc())))
    return ranked.select(version, (F.col("_r") <= n).alias("kept"), "rows")


# Folder name Spark gives the partition of NULL values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def drop_expired_partitions(
    spark: SparkSession, path: str, column: str, retention: DataFrame
) -> list[str]:
    """Delete the partition folders of expired versions of a table this job
    wrote under ``path`` (partitioned by ``column``), but only after every
    kept version has been read back with its expected row count.

    ``retention`` has one row per version (see ``retain_latest``), so it is
    as small as the number of versions. The folder is listed once and only
    the kept partition folders are read back, so the check does not list or
    scan the expired ones.
    """
    versions = retention.collect()
    kept = {r[column]: r.rows for r in versions if r.kept}
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    present = {st.getPath().getName(): st.getPath() for st in fs.listStatus(base)}

    def folder_of(value) -> str:
        return f"{column}={NULL_PARTITION if value is None else value}"

    kept_folders = [f"{path}/{folder_of(v)}" for v in kept if folder_of(v) in present]
    found = {}
    if kept_folders:
        stored = spark.read.option("basePath", path).parquet(*kept_folders)
        found = {r[column]: r["count"] for r in stored.groupBy(column).count().collect()}
    for v, rows in kept.items():
        if found.get(v) != rows:
            raise RuntimeError(f"kept version {v} has {found.get(v)} rows, expected {rows}")
    removed = []
    for r in versions:
        folder = present.get(folder_of(r[column]))
        if not r.kept and folder is not None:
            fs.delete(folder, True)
            removed.append(str(r[column]))
    return removed

"""Writing a set of tables as one unit: data first, manifest last.

A table set lives in one folder, one sub-folder per table. The manifest
(``_manifest``, JSON lines of ``table_name, write_order, rows``) is written
only after every table has been written, so a reader that requires it never
sees a half-written set; a failed job leaves a folder without a manifest,
which is ignored and can be written again under a new name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from railspark.schema import TABLES

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("write_order", T.IntegerType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def write_set(
    spark: SparkSession,
    frames: Mapping[str, DataFrame],
    target: str,
    order: Sequence[str] | None = None,
    compression: str = "snappy",
) -> DataFrame:
    """Write ``frames`` under ``target`` in ``order``, then the manifest.

    Returns the manifest as a DataFrame. Row counts are read back from the
    written files' footers, so the data is not scanned twice. The target
    must not exist yet: a table set is written once and never overwritten
    while someone may read it.
    """
    names = list(order) if order is not None else list(frames)
    write_sets(spark, names, lambda name: {target: frames[name]}, compression)
    return read_manifest(spark, target)


def write_sets(
    spark: SparkSession,
    order: Sequence[str],
    frames_of: Callable[[str], Mapping[str, DataFrame]],
    compression: str = "snappy",
    done: Callable[[str], None] | None = None,
) -> None:
    """Write several table sets side by side, one table at a time.

    ``frames_of(name)`` gives one table's frame in each target set
    (``{target: frame}``). ``done(name)`` runs after that table is written
    to every set, so frames that share a persisted parent can release it
    before the next table. Every manifest is written after all tables of
    all sets.
    """
    rows: dict[str, list[tuple[str, int, int]]] = {}
    for i, name in enumerate(order, start=1):
        for target, frame in frames_of(name).items():
            if target not in rows and _exists(spark, target):
                raise FileExistsError(
                    f"{target} already exists; table sets are never overwritten"
                )
            path = f"{target}/{name}"
            frame.write.option("compression", compression).parquet(path)
            rows.setdefault(target, []).append((name, i, spark.read.parquet(path).count()))
        if done is not None:
            done(name)
    for target, listed in rows.items():
        spark.createDataFrame(listed, MANIFEST_SCHEMA).coalesce(1).write.json(
            f"{target}/{MANIFEST}"
        )


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    """The manifest of a published table set; fails if the set has none."""
    path = f"{target}/{MANIFEST}"
    if not _exists(spark, path):
        raise FileNotFoundError(f"{target} has no manifest: not a complete table set")
    return spark.read.schema(MANIFEST_SCHEMA).json(path)


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One table of a published set, under its declared schema when it is a
    known table; refuses a set without manifest."""
    listed = [r.table_name for r in read_manifest(spark, target).select("table_name").collect()]
    if name not in listed:
        raise KeyError(f"{name} is not in the table set at {target}")
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(f"{target}/{name}")

"""Removing lines that many documents share, with levelled runs of line hashes.

Documents arrive in batches. Of each batch only the line hashes that the runs
do not settle yet are kept (an anti-join with every run) and become a new run,
sorted by hash. Whenever a level has ``fanout`` runs they are merged into one
run of the next level, so n batches leave about log(n) runs to compare with.
Runs hold one short row per hash, never a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.session import new_work_dir

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _key(line: bytes, min_length: int) -> bytes | None:
    """Hash of a line already in lower case, without white space around it;
    None when it has fewer than ``min_length`` characters."""
    line = line.strip(WHITE_SPACE)
    if len(line) < min_length or len(line.decode()) < min_length:
        return None
    return xxhash.xxh3_128_digest(line)


def line_hashes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 20) -> DataFrame:
    """``id, key``: the distinct line hashes of each row of ``docs``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column("text")):
                own = {_key(line, min_length) for line in (text.as_py() or "").encode().lower().split(b"\n")} - {None}
                rows += [i] * len(own)
                found += sorted(own)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows, pa.int64())), pa.array(found, pa.binary())], ["id", "key"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(keys, f"id {dict(rows.dtypes)['id']}, key binary")


class LineRuns:
    """The line hashes seen so far: ``key``, ``docs`` (documents holding it) and
    ``keeper`` (the largest id of these), as levels of sorted runs.

    A key may stand in several runs; its counts add up. Every document must
    arrive in one batch only.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 3, fanout: int = 4):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.levels: list[list[str]] = []

    def add(self, hashes: DataFrame) -> None:
        """Take the ``id, key`` rows of a new batch."""
        new = hashes.groupBy("key").agg(F.count_distinct("id").alias("docs"), F.max("id").alias("keeper"))
        for path in [path for level in self.levels for path in level]:
            run = self.spark.read.parquet(path).where(F.col("docs") >= self.min_docs)
            settled = (new["key"] == run["key"]) & (run["keeper"] >= new["keeper"])
            new = new.join(run, settled, "left_anti")
        self._write(new, 0)

    def _write(self, run: DataFrame, level: int) -> None:
        path = new_work_dir(self.spark, "line-run")
        run.sortWithinPartitions("key").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._write(merged, level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).groupBy("key").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def repeated(self) -> DataFrame:
        """``key, keeper`` of the lines that at least ``min_docs`` documents hold."""
        return self._merged([n for level in self.levels for n in level]).where(F.col("docs") >= self.min_docs).select("key", "keeper")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 3, min_length: int = 20, batches: int = 4
) -> DataFrame:
    """One row per row of ``docs``: ``id_col, n_lines, n_dropped, text``.

    Lines end at a line feed. Two lines are the same when they are identical
    without white space around them and with A-Z in lower case. Of a line with
    at least ``min_length`` characters that stands in at least ``min_docs``
    documents, all copies go but those in the document with the largest id;
    the other lines stay as they are. NULL and empty texts are one empty line.
    Rows that repeat an id are one document. Rows without an id do not count as
    documents and keep no repeated line. Other columns are not read.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "line-hashes")
    hashes = line_hashes(docs, id_col, text_col, min_length)
    hashes.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches))).write.partitionBy("batch").parquet(path)
    hashes = spark.read.schema(f"id {dict(hashes.dtypes)['id']}, key binary, batch int").parquet(path)
    runs = LineRuns(spark, min_docs)
    for batch in range(batches):
        runs.add(hashes.where(F.col("batch") == batch).select("id", "key"))
    repeated = runs.repeated()
    drops = (
        hashes.join(repeated, "key")
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("in_id"))
        .agg(F.collect_set("key").alias("drops"))
    )
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    marked = texts.join(drops, F.col("id").eqNullSafe(F.col("in_id")), "left").select("id", "text", "drops")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, dropped, kept = [], [], []
            for text, drops in zip(batch.column("text"), batch.column("drops"), strict=True):
                lines = (text.as_py() or "").encode().split(b"\n")
                gone = set(drops.as_py() or ())
                stay = [x for x in lines if _key(x.lower(), min_length) not in gone] if gone else lines
                total.append(len(lines))
                dropped.append(len(lines) - len(stay))
                kept.append(b"\n".join(stay).decode())
            columns = [batch.column("id"), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_lines", "n_dropped", "text"])

    result = marked.mapInArrow(cut, f"id {dict(texts.dtypes)['id']}, n_lines long, n_dropped long, text string")
    return result.withColumnRenamed("id", id_col)

"""Physical layouts for the indexed access paths, and stored-size reports.

Each lookup the service runs by a column gets a layout that lets Parquet
skip files and row groups: range-clustered files (min/max statistics),
sorting within files, date partitions and bloom filters for point lookups on
high-cardinality columns.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(spark: SparkSession) -> int:
    """Number of range-clustered output files: one per shuffle partition."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def write_clustered(
    spark: SparkSession, tables: Mapping[str, DataFrame], target: str
) -> dict[str, str]:
    """Write current bookings, tickets, runs and accounts for their lookups.

    - bookings: range-clustered by ``booking_id``, sorted by ``schedule_id``
      inside each file;
    - bookedseats: range-clustered and sorted by ``booking_id``;
    - schedules: partitioned by departure year, and inside a year
      range-clustered by ``train_id`` and ``departure_time``;
    - accounts: range-clustered and sorted by ``passenger_id``.

    Lookups by ``schedule_id``, ``customer_id`` and ``seat_id`` cut across the
    clusters; bloom filters on these columns let them skip all files without
    a match. Returns the path of each written table.
    """
    year = ["departure_year", "train_id", "departure_time"]
    runs = tables["schedules"].withColumn("departure_year", F.year("departure_time"))
    layouts = {
        "bookings": (tables["bookings"], ["booking_id"], ["schedule_id", "booking_id"], ["schedule_id", "customer_id"], []),
        "bookedseats": (tables["bookedseats"], ["booking_id"], ["booking_id", "booked_seats_id"], ["seat_id"], []),
        "schedules": (runs, year, year, [], ["departure_year"]),
        "accounts": (tables["accounts"], ["passenger_id"], ["passenger_id"], [], []),
    }
    paths = {name: f"{target.rstrip('/')}/{name}" for name in layouts}
    for name, (rows, cluster, sort, bloom, folders) in layouts.items():
        filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in bloom}
        (
            rows.repartitionByRange(_files(spark), *cluster)
            .sortWithinPartitions(*sort)
            .write.options(**filters, **{"parquet.bloom.filter.adaptive.enabled": "true"})
            .parquet(paths[name], partitionBy=folders or None)
        )
    return paths


def buckets_for(rows: DataFrame, each: int = 1_000_000, least: int = 16) -> int:
    """How many buckets keep a bucket of ``rows`` at about ``each`` rows or fewer."""
    return max(least, -(-rows.count() // each))


def write_bucketed(rows: DataFrame, key: str, buckets: int, path: str, name: str) -> DataFrame:
    """Store ``rows`` at ``path`` as catalog table ``name``, in buckets of ``key``.

    Tables with equally many buckets of the same key are joined on it where they
    lie: neither side is shuffled. Rows are dealt to the buckets before they are
    written, so a bucket is one file. Choose ``buckets`` so that one fits a task.
    """
    dealt = rows.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return rows.sparkSession.table(name)


def departures_in_year(schedules_path: str, spark: SparkSession, year: int) -> DataFrame:
    """Runs departing in one year, read from the year partition only."""
    return spark.read.parquet(schedules_path).where(F.col("departure_year") == year)


def table_sizes(spark: SparkSession, root: str, datname: str = "rail") -> DataFrame:
    """Stored bytes per table folder of ``root``: data files (``.parquet``),
    all files (names starting with ``_`` or ``.`` excluded, as the file
    source skips them) and their difference.

    Only file paths and lengths are read (the ``binaryFile`` source skips the
    content when it is not selected), and the sizes are summed on executors.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
    bare = root.rstrip("/").split("://")[-1].removeprefix("file:")
    rel = F.regexp_extract("path", re.escape(bare) + r"/([^/]+)/", 1)
    sized = files.select(
        rel.alias("relname"),
        F.col("length").cast("long").alias("length"),
        F.col("path").endswith(".parquet").alias("is_data"),
    )
    agg = sized.groupBy("relname").agg(
        F.sum(F.when(F.col("is_data"), F.col("length")).otherwise(0)).cast("long").alias("table_bytes"),
        F.sum("length").cast("long").alias("total_bytes"),
    )
    return agg.select(
        F.lit(datname).alias("datname"),
        "relname",
        "table_bytes",
        (F.col("total_bytes") - F.col("table_bytes")).alias("index_bytes"),
        "total_bytes",
    )

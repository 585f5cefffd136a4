"""Reading a table from a relational database in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.schema import TABLES, key_of


def key_bounds_query(table: str, key: str) -> str:
    return f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partitions: int,
    properties: dict[str, str] | None = None,
    key: str | None = None,
) -> DataFrame:
    """Pull ``table`` over JDBC in ``partitions`` parallel range scans of its
    serial key, then cast to the declared schema.

    The key's bounds are read first with one small query; every partition
    then reads one key range, so the database serves indexed range scans
    and no executor pulls the whole table.
    """
    props = dict(properties or {})
    k = key or key_of(table)
    bounds = spark.read.jdbc(url, key_bounds_query(table, k), properties=props).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(
            url, table, column=k, lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=max(1, partitions), properties=props,
        )
    if table in TABLES:
        cols = {c.lower(): c for c in df.columns}
        df = df.select(*[df[cols[f.name]].cast(f.dataType).alias(f.name)
                         for f in TABLES[table].fields])
    return df

"""Reading tables of a table folder under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.schema import ALL_SCHEMAS, TABLE_NAMES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name.lower()}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of ``root`` under its declared schema.

    Names are case-insensitive. The schema is given, never inferred, so a file
    with a column of another type fails at read time instead of producing
    silently different results.
    """
    name = name.lower()
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(
    spark: SparkSession, root: str, names: tuple[str, ...] | list[str] = TABLE_NAMES
) -> dict[str, DataFrame]:
    """The named tables of ``root`` as a dict of lazy DataFrames."""
    return {n.lower(): read_table(spark, root, n) for n in names}


def create_table(
    spark: SparkSession, root: str, name: str, df: DataFrame | None = None
) -> DataFrame:
    """Create a table of ``root`` under its declared schema unless it exists.

    The rows of ``df`` (or none) are cast to the declared column types and
    order; an existing table is left as it is, so running the same creation
    twice is harmless. Returns the table as stored.
    """
    name = name.lower()
    schema = ALL_SCHEMAS[name]
    rows = df if df is not None else spark.createDataFrame([], schema)
    typed = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode("ignore").parquet(table_path(root, name))
    return read_table(spark, root, name)

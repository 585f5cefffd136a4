"""Schema versions of the tables and the upgrades between them.

Stored Parquet files keep the shape they were written with. An upgrade
rewrites rows of an older shape into the current one: dropped columns go,
added columns arrive as NULL, and the result is unioned by name with rows
already current. Upgrading current rows changes nothing, so upgrades can be
repeated safely.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from railspark.schema import TABLES

# Schema versions: the columns each version drops or adds, per table.
MIGRATIONS: tuple[tuple[int, str, dict[str, list]], ...] = (
    (3, "drop train and carriage totals, the age-category price; add train names", {
        "drop": [("trains", "total_carriages"), ("trains", "total_seats"),
                 ("carriages", "capacity"), ("agecategories", "price")],
        "add": [("trains", "name")],
    }),
    (5, "add the run of each booking and validate it", {
        "drop": [],
        "add": [("bookings", "schedule_id")],
    }),
)
CURRENT_VERSION = 6


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the columns that are present; absent ones are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def add_columns(df: DataFrame, fields: Mapping[str, DataType]) -> DataFrame:
    """Append the columns that are absent, as NULL of their declared type."""
    out = df
    for n, t in fields.items():
        if n not in out.columns:
            out = out.withColumn(n, F.lit(None).cast(t))
    return out


def upgrade_table(df: DataFrame, table: str, from_version: int = 1,
                  to_version: int = CURRENT_VERSION) -> DataFrame:
    """Apply the migrations after ``from_version`` up to ``to_version`` to one
    table's rows and return them in the declared column order."""
    out = df
    for version, _, change in MIGRATIONS:
        if from_version < version <= to_version:
            out = drop_columns(out, [c for t, c in change["drop"] if t == table])
            types = {f.name: f.dataType for f in TABLES[table].fields} if table in TABLES else {}
            out = add_columns(out, {c: types[c] for t, c in change["add"] if t == table})
    if table in TABLES and to_version == CURRENT_VERSION:
        out = out.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[table].fields])
    return out


def upgrade_union(old: DataFrame, current: DataFrame, table: str, from_version: int) -> DataFrame:
    """Old rows upgraded to the current shape, unioned with current rows."""
    return upgrade_table(old, table, from_version).unionByName(
        upgrade_table(current, table, CURRENT_VERSION)
    )


def record_upgrade(
    spark: SparkSession, path: str, table: str, from_version: int, bookings: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Add the versions that an upgrade of ``table`` reaches to the log under
    ``path``: ``table_name, version, description, violations``.

    Version 5 ties bookings to runs, so reaching it counts the runs that
    bookings name but no schedule has; other versions check nothing (NULL). Returns the log.
    """
    orphans = check_foreign_key(bookings, "schedule_id", schedules, "schedule_id").count()
    reached = [(table, v, d, orphans if v == 5 else None) for v, d in versions_crossed(from_version)]
    log = spark.createDataFrame(reached, "table_name string, version int, description string, violations long")
    log.coalesce(1).write.mode("append").json(path)
    return spark.read.schema(log.schema).json(path)


def check_foreign_key(rows: DataFrame, column: str, parents: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``column`` that no row of ``parents`` has as ``key``."""
    values = rows.select(column).where(F.col(column).isNotNull()).distinct()
    return values.join(parents.select(F.col(key).alias(column)), column, "left_anti")


def versions_crossed(from_version: int, to_version: int = CURRENT_VERSION) -> list[tuple[int, str]]:
    """The migrations an upgrade applies, as ``(version, description)``."""
    return [(v, d) for v, d, _ in MIGRATIONS if from_version < v <= to_version]

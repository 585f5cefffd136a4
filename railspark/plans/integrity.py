"""Jobs for the schema rules and for loading the raw tables, with reference SQL."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.operators import integrity as ig
from railspark.schema import RELATIONS, TABLE_NAMES, key_of, string_limits, write_order
from railspark.session import new_work_dir
from railspark.sources.publish import read_manifest, write_sets
from railspark.sources.tables import read_tables


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return ig.check_primary_keys(read_tables(spark, root))


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {key_of(t)} AS key_value, sum(n) AS rows,
  count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {t} WHERE {key_of(t)} IS NOT NULL GROUP BY ALL)
GROUP BY {key_of(t)} HAVING sum(n) >= 2"""
    for t in TABLE_NAMES
).replace("sum(n) AS rows", "CAST(sum(n) AS BIGINT) AS rows")


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return ig.check_foreign_keys(read_tables(spark, root))


CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS child_column, {key_of(c)} AS row_key,
  {col} AS value
FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key_of(p)} FROM {p}
  WHERE {key_of(p)} IS NOT NULL)"""
    for c, col, p in RELATIONS
)


def check_value_lengths(spark: SparkSession, root: str) -> DataFrame:
    return ig.check_value_lengths(read_tables(spark, root))


CHECK_VALUE_LENGTHS_SQL = "\nUNION\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {key_of(t)} AS row_key,
  CAST(length(rtrim({c}, ' ')) AS INT) AS length
FROM {t} WHERE length(rtrim({c}, ' ')) > {n}"""
    for t in TABLE_NAMES
    for c, n in string_limits(t).items()
)


def validate_constraints(spark: SparkSession, root: str) -> DataFrame:
    return ig.validate_constraints(read_tables(spark, root))


def _kept_sql(t: str) -> str:
    if t == "bookings":
        return (
            "(SELECT * FROM bookings QUALIFY row_number() OVER "
            "(PARTITION BY booking_id ORDER BY changed_at DESC) = 1)"
        )
    return f"(SELECT DISTINCT * FROM {t})"


def _violations_sql(t: str) -> str:
    k = key_of(t)
    parts = [
        f"""SELECT '{t}' AS table_name, 'primary_key' AS rule, {k} AS row_key,
  CAST({k} AS VARCHAR) AS value
FROM {_kept_sql(t)} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"""
    ]
    for c, col, p in RELATIONS:
        if c == t:
            parts.append(
                f"""SELECT '{t}', 'foreign_key:{col}', {k}, CAST({col} AS VARCHAR)
FROM {_kept_sql(t)} WHERE {col} IS NOT NULL
  AND {col} NOT IN (SELECT {key_of(p)} FROM {p} WHERE {key_of(p)} IS NOT NULL)"""
            )
    for col, n in string_limits(t).items():
        parts.append(
            f"""SELECT '{t}', 'length:{col}', {k}, {col}
FROM {_kept_sql(t)} WHERE length(rtrim({col}, ' ')) > {n}"""
        )
    return "\nUNION\n".join(parts)


VALIDATE_CONSTRAINTS_SQL = "\nUNION\n".join(_violations_sql(t) for t in TABLE_NAMES)


def ingest_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw tables under the declared schema, write accepted rows as
    one published table set and rejected rows, with their failed rules, as a
    quarantine set; return row counts per table."""
    raw = read_tables(spark, root)
    judged = ig.judge(raw)
    out = new_work_dir(spark, "ingest")

    def frames_of(name: str) -> dict[str, DataFrame]:
        # Judging a table shuffles it by key and joins it to its parents;
        # keep the judged rows (lineage intact, so a lost block is
        # recomputed) while both the accepted and the rejected share is
        # written, instead of judging the table twice.
        accepted, rejected = ig.split_judged(
            judged[name].persist(StorageLevel.MEMORY_AND_DISK)
        )
        return {f"{out}/accepted": accepted, f"{out}/quarantine": rejected}

    write_sets(
        spark, write_order(list(judged)), frames_of,
        done=lambda name: judged[name].unpersist(),
    )
    return ingest_report(spark, raw, out)


def ingest_report(spark: SparkSession, raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Rows read, kept, accepted and rejected per table: read rows counted
    from the raw tables, the shares from the manifests of the written sets
    (whose counts come from the written files' footers)."""
    read = [
        df.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(n).alias("table_name"), "rows_read")
        for n, df in raw.items()
    ]
    result = read[0]
    for f in read[1:]:
        result = result.unionByName(f)
    for share, measure in (("accepted", "rows_accepted"), ("quarantine", "rows_rejected")):
        counts = read_manifest(spark, f"{out}/{share}").select(
            "table_name", F.col("rows").alias(measure)
        )
        result = result.join(counts, "table_name", "left")
    return result.select(
        "table_name",
        F.col("rows_read").cast("long").alias("rows_read"),
        (F.col("rows_accepted") + F.col("rows_rejected")).cast("long").alias("rows_kept"),
        F.col("rows_accepted").cast("long").alias("rows_accepted"),
        F.col("rows_rejected").cast("long").alias("rows_rejected"),
    )


def kept_counts_sql() -> str:
    """Reference SQL for rows read and kept per table (the accepted/rejected
    split is checked against ``VALIDATE_CONSTRAINTS_SQL`` in the tests)."""
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
        f"(SELECT count(*) FROM {_kept_sql(t)}) AS rows_kept"
        for t in TABLE_NAMES
    )

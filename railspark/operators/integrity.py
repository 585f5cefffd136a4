"""Schema rules re-checked on stored data: keys, foreign keys, string lengths
and value checks.

Parquet files do not enforce the constraints that the ticketing database
applies on insert, so each rule is a job that returns its violations. A NULL
passes every rule, as in SQL constraints.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.functions.keys import char_length_trimmed
from railspark.operators.bookings import current_bookings
from railspark.schema import RELATIONS, key_of, relations_of, string_limits


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """First-column values held by two or more stored rows, per table.

    ``rows`` counts stored rows with the value and ``distinct_rows`` the
    different rows among them, so an exact copy shows as ``distinct_rows``
    1. Rows are first counted per full row (partial aggregation folds copies
    map-side), then per key.
    """
    out = []
    for name, df in tables.items():
        key = key_of(name)
        per_row = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(
            F.count(F.lit(1)).alias("_n")
        )
        per_key = per_row.groupBy(key).agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        out.append(
            per_key.where(F.col("rows") >= 2).select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("long").alias("key_value"),
                F.col("rows").cast("long").alias("rows"),
                F.col("distinct_rows").cast("long").alias("distinct_rows"),
            )
        )
    return _union_all(out)


def parent_keys(tables: Mapping[str, DataFrame], parent: str) -> DataFrame:
    key = key_of(parent)
    return tables[parent].select(F.col(key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()


def check_foreign_keys(
    tables: Mapping[str, DataFrame],
    relations: tuple[tuple[str, str, str], ...] = RELATIONS,
) -> DataFrame:
    """Rows whose non-NULL foreign key names no row of the parent, one row per
    distinct (child table, column, child key, value).

    Each relation is a ``left_anti`` join that hashes the parent's keys and
    streams the child's rows past them: a task holds its share of the keys and
    no child rows, however many of them name one parent. Only the rows left
    over are made distinct, after a shuffle of their own, so that adaptive
    execution can split the join where one parent has most rows. The hashed keys
    can't spill: with very large parents, raise ``spark.sql.shuffle.partitions``.
    """
    out = []
    for child, col, parent in relations:
        if child not in tables or parent not in tables:
            continue
        rows = (
            tables[child]
            .where(F.col(col).isNotNull())
            .select(F.col(key_of(child)).cast("long").alias("row_key"), F.col(col).cast("long").alias("value"))
        )
        keys = tables[parent].select(F.col(key_of(parent)).alias("_pk")).where(F.col("_pk").isNotNull())
        orphans = rows.join(keys.hint("shuffle_hash"), rows["value"] == keys["_pk"], "left_anti")
        out.append(
            orphans.select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                "row_key",
                "value",
            )
        )
    return _union_all(out).repartition("row_key").distinct()


def check_value_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """String values longer than their declared length, counted in
    characters after trailing spaces are dropped."""
    out = []
    for name, df in tables.items():
        limits = string_limits(name)
        if not limits:
            continue
        key = key_of(name)
        for col, limit in limits.items():
            n = char_length_trimmed(col)
            out.append(
                df.where(n > limit)
                .select(
                    F.lit(name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.col(key).cast("long").alias("row_key"),
                    n.cast("int").alias("length"),
                )
                .distinct()
            )
    return _union_all(out)


def check_predicate(df: DataFrame, key: str, predicate: Column, value: Column) -> DataFrame:
    """Rows where ``predicate`` is false (NULL passes), as ``key, value``."""
    return df.where(~F.coalesce(predicate, F.lit(True))).select(key, value)


def check_review_stars(reviews: DataFrame) -> DataFrame:
    """Reviews whose stars lie outside 1..5; NULL passes, as in
    ``CHECK (stars BETWEEN 1 AND 5)``."""
    return check_predicate(
        reviews, "review_id", F.col("stars").between(1, 5), F.col("stars")
    ).select("review_id", "stars")


def kept_rows(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Tables as loaded: exact copies once, bookings reduced to the current
    version of each booking."""
    kept = {}
    for name, df in tables.items():
        kept[name] = current_bookings(df) if name == "bookings" else df.distinct()
    return kept


def with_failed_rules(
    name: str, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``failed_rules``: the rules a row breaks, as an array of names
    (``primary_key``, ``foreign_key:<column>``, ``length:<column>``), and
    ``failed_values``: the offending value of each, as text.

    ``parents`` maps parent table names to their rows as read; a relation
    whose parent is absent is not checked.
    """
    key = key_of(name)
    # Keys held by more than one row, counted with a map-side combined
    # aggregate (safe when one key holds most rows) and joined back; the
    # repeated keys are usually few, so the join can be broadcast.
    repeated = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.col(key).alias("_dup_key"), F.lit(True).alias("_dup"))
    )
    out = df.join(repeated, df[key] == repeated["_dup_key"], "left").drop("_dup_key")
    out = out.withColumn("_dup", F.coalesce(F.col("_dup"), F.lit(False)))
    checks: list[tuple[Column, str, Column]] = [
        (F.col("_dup"), "primary_key", F.col(key).cast("string"))
    ]
    for _, col, parent in relations_of(name):
        if parent not in parents:
            continue
        flag = f"_hit_{col}"
        keys = parent_keys(parents, parent).withColumn(flag, F.lit(True))
        out = out.join(keys, out[col] == keys["_pk"], "left").drop("_pk")
        checks.append(
            (F.col(col).isNotNull() & F.col(flag).isNull(), f"foreign_key:{col}",
             F.col(col).cast("string"))
        )
    for col, limit in string_limits(name).items():
        checks.append((char_length_trimmed(col) > limit, f"length:{col}", F.col(col)))
    failed = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.struct(F.lit(r).alias("rule"), v.alias("value")))
                  for c, r, v in checks]),
        lambda x: x.isNotNull(),
    )
    hits = [f"_hit_{c}" for _, c, p in relations_of(name) if p in parents]
    return out.withColumn("_failed", failed).drop("_dup", *hits)


def judge(
    tables: Mapping[str, DataFrame], batch: Mapping[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Rows to judge per table, each with ``_failed``: the broken rules and
    their values (empty when the row passes).

    With ``batch`` (new rows per table), only the batch is judged; stored and new
    rows are reduced together first, so copies of stored rows and newer versions
    of stored bookings break no key. Its keys
    are compared with the stored and the batch rows together and its foreign
    keys with the stored and batch parents. Without it all stored rows are
    judged.
    """
    if batch is None:
        judged = kept_rows(tables)
        parents = dict(tables)
    else:
        parents = {n: (tables[n].unionByName(batch[n]) if n in batch else tables[n]) for n in tables}
        judged = {}
        for n, b in batch.items():
            both = b.withColumn("_new", F.lit(True))
            if n in tables:
                both = both.unionByName(tables[n].withColumn("_new", F.lit(False)))
            once = both.groupBy(*b.columns).agg(F.max("_new").alias("_new"))  # a copy of a stored row counts as new
            judged[n] = current_bookings(once) if n == "bookings" else once
    out = {}
    for n, df in judged.items():
        marked = with_failed_rules(n, df, parents)
        if "_new" in marked.columns:
            marked = marked.where(F.col("_new")).drop("_new")
        out[n] = marked
    return out


def split_judged(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of one judged table; rejected rows carry
    ``failed_rules`` (array of rule names)."""
    accepted = marked.where(F.size("_failed") == 0).drop("_failed")
    rejected = marked.where(F.size("_failed") > 0).withColumn(
        "failed_rules", F.transform("_failed", lambda x: x["rule"])
    ).drop("_failed")
    return accepted, rejected


def validate(
    tables: Mapping[str, DataFrame], batch: Mapping[str, DataFrame] | None = None
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Split rows into accepted and rejected, per table (see ``judge``).
    Rejected rows carry ``failed_rules`` (array of rule names)."""
    return {n: split_judged(m) for n, m in judge(tables, batch).items()}


def rule_counts(validated: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rejected rows per table and rule."""
    frames = [
        rej.select(F.lit(n).alias("table_name"), F.explode("failed_rules").alias("rule"))
        .groupBy("table_name", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
        for n, (_, rej) in validated.items()
    ]
    return _union_all(frames)


def validate_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every rule violation of every loaded row: ``table_name, rule, row_key,
    value``, one row per table, rule, row and offending value."""
    kept = kept_rows(tables)
    frames = []
    for n, df in kept.items():
        key = key_of(n)
        marked = with_failed_rules(n, df, tables)
        frames.append(
            marked.where(F.size("_failed") > 0)
            .select(F.col(key).cast("long").alias("row_key"), F.explode("_failed").alias("f"))
            .select(
                F.lit(n).alias("table_name"),
                F.col("f.rule").alias("rule"),
                "row_key",
                F.col("f.value").alias("value"),
            )
            .distinct()
        )
    return _union_all(frames)

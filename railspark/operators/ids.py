"""Serial ids for appended rows, and table reloads that restart them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.operators.sequence import row_number_within
from railspark.schema import descendants, key_of


def next_id(existing: DataFrame, key: str) -> int:
    """One above the largest stored key (1 for an empty table)."""
    m = existing.agg(F.max(key)).first()[0]
    return 1 if m is None else int(m) + 1


def append_with_ids(
    existing: DataFrame,
    new: DataFrame,
    key: str,
    order: Sequence[Column],
    piece: Column,
) -> DataFrame:
    """Give ``new`` rows the next serial ids after the largest key of
    ``existing``, in ``order``, and return them with the key first.

    The numbering is :func:`row_number_within` over the whole batch cut into
    ``piece`` blocks (a coarse, order-monotone value such as a block of the
    sort key), so no single task numbers the whole batch. Assumes a single
    writer: the largest key is read once, when the job is defined.
    """
    start = next_id(existing, key) - 1
    numbered = row_number_within(new, [], order, piece, out="_n")
    cols = [c for c in new.columns if c != key]
    return numbered.select((F.col("_n") + F.lit(start)).cast("long").alias(key), *cols)


def store_appended(
    existing: DataFrame, new: DataFrame, key: str, order: Sequence[Column], piece: Column, path: str
) -> DataFrame:
    """Number ``new`` as :func:`append_with_ids` does, add the rows to the table
    files under ``path``, and return the rows stored there."""
    rows = append_with_ids(existing, new, key, order, piece).select(*[F.col(c).cast(t) for c, t in existing.dtypes])
    rows.write.mode("append").parquet(path)
    return existing.sparkSession.read.schema(existing.schema).parquet(path)


def reload(
    tables: Mapping[str, DataFrame],
    replacements: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Replace tables, empty every table depending on them through foreign
    keys, keep the others: the new table set (ids restart in the replaced
    and emptied tables)."""
    emptied: set[str] = set()
    for t in replacements:
        emptied.update(descendants(t))
    out = {}
    for name, df in tables.items():
        if name in replacements:
            out[name] = replacements[name].select(*df.columns)
        elif name in emptied:
            out[name] = df.limit(0)
        else:
            out[name] = df
    return out


def next_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, rows, next_id`` for a table set, in one pass per table."""
    frames = [
        df.agg(
            F.count(F.lit(1)).alias("rows"),
            (F.coalesce(F.max(key_of(n)), F.lit(0)) + 1).cast("long").alias("next_id"),
        ).select(F.lit(n).alias("table_name"), "rows", "next_id")
        for n, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

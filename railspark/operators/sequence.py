"""Ordered numbering and running totals that stay parallel under skewed keys.

A window partitioned by a key sends every row of that key to one task; when
one run or one customer holds a third of all rows, that task holds a third of
the data. These helpers cut each group further into *pieces*: a coarse value
that never decreases along the order within a group (the month of a date, a
block of ids). Rows are numbered inside each (group, piece); the totals of
the earlier pieces of the same group, taken from a small per-piece table,
are added on. Both steps are deterministic functions of the data, so a lost
task recomputes the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    piece: Column,
    piece_descending: bool = False,
    value: Column | None = None,
    out: str = "running_total",
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` (1 per row when
    omitted, NULL counted as 0) within ``group`` in ``order``.

    ``piece`` must be monotone along ``order`` within every group: ascending,
    or descending with ``piece_descending``. ``order`` should end with a key
    for a deterministic result. Neither the group columns nor ``piece`` may be
    NULL.
    """
    v = F.lit(1).cast("long") if value is None else F.coalesce(value.cast("long"), F.lit(0))
    d = df.withColumn("_piece", piece).withColumn("_v", v)
    in_piece = Window.partitionBy(*group, "_piece").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = d.withColumn("_local", F.sum("_v").over(in_piece))
    totals = d.groupBy(*group, "_piece").agg(F.sum("_v").alias("_t"))
    piece_order = F.col("_piece").desc() if piece_descending else F.col("_piece").asc()
    earlier = Window.partitionBy(*group).orderBy(piece_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(earlier), F.lit(0))).drop("_t")
    joined = local.join(offsets, [*group, "_piece"])
    return joined.withColumn(out, F.col("_off") + F.col("_local")).drop(
        "_v", "_piece", "_local", "_off"
    )


def row_number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    piece: Column,
    piece_descending: bool = False,
    out: str = "row_number",
) -> DataFrame:
    """Add ``out``: 1, 2, ... within ``group`` in ``order`` (see :func:`running_total`)."""
    return running_total(df, group, order, piece, piece_descending, None, out)


def previous_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    piece: Column,
    columns: Sequence[str],
    prefix: str = "_prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: its value in the row just
    before within ``group`` in ascending ``order`` (NULL on a group's first
    row), as ``lag`` over the group would, but without sending a whole group
    to one task.

    Rows are ordered inside each (group, piece); the first row of a piece
    takes the last row of the nearest earlier non-empty piece, found in a
    table of one row per (group, piece). ``piece`` must not decrease along
    ``order`` within a group. NULL group values form their own group.
    """
    d = df.withColumn("_piece", piece)
    in_piece = Window.partitionBy(*group, "_piece").orderBy(*order)
    local = d.withColumn("_first", F.row_number().over(in_piece) == 1)
    for c in columns:
        local = local.withColumn(prefix + c, F.lag(c).over(in_piece))
    last = d.groupBy(*group, "_piece").agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("_last")
    )
    earlier = Window.partitionBy(*group).orderBy("_piece")
    keys = [*group, "_piece"]
    carried = last.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.lag("_last").over(earlier).alias("_carry"),
    )
    joined = local.join(
        carried, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    )
    for c in columns:
        joined = joined.withColumn(
            prefix + c,
            F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(prefix + c)),
        )
    return joined.drop("_piece", "_first", "_carry", *[f"_k{i}" for i in range(len(keys))])

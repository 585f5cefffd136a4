"""Booking state: the change feed reduced to current bookings, tickets and legs.

``bookings`` is a change feed: a booking appears again whenever its status
changes, some rows are sent twice and some arrive late. Its current state is
the row with the latest ``changed_at`` per ``booking_id``; rows equal in those
two columns are copies, so the result does not depend on file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.schema import HOLDING_STATUSES

# Stop-order span used for a leg whose stations cannot be found on its run:
# it overlaps every other leg of the run.
WHOLE_RUN_FROM = 0
WHOLE_RUN_TO = 2_147_483_647


def current_bookings(bookings: DataFrame) -> DataFrame:
    """One row per ``booking_id``: the version with the latest ``changed_at``.

    Written as ``row_number() = 1`` over ``booking_id`` so that the planner
    (a) prunes the scan to the columns the caller uses, and (b) keeps only the
    newest version per booking inside each map task before the shuffle
    (a partial window group limit). The output is hash-partitioned on
    ``booking_id``, so joins to tickets on that key reuse the partitioning.
    """
    w = Window.partitionBy("booking_id").orderBy(F.col("changed_at").desc())
    return bookings.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def booking_spans(versions: DataFrame) -> DataFrame:
    """Number the versions of every booking and say until when each is valid.

    ``versions`` holds the columns of a booking and ``valid_from``; rows equal
    in ``booking_id`` and ``valid_from`` are copies. Adds ``version`` (from 1)
    and ``valid_to``, the start of the next version (NULL for the last). The
    spans of a booking have no gap and no overlap, whatever order rows came in.
    """
    w = Window.partitionBy("booking_id").orderBy("valid_from")
    return (
        versions.drop("version", "valid_to")
        .dropDuplicates(["booking_id", "valid_from"])
        .withColumn("version", F.row_number().over(w))
        .withColumn("valid_to", F.lead("valid_from").over(w))
    )


def bookings_touching(bookings: DataFrame, cond: Column) -> DataFrame:
    """Current state of the bookings that have at least one version meeting
    ``cond``.

    Used for lookups of a few runs: the filter is pushed to the scan, and only
    the versions of the matching booking ids are reduced, instead of the whole
    feed. The caller re-applies its condition to the current state, because a
    later version may no longer meet it.
    """
    ids = bookings.where(cond).select("booking_id").distinct()
    return current_bookings(bookings.join(ids, "booking_id", "left_semi"))


def tickets(bookedseats: DataFrame) -> DataFrame:
    """Tickets with copies removed: rows equal in ``booked_seats_id`` are copies.

    The table is hash-partitioned by ``booking_id`` once; the de-duplication
    (keyed on booking and ticket id, equivalent since copies are equal) and
    the usual next step, a join to bookings on ``booking_id``, both reuse
    that partitioning instead of shuffling twice.
    """
    return bookedseats.repartition("booking_id").dropDuplicates(["booking_id", "booked_seats_id"])


def is_holding(status: Column | str = "status_id") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.isin(*HOLDING_STATUSES), F.lit(False))


def held_tickets(current: DataFrame, tickets_df: DataFrame) -> DataFrame:
    """Tickets of current bookings that hold their seat (paid or reserved) and
    name a run, with the booking's run and leg stations attached."""
    held = current.where(is_holding() & F.col("schedule_id").isNotNull()).select(
        "booking_id", "schedule_id", "from_station_id", "to_station_id"
    )
    return tickets_df.join(held, "booking_id")


def leg_spans(legs: DataFrame, stationvisit: DataFrame) -> DataFrame:
    """Stop-order span ``[leg_from, leg_to)`` of each distinct leg.

    ``legs`` holds ``schedule_id, from_station_id, to_station_id``. The span
    starts at the lowest ``station_order`` of the run's stops at the origin and
    ends at the lowest higher order at the destination. Legs that cannot be
    resolved this way span the whole run.
    """
    keys = legs.select("schedule_id", "from_station_id", "to_station_id").distinct()
    stops = stationvisit.where(
        F.col("schedule_id").isNotNull()
        & F.col("station_id").isNotNull()
        & F.col("station_order").isNotNull()
    ).select("schedule_id", "station_id", "station_order")
    first_at = stops.groupBy("schedule_id", "station_id").agg(
        F.min("station_order").alias("a")
    )
    with_a = keys.join(
        first_at.withColumnRenamed("station_id", "from_station_id"),
        ["schedule_id", "from_station_id"],
        "left",
    )
    s = stops.alias("s")
    k = with_a.alias("k")
    with_b = k.join(
        s,
        (F.col("k.schedule_id") == F.col("s.schedule_id"))
        & (F.col("k.to_station_id") == F.col("s.station_id"))
        & (F.col("s.station_order") > F.col("k.a")),
        "left",
    ).groupBy("k.schedule_id", "k.from_station_id", "k.to_station_id", "k.a").agg(
        F.min("s.station_order").alias("b")
    )
    resolved = F.col("a").isNotNull() & F.col("b").isNotNull()
    return with_b.select(
        "schedule_id",
        "from_station_id",
        "to_station_id",
        F.when(resolved, F.col("a")).otherwise(F.lit(WHOLE_RUN_FROM)).alias("leg_from"),
        F.when(resolved, F.col("b")).otherwise(F.lit(WHOLE_RUN_TO)).alias("leg_to"),
    )


def with_leg_span(df: DataFrame, stationvisit: DataFrame) -> DataFrame:
    """Attach ``leg_from, leg_to`` to rows carrying a run and leg stations.

    Rows whose stations are NULL get the whole-run span. The distinct legs form
    a small dimension (bounded by runs x station pairs actually booked), so
    the join back is a plain equi-join that the adaptive planner can broadcast
    when its measured size allows.
    """
    spans = leg_spans(
        df.where(
            F.col("from_station_id").isNotNull() & F.col("to_station_id").isNotNull()
        ),
        stationvisit,
    )
    joined = df.join(spans, ["schedule_id", "from_station_id", "to_station_id"], "left")
    return joined.withColumn(
        "leg_from", F.coalesce("leg_from", F.lit(WHOLE_RUN_FROM))
    ).withColumn("leg_to", F.coalesce("leg_to", F.lit(WHOLE_RUN_TO)))

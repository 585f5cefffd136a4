"""Business reports over bookings, tickets, runs and payments.

All of them start from the current state of the booking feed and aggregate
with built-in functions, so every aggregation combines map-side before its
shuffle and hot keys (a busy run, a group passenger) only cost one partial row
per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.dates import micros_between, month_start
from railspark.functions.keys import is_blocked
from railspark.operators.bookings import booking_spans, current_bookings, is_holding, tickets
from railspark.operators.sequence import row_number_within
from railspark.schema import CANCELLED, EXPIRED, PAID, REFUNDED, RESERVED


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def daily_bookings(bookings: DataFrame, bookedseats: DataFrame) -> DataFrame:
    """Per booking day: bookings, tickets issued and current status counts."""
    cur = current_bookings(bookings)
    per_booking = tickets(bookedseats).groupBy("booking_id").agg(F.count(F.lit(1)).alias("n"))
    s = F.col("status_id")
    return (
        cur.join(per_booking, "booking_id", "left")
        .groupBy("booking_date")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("tickets"),
            _count_if(s == PAID).alias("paid"),
            _count_if(s == RESERVED).alias("reserved"),
            _count_if(s == REFUNDED).alias("refunded"),
            _count_if(s.isin(CANCELLED, EXPIRED)).alias("lapsed"),
        )
    )


def _top_k_by_rank(counts: DataFrame, measure: str, k: int) -> DataFrame:
    """Rows whose rank by ``measure`` (descending, ties share, gaps after)
    is at most ``k``.

    The filter on the rank lets the planner keep only each task's local
    top-k (ties included) before the single final ranking step, so the last
    stage sees at most k rows per task, whatever the input size.
    """
    w = Window.orderBy(F.col(measure).desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def top_station_pairs(bookings: DataFrame, bookedseats: DataFrame, k: int = 20) -> DataFrame:
    """Origin-destination pairs with the most held tickets, top ``k`` by rank."""
    cur = current_bookings(bookings).where(
        is_holding() & F.col("from_station_id").isNotNull() & F.col("to_station_id").isNotNull()
    )
    held = tickets(bookedseats).select("booking_id").join(
        cur.select("booking_id", "from_station_id", "to_station_id"), "booking_id"
    )
    counts = held.groupBy("from_station_id", "to_station_id").agg(
        F.count(F.lit(1)).alias("tickets")
    )
    return _top_k_by_rank(counts, "tickets", k)


def busiest_stations(stationvisit: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """Stations with the most departures of runs, by station id, top ``k``."""
    counts = (
        stationvisit.where(F.col("departure_time").isNotNull() & F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    top = _top_k_by_rank(counts, "departures", k)
    return top.join(stations.select("station_id", "name"), "station_id", "left").select(
        "station_id", "name", "departures", "rank"
    )


def customer_spend(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Per buyer: paid bookings, money paid (each payment once) and first and
    last booking dates."""
    paid = current_bookings(bookings).where(
        (F.col("status_id") == PAID) & F.col("customer_id").isNotNull()
    )
    summary = paid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("paid_bookings"),
        F.min("booking_date").alias("first_booking"),
        F.max("booking_date").alias("last_booking"),
    )
    spent = (
        paid.where(F.col("payment_id").isNotNull())
        .select("customer_id", "payment_id")
        .distinct()
        .join(payments.select("payment_id", "amount"), "payment_id", "left")
        .groupBy("customer_id")
        .agg(F.sum(F.coalesce(F.col("amount").cast("long"), F.lit(0))).alias("spent"))
    )
    return summary.join(spent, "customer_id", "left").select(
        "customer_id",
        "paid_bookings",
        F.coalesce("spent", F.lit(0)).cast("long").alias("spent"),
        "first_booking",
        "last_booking",
    )


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def booking_cohorts(bookings: DataFrame) -> DataFrame:
    """Buyers by month of first booking, and how many book in each later month."""
    cur = current_bookings(bookings).where(
        F.col("customer_id").isNotNull() & F.col("booking_date").isNotNull()
    )
    active = cur.select("customer_id", month_start("booking_date").alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return (
        active.join(cohort, "customer_id")
        .withColumn(
            "month_offset",
            (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int"),
        )
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def _paid_runs(bookings: DataFrame, schedules: DataFrame) -> DataFrame:
    cur = current_bookings(bookings).where(
        (F.col("status_id") == PAID) & F.col("payment_id").isNotNull()
    )
    runs = schedules.where(
        F.col("train_id").isNotNull() & F.col("departure_time").isNotNull()
    ).select("schedule_id", "train_id", "departure_time")
    return cur.join(runs, "schedule_id")


def train_month_revenue(bookings: DataFrame, payments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Money per train and month of departure, each payment attributed once,
    to the lowest booking id among the paid bookings sharing it."""
    q = _paid_runs(bookings, schedules)
    owner = q.groupBy("payment_id").agg(F.min("booking_id").alias("booking_id"))
    money = owner.join(payments.select("payment_id", "amount"), "payment_id", "left").select(
        "booking_id", F.coalesce(F.col("amount").cast("long"), F.lit(0)).alias("money")
    )
    return (
        q.join(money, "booking_id", "left")
        .groupBy("train_id", month_start(F.to_date("departure_time")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.coalesce(F.sum("money"), F.lit(0)).cast("long").alias("revenue"),
        )
    )


def lead_days(departure: Column | str, booked: Column | str) -> Column:
    d = F.col(departure) if isinstance(departure, str) else departure
    b = F.col(booked) if isinstance(booked, str) else booked
    return F.datediff(F.to_date(d), b)


def lead_bucket(days: Column) -> Column:
    return (
        F.when(days <= 0, "same_day")
        .when(days <= 7, "week")
        .when(days <= 30, "month")
        .otherwise("early")
    )


def _with_lead(bookings: DataFrame, schedules: DataFrame, trains: DataFrame) -> DataFrame:
    cur = current_bookings(bookings).where(
        F.col("status_id").isNotNull() & F.col("booking_date").isNotNull()
    )
    runs = schedules.where(F.col("departure_time").isNotNull()).select(
        "schedule_id", "train_id", "departure_time"
    )
    return (
        cur.join(runs, "schedule_id")
        .join(trains.select("train_id", "type_id"), "train_id", "left")
        .withColumn("lead_days", lead_days("departure_time", "booking_date"))
    )


def cancellation_rates(bookings: DataFrame, schedules: DataFrame, trains: DataFrame) -> DataFrame:
    """Share of bookings ending cancelled, expired or refunded, by train type
    and booking lead time."""
    return (
        _with_lead(bookings, schedules, trains)
        .groupBy("type_id", lead_bucket(F.col("lead_days")).alias("lead_bucket"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            _count_if(F.col("status_id").isin(REFUNDED, CANCELLED, EXPIRED)).alias("lost"),
        )
        .withColumn("rate", F.col("lost") / F.col("bookings"))
    )


def lead_time_quantiles(
    bookings: DataFrame, schedules: DataFrame, trains: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of lead days per train type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    groups never need their values in one place; the rank error is at most
    ``1 / accuracy`` of the group size.
    """
    held = _with_lead(bookings, schedules, trains).where(is_holding())
    return held.groupBy("type_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lead_days", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("lead_days", 0.9, accuracy).cast("int").alias("p90"),
    )


def distinct_travellers_approx(
    bookedseats: DataFrame, bookings: DataFrame, schedules: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct passengers on held tickets per train (HyperLogLog++)."""
    cur = current_bookings(bookings).where(is_holding() & F.col("schedule_id").isNotNull())
    runs = schedules.where(F.col("train_id").isNotNull()).select("schedule_id", "train_id")
    held = bookedseats.select("booking_id", "passenger_id").join(
        cur.select("booking_id", "schedule_id"), "booking_id"
    ).join(runs, "schedule_id")
    return held.groupBy("train_id").agg(
        F.approx_count_distinct("passenger_id", rsd).cast("long").alias("travellers")
    )


def payments_by_method(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payments referenced by a current booking, counted once, per method."""
    used = current_bookings(bookings).where(F.col("payment_id").isNotNull()).select("payment_id")
    return (
        payments.join(used, "payment_id", "left_semi")
        .groupBy("payment_method_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.coalesce(F.sum(F.col("amount").cast("long")), F.lit(0)).cast("long").alias("amount"),
        )
    )


def purchase_history(
    bookings: DataFrame, stations: DataFrame, payments: DataFrame, bookedseats: DataFrame
) -> DataFrame:
    """Every current booking of every buyer, newest first, with station names,
    amount and the sorted distinct travellers.

    The per-buyer order is numbered with :func:`row_number_within`, so a buyer
    with a huge share of all bookings is spread over many tasks; names, amounts
    and travellers join the numbered rows.
    """
    cur = current_bookings(bookings).where(F.col("customer_id").isNotNull()).select(
        "customer_id", "booking_id", "booking_date", "status_id", "payment_id", "from_station_id", "to_station_id"
    )
    ranked = row_number_within(
        cur,
        ["customer_id"],
        [F.col("booking_date").desc_nulls_last(), F.col("booking_id").desc()],
        # month of the booking, NULL dates last: cuts a busy buyer into pieces
        piece=F.coalesce(F.year("booking_date") * 12 + F.month("booking_date"), F.lit(-1)),
        piece_descending=True,
        out="rank",
    )
    travellers = (
        tickets(bookedseats)
        .where(F.col("passenger_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.sort_array(F.collect_set("passenger_id")).alias("travellers"))
    )
    for end in ("from_station", "to_station"):
        names = stations.select(F.col("station_id").alias(f"{end}_id"), F.col("name").alias(end))
        ranked = ranked.join(names, f"{end}_id", "left")
    ranked = ranked.join(payments.select("payment_id", "amount"), "payment_id", "left").join(travellers, "booking_id", "left")
    return ranked.select(
        "customer_id",
        F.col("rank").cast("int").alias("rank"),
        "booking_id",
        "booking_date",
        "from_station",
        "to_station",
        "status_id",
        "amount",
        F.coalesce("travellers", F.array().cast("array<bigint>")).alias("travellers"),
    )


def travel_history(
    bookedseats: DataFrame,
    bookings: DataFrame,
    schedules: DataFrame,
    as_of: str | dt.datetime = "2025-10-01 00:00:00",
) -> DataFrame:
    """Completed trips: distinct passenger, train and date of paid tickets on
    runs that departed before ``as_of``."""
    cut = F.lit(as_of).cast("timestamp_ntz")
    paid = current_bookings(bookings).where(F.col("status_id") == PAID).select(
        "booking_id", "schedule_id"
    )
    runs = schedules.where(
        (F.col("departure_time") < cut) & F.col("train_id").isNotNull()
    ).select("schedule_id", "train_id", F.to_date("departure_time").alias("travel_date"))
    return (
        bookedseats.where(F.col("passenger_id").isNotNull())
        .select("booking_id", "passenger_id")
        .join(paid, "booking_id")
        .join(runs, "schedule_id")
        .select("passenger_id", "train_id", "travel_date")
        .distinct()
    )


def seat_trains(seats: DataFrame, carriages: DataFrame) -> DataFrame:
    """``seat_id, train_id, blocked`` for every seat whose carriage names a train."""
    return seats.select("seat_id", "carriage_id", is_blocked("availability").alias("blocked")).join(
        carriages.where(F.col("train_id").isNotNull()).select("carriage_id", "train_id"),
        "carriage_id",
    ).drop("carriage_id")


def run_load_factor(
    schedules: DataFrame,
    bookings: DataFrame,
    bookedseats: DataFrame,
    carriages: DataFrame,
    seats: DataFrame,
) -> DataFrame:
    """Per run: bookable seats of its train, seats held on it, and their ratio."""
    st = seat_trains(seats, carriages)
    capacity = st.where(~F.col("blocked")).groupBy("train_id").agg(
        F.count(F.lit(1)).alias("capacity")
    )
    cur = current_bookings(bookings).where(is_holding() & F.col("schedule_id").isNotNull())
    runs = schedules.select("schedule_id", "train_id")
    held = (
        bookedseats.where(F.col("seat_id").isNotNull())
        .select("booking_id", "seat_id")
        .join(cur.select("booking_id", "schedule_id"), "booking_id")
        .join(runs, "schedule_id")
        .join(st.select("seat_id", F.col("train_id").alias("seat_train")), "seat_id")
        .where(F.col("seat_train") == F.col("train_id"))
        .select("schedule_id", "seat_id")
        .distinct()
        .groupBy("schedule_id")
        .agg(F.count(F.lit(1)).alias("held"))
    )
    out = (
        schedules.select("schedule_id", "train_id")
        .join(capacity, "train_id", "left")
        .join(held, "schedule_id", "left")
        .select(
            "schedule_id",
            F.coalesce("capacity", F.lit(0)).cast("long").alias("capacity"),
            F.coalesce("held", F.lit(0)).cast("long").alias("held"),
        )
    )
    return out.withColumn(
        "load",
        F.when(F.col("capacity") > 0, F.col("held") / F.col("capacity")),
    )


def booking_pace(bookings: DataFrame, bookedseats: DataFrame, schedules: DataFrame, trains: DataFrame, days: int = 90) -> DataFrame:
    """``type_id, days_before, runs, held, per_run``: tickets held on the runs of
    each train type, 0 to ``days`` days before departure.

    A version of a booking holds its tickets from its own moment to the next
    version's. That is a span of days before departure, of which only the ends are
    counted (+ and -); sums along the days then give the tickets held.
    """
    versions = booking_spans(bookings.select("booking_id", "schedule_id", "status_id", F.col("changed_at").alias("valid_from")))
    sold = tickets(bookedseats).groupBy("booking_id").agg(F.count(F.lit(1)).alias("tickets"))
    runs = schedules.where("departure_time IS NOT NULL").select("schedule_id", "train_id", "departure_time")
    runs = runs.join(trains.select("train_id", "type_id"), "train_id", "left").select("schedule_id", "departure_time", "type_id")
    day = 86_400_000_000
    first = F.floor(micros_between("valid_from", "departure_time") / day)  # the most days before departure
    last = F.coalesce(F.floor(micros_between("valid_to", "departure_time") / day) + 1, F.lit(0))
    held = versions.where(is_holding()).join(sold, "booking_id").join(runs, "schedule_id").select(
        "type_id", "tickets", F.least(first, F.lit(days)).alias("first"), F.greatest(last, F.lit(0)).alias("last")
    ).where(F.col("last") <= F.col("first"))
    ends = F.array(F.struct(F.col("last").alias("day"), F.col("tickets").alias("step")), F.struct((F.col("first") + 1).alias("day"), (-F.col("tickets")).alias("step")))
    steps = held.select("type_id", F.inline(ends)).groupBy("type_id", "day").agg(F.sum("step").alias("step"))
    counted = runs.groupBy("type_id").agg(F.count(F.lit(1)).alias("runs"))
    grid = counted.select("type_id", "runs", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("days_before"))
    joined = grid.alias("g").join(steps.alias("s"), F.col("g.type_id").eqNullSafe(F.col("s.type_id")) & (F.col("g.days_before") == F.col("s.day")), "left")
    so_far = Window.partitionBy("g.type_id").orderBy("g.days_before").rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce(F.sum("s.step").over(so_far), F.lit(0))
    return joined.select("g.type_id", "g.days_before", "g.runs", total.alias("held"), (total / F.col("g.runs")).alias("per_run"))

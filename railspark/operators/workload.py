"""The ticketing service's lookup queries, as DataFrame operators.

Each takes the tables it reads and its parameters, and returns a lazy
DataFrame. Filters are written on stored columns so they reach the Parquet
scan, and lookups of one run reduce only that run's booking versions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions.dates import age_years
from railspark.operators.bookings import bookings_touching, current_bookings, tickets


def accounts_of(accounts: DataFrame, passenger_id: int = 123) -> DataFrame:
    """Accounts of one passenger; zero, one or many rows."""
    return accounts.where(F.col("passenger_id") == passenger_id).select("account_id")


def adults(passengers: DataFrame, as_of: dt.date | str = "2025-10-01", min_age: int = 18) -> DataFrame:
    """Passengers with at least ``min_age`` completed years on ``as_of``.

    Birth dates after ``as_of`` and NULL birth dates are excluded. The cut-off
    date ``add_months(as_of, -12 * min_age)`` bounds the scan (and is pushed
    to Parquet statistics); the exact completed-years test then handles the
    29 February births that ``add_months`` would round.
    """
    as_of_c = F.lit(as_of).cast("date")
    dob = F.col("date_of_birth")
    cutoff = F.add_months(as_of_c, -12 * min_age + 1)
    return passengers.where(
        dob.isNotNull()
        & (dob <= as_of_c)
        & (dob <= cutoff)
        & (age_years(as_of_c, dob) >= min_age)
    ).select("passenger_id")


def seats_per_carriage(trains: DataFrame, carriages: DataFrame, seats: DataFrame) -> DataFrame:
    """Seats per carriage of every known train, ordered by train and carriage.

    Seats are counted per carriage before the joins (carriage and train ids are
    keys), so the large side is reduced map-side and the joins see one row per
    carriage.
    """
    per_carriage = (
        seats.where(F.col("carriage_id").isNotNull())
        .groupBy("carriage_id")
        .agg(F.count(F.lit(1)).alias("seat_count"))
    )
    known = carriages.where(F.col("train_id").isNotNull()).join(
        trains.select("train_id"), "train_id", "left_semi"
    )
    return (
        known.select("train_id", "carriage_id")
        .join(per_carriage, "carriage_id")
        .select("train_id", "carriage_id", "seat_count")
        .orderBy("train_id", "carriage_id")
    )


def run_manifest(
    bookings: DataFrame, bookedseats: DataFrame, passengers: DataFrame, schedule_id: int = 123
) -> DataFrame:
    """Names of the passengers ticketed on one run, one row per ticket.

    Booking status is ignored; a passenger with several tickets appears
    several times.
    """
    run = bookings_touching(bookings, F.col("schedule_id") == schedule_id).where(
        F.col("schedule_id") == schedule_id
    )
    t = tickets(bookedseats.join(run.select("booking_id"), "booking_id", "left_semi"))
    return t.join(passengers.select("passenger_id", "full_name"), "passenger_id").select(
        "full_name"
    )


def bookings_for(bookings: DataFrame, schedule_ids: Iterable[int] = (10, 20, 30, 40)) -> DataFrame:
    """Current bookings of a set of runs, all columns but ``changed_at``."""
    ids = list(schedule_ids)
    cond = F.col("schedule_id").isin(ids)
    cur = bookings_touching(bookings, cond).where(cond)
    return cur.select(
        "booking_id", "customer_id", "from_station_id", "to_station_id", "booking_date",
        "payment_id", "status_id", "schedule_id",
    )


def bookings_for_runs(bookings: DataFrame, runs: DataFrame) -> DataFrame:
    """Bulk form of :func:`bookings_for`: the set of runs is a DataFrame with a
    ``schedule_id`` column, applied with semi joins."""
    ids = runs.select("schedule_id").where(F.col("schedule_id").isNotNull()).distinct()
    touching = bookings.join(ids, "schedule_id", "left_semi").select("booking_id").distinct()
    cur = current_bookings(bookings.join(touching, "booking_id", "left_semi"))
    return cur.join(ids, "schedule_id", "left_semi").select(
        "booking_id", "customer_id", "from_station_id", "to_station_id", "booking_date",
        "payment_id", "status_id", "schedule_id",
    )


def runs_of(schedules: DataFrame, train_id: int = 5) -> DataFrame:
    """One train's runs by departure time, NULL departures last."""
    return schedules.where(F.col("train_id") == train_id).orderBy(
        F.col("departure_time").asc_nulls_last()
    )


def departures(
    schedules: DataFrame,
    start: str | dt.datetime = "2025-01-01 00:00:00",
    end: str | dt.datetime = "2025-10-01 00:00:00",
) -> DataFrame:
    """Runs departing in the half-open window ``[start, end)``."""
    s = F.lit(start).cast("timestamp_ntz")
    e = F.lit(end).cast("timestamp_ntz")
    return schedules.where((F.col("departure_time") >= s) & (F.col("departure_time") < e))


def seat_taken(
    bookings: DataFrame, bookedseats: DataFrame, schedule_id: int = 123, seat_id: int = 100
) -> DataFrame:
    """One row ``taken = 1`` if the seat has any ticket on the run, else none.

    Status and leg are ignored on purpose: a refunded ticket, or one for
    another part of the run, still counts.
    """
    run = bookings_touching(bookings, F.col("schedule_id") == schedule_id).where(
        F.col("schedule_id") == schedule_id
    )
    hit = bookedseats.where(F.col("seat_id") == seat_id).join(
        run.select("booking_id"), "booking_id", "left_semi"
    )
    return hit.select(F.lit(1).alias("taken")).limit(1)


def seats_taken(bookings: DataFrame, bookedseats: DataFrame, probes: DataFrame) -> DataFrame:
    """Bulk form of :func:`seat_taken`: ``probes`` holds ``schedule_id, seat_id``
    pairs; returns the pairs that have at least one ticket, once each."""
    p = probes.select("schedule_id", "seat_id").where(
        F.col("schedule_id").isNotNull() & F.col("seat_id").isNotNull()
    ).distinct()
    runs = p.select("schedule_id").distinct()
    touching = bookings.join(runs, "schedule_id", "left_semi").select("booking_id").distinct()
    cur = current_bookings(bookings.join(touching, "booking_id", "left_semi")).select(
        "booking_id", "schedule_id"
    )
    hits = bookedseats.select("booking_id", "seat_id").join(cur, "booking_id")
    return p.join(hits, ["schedule_id", "seat_id"], "left_semi").withColumn("taken", F.lit(1))

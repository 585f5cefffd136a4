"""Timetables, seat availability, fares and allocation over runs and legs.

A run's stops are ordered by ``station_order``; a leg ``[a, b)`` covers the
segments ``[k, k + 1)`` for ``a <= k < b``. Two legs overlap exactly when they
share a segment, which turns interval overlap into equi-joins on
``(run, segment)`` and per-run sweeps over at most one row per stop, instead
of comparing every pair of tickets of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.dates import age_years, minutes_between
from railspark.functions.keys import is_blocked
from railspark.operators.bookings import (
    WHOLE_RUN_FROM,
    WHOLE_RUN_TO,
    current_bookings,
    held_tickets,
    leg_spans,
    tickets,
    with_leg_span,
)
from railspark.operators.reports import seat_trains
from railspark.operators.sequence import running_total
from railspark.schema import PAID, RESERVED


def timetable(stationvisit: DataFrame, stations: DataFrame) -> DataFrame:
    """Every stop of every run in order, with station, dwell and travel time."""
    order = [F.col("station_order").asc_nulls_last(), F.col("station_visit_id")]
    w = Window.partitionBy("schedule_id").orderBy(*order)
    stops = stationvisit.withColumn("stop_rank", F.row_number().over(w)).withColumn(
        "next_arrival", F.lead("arrival_time").over(w)
    )
    return stops.join(
        stations.select("station_id", F.col("name").alias("station_name"), "location"),
        "station_id",
        "left",
    ).select(
        "station_visit_id",
        "schedule_id",
        "stop_rank",
        "station_id",
        "station_name",
        "location",
        "arrival_time",
        "departure_time",
        minutes_between("arrival_time", "departure_time").alias("dwell_minutes"),
        minutes_between("departure_time", "next_arrival").alias("next_minutes"),
    )


def _stops(stationvisit: DataFrame) -> DataFrame:
    return stationvisit.where(
        F.col("schedule_id").isNotNull()
        & F.col("station_id").isNotNull()
        & F.col("station_order").isNotNull()
    )


def search_trips(requests: DataFrame, stationvisit: DataFrame) -> DataFrame:
    """Runs answering ``(origin_station_id, destination_station_id,
    travel_date)`` requests: leaving the origin that day and reaching the
    destination at a later stop of the same run.

    Per request and run the earliest origin departure is used, with the
    arrival at the first destination stop after it.
    """
    return trip_legs(requests, stationvisit).drop("leg_from", "leg_to")


REQUEST = ["origin_station_id", "destination_station_id", "travel_date"]


def trip_legs(requests: DataFrame, stationvisit: DataFrame) -> DataFrame:
    """The answers of :func:`search_trips` with the ``station_order`` of both
    stops as ``leg_from, leg_to``."""
    stops = _stops(stationvisit)
    req = requests.select(*REQUEST).distinct()
    origin = stops.where(F.col("departure_time").isNotNull()).select(
        "schedule_id",
        F.col("station_id").alias("origin_station_id"),
        F.col("station_order").alias("o"),
        F.col("departure_time"),
        F.to_date("departure_time").alias("travel_date"),
    )
    cand = req.join(origin, ["origin_station_id", "travel_date"])
    dest = stops.select(
        F.col("schedule_id").alias("d_schedule_id"),
        F.col("station_id").alias("d_station_id"),
        F.col("station_order").alias("d_order"),
        F.col("arrival_time").alias("d_arrival"),
    )
    reach = cand.join(
        dest,
        (cand["schedule_id"] == dest["d_schedule_id"])
        & (cand["destination_station_id"] == dest["d_station_id"])
        & (dest["d_order"] > cand["o"]),
    )
    keys = [*REQUEST, "schedule_id"]
    # first destination stop after each boarding stop
    per_boarding = reach.groupBy(*keys, "o", "departure_time").agg(
        F.min(F.struct("d_order", "d_arrival")).alias("d")
    )
    best = per_boarding.groupBy(*keys).agg(
        F.min(F.struct("departure_time", "o", "d")).alias("b")
    )
    return best.select(
        *keys,
        F.col("b.departure_time").alias("departure_time"),
        F.col("b.d.d_arrival").alias("arrival_time"),
        F.col("b.o").alias("leg_from"),
        F.col("b.d.d_order").alias("leg_to"),
    )


def trip_requests(bookings: DataFrame, schedules: DataFrame) -> DataFrame:
    """Distinct (origin, destination, travel date) asked for by current
    bookings, the date being that of the booked run's departure."""
    cur = current_bookings(bookings)
    return (
        cur.join(schedules.select("schedule_id", "departure_time"), "schedule_id")
        .select(
            F.col("from_station_id").alias("origin_station_id"),
            F.col("to_station_id").alias("destination_station_id"),
            F.to_date("departure_time").alias("travel_date"),
        )
        .dropna()
        .distinct()
    )


def run_segments(stationvisit: DataFrame) -> DataFrame:
    """``schedule_id, seg_lo, seg_hi``: a run's segments are ``[seg_lo, seg_hi)``,
    i.e. ``1 .. max(station_order) - 1``; a run with a single stop gets the
    one virtual segment 0 so that whole-run legs still meet each other.
    Every stop with an order counts, also one whose station is unknown."""
    ext = stationvisit.where(
        F.col("schedule_id").isNotNull() & F.col("station_order").isNotNull()
    ).groupBy("schedule_id").agg(
        F.max("station_order").alias("max_order")
    )
    return ext.select(
        "schedule_id",
        F.when(F.col("max_order") >= 2, F.lit(1)).otherwise(F.lit(0)).alias("seg_lo"),
        F.when(F.col("max_order") >= 2, F.col("max_order")).otherwise(F.lit(1)).alias("seg_hi"),
    )


def free_seats_by_class(
    legs: DataFrame,
    bookings: DataFrame,
    bookedseats: DataFrame,
    schedules: DataFrame,
    stationvisit: DataFrame,
    carriages: DataFrame,
    seats: DataFrame,
) -> DataFrame:
    """``schedule_id, leg_from, leg_to, carriage_class_id, free_seats`` for the
    legs ``(schedule_id, leg_from, leg_to)``: bookable seats of the run's train
    that no held ticket of the run names on an overlapping leg.

    A seat with held tickets is free on a leg exactly when one of the gaps
    between its tickets contains the leg. So legs meet the counted gaps of a
    run, which its number of stops bounds, and never single seats or tickets:
    free = seats of the train - seats with tickets + gaps around the leg.
    """
    legs = legs.select("schedule_id", "leg_from", "leg_to").distinct()
    runs = schedules.select("schedule_id", "train_id")
    bookable = (
        seats.where(~is_blocked("availability")).select("seat_id", "carriage_id")
        .join(carriages.select("carriage_id", "train_id", "carriage_class_id"), "carriage_id")
        .drop("carriage_id")
    )
    capacity = bookable.groupBy("train_id", "carriage_class_id").agg(F.count(F.lit(1)).alias("n"))

    asked = legs.select("schedule_id").distinct()
    cur = current_bookings(bookings).join(asked, "schedule_id", "left_semi")
    held = with_leg_span(held_tickets(cur, tickets(bookedseats).where(F.col("seat_id").isNotNull())), stationvisit)
    held = (
        held.select("schedule_id", "seat_id", "leg_from", "leg_to").distinct()
        .join(runs, "schedule_id")
        .join(bookable, ["seat_id", "train_id"])
    )
    seat = Window.partitionBy("schedule_id", "seat_id").orderBy("leg_from", "leg_to")
    busy_until = F.max("leg_to").over(seat.rowsBetween(Window.unboundedPreceding, -1))
    last = F.lead("leg_from").over(seat).isNull()
    everything = F.struct(F.lit(WHOLE_RUN_FROM).alias("lo"), F.lit(WHOLE_RUN_TO).alias("hi"), F.lit(-1).alias("n"))
    before = F.struct(F.coalesce("busy_until", F.lit(WHOLE_RUN_FROM)).alias("lo"), F.col("leg_from").alias("hi"), F.lit(1).alias("n"))
    after = F.struct(
        F.greatest("busy_until", "leg_to").alias("lo"), F.lit(WHOLE_RUN_TO).alias("hi"), F.lit(1).alias("n")
    )
    gaps = (
        held.withColumn("busy_until", busy_until)
        .withColumn("last", last)
        .select(
            "schedule_id", "carriage_class_id",
            F.explode(F.array_compact(F.array(before, F.when(F.col("last"), after), F.when(F.col("last"), everything)))).alias("g"),
        )
        .select("schedule_id", "carriage_class_id", "g.*")
        .where("lo < hi")
        .groupBy("schedule_id", "carriage_class_id", "lo", "hi")
        .agg(F.sum("n").alias("n"))
    )
    leg = ["schedule_id", "leg_from", "leg_to", "carriage_class_id"]
    total = legs.join(runs, "schedule_id").join(capacity, "train_id").select(*leg, "n")
    changed = legs.join(gaps, "schedule_id").where("lo <= leg_from AND leg_to <= hi").select(*leg, "n")
    return total.unionByName(changed).groupBy(*leg).agg(F.sum("n").cast("long").alias("free_seats"))


def free_seats_for_leg(
    bookings: DataFrame,
    bookedseats: DataFrame,
    schedules: DataFrame,
    stationvisit: DataFrame,
    carriages: DataFrame,
    seats: DataFrame,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Seats free on each requested leg of a run (see :func:`free_seats_by_class`).

    ``requests`` holds ``schedule_id, from_station_id, to_station_id``; by
    default the distinct legs of current reserved bookings.
    """
    if requests is None:
        requests = current_bookings(bookings).where(
            (F.col("status_id") == RESERVED)
            & F.col("schedule_id").isNotNull()
            & F.col("from_station_id").isNotNull()
            & F.col("to_station_id").isNotNull()
        )
    req = leg_spans(requests, stationvisit)
    free = free_seats_by_class(req, bookings, bookedseats, schedules, stationvisit, carriages, seats)
    per_leg = free.groupBy("schedule_id", "leg_from", "leg_to").agg(F.sum("free_seats").alias("free_seats"))
    return req.join(per_leg, ["schedule_id", "leg_from", "leg_to"], "left").select(
        "schedule_id", "from_station_id", "to_station_id", F.coalesce("free_seats", F.lit(0)).cast("long").alias("free_seats")
    )


def offer_trips(
    requests: DataFrame,
    bookings: DataFrame,
    bookedseats: DataFrame,
    schedules: DataFrame,
    stationvisit: DataFrame,
    carriages: DataFrame,
    seats: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Runs answering each request (see :func:`search_trips`) that still have
    seats: free seats and adult fare per carriage class. Sold-out classes give
    no row; a class without a fare has price NULL."""
    trips = trip_legs(requests, stationvisit).select(*REQUEST, "schedule_id", "leg_from", "leg_to")
    free = free_seats_by_class(trips, bookings, bookedseats, schedules, stationvisit, carriages, seats).where("free_seats > 0")
    adult = latest_prices(prices.where(F.col("age_category_id") == ADULT)).drop("age_category_id")
    return (
        trips.join(free, ["schedule_id", "leg_from", "leg_to"])
        .join(adult, ["schedule_id", "carriage_class_id"], "left")
        .select(*REQUEST, "schedule_id", "carriage_class_id", "free_seats", "price")
    )


def leg_peak_load(
    schedules: DataFrame, stationvisit: DataFrame, bookings: DataFrame, bookedseats: DataFrame
) -> DataFrame:
    """Held tickets on each segment of each run, and the run's busiest segments.

    Each ticket adds +1 where its leg starts and -1 where it ends; a running
    sum over the run's segments (one row per stop) gives the load, so the work
    grows with tickets plus stops, not tickets times stops.
    """
    segs = run_segments(stationvisit).where(F.col("seg_lo") >= 1)
    runs = schedules.select("schedule_id").distinct()
    segs = segs.join(runs, "schedule_id", "left_semi")
    cur = current_bookings(bookings)
    held = with_leg_span(held_tickets(cur, tickets(bookedseats)), stationvisit)
    held = held.join(segs, "schedule_id").select(
        "schedule_id",
        F.greatest("leg_from", "seg_lo").alias("a"),
        F.least("leg_to", "seg_hi").alias("b"),
    ).where(F.col("a") < F.col("b"))
    deltas = (
        held.select("schedule_id", F.col("a").alias("k"), F.lit(1).alias("d"))
        .unionByName(held.select("schedule_id", F.col("b").alias("k"), F.lit(-1).alias("d")))
        .groupBy("schedule_id", "k")
        .agg(F.sum("d").alias("d"))
    )
    grid = segs.select("schedule_id", F.explode(F.sequence("seg_lo", F.col("seg_hi") - 1)).alias("k"))
    w = Window.partitionBy("schedule_id").orderBy("k").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    load = (
        grid.join(deltas, ["schedule_id", "k"], "left")
        .withColumn("tickets", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long"))
    )
    peak = F.max("tickets").over(Window.partitionBy("schedule_id"))
    return load.select(
        "schedule_id",
        F.col("k").cast("int").alias("segment_order"),
        "tickets",
        (F.col("tickets") == peak).alias("is_peak"),
    )


def double_bookings(
    bookings: DataFrame, bookedseats: DataFrame, stationvisit: DataFrame
) -> DataFrame:
    """Pairs of held tickets on the same run and seat whose legs overlap.

    Tickets of one seat on one run are first sorted by the start of their
    leg; a ticket overlaps another one exactly when it starts before the
    latest end among the tickets sorted before it, or ends after the start
    of the next one. Only such tickets enter the self-join, an equi-join on
    ``(schedule_id, seat_id)`` that reuses the window's partitioning, so
    seats without a conflict are never paired.
    """
    cur = current_bookings(bookings)
    held = with_leg_span(
        held_tickets(cur, tickets(bookedseats).where(F.col("seat_id").isNotNull())),
        stationvisit,
    ).select("schedule_id", "seat_id", "booked_seats_id", "leg_from", "leg_to")
    by_start = Window.partitionBy("schedule_id", "seat_id").orderBy("leg_from", "booked_seats_id")
    earlier_end = F.max("leg_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("leg_from").over(by_start)
    held = held.withColumn(
        "_conflict",
        F.coalesce(F.col("leg_from") < earlier_end, F.lit(False))
        | F.coalesce(next_start < F.col("leg_to"), F.lit(False)),
    ).where("_conflict").drop("_conflict")
    a = held.alias("a")
    b = held.alias("b")
    pairs = a.join(
        b,
        (F.col("a.schedule_id") == F.col("b.schedule_id"))
        & (F.col("a.seat_id") == F.col("b.seat_id"))
        & (F.col("a.booked_seats_id") < F.col("b.booked_seats_id"))
        & (F.col("a.leg_from") < F.col("b.leg_to"))
        & (F.col("b.leg_from") < F.col("a.leg_to")),
    )
    return pairs.select(
        F.col("a.schedule_id").alias("schedule_id"),
        F.col("a.seat_id").alias("seat_id"),
        F.col("a.booked_seats_id").alias("ticket_a"),
        F.col("b.booked_seats_id").alias("ticket_b"),
    )


def train_composition(trains: DataFrame, carriages: DataFrame, seats: DataFrame) -> DataFrame:
    """Carriages and seats per train and carriage class, plus a total row per
    train (zeros for a train without carriages)."""
    seat_counts = (
        seats.where(F.col("carriage_id").isNotNull())
        .groupBy("carriage_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = carriages.join(trains.select("train_id"), "train_id", "left_semi")
    per_carriage = known.join(seat_counts, "carriage_id", "left").select(
        "train_id", "carriage_class_id", F.coalesce("n", F.lit(0)).alias("n")
    )
    per_class = per_carriage.groupBy("train_id", "carriage_class_id").agg(
        F.count(F.lit(1)).alias("carriages"), F.sum("n").cast("long").alias("seats")
    ).withColumn("is_total", F.lit(False))
    per_train = per_carriage.groupBy("train_id").agg(
        F.count(F.lit(1)).alias("carriages"), F.sum("n").cast("long").alias("seats")
    )
    totals = (
        trains.select("train_id")
        .join(per_train, "train_id", "left")
        .select(
            "train_id",
            F.lit(None).cast("int").alias("carriage_class_id"),
            F.coalesce("carriages", F.lit(0)).cast("long").alias("carriages"),
            F.coalesce("seats", F.lit(0)).cast("long").alias("seats"),
            F.lit(True).alias("is_total"),
        )
    )
    both = per_class.unionByName(totals)
    return both.join(trains.select("train_id", "type_id"), "train_id").select(
        "train_id", "type_id", "carriage_class_id", "is_total", "carriages", "seats"
    )


def age_category(years: Column) -> Column:
    """Fare category from completed years: infant under 2, child under 14,
    senior from 60, adult otherwise (NULL years give NULL)."""
    return (
        F.when(years.isNull(), F.lit(None).cast("int"))
        .when(years < 2, 3)
        .when(years < 14, 2)
        .when(years >= 60, 5)
        .otherwise(1)
    )


ADULT = 1


def latest_prices(prices: DataFrame) -> DataFrame:
    """One fare per (run, class, category): the revision with the highest price_id."""
    return (
        prices.where(
            F.col("schedule_id").isNotNull()
            & F.col("carriage_class_id").isNotNull()
            & F.col("age_category_id").isNotNull()
        )
        .groupBy("schedule_id", "carriage_class_id", "age_category_id")
        .agg(F.max_by("price", "price_id").alias("price"))
    )


def quote_fares(
    bookedseats: DataFrame,
    bookings: DataFrame,
    seats: DataFrame,
    carriages: DataFrame,
    passengers: DataFrame,
    schedules: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Price every ticket by its run, its seat's carriage class and the
    passenger's age category (stored, or from age at departure)."""
    cur = current_bookings(bookings).select("booking_id", "schedule_id")
    priced = with_fares(tickets(bookedseats).join(cur, "booking_id", "left"), seats, carriages, passengers, schedules, prices)
    return priced.select("booked_seats_id", "schedule_id", "carriage_class_id", "age_category_id", "price")


def with_fares(
    run_tickets: DataFrame, seats: DataFrame, carriages: DataFrame, passengers: DataFrame, schedules: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add ``carriage_class_id, age_category_id, price`` to tickets that carry
    their ``schedule_id``."""
    seat_class = seats.select("seat_id", "carriage_id").join(
        carriages.select("carriage_id", "carriage_class_id"), "carriage_id"
    ).drop("carriage_id")
    t = (
        run_tickets.join(seat_class, "seat_id", "left")
        .join(
            passengers.select("passenger_id", "date_of_birth", F.col("age_category_id").alias("stored")),
            "passenger_id",
            "left",
        )
        .join(schedules.select("schedule_id", "departure_time"), "schedule_id", "left")
    )
    years = age_years(F.to_date("departure_time"), F.col("date_of_birth"))
    t = t.withColumn("age_category_id", F.coalesce(F.col("stored"), age_category(years)))
    return t.join(
        latest_prices(prices), ["schedule_id", "carriage_class_id", "age_category_id"], "left"
    ).drop("date_of_birth", "stored", "departure_time")


def ticket_facts(
    tickets_df: DataFrame, current: DataFrame, schedules: DataFrame, trains: DataFrame, seats: DataFrame, carriages: DataFrame,
    passengers: DataFrame, prices: DataFrame,
) -> DataFrame:
    """One wide row per ticket with its booking, run, train, class, age category
    and price. What can't be found is NULL; no ticket is lost or doubled."""
    booked = tickets_df.join(current.drop("payment_id", "changed_at"), "booking_id", "left")
    runs = schedules.select("schedule_id", "train_id", "departure_time").join(trains.select("train_id", "type_id"), "train_id", "left")
    return with_fares(booked, seats, carriages, passengers, schedules, prices).join(runs, "schedule_id", "left").select(
        "booked_seats_id", "booking_id", "passenger_id", "seat_id", "customer_id", "status_id", "booking_date", "from_station_id", "to_station_id",
        "schedule_id", "train_id", "type_id", "departure_time", "carriage_class_id", "age_category_id", "price",
    )


def reconcile_payments(
    payments: DataFrame,
    bookings: DataFrame,
    bookedseats: DataFrame,
    seats: DataFrame,
    carriages: DataFrame,
    passengers: DataFrame,
    schedules: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Money taken by each payment against the fares of the tickets it pays for.

    One row per payment that a current paid booking names. A payment shared by
    several bookings is compared once, with all their tickets. ``difference``
    is amount minus fares; it is NULL if the amount or any fare is unknown.
    """
    paid = current_bookings(bookings).where((F.col("status_id") == PAID) & F.col("payment_id").isNotNull())
    paid = paid.select("booking_id", "payment_id", "schedule_id")
    priced = with_fares(tickets(bookedseats).join(paid, "booking_id"), seats, carriages, passengers, schedules, prices)
    due = priced.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
        F.sum(F.col("price").cast("long")).alias("fares"),
    )
    named = paid.groupBy("payment_id").agg(F.count(F.lit(1)).alias("bookings"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tickets", "unpriced", "fares")]
    rows = payments.select("payment_id", "amount").join(named, "payment_id").join(due, "payment_id", "left")
    rows = rows.select("payment_id", "bookings", *counts, "amount")
    return rows.withColumn("difference", F.when(F.col("unpriced") == 0, F.col("amount") - F.col("fares")))


def audit_operations(
    schedules: DataFrame,
    bookings: DataFrame,
    bookedseats: DataFrame,
    seats: DataFrame,
    carriages: DataFrame,
) -> DataFrame:
    """Contradictions the schema lets through, as ``rule, key_a, key_b``.

    Overlapping runs of a train are found with a range join: each run is
    listed under every day it spans and runs meet only on a shared
    ``(train, day)``; a pair is kept on the first day both are under way, so
    it is reported once without a distinct.
    """
    null_key = F.lit(None).cast("long")
    backwards = schedules.where(F.col("arrival_time") < F.col("departure_time")).select(
        F.lit("arrives_before_departs").alias("rule"),
        F.col("schedule_id").alias("key_a"),
        null_key.alias("key_b"),
    )
    valid = schedules.where(
        F.col("train_id").isNotNull()
        & F.col("departure_time").isNotNull()
        & F.col("arrival_time").isNotNull()
        & (F.col("departure_time") <= F.col("arrival_time"))
    ).select(
        "schedule_id", "train_id", "departure_time", "arrival_time",
        F.explode(
            F.sequence(F.to_date("departure_time"), F.to_date("arrival_time"))
        ).alias("day"),
    )
    a, b = valid.alias("a"), valid.alias("b")
    overlaps = a.join(
        b,
        (F.col("a.train_id") == F.col("b.train_id"))
        & (F.col("a.day") == F.col("b.day"))
        & (F.col("a.schedule_id") < F.col("b.schedule_id"))
        & (F.col("a.departure_time") <= F.col("b.arrival_time"))
        & (F.col("b.departure_time") <= F.col("a.arrival_time"))
        & (
            F.col("a.day")
            == F.greatest(F.to_date("a.departure_time"), F.to_date("b.departure_time"))
        ),
    ).select(
        F.lit("overlapping_runs").alias("rule"),
        F.col("a.schedule_id").alias("key_a"),
        F.col("b.schedule_id").alias("key_b"),
    )
    cur = current_bookings(bookings).select("booking_id", "schedule_id")
    st = seat_trains(seats, carriages).select("seat_id", F.col("train_id").alias("seat_train"))
    wrong = (
        tickets(bookedseats)
        .where(F.col("seat_id").isNotNull())
        .select("booked_seats_id", "booking_id", "seat_id")
        .join(cur, "booking_id")
        .join(schedules.select("schedule_id", "train_id"), "schedule_id")
        .join(st, "seat_id")
        .where(F.col("train_id") != F.col("seat_train"))
        .select(
            F.lit("seat_on_other_train").alias("rule"),
            F.col("booked_seats_id").alias("key_a"),
            null_key.alias("key_b"),
        )
    )
    return backwards.unionByName(overlaps).unionByName(wrong)


def allocate_seats(
    bookings: DataFrame,
    bookedseats: DataFrame,
    schedules: DataFrame,
    carriages: DataFrame,
    seats: DataFrame,
) -> DataFrame:
    """Seat reserved parties on their run in request order, whole party or
    none, stopping at the first party that does not fit.

    Requests are current reserved bookings with a run, in ``changed_at`` then
    ``booking_id`` order; a party's size is its ticket count. Free seats are
    the run's bookable seats named by no paid ticket of the run. Each party
    takes the next lowest free seat ids. The cumulative party size per run is
    computed with :func:`running_total`, split by day of request, so a run
    with a huge share of the requests is still spread over many tasks.
    """
    cur = current_bookings(bookings)
    sizes = tickets(bookedseats).groupBy("booking_id").agg(F.count(F.lit(1)).alias("size"))
    parties = (
        cur.where((F.col("status_id") == RESERVED) & F.col("schedule_id").isNotNull())
        .select("booking_id", "schedule_id", "changed_at")
        .join(sizes, "booking_id")
    )
    parties = running_total(
        parties,
        ["schedule_id"],
        [F.col("changed_at"), F.col("booking_id")],
        piece=F.to_date("changed_at"),
        value=F.col("size"),
        out="upto",
    )
    st = seat_trains(seats, carriages).where(~F.col("blocked")).select("seat_id", "train_id")
    run_seats = schedules.select("schedule_id", "train_id").join(st, "train_id")
    paid = (
        cur.where((F.col("status_id") == PAID) & F.col("schedule_id").isNotNull())
        .select("booking_id", "schedule_id")
        .join(bookedseats.select("booking_id", "seat_id").where(F.col("seat_id").isNotNull()),
              "booking_id")
        .select("schedule_id", "seat_id")
    )
    free = run_seats.select("schedule_id", "seat_id").join(
        paid, ["schedule_id", "seat_id"], "left_anti"
    )
    free = free.withColumn(
        "pos", F.row_number().over(Window.partitionBy("schedule_id").orderBy("seat_id"))
    )
    capacity = free.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("capacity"))
    seated = parties.join(capacity, "schedule_id").where(F.col("upto") <= F.col("capacity"))
    wanted = seated.select(
        "booking_id",
        "schedule_id",
        F.explode(F.sequence(F.col("upto") - F.col("size") + 1, F.col("upto"))).alias("pos"),
    )
    return wanted.join(free, ["schedule_id", "pos"]).select("booking_id", "schedule_id", "seat_id")


def apply_refunds(
    bookings: DataFrame,
    bookedseats: DataFrame,
    payments: DataFrame,
    requests: DataFrame,
    at: str = "2025-10-01 00:00:00",
) -> tuple[DataFrame, DataFrame]:
    """Refund the requested paid bookings.

    ``requests`` holds ``booking_id`` (repeats allowed). Only bookings whose
    current status is paid are refunded, so a repeated request changes
    nothing. Returns ``(summary, new_versions)``: per refunded booking its new
    status, the distinct seats freed and the money returned (a shared payment
    is returned once, to the lowest requested booking id; a missing payment or
    amount returns 0), and the new booking rows to append to the feed, dated
    ``at`` (or just after the current version if that is later).
    """
    cur = current_bookings(bookings)
    req = requests.select("booking_id").distinct()
    hit = cur.join(req, "booking_id", "left_semi").where(F.col("status_id") == PAID)
    freed = (
        tickets(bookedseats)
        .where(F.col("seat_id").isNotNull())
        .join(hit.select("booking_id"), "booking_id", "left_semi")
        .groupBy("booking_id")
        .agg(F.count_distinct("seat_id").alias("freed_seats"))
    )
    owner = (
        hit.where(F.col("payment_id").isNotNull())
        .groupBy("payment_id")
        .agg(F.min("booking_id").alias("booking_id"))
        .join(payments.select("payment_id", "amount"), "payment_id", "left")
        .select("booking_id", F.coalesce(F.col("amount").cast("long"), F.lit(0)).alias("refund"))
    )
    summary = (
        hit.select("booking_id")
        .join(freed, "booking_id", "left")
        .join(owner, "booking_id", "left")
        .select(
            "booking_id",
            F.lit(3).alias("status_id"),
            F.coalesce("freed_seats", F.lit(0)).cast("long").alias("freed_seats"),
            F.coalesce("refund", F.lit(0)).cast("long").alias("refund"),
        )
    )
    when = F.lit(at).cast("timestamp_ntz")
    versions = hit.withColumn("status_id", F.lit(3)).withColumn(
        "changed_at",
        F.greatest(when, F.timestamp_add("MICROSECOND", F.lit(1), F.col("changed_at"))),
    ).select(*bookings.columns)
    return summary, versions


def run_free_seats(
    bookings: DataFrame, bookedseats: DataFrame, schedules: DataFrame,
    carriages: DataFrame, seats: DataFrame,
) -> DataFrame:
    """``schedule_id, free_seats``: bookable seats of the run's train not held
    by any paid or reserved ticket of the run (any leg)."""
    st = seat_trains(seats, carriages).where(~F.col("blocked")).select("seat_id", "train_id")
    run_seats = schedules.select("schedule_id", "train_id").join(st, "train_id")
    cur = current_bookings(bookings)
    held = held_tickets(cur, bookedseats.where(F.col("seat_id").isNotNull())).select(
        "schedule_id", "seat_id"
    )
    free = run_seats.select("schedule_id", "seat_id").join(
        held, ["schedule_id", "seat_id"], "left_anti"
    )
    counts = free.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("free_seats"))
    return schedules.select("schedule_id").join(counts, "schedule_id", "left").select(
        "schedule_id", F.coalesce("free_seats", F.lit(0)).cast("long").alias("free_seats")
    )


def notify(
    free_before: DataFrame,
    free_after: DataFrame,
    prices_before: DataFrame,
    prices_after: DataFrame,
    subscriptions: DataFrame,
    at: str = "2025-10-01 00:00:00",
) -> DataFrame:
    """Notification rows for subscribers of runs that gained free seats from
    zero, or got their first price.

    ``free_*`` hold ``schedule_id, free_seats`` for the two states;
    ``prices_*`` the fares of each state; ``subscriptions`` holds
    ``account_id, schedule_id``. Returns ``account_id, schedule_id, kind,
    message, status, datetime`` rows, one per subscriber and event.
    """
    reopened = (
        free_before.where(F.col("free_seats") == 0)
        .select("schedule_id")
        .join(free_after.where(F.col("free_seats") > 0), "schedule_id")
        .select(
            "schedule_id",
            F.lit("seats_available").alias("kind"),
            F.format_string("Run %d has %d free seats again", "schedule_id", "free_seats")
            .alias("message"),
        )
    )
    first_price = (
        prices_after.where(F.col("schedule_id").isNotNull() & F.col("price").isNotNull())
        .groupBy("schedule_id")
        .agg(F.min("price").alias("from_price"))
        .join(prices_before.where(F.col("price").isNotNull()).select("schedule_id"),
              "schedule_id", "left_anti")
        .select(
            "schedule_id",
            F.lit("first_price").alias("kind"),
            F.format_string("Run %d is on sale from %d", "schedule_id", "from_price")
            .alias("message"),
        )
    )
    events = reopened.unionByName(first_price)
    return subscriptions.select("account_id", "schedule_id").distinct().join(
        events, "schedule_id"
    ).select(
        "account_id", "schedule_id", "kind", "message",
        F.lit("new").alias("status"), F.lit(at).cast("timestamp_ntz").alias("datetime"),
    )

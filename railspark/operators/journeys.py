"""Journeys with changes of train: every way to travel that no other beats.

A label says that a station can be reached at some time, with some number of
rides and for some fare. Each round lets all labels board a further train, and
keeps a new label only if no other reaches the station as early, with as few
rides and for as little money. All requests with the same origin and day share
labels.

Labels and rides meet like the rows and columns of two matrices: in blocks, each
of which holds some origins and some destinations. Within a block only the rides
that beat all others are kept, so a busy station never pairs every arrival with
every departure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.dates import micros_between
from railspark.session import ensure_checkpoint_dir

START = ["origin_station_id", "travel_date"]
EPOCH, DAY = "1970-01-01 00:00:00", 86_400_000_000
RIDE = "at long, station_id long, since long, arrival long, ride_fare long, run_id long"
STEP = "origin_station_id long, day long, station_id long, arrival long, fare long, run_id long, at long, came long"
BLOCK_ROWS = 250_000


def _micros(at: str) -> F.Column:
    return micros_between(F.lit(EPOCH).cast("timestamp_ntz"), F.col(at))


def _best_rides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rides that no other of their day and stations beats by leaving later,
    arriving earlier and costing less. They come sorted by stations, day and fare,
    the latest and then shortest first."""
    group, kept = None, []
    for rides in batches:
        good = np.zeros(len(rides), bool)
        columns = [rides[c].tolist() for c in ("at", "station_id", "day", "since", "arrival")]
        for i, (*key, since, arrival) in enumerate(zip(*columns, strict=True)):
            if key != group:
                group, kept = key, []
            if not any(s >= since and a <= arrival for s, a in kept):
                kept = [(s, a) for s, a in kept if s > since or a < arrival]
                kept.append((since, arrival))
                good[i] = True
        yield rides[good].drop(columns="day")


def _all_rides(stops: DataFrame, fares: DataFrame, within_hours: int) -> DataFrame:
    """Every ride worth taking from one stop to a later one of the same run (see ``RIDE``)."""
    priced = fares.dropna().groupBy("run_id").agg(F.min("fare").cast("long").alias("ride_fare"))
    on = stops.where("station_id IS NOT NULL AND departure_time IS NOT NULL").join(priced, "run_id").select(
        "run_id", "stop", F.col("station_id").alias("at"), _micros("departure_time").alias("since"), "ride_fare"
    )
    off = stops.where("station_id IS NOT NULL AND arrival_time IS NOT NULL").select(
        F.col("run_id").alias("off_run"), F.col("stop").alias("off_stop"), "station_id", _micros("arrival_time").alias("arrival")
    )
    rides = on.join(off, (F.col("run_id") == F.col("off_run")) & (F.col("off_stop") > F.col("stop")))
    rides = rides.where(F.col("arrival").between(F.col("since"), F.col("since") + within_hours * (DAY // 24)))
    way = F.min(F.struct("ride_fare", "run_id")).alias("way")
    once = rides.groupBy("at", "station_id", "since", "arrival").agg(way).select("at", "station_id", "since", "arrival", "way.*")
    dealt = once.withColumn("day", F.floor(F.col("since") / DAY)).repartition("at", "station_id")
    return dealt.sortWithinPartitions("at", "station_id", "day", "ride_fare", F.desc("since"), "arrival").mapInPandas(_best_rides, RIDE)


def _ride_on(labels: pd.DataFrame, rides: pd.DataFrame) -> pd.DataFrame:
    """Where the travellers of ``labels`` get by one more of ``rides`` (see ``STEP``).

    Whoever boards a train came in the cheapest way that was in time. Labels of a
    start and station are the cheaper the later they arrive, so that is the last.
    """
    columns = [c.split()[0] for c in STEP.split(", ")]
    if labels.empty or rides.empty:
        return pd.DataFrame({c: np.empty(0, "int64") for c in columns})
    rides = rides.sort_values(["at", "since"])
    at, since, end, arrival, ride_fare, run = (rides[c].to_numpy() for c in ("at", "since", "station_id", "arrival", "ride_fare", "run_id"))
    stations, first = np.unique(at, return_index=True)
    last, times = np.append(first[1:], len(at)), np.unique(since)
    place = np.searchsorted(stations, at) * (len(times) + 1) + np.searchsorted(times, since)
    order = np.lexsort((arrival, end))
    segment = np.cumsum(np.append(0, np.diff(end[order]) != 0))
    labels = labels[labels["station_id"].isin(stations)].sort_values(["origin_station_id", "station_id", "arrival"])
    found = []
    for origin, own in labels.groupby("origin_station_id"):
        station, came, fare = (own[c].to_numpy() for c in ("station_id", "arrival", "fare"))
        code = np.searchsorted(stations, station)
        begin = np.searchsorted(place, code * (len(times) + 1) + np.searchsorted(times, came))
        until = np.where(np.append(code[1:] == code[:-1], False), np.append(begin[1:], 0), last[code])
        taken = np.full(len(at), -1)
        many = until - begin
        taken[np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())] = np.repeat(np.arange(len(own)), many)
        reached = order[taken[order] >= 0]
        if len(reached):
            total, part = fare[taken[reached]] + ride_fare[reached], segment[taken[order] >= 0]
            level = total - total.min() - part * (np.ptp(total) + 1)  # each destination lies below the one before
            better = reached[np.append(True, level[1:] < np.minimum.accumulate(level)[:-1])]
            way = taken[better]
            found.append((np.full(len(better), origin), end[better], arrival[better], fare[way] + ride_fare[better], run[better], at[better], came[way]))
    joined = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, "int64")] * 7
    day = np.full(len(joined[0]), labels["day"].iloc[0] if len(labels) else 0)
    return pd.DataFrame(dict(zip(columns, [joined[0], day, *joined[1:]], strict=True)))


def _unbeaten(labels: DataFrame, rides: int) -> DataFrame:
    """``labels`` without those of ``rides`` rides that another one of their
    station beats or equals. All have that many rides or fewer, and those with
    fewer were looked at before."""
    earlier = Window.partitionBy("origin_station_id", "day", "station_id").orderBy("arrival", "rides", "fare").rowsBetween(Window.unboundedPreceding, -1)
    cheaper = labels.withColumn("cheapest", F.min("fare").over(earlier))
    return cheaper.where((F.col("rides") < rides) | F.col("cheapest").isNull() | (F.col("fare") < F.col("cheapest"))).drop("cheapest")


def plan_journeys(requests: DataFrame, stops: DataFrame, fares: DataFrame, max_rides: int = 3, within_hours: int = 48) -> DataFrame:
    """``origin_station_id, destination_station_id, travel_date, arrival, rides,
    fare, run_ids, change_station_ids``: for each of ``requests`` (the first
    three) all journeys that no other beats in arrival, number of rides and fare.

    ``stops`` has ``run_id, stop, station_id, arrival_time, departure_time``;
    ``fares`` has ``run_id, fare`` for one ride on a run, whatever its length, and
    runs without a fare take nobody. The first ride leaves on ``travel_date``,
    each other leaves where and not before the last one arrived, and the journey
    ends within ``within_hours`` of the start of that day. Of equally good
    journeys one is returned. Repeated requests are answered once, and those
    with a NULL or with equal stations not at all.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    asked = requests.select("origin_station_id", "destination_station_id", "travel_date").dropna().distinct()
    asked = asked.where("origin_station_id != destination_station_id").withColumn("day", F.unix_date("travel_date").cast("long")).checkpoint()
    rides = _all_rides(stops, fares, within_hours).checkpoint()
    start, limit = ["origin_station_id", "day"], F.col("arrival") <= F.col("day") * DAY + within_hours * (DAY // 24)
    ends = asked.select(*start, F.col("destination_station_id").alias("station_id"))

    def arrivals(found: DataFrame, number: int) -> DataFrame:
        found = found.withColumn("rides", F.lit(number))
        return found if number < max_rides else found.join(ends, [*start, "station_id"], "left_semi")

    first = asked.select(*start).distinct().join(
        rides.withColumn("day", F.floor(F.col("since") / DAY)).withColumnRenamed("at", "origin_station_id"), start
    ).where(limit)
    way = F.min(F.struct(F.col("ride_fare").alias("fare"), F.array("run_id").alias("run_ids"), F.array().cast("array<bigint>").alias("changes")))
    boarded = first.groupBy(*start, "station_id", "arrival").agg(way.alias("way")).select(*start, "station_id", "arrival", "way.*")
    labels = _unbeaten(arrivals(boarded, 1), 1).checkpoint()

    # A ride is of use to the travellers of its own day and of those just before.
    today = F.floor(F.col("since") / DAY)
    open_days = rides.withColumn("day", F.explode(F.sequence(today - within_hours // 24, today))).where(limit)
    open_days = open_days.join(asked.select("day").distinct(), "day", "left_semi")
    across = rides.count() // BLOCK_ROWS + 1
    for number in range(2, max_rides + 1):
        newest = labels.where(F.col("rides") == number - 1)
        down = newest.count() // BLOCK_ROWS + 1
        row, column = F.pmod(F.xxhash64("origin_station_id"), F.lit(down)), F.pmod(F.xxhash64("station_id"), F.lit(across))
        blocks = ["day", "row", "column"]
        left = newest.select(*start, "station_id", "arrival", "fare", row.alias("row"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(across - 1).cast("long"))).alias("column"))
        right = open_days.withColumn("column", column).withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(down - 1).cast("long"))))
        left = left.toDF(*left.columns)  # columns of its own, though both sides come from the same rides
        steps = left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInPandas(_ride_on, STEP)
        before = newest.select(*start, F.col("station_id").alias("at"), F.col("arrival").alias("came"), "run_ids", "changes")
        found = steps.join(before, [*start, "at", "came"]).select(
            *start, "station_id", "arrival", "fare", F.concat("run_ids", F.array("run_id")).alias("run_ids"), F.concat("changes", F.array("at")).alias("changes")
        )
        labels = _unbeaten(labels.unionByName(arrivals(found, number)), number).checkpoint()
    return asked.join(labels.withColumnRenamed("station_id", "destination_station_id"), [*start, "destination_station_id"]).select(
        "origin_station_id", "destination_station_id", "travel_date", F.timestamp_add("MICROSECOND", F.col("arrival"), F.lit(EPOCH).cast("timestamp_ntz")).alias("arrival"),
        "rides", "fare", "run_ids", F.col("changes").alias("change_station_ids"),
    )

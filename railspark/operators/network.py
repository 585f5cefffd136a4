"""Reachability over the timetable: earliest arrival and fewest runs.

Both are round-based searches (one round per ride) over DataFrames. A round
joins the stations reached so far to the stops where runs can be boarded, and
relaxes the later stops of those runs. State is checkpointed each round, and the search stops when a
round improves nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions.dates import add_micros
from railspark.session import ensure_checkpoint_dir


def _stops(stationvisit: DataFrame) -> DataFrame:
    return stationvisit.where(
        F.col("schedule_id").isNotNull()
        & F.col("station_id").isNotNull()
        & F.col("station_order").isNotNull()
    )


def earliest_arrival(
    stationvisit: DataFrame,
    origin: int = 1,
    start: str | dt.datetime = "2025-01-01 00:00:00",
    horizon_hours: int = 48,
) -> DataFrame:
    """Earliest time each station can be reached from ``origin`` after
    ``start``, changing trains freely, and the fewest rides reaching it then.

    A ride boards a run at a stop departing no earlier than the station was
    reached (and no earlier than ``start``) and leaves at any later stop whose
    arrival is not before that departure, by ``start + horizon``. Round k
    holds, per station, the earliest arrival using at most k rides. A station's
    answer is its final time, with the first round that reached that time as
    its number of rides.

    Only rides inside the horizon are kept for the rounds, however long the
    stop history is.
    """
    spark = stationvisit.sparkSession
    ensure_checkpoint_dir(spark)
    t0 = F.lit(start).cast("timestamp_ntz")
    limit = add_micros(t0, F.lit(horizon_hours * 3600 * 1_000_000))
    stops = _stops(stationvisit)
    board = stops.where(F.col("departure_time").between(t0, limit)).select(
        "schedule_id", F.col("station_id").alias("at_station"), F.col("station_order").alias("o"), "departure_time"
    )
    alight = stops.where(F.col("arrival_time").between(t0, limit)).select(
        "schedule_id", "station_id", F.col("station_order").alias("d"), "arrival_time"
    )
    rides = (
        board.join(alight, "schedule_id")
        .where("o < d AND departure_time <= arrival_time")
        .groupBy("at_station", "departure_time", "station_id")
        .agg(F.min("arrival_time").alias("arrival_time"))
        .checkpoint()
    )
    best = spark.range(1).select(
        F.lit(origin).cast("long").alias("station_id"), t0.alias("arrival"), F.lit(0).alias("rides")
    ).checkpoint()
    k = 0
    while True:
        k += 1
        reached = (
            rides.join(best.select(F.col("station_id").alias("at_station"), F.col("arrival").alias("at")), "at_station")
            .where(F.col("departure_time") >= F.col("at"))
            .groupBy("station_id")
            .agg(F.min("arrival_time").alias("cand"))
        )
        better = F.col("arrival").isNull() | (F.col("cand") < F.col("arrival"))
        merged = best.join(reached, "station_id", "full_outer").select(
            "station_id",
            F.when(better, F.col("cand")).otherwise(F.col("arrival")).alias("arrival"),
            F.when(better, F.lit(k)).otherwise(F.col("rides")).alias("rides"),
            better.alias("_improved"),
        ).checkpoint()
        best = merged.drop("_improved")
        if merged.where("_improved").isEmpty():
            return best


def stations_within_changes(
    stationvisit: DataFrame, origin: int = 1, max_runs: int = 3
) -> DataFrame:
    """Least number of runs needed to reach each station from ``origin``,
    ignoring times; stations needing more than ``max_runs`` are not listed.

    Breadth-first: round k boards every run at the earliest stop at a station
    reached in round k - 1 and marks all later stops of those runs.
    """
    spark = stationvisit.sparkSession
    ensure_checkpoint_dir(spark)
    stops = _stops(stationvisit).select(
        "schedule_id", "station_id", F.col("station_order").alias("o")
    ).checkpoint()
    seen = spark.range(1).select(
        F.lit(origin).cast("long").alias("station_id"), F.lit(0).alias("runs")
    ).checkpoint()
    frontier = seen
    for k in range(1, max_runs + 1):
        boarded = (
            stops.join(frontier.select("station_id"), "station_id")
            .groupBy("schedule_id")
            .agg(F.min("o").alias("o_min"))
        )
        new = (
            stops.join(boarded, "schedule_id")
            .where(F.col("o") > F.col("o_min"))
            .select("station_id")
            .distinct()
            .join(seen.select("station_id"), "station_id", "left_anti")
            .withColumn("runs", F.lit(k))
            .checkpoint()
        )
        if new.limit(1).count() == 0:
            break
        seen = seen.unionByName(new).checkpoint()
        frontier = new
    return seen.where(F.col("runs") > 0).select("station_id", F.col("runs").cast("int").alias("runs"))

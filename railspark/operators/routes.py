"""Routes of runs, found from their stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators.sequence import row_number_within

ENDS = ["from_station_id", "to_station_id"]


def run_ends(schedules: DataFrame, stationvisit: DataFrame) -> DataFrame:
    """``schedule_id, from_station_id, to_station_id``: the stations of the
    first and last stop of every run that has two different stops with known
    stations. Of stops with equal order the one with the smallest id counts."""
    order = F.col("station_order").cast("long")
    stops = stationvisit.where(order.isNotNull()).groupBy("schedule_id").agg(
        F.min_by("station_id", F.struct(order, "station_visit_id")).alias("from_station_id"),
        F.min_by("station_id", F.struct(-order, "station_visit_id")).alias("to_station_id"),
        (F.min("station_order") < F.max("station_order")).alias("moves"),
    )
    return schedules.select("schedule_id").join(stops.where("moves").drop("moves"), "schedule_id").dropna()


def routes_of(ends: DataFrame) -> DataFrame:
    """The distinct routes of runs, numbered from 1 in order of their stations:
    ``route_id, from_station_id, to_station_id, distance`` (unknown)."""
    pairs = ends.select(*ENDS).distinct()
    numbered = row_number_within(pairs, [], [F.col(c) for c in ENDS], F.col("from_station_id"), out="route_id")
    return numbered.select(F.col("route_id").cast("long").alias("route_id"), *ENDS, F.lit(None).cast("int").alias("distance"))

"""Seating the parties of a run so that a seat is sold again once it is free.

A leg ``[leg_from, leg_to)`` covers the stretches between stops. A party gets in
while every stretch of its leg has enough free places. Whoever is in can then be
given seats by their first stop, always one that has been left: this takes no
more seats than travel on the fullest stretch, whatever the order of booking.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.operators.bookings import with_leg_span
from railspark.operators.reports import seat_trains


class Load:
    """How many travel on each stretch of a run."""

    def __init__(self):
        self.edges, self.travelling = [0], [0]  # travelling[i] from edges[i] to the next edge

    def _cut(self, at: int) -> int:
        i = bisect_left(self.edges, at)
        if i == len(self.edges) or self.edges[i] != at:
            self.edges.insert(i, at)
            self.travelling.insert(i, self.travelling[i - 1])
        return i

    def add(self, start: int, end: int, size: int, places: int) -> bool:
        """Let ``size`` more travel from ``start`` to ``end`` if there is room for all."""
        stretches = range(self._cut(start), self._cut(end))
        if any(self.travelling[i] + size > places for i in stretches):
            return False
        for i in stretches:
            self.travelling[i] += size
        return True


def give_seats(parties: list[tuple[int, int, int]]) -> list[list[int]]:
    """Seat numbers from 0 for each party ``(start, end, size)``; parties with
    overlapping legs share none, and no more seats are used than needed at once."""
    seats: list[list[int]] = [[] for _ in parties]
    free: list[int] = []
    leaving: list[tuple[int, int]] = []
    used = 0
    for i in sorted(range(len(parties)), key=lambda i: parties[i][0]):
        start, end, size = parties[i]
        while leaving and leaving[0][0] <= start:
            heappush(free, heappop(leaving)[1])
        for _ in range(size):
            if not free:
                free.append(used)
                used += 1
            seat = heappop(free)
            seats[i].append(seat)
            heappush(leaving, (end, seat))
    return seats


def seat_parties(parties: DataFrame) -> DataFrame:
    """``schedule_id, booking_id, seats``: seat numbers from 0 for every party that
    gets in, NULL for the others.

    ``parties`` has ``schedule_id, booking_id, leg_from, leg_to, size, places``.
    The parties of a run are read one after the other by ``booking_id``; what is
    held of them are those who got in, at most ``places`` on each stretch.
    """
    rows = parties.select("schedule_id", "booking_id", "leg_from", "leg_to", "size", "places")
    ordered = rows.repartition("schedule_id").sortWithinPartitions("schedule_id", "booking_id")

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(run: int, bookings: list[int], seats: list[list[int] | None]) -> pa.RecordBatch:
            arrays = [pa.array([run] * len(bookings), pa.int64()), pa.array(bookings, pa.int64()), pa.array(seats, pa.list_(pa.int32()))]
            return pa.RecordBatch.from_arrays(arrays, ["schedule_id", "booking_id", "seats"])

        each = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for run, own in groupby(each, key=itemgetter(0)):
            load, seated, left = Load(), [], []
            for _, booking, start, end, size, places in own:
                if load.add(start, end, size, places):
                    seated.append((booking, start, end, size))
                else:
                    left.append(booking)
                if len(left) == 10_000:
                    yield answer(run, left, [None] * len(left))
                    left = []
            yield answer(run, left, [None] * len(left))
            yield answer(run, [s[0] for s in seated], give_seats([s[1:] for s in seated]))

    return ordered.mapInArrow(seat, "schedule_id long, booking_id long, seats array<int>")


def reseat(held: DataFrame, schedules: DataFrame, stationvisit: DataFrame, carriages: DataFrame, seats: DataFrame) -> DataFrame:
    """``booked_seats_id, booking_id, schedule_id, seated, seat_id`` for every ticket of ``held``.

    The tickets of a booking are a party: all are seated or none. Parties come in
    order of ``booking_id``. Blocked seats are given to nobody. ``held`` has
    ``booked_seats_id, booking_id, schedule_id, from_station_id, to_station_id``;
    a leg that the run's stops don't show spans the whole run.
    """
    usable = seat_trains(seats, carriages).where("NOT blocked").select("train_id", "seat_id").distinct()
    numbered = usable.withColumn("number", F.row_number().over(Window.partitionBy("train_id").orderBy("seat_id")) - 1)
    places = numbered.groupBy("train_id").agg(F.count(F.lit(1)).alias("places"))
    runs = schedules.select("schedule_id", "train_id")
    sizes = held.groupBy("booking_id", "schedule_id", "from_station_id", "to_station_id").agg(F.count(F.lit(1)).alias("size"))
    parties = with_leg_span(sizes, stationvisit).join(runs.join(places, "train_id"), "schedule_id", "left")
    given = seat_parties(parties.withColumn("places", F.coalesce("places", F.lit(0))))
    in_party = Window.partitionBy("booking_id").orderBy("booked_seats_id")
    tickets = held.select("booked_seats_id", "booking_id", "schedule_id", (F.row_number().over(in_party) - 1).alias("nth"))
    placed = tickets.join(given, ["booking_id", "schedule_id"]).select(
        "booked_seats_id", "booking_id", "schedule_id", F.col("seats").isNotNull().alias("seated"), F.get("seats", F.col("nth")).alias("number")
    )
    return placed.join(runs, "schedule_id", "left").join(numbered, ["train_id", "number"], "left").select(
        "booked_seats_id", "booking_id", "schedule_id", "seated", "seat_id"
    )

"""Journeys with changes and seats sold again, against brute force on made-up runs."""

import datetime as dt
import random

import pytest

from railspark.operators import journeys, seating
from railspark.plans import ticketing

DAY = dt.datetime(2025, 3, 1)


def all_journeys(stops, fares, start, day, rides=3):
    """Every journey from ``start``: ``(station, arrival, rides, fare)``."""
    found, waiting = set(), [(start, None, 0, 0)]
    while waiting:
        at, since, n, fare = waiting.pop()
        for run, stop, station, _, leaves in stops:
            if station != at or leaves is None or fares.get(run) is None or n == rides:
                continue
            if leaves.date() != day if since is None else leaves < since:
                continue
            for other, later, end, arrives, _ in stops:
                if other == run and later > stop and end is not None and arrives and leaves <= arrives <= dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=48):
                    new = (end, arrives, n + 1, fare + fares[run])
                    if new not in found:
                        found.add(new)
                        waiting.append(new)
    return found


@pytest.fixture(scope="module")
def network():
    draw, stops = random.Random(8), []
    for run in range(14):
        at = DAY + dt.timedelta(hours=draw.randint(0, 40))
        for stop in range(4):
            arrives = at + dt.timedelta(hours=draw.randint(-1 if run == 3 else 1, 3))
            at = arrives + dt.timedelta(minutes=draw.choice((0, 30)))
            stops.append((run, stop + 1, draw.choice((*range(7), None if run == 5 else 0)), arrives if stop else None, at if stop < 3 else None))
    fares = {run: draw.randint(1, 9) * 100 for run in range(13)}
    return stops, fares


def test_unbeaten_journeys(spark, network):
    stops, fares = network
    requests = [(a, b, DAY.date() + dt.timedelta(days=d)) for a in range(7) for b in range(7) for d in (0, 1)]
    asked = spark.createDataFrame([*requests, requests[1], (None, 1, DAY.date())], "origin_station_id long, destination_station_id long, travel_date date")
    timetable = spark.createDataFrame(stops, "run_id long, stop int, station_id long, arrival_time timestamp_ntz, departure_time timestamp_ntz")
    prices = spark.createDataFrame([*fares.items(), (0, 5000), (13, None)], "run_id long, fare int")
    rows = journeys.plan_journeys(asked, timetable, prices).collect()
    expected = set()
    for a, b, day in requests:
        ends = [j[1:] for j in all_journeys(stops, fares, a, day) if j[0] == b and a != b]
        expected |= {(a, b, day, *j) for j in ends if not any(o != j and all(x <= y for x, y in zip(o, j, strict=True)) for o in ends)}
    assert sorted(tuple(r)[:6] for r in rows) == sorted(expected)
    assert any(r.rides == 3 for r in rows)
    where = {(run, station): stop for run, stop, station, *_ in reversed(stops)}
    for r in rows:
        assert len(r.run_ids) == r.rides == len(r.change_station_ids) + 1
        assert sum(fares[run] for run in r.run_ids) == r.fare
        places = [r.origin_station_id, *r.change_station_ids, r.destination_station_id]
        assert all((run, a) in where and (run, b) in where for run, a, b in zip(r.run_ids, places, places[1:], strict=False))


def test_parties_get_in_while_there_is_room(spark):
    draw = random.Random(2)
    parties = []
    for booking in range(400):
        start = draw.randint(1, 8)
        leg = (0, 2_147_483_647) if draw.random() < 0.05 else (start, draw.randint(start + 1, 9))
        parties.append((booking % 3, booking, *leg, draw.choice((1, 1, 2, 5)), (10, 25, 0)[booking % 3]))
    df = spark.createDataFrame(parties, "schedule_id long, booking_id long, leg_from int, leg_to int, size long, places long").repartition(5)
    seats = {r.booking_id: r.seats for r in seating.seat_parties(df).collect()}
    assert len(seats) == len(parties)
    for run, places in enumerate((10, 25, 0)):
        load, taken = [0] * 12, {}
        for _, booking, start, end, size, _ in [p for p in parties if p[0] == run]:
            leg = range(12) if start == 0 else range(start, end)
            fits = all(load[k] + size <= places for k in leg)
            assert (seats[booking] is not None) == fits
            for k in leg if fits else ():
                load[k] += size
                for seat in seats[booking]:
                    assert taken.setdefault((k, seat), booking) == booking
            assert not fits or len(set(seats[booking])) == size
        assert len({seat for _, seat in taken}) == max(load)


def test_every_held_ticket_is_answered_once(spark, root):
    found = ticketing.reseat_runs(spark, root).cache()
    assert found.count() == found.select("booked_seats_id").distinct().count() > 0
    assert found.where("seated != (seat_id IS NOT NULL)").isEmpty()
    assert not found.where("seated").isEmpty()


def test_journeys_are_the_same_in_small_blocks(spark, monkeypatch):
    """Made-up runs that all pass one busy station; only the best connection there counts."""
    stops, fares = [], {}
    for i in range(40):
        at = DAY + dt.timedelta(minutes=20 * i)
        stops += [(i, 1, i % 4, None, at), (i, 2, 9, at + dt.timedelta(minutes=30), None)]
        stops += [(100 + i, 1, 9, None, at), (100 + i, 2, 4 + i % 4, at + dt.timedelta(minutes=45), None)]
        fares |= {i: 100 + i * 7 % 5, 100 + i: 200 + i * 3 % 7}
    requests = [(a, b, DAY.date()) for a in range(4) for b in range(4, 8)]
    asked = spark.createDataFrame(requests, "origin_station_id long, destination_station_id long, travel_date date")
    timetable = spark.createDataFrame(stops, "run_id long, stop int, station_id long, arrival_time timestamp_ntz, departure_time timestamp_ntz")
    monkeypatch.setattr(journeys, "BLOCK_ROWS", 20)
    rows = journeys.plan_journeys(asked, timetable, spark.createDataFrame([*fares.items()], "run_id long, fare int"), max_rides=2).collect()
    expected = set()
    for a, b, day in requests:
        ends = [j[1:] for j in all_journeys(stops, fares, a, day, 2) if j[0] == b]
        expected |= {(a, b, day, *j) for j in ends if not any(o != j and all(x <= y for x, y in zip(o, j, strict=True)) for o in ends)}
    assert sorted(tuple(r)[:6] for r in rows) == sorted(expected)

import pytest

from railspark.plans import ticketing as plans
from tests.compare import assert_same_rows

CASES = [
    ("timetable", plans.TIMETABLE_SQL),
    ("search_trips", plans.SEARCH_TRIPS_SQL),
    ("free_seats_for_leg", plans.FREE_SEATS_FOR_LEG_SQL),
    ("offer_trips", plans.OFFER_TRIPS_SQL),
    ("leg_peak_load", plans.LEG_PEAK_LOAD_SQL),
    ("double_bookings", plans.DOUBLE_BOOKINGS_SQL),
    ("train_composition", plans.TRAIN_COMPOSITION_SQL),
    ("quote_fares", plans.QUOTE_FARES_SQL),
    ("reconcile_payments", plans.RECONCILE_PAYMENTS_SQL),
    ("audit_operations", plans.AUDIT_OPERATIONS_SQL),
    ("allocate_seats", plans.ALLOCATE_SEATS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, con, name, sql):
    n = assert_same_rows(getattr(plans, name)(spark, root), con, sql)
    assert n > 0


def test_double_bookings_equal_all_pairs_brute_force(spark):
    import datetime as dt
    from itertools import combinations

    from railspark.operators import ticketing as tk
    from railspark.schema import TABLES

    # made-up run 1 with stops 1..6 at stations 101..106
    stops = spark.createDataFrame(
        [(i, 1, 100 + i, i, None, None) for i in range(1, 7)], TABLES["stationvisit"])
    # made-up legs per seat: nested, touching, equal starts, and a whole-run ticket
    legs = {
        10: [(1, 6), (2, 3), (4, 5)],     # one long ticket holding two short ones
        11: [(1, 3), (3, 5), (5, 6)],     # touching legs never overlap
        12: [(2, 4), (2, 5), (5, 6)],     # equal starts
        13: [(None, None), (3, 4)],       # unknown stations cover the whole run
        14: [(1, 2)],
    }
    t = dt.datetime(2025, 1, 1)
    bookings, seats, spans, n = [], [], {}, 0
    for seat, pairs in legs.items():
        for a, b in pairs:
            n += 1
            f, to = (100 + a, 100 + b) if a is not None else (None, None)
            bookings.append((n, 1, f, to, None, None, 2, 1, t))
            seats.append((1000 + n, n, None, seat))
            spans[1000 + n] = (seat, a or 0, b or 10**9)
    got = tk.double_bookings(
        spark.createDataFrame(bookings, TABLES["bookings"]),
        spark.createDataFrame(seats, TABLES["bookedseats"]),
        stops,
    )
    want = {
        (1, s1, x, y)
        for (x, (s1, a1, b1)), (y, (s2, a2, b2)) in combinations(sorted(spans.items()), 2)
        if s1 == s2 and a1 < b2 and a2 < b1
    }
    assert {tuple(r) for r in got.collect()} == want
    assert len(want) == 4

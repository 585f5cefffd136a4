import pytest
from pyspark.sql import functions as F

from railspark.plans import workload as plans
from tests.compare import assert_same_rows

CASES = [
    ("accounts_of_passenger", plans.ACCOUNTS_OF_PASSENGER_SQL),
    ("adult_passengers", plans.ADULT_PASSENGERS_SQL),
    ("seats_per_carriage", plans.SEATS_PER_CARRIAGE_SQL),
    ("run_manifest", plans.RUN_MANIFEST_SQL),
    ("bookings_for_runs", plans.BOOKINGS_FOR_RUNS_SQL),
    ("runs_of_train", plans.RUNS_OF_TRAIN_SQL),
    ("departures_between", plans.DEPARTURES_BETWEEN_SQL),
    ("seat_taken", plans.SEAT_TAKEN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, con, name, sql):
    df = getattr(plans, name)(spark, root)
    assert_same_rows(df, con, sql)


def test_seats_per_carriage_order(spark, root):
    rows = [(r.train_id, r.carriage_id) for r in plans.seats_per_carriage(spark, root).collect()]
    assert rows == sorted(rows)


def test_runs_of_train_nulls_last(spark, root):
    times = [r.departure_time for r in plans.runs_of_train(spark, root).collect()]
    known = [t for t in times if t is not None]
    assert times[: len(known)] == sorted(known)


def test_adults_leap_day(spark):
    import datetime as dt

    from railspark.operators.workload import adults

    df = spark.createDataFrame(
        [(1, dt.date(2004, 2, 29)), (2, dt.date(2004, 3, 1)), (3, None), (4, dt.date(2030, 1, 1)),
         (5, dt.date(2004, 2, 28))],
        "passenger_id long, date_of_birth date",
    )
    got = {r.passenger_id for r in adults(df, "2022-02-28", 18).collect()}
    assert got == {5}
    got = {r.passenger_id for r in adults(df, "2022-03-01", 18).collect()}
    assert got == {1, 2, 5}


def test_seat_taken_bulk(spark, root):
    from railspark.operators.workload import seats_taken
    from railspark.sources.tables import read_table

    b, s = read_table(spark, root, "bookings"), read_table(spark, root, "bookedseats")
    probes = spark.createDataFrame([(123, 100), (1, 1), (None, 5)], "schedule_id long, seat_id long")
    got = seats_taken(b, s, probes).count()
    single = plans.seat_taken(spark, root).count()
    assert got >= single

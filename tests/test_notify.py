from pyspark.sql import functions as F

from railspark.operators import ticketing as tk
from railspark.plans import ticketing as plans


def test_notify_made_up(spark):
    # made-up states: run 1 reopens, run 2 stays full, run 3 gets its first fare
    fb = spark.createDataFrame([(1, 0), (2, 0), (3, 5)], "schedule_id long, free_seats long")
    fa = spark.createDataFrame([(1, 2), (2, 0), (3, 5)], "schedule_id long, free_seats long")
    pb = spark.createDataFrame([(1, 1, 100)], "price_id long, schedule_id long, price int")
    pa = spark.createDataFrame([(1, 1, 100), (2, 3, 70)], "price_id long, schedule_id long, price int")
    subs = spark.createDataFrame([(10, 1), (11, 3), (12, 2), (10, 1)], "account_id long, schedule_id long")
    got = {(r.account_id, r.schedule_id, r.kind) for r in tk.notify(fb, fa, pb, pa, subs).collect()}
    assert got == {(10, 1, "seats_available"), (11, 3, "first_price")}


def test_notify_subscribers_runs(spark, root):
    df = plans.notify_subscribers(spark, root)
    assert df.columns == ["account_id", "schedule_id", "kind", "message", "status", "datetime"]
    rows = df.collect()
    assert {r.kind for r in rows} >= {"first_price"}
    assert len(rows) == len({(r.account_id, r.schedule_id, r.kind) for r in rows})

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from railspark.operators.sequence import previous_within


def test_previous_within_equals_lag_over_whole_groups(spark):
    t = dt.datetime
    rows = [
        ("a", t(2025, 1, 1, 10), 1, 1.0),
        ("a", t(2025, 1, 1, 11), 2, 2.0),
        ("a", t(2025, 1, 1, 11), 3, 5.0),   # same time, told apart by the tiebreak
        ("a", t(2025, 1, 4, 0), 4, 3.0),    # days 2 and 3 are empty
        ("a", t(2025, 1, 4, 9), 5, None),
        ("b", t(2025, 1, 2, 0), 6, 7.0),    # a group of one row
        (None, t(2025, 1, 1, 0), 7, 8.0),   # NULL group
        (None, t(2025, 1, 3, 0), 8, 9.0),
    ]
    df = spark.createDataFrame(rows, "g string, ts timestamp_ntz, id long, value double")
    got = previous_within(df, ["g"], ["ts", "id"], F.to_date("ts"), ["value", "ts"])
    w = Window.partitionBy("g").orderBy("ts", "id")
    want = df.select(
        "id", F.lag("value").over(w).alias("v"), F.lag("ts").over(w).alias("t")
    )
    assert sorted(got.select("id", "_prev_value", "_prev_ts").collect()) == sorted(
        want.collect()
    )
    assert got.columns == ["g", "ts", "id", "value", "_prev_value", "_prev_ts"]

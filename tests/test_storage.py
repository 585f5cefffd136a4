import pytest
from pyspark.sql import functions as F

from railspark.plans import storage as plans
from railspark.schema import TABLES, write_order
from railspark.sources import layout, publish, snapshots
from tests.compare import assert_same_rows, spark_rows, sql_rows

CASES = [
    ("snapshot_tables", plans.SNAPSHOT_TABLES_SQL),
    ("restore_snapshot", plans.RESTORE_SNAPSHOT_SQL),
    ("diff_snapshots", plans.DIFF_SNAPSHOTS_SQL),
    ("retain_latest_snapshots", plans.RETAIN_LATEST_SNAPSHOTS_SQL),
    ("write_clustered", plans.WRITE_CLUSTERED_SQL),
    ("merge_booking_changes", plans.MERGE_BOOKING_CHANGES_SQL),
    ("booking_history", plans.BOOKING_HISTORY_SQL),
    ("rebuild_routes", plans.REBUILD_ROUTES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, con, name, sql):
    assert assert_same_rows(getattr(plans, name)(spark, root), con, sql) > 0


def test_write_tables_order_and_rows(spark, root, con):
    got = {r.table_name: (r.write_order, r.rows_written) for r in plans.write_tables(spark, root).collect()}
    _, exp = sql_rows(con, plans.WRITE_TABLES_ROWS_SQL)
    assert {t: n for t, n in exp} == {t: v[1] for t, v in got.items()}
    from railspark.schema import RELATIONS
    for child, _, parent in RELATIONS:
        assert got[parent][0] < got[child][0]


def test_write_order_rejects_cycle():
    with pytest.raises(ValueError, match="cycle"):
        write_order(["a", "b"], (("a", "x", "b"), ("b", "y", "a")))


def test_table_sizes_and_samples(spark, root):
    sizes = plans.table_sizes(spark, root).collect()
    assert len(sizes) == 12
    assert all(r.total_bytes == r.table_bytes + r.index_bytes and r.table_bytes > 0 for r in sizes)
    samples = plans.to_samples(spark, root)
    assert samples.columns == ["metric", "datname", "relname", "ts", "value"]
    assert samples.count() == 36


def test_snapshot_without_manifest_is_refused(spark, tmp_path):
    folder = str(tmp_path / "snaps")
    df = spark.range(3).withColumnRenamed("id", "station_id")
    df.write.parquet(f"{folder}/db_backup_2025-01-01_00-00-00/stations")
    assert snapshots.list_snapshots(spark, folder) == []
    with pytest.raises(FileNotFoundError):
        snapshots.restore(spark, folder, "db_backup_2025-01-01_00-00-00", "stations")


def test_retention_needs_one_version(spark):
    with pytest.raises(ValueError):
        snapshots.retain_latest(spark.range(1), "id", 0)


def test_expired_partitions_are_deleted_after_kept_ones_are_confirmed(spark, tmp_path):
    import datetime as dt

    path = str(tmp_path / "versions")
    days = [dt.date(2025, 1, d) for d in (1, 2, 2, 3, 3, 3)] + [None]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id long, v date")
    rows.write.partitionBy("v").parquet(path)
    retention = snapshots.retain_latest(rows, "v", 2)
    removed = snapshots.drop_expired_partitions(spark, path, "v", retention)
    assert sorted(removed, key=str) == ["2025-01-01", "None"]
    left = spark.read.parquet(path).groupBy("v").count().collect()
    assert {r.v: r["count"] for r in left} == {dt.date(2025, 1, 2): 2, dt.date(2025, 1, 3): 3}


def test_expired_partitions_stay_when_a_kept_one_is_short(spark, tmp_path):
    path = str(tmp_path / "versions")
    spark.createDataFrame([(1, 1), (2, 2)], "id long, v int").write.partitionBy("v").parquet(path)
    claimed = spark.createDataFrame([(2, True, 5), (1, False, 1)], "v int, kept boolean, rows long")
    with pytest.raises(RuntimeError, match="kept version 2"):
        snapshots.drop_expired_partitions(spark, path, "v", claimed)
    assert spark.read.parquet(path).count() == 2


def rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numOutputRows").get().value()


def test_clustered_layout_skips_files(spark, tmp_path):
    # made-up rows: run and buyer numbers cut across the order of the bookings
    n = 20_000
    ids = spark.range(n)
    bookings = ids.select(
        F.col("id").alias("booking_id"), (F.col("id") * 7919 % n).alias("schedule_id"), (F.col("id") * 104729 % n).alias("customer_id"))
    seats = ids.select(F.col("id").alias("booked_seats_id"), F.col("id").alias("booking_id"), (F.col("id") * 7919 % n).alias("seat_id"))
    runs = ids.select(
        F.col("id").alias("schedule_id"), (F.col("id") % 100).alias("train_id"),
        F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit("2024-01-01").cast("timestamp_ntz")).alias("departure_time"))
    accounts = ids.select(F.col("id").alias("account_id"), (F.col("id") * 7919 % n).alias("passenger_id"))
    tables = {"bookings": bookings, "bookedseats": seats, "schedules": runs, "accounts": accounts}
    paths = layout.write_clustered(spark, tables, str(tmp_path))
    lookups = [
        ("bookings", "schedule_id", 30), ("bookings", "customer_id", 30), ("bookedseats", "booking_id", 30),
        ("bookedseats", "seat_id", 30), ("schedules", "train_id", 30), ("accounts", "passenger_id", 30),
    ]
    for name, column, value in lookups:
        found = spark.read.parquet(paths[name]).where(F.col(column) == value)
        assert found.count() == tables[name].where(F.col(column) == value).count() > 0
        assert rows_scanned(found) < n / 2, (name, column)
    assert rows_scanned(layout.departures_in_year(paths["schedules"], spark, 2025)) == 365 * 24


def test_history_takes_late_and_repeated_changes(spark, root, con, tmp_path):
    feed = spark.read.parquet(f"{root}/bookings.parquet")
    late = F.pmod(F.xxhash64("booking_id", "changed_at"), F.lit(3)) == 0
    for run, part in enumerate([feed.where(~late), feed.where(late), feed.where("booking_id % 10 = 0")]):
        plans.add_to_history(spark, part, str(tmp_path), run, buckets=8)
    assert_same_rows(plans.read_history(spark, str(tmp_path)), con, plans.BOOKING_HISTORY_SQL)


def test_history_of_no_changes_is_empty(spark, tmp_path):
    plans.add_to_history(spark, spark.createDataFrame([], TABLES["bookings"]), str(tmp_path), 0)
    assert plans.read_history(spark, str(tmp_path)).isEmpty()

"""Jobs that write: table sets, snapshots, clustered layouts, sizes and the
current-bookings table. Each run writes under a fresh folder of the shared
folder (``spark.checkpoint.dir``) and returns its result read back."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType

from railspark.operators import metrics as mt
from railspark.operators.bookings import booking_spans, current_bookings, tickets
from railspark.operators.routes import ENDS, routes_of, run_ends
from railspark.operators.ticketing import ticket_facts
from railspark.schema import EMPTY_TABLES, TABLE_NAMES, TABLES, write_order
from railspark.session import new_work_dir
from railspark.sources import increments, layout, snapshots
from railspark.sources.publish import write_set
from railspark.sources.tables import create_table, read_table, read_tables
from railspark.streaming.bookings import read_current
from railspark.streaming.sinks import read_buckets, upsert_buckets

SNAPSHOT_AT = "2025-10-01 03:00:00"


def write_tables(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-write the twelve tables, parents before children, then publish."""
    tables = read_tables(spark, root)
    target = new_work_dir(spark, "tables")
    return write_set(spark, tables, target, write_order(list(tables))).select(
        "table_name", "write_order", F.col("rows").alias("rows_written")
    )


WRITE_TABLES_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM {t}" for t in TABLES
)


def snapshot_tables(spark: SparkSession, root: str) -> DataFrame:
    """Export every table as snapshot ``db_backup_2025-10-01_03-00-00``."""
    return snapshots.snapshot(
        spark, read_tables(spark, root), new_work_dir(spark, "snapshots"), SNAPSHOT_AT
    )


SNAPSHOT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT 'db_backup_2025-10-01_03-00-00' AS snapshot, '{t}' AS table_name, count(*) AS rows "
    f"FROM {t}"
    for t in TABLES
)


def restore_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot every table, then restore bookings from the snapshot."""
    folder = new_work_dir(spark, "snapshots")
    snapshots.snapshot(spark, read_tables(spark, root), folder, SNAPSHOT_AT)
    return snapshots.restore(spark, folder, snapshots.snapshot_name(SNAPSHOT_AT), "bookings")


RESTORE_SNAPSHOT_SQL = "SELECT * FROM bookings"

DIFF_CUT = "2025-06-01 00:00:00"


def diff_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Rows differing between the current bookings as of 2025-06-01 and now."""
    b = read_table(spark, root, "bookings")
    before = current_bookings(b.where(F.col("changed_at") < F.lit(DIFF_CUT).cast("timestamp_ntz")))
    return snapshots.diff(before.select(*b.columns), current_bookings(b).select(*b.columns))


DIFF_SNAPSHOTS_SQL = """
WITH a AS (
  SELECT * FROM bookings WHERE changed_at < TIMESTAMP '2025-06-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC) = 1
), b AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC) = 1
)
SELECT 'removed' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'added' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""


def retain_latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Store bookings by version date, keep the 3 latest dates and delete the
    expired ones once the kept ones are confirmed; return the split.

    The split is counted from the source table, one row per date. The write
    is range-partitioned on (date, booking id) so that a date holding a large
    share of the rows is spread over several tasks instead of one.
    """
    b = read_table(spark, root, "bookings").withColumn("version_date", F.to_date("changed_at"))
    retention = snapshots.retain_latest(b, "version_date", 3)
    path = new_work_dir(spark, "versions") + "/bookings"
    (b.repartitionByRange("version_date", "booking_id")
     .write.partitionBy("version_date").parquet(path))
    snapshots.drop_expired_partitions(spark, path, "version_date", retention)
    return retention


RETAIN_LATEST_SNAPSHOTS_SQL = """
WITH c AS (SELECT CAST(changed_at AS DATE) AS version_date, count(*) AS rows FROM bookings GROUP BY 1)
SELECT version_date, row_number() OVER (ORDER BY version_date DESC) <= 3 AS kept, rows FROM c
"""


def write_clustered(spark: SparkSession, root: str) -> DataFrame:
    """Write the lookup layouts and return current bookings as written."""
    tables = read_tables(spark, root, ["bookings", "bookedseats", "schedules", "accounts"])
    tables["bookings"] = current_bookings(tables["bookings"])
    paths = layout.write_clustered(spark, tables, new_work_dir(spark, "clustered"))
    return spark.read.schema(TABLES["bookings"]).parquet(paths["bookings"])


WRITE_CLUSTERED_SQL = """
SELECT * FROM bookings
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC) = 1
"""


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Write the twelve tables, then report their stored bytes."""
    tables = read_tables(spark, root)
    target = new_work_dir(spark, "tables")
    write_set(spark, tables, target, write_order(list(tables)))
    return layout.table_sizes(spark, target, "rail")


def to_samples(spark: SparkSession, root: str) -> DataFrame:
    """Table sizes as exporter samples named ``pg_table_sizes_<column>``."""
    sizes = table_sizes(spark, root)
    return mt.to_samples(
        sizes, "pg_table_sizes", ["datname", "relname"],
        ["table_bytes", "index_bytes", "total_bytes"], "2025-10-01 00:00:00",
    )


def merge_booking_changes(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the booking feed into a stored current-bookings table, twice;
    the second run leaves the table as the first wrote it."""
    feed, target = read_table(spark, root, "bookings"), new_work_dir(spark, "current")
    for run in range(2):
        upsert_current(spark, feed, target, run)
    return read_current(spark, target)


def upsert_current(spark: SparkSession, changes: DataFrame, target: str, run: int, buckets: int = 64) -> None:
    """Apply ``changes`` to the current bookings stored at ``target``.

    The latest ``changed_at`` wins per booking, so an older change never
    replaces a stored row and re-applying a batch changes nothing. Only the
    buckets of the changed bookings are written. ``run`` grows with each call.
    """
    upsert_buckets(spark, changes, target, ["booking_id"], current_bookings, run, buckets)


MERGE_BOOKING_CHANGES_SQL = WRITE_CLUSTERED_SQL


def booking_history(spark: SparkSession, root: str) -> DataFrame:
    """Store from when until when each state of each booking was valid."""
    target = new_work_dir(spark, "booking-history")
    add_to_history(spark, read_table(spark, root, "bookings"), target, 0)
    return read_history(spark, target)


def add_to_history(spark: SparkSession, changes: DataFrame, target: str, run: int, buckets: int = 64) -> None:
    """Add booking changes to the history stored at ``target``.

    A late change splits the stored span that it falls into; changes already
    stored have no effect. Only the buckets of the changed bookings are
    written. ``run`` grows with each call.
    """
    versions = changes.withColumnRenamed("changed_at", "valid_from").select(
        *HISTORY_STATE, F.lit(0).alias("version"), "valid_from", F.lit(None).cast("timestamp_ntz").alias("valid_to")
    )
    upsert_buckets(spark, versions, target, ["booking_id"], booking_spans, run, buckets)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    stored = read_buckets(spark, target)
    columns = [*HISTORY_STATE, "version", "valid_from", "valid_to"]
    return spark.createDataFrame([], HISTORY_SCHEMA) if stored is None else stored.select(*columns)


HISTORY_STATE = [c for c in TABLES["bookings"].fieldNames() if c != "changed_at"]
HISTORY_SCHEMA = StructType([
    *[TABLES["bookings"][c] for c in HISTORY_STATE],
    StructField("version", IntegerType()), StructField("valid_from", TimestampNTZType()), StructField("valid_to", TimestampNTZType()),
])

BOOKING_HISTORY_SQL = f"""
SELECT {", ".join(HISTORY_STATE)}, row_number() OVER w AS version, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY booking_id, changed_at) = 1)
WINDOW w AS (PARTITION BY booking_id ORDER BY changed_at)
"""


def rebuild_routes(spark: SparkSession, root: str) -> DataFrame:
    """Write the routes table and the runs with their new route, and return
    every run with its route and its end stations."""
    schedules, stops = (read_table(spark, root, n) for n in ("schedules", "stationvisit"))
    target = new_work_dir(spark, "routes")
    ends = run_ends(schedules, stops)
    create_table(spark, target, "routes", routes_of(ends))
    routes = read_table(spark, target, "routes")
    on_route = ends.join(routes, ENDS).select("schedule_id", "route_id")
    create_table(spark, target, "schedules", schedules.drop("route_id").join(on_route, "schedule_id", "left"))
    runs = read_table(spark, target, "schedules").select("schedule_id", "route_id")
    return runs.join(routes, "route_id", "left").select("schedule_id", "route_id", *ENDS)


REBUILD_ROUTES_SQL = """
WITH s AS (
  SELECT schedule_id, station_id, station_order,
    row_number() OVER (PARTITION BY schedule_id ORDER BY station_order, station_visit_id) AS i,
    row_number() OVER (PARTITION BY schedule_id ORDER BY station_order DESC, station_visit_id) AS j
  FROM stationvisit WHERE station_order IS NOT NULL
), e AS (
  SELECT r.schedule_id, a.station_id AS f, b.station_id AS t
  FROM schedules r JOIN s a ON a.schedule_id = r.schedule_id AND a.i = 1
  JOIN s b ON b.schedule_id = r.schedule_id AND b.j = 1
  WHERE a.station_order <> b.station_order AND a.station_id IS NOT NULL AND b.station_id IS NOT NULL
), n AS (
  SELECT f, t, row_number() OVER (ORDER BY f, t) AS route_id FROM (SELECT DISTINCT f, t FROM e)
)
SELECT r.schedule_id, n.route_id, n.f AS from_station_id, n.t AS to_station_id
FROM schedules r LEFT JOIN e USING (schedule_id) LEFT JOIN n USING (f, t)
"""


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the 21 tables of the database, load the delivered rows, and
    return what is stored: one row per table and column."""
    return created_columns(spark, root, new_work_dir(spark, "database"))


def created_columns(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Create under ``target`` every table that does not exist there yet, with
    the rows of ``root`` if it has that table; describe all of them."""
    described = []
    for name in (*TABLE_NAMES, *EMPTY_TABLES):
        stored = create_table(spark, target, name, read_table(spark, root, name) if name in TABLES else None)
        columns = [
            F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
            for i, f in enumerate(stored.schema.fields, start=1)
        ]
        described.append(
            stored.agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "rows", F.explode(F.array(*columns)).alias("c"))
            .select("table_name", "c.position", "c.column_name", "c.data_type", "rows")
        )
    return reduce(DataFrame.unionByName, described)


CREATE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {i} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    + (f"(SELECT count(*) FROM {name})" if name in TABLES else "0") + " AS rows"
    for name, schema in {**TABLES, **EMPTY_TABLES}.items()
    for i, f in enumerate(schema.fields, start=1)
)


def backup_increments(spark: SparkSession, root: str, first: str = "2025-10-01", last: str = "2025-10-07") -> DataFrame:
    """Back up the bookings at 03:00 on every day from ``first`` to ``last``,
    storing only the ranges of 100 ids in which something has changed."""
    bookings, target = read_table(spark, root, "bookings"), new_work_dir(spark, "increments")
    at, end = (dt.datetime.fromisoformat(f"{day} 03:00:00") for day in (first, last))
    before, written = None, []
    while at <= end:
        known = bookings.where(F.col("changed_at") <= F.lit(at).cast("timestamp_ntz"))
        if before is not None:  # only ranges with a change since then can differ
            ids = increments.key_range("booking_id", 100)
            moved = known.where(F.col("changed_at") > F.lit(before).cast("timestamp_ntz")).select(ids).distinct()
            known = known.withColumn("key_range", ids).join(moved, "key_range", "left_semi").drop("key_range")
        written.append(increments.back_up(spark, current_bookings(known), target, at, "booking_id", 100, partial=before is not None))
        before, at = at, at + dt.timedelta(days=1)
    return reduce(DataFrame.unionByName, written)


BACKUP_INCREMENTS_SQL = """
WITH nights AS (
  SELECT CAST(t AS TIMESTAMP) AS night FROM generate_series(TIMESTAMP '2025-10-01 03:00:00', TIMESTAMP '2025-10-07 03:00:00', INTERVAL 1 DAY) x(t)
), content AS (
  SELECT n.night, b.*, b.booking_id // 100 AS key_range FROM nights n JOIN (SELECT DISTINCT * FROM bookings) b ON b.changed_at <= n.night
  QUALIFY row_number() OVER (PARTITION BY n.night, b.booking_id ORDER BY b.changed_at DESC) = 1
)
SELECT strftime(night, 'db_backup_%Y-%m-%d_%H-%M-%S') AS snapshot, key_range, count(*) AS rows
FROM content GROUP BY night, key_range HAVING night = TIMESTAMP '2025-10-01 03:00:00' OR max(changed_at) > night - INTERVAL 1 DAY
"""


def build_ticket_facts(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """One wide row per ticket, stored for analysts. Tickets and current bookings
    are kept as tables in buckets of ``booking_id``, which later joins reuse; the
    more tickets there are, the more ``buckets``."""
    buckets = buckets or layout.buckets_for(read_table(spark, root, "bookedseats"))
    t = read_tables(spark, root, ("schedules", "trains", "seats", "carriages", "passengers", "prices"))
    base = new_work_dir(spark, "ticket-facts")
    run = base.rsplit("-", 1)[1]
    sold = layout.write_bucketed(tickets(read_table(spark, root, "bookedseats")), "booking_id", buckets, f"{base}/tickets", f"tickets_{run}")
    current = layout.write_bucketed(current_bookings(read_table(spark, root, "bookings")), "booking_id", buckets, f"{base}/bookings", f"bookings_{run}")
    ticket_facts(sold, current, **t).write.parquet(f"{base}/facts")
    return spark.read.parquet(f"{base}/facts")


BUILD_TICKET_FACTS_SQL = """
WITH cur AS (
  SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC) = 1
), t AS (
  SELECT t.*, b.* EXCLUDE (booking_id, payment_id, changed_at), r.train_id, tr.type_id, r.departure_time, c.carriage_class_id,
    coalesce(p.age_category_id, CASE WHEN p.date_of_birth IS NULL OR r.departure_time IS NULL THEN NULL
      WHEN date_sub('year', p.date_of_birth, CAST(r.departure_time AS DATE)) < 2 THEN 3
      WHEN date_sub('year', p.date_of_birth, CAST(r.departure_time AS DATE)) < 14 THEN 2
      WHEN date_sub('year', p.date_of_birth, CAST(r.departure_time AS DATE)) >= 60 THEN 5 ELSE 1 END) AS age_category_id
  FROM (SELECT DISTINCT * FROM bookedseats) t LEFT JOIN cur b USING (booking_id)
  LEFT JOIN schedules r USING (schedule_id) LEFT JOIN trains tr ON tr.train_id = r.train_id
  LEFT JOIN seats s ON s.seat_id = t.seat_id LEFT JOIN carriages c ON c.carriage_id = s.carriage_id
  LEFT JOIN passengers p ON p.passenger_id = t.passenger_id
), latest AS (
  SELECT * FROM prices QUALIFY row_number() OVER (PARTITION BY schedule_id, carriage_class_id, age_category_id ORDER BY price_id DESC) = 1
)
SELECT booked_seats_id, booking_id, passenger_id, seat_id, customer_id, status_id, booking_date, from_station_id, to_station_id, schedule_id,
  train_id, type_id, departure_time, carriage_class_id, age_category_id, price
FROM t LEFT JOIN latest USING (schedule_id, carriage_class_id, age_category_id)
"""

"""Jobs for the ticketing service's lookup queries, with their reference SQL.

Each job reads the tables it needs from ``root`` and calls the operator with
the service's default parameters. The ``*_SQL`` constants state the same
results in plain SQL over views named like the tables; the tests run them on
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import workload as wl
from railspark.sources.tables import read_table

# Current state of the booking feed, shared by the reference SQL of many jobs.
CURRENT_BOOKINGS_CTE = """cur AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC) = 1
)"""


def accounts_of_passenger(spark: SparkSession, root: str) -> DataFrame:
    return wl.accounts_of(read_table(spark, root, "accounts"), 123)


ACCOUNTS_OF_PASSENGER_SQL = "SELECT account_id FROM accounts WHERE passenger_id = 123"


def adult_passengers(spark: SparkSession, root: str) -> DataFrame:
    return wl.adults(read_table(spark, root, "passengers"), "2025-10-01", 18)


ADULT_PASSENGERS_SQL = """
SELECT passenger_id FROM passengers
WHERE date_of_birth IS NOT NULL AND date_of_birth <= DATE '2025-10-01'
  AND 2025 - year(date_of_birth)
      - CASE WHEN month(date_of_birth) > 10
               OR (month(date_of_birth) = 10 AND day(date_of_birth) > 1) THEN 1 ELSE 0 END >= 18
"""


def seats_per_carriage(spark: SparkSession, root: str) -> DataFrame:
    return wl.seats_per_carriage(
        read_table(spark, root, "trains"),
        read_table(spark, root, "carriages"),
        read_table(spark, root, "seats"),
    )


SEATS_PER_CARRIAGE_SQL = """
SELECT t.train_id, c.carriage_id, count(*) AS seat_count
FROM trains t JOIN carriages c ON c.train_id = t.train_id
JOIN seats s ON s.carriage_id = c.carriage_id
GROUP BY t.train_id, c.carriage_id
ORDER BY t.train_id, c.carriage_id
"""


def run_manifest(spark: SparkSession, root: str) -> DataFrame:
    return wl.run_manifest(
        read_table(spark, root, "bookings"),
        read_table(spark, root, "bookedseats"),
        read_table(spark, root, "passengers"),
        123,
    )


RUN_MANIFEST_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE},
t AS (SELECT DISTINCT * FROM bookedseats)
SELECT p.full_name
FROM cur b JOIN t ON t.booking_id = b.booking_id
JOIN passengers p ON p.passenger_id = t.passenger_id
WHERE b.schedule_id = 123
"""


def bookings_for_runs(spark: SparkSession, root: str) -> DataFrame:
    return wl.bookings_for(read_table(spark, root, "bookings"), (10, 20, 30, 40))


BOOKINGS_FOR_RUNS_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE}
SELECT booking_id, customer_id, from_station_id, to_station_id, booking_date, payment_id,
       status_id, schedule_id
FROM cur WHERE schedule_id IN (10, 20, 30, 40)
"""


def runs_of_train(spark: SparkSession, root: str) -> DataFrame:
    return wl.runs_of(read_table(spark, root, "schedules"), 5)


RUNS_OF_TRAIN_SQL = """
SELECT * FROM schedules WHERE train_id = 5 ORDER BY departure_time ASC NULLS LAST
"""


def departures_between(spark: SparkSession, root: str) -> DataFrame:
    return wl.departures(
        read_table(spark, root, "schedules"), "2025-01-01 00:00:00", "2025-10-01 00:00:00"
    )


DEPARTURES_BETWEEN_SQL = """
SELECT * FROM schedules
WHERE departure_time >= TIMESTAMP '2025-01-01 00:00:00'
  AND departure_time < TIMESTAMP '2025-10-01 00:00:00'
"""


def seat_taken(spark: SparkSession, root: str) -> DataFrame:
    return wl.seat_taken(
        read_table(spark, root, "bookings"), read_table(spark, root, "bookedseats"), 123, 100
    )


SEAT_TAKEN_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE}
SELECT 1 AS taken FROM (
  SELECT 1 FROM bookedseats s JOIN cur b ON b.booking_id = s.booking_id
  WHERE b.schedule_id = 123 AND s.seat_id = 100 LIMIT 1
)
"""

"""Jobs for the business reports, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import reports as rp
from railspark.plans.workload import CURRENT_BOOKINGS_CTE
from railspark.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def daily_bookings(spark: SparkSession, root: str) -> DataFrame:
    return rp.daily_bookings(*_t(spark, root, "bookings", "bookedseats"))


DAILY_BOOKINGS_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE},
t AS (SELECT booking_id, count(*) AS n FROM (SELECT DISTINCT * FROM bookedseats) GROUP BY 1)
SELECT booking_date, count(*) AS bookings, CAST(coalesce(sum(n), 0) AS BIGINT) AS tickets,
  count(*) FILTER (WHERE status_id = 1) AS paid,
  count(*) FILTER (WHERE status_id = 2) AS reserved,
  count(*) FILTER (WHERE status_id = 3) AS refunded,
  count(*) FILTER (WHERE status_id IN (4, 5)) AS lapsed
FROM cur LEFT JOIN t USING (booking_id)
GROUP BY booking_date
"""


def top_station_pairs(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_station_pairs(*_t(spark, root, "bookings", "bookedseats"), k=20)


TOP_STATION_PAIRS_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE},
c AS (
  SELECT b.from_station_id, b.to_station_id, count(*) AS tickets
  FROM (SELECT DISTINCT * FROM bookedseats) t JOIN cur b USING (booking_id)
  WHERE b.status_id IN (1, 2) AND b.from_station_id IS NOT NULL AND b.to_station_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY tickets DESC) AS INT) AS rank FROM c)
WHERE rank <= 20
"""


def busiest_stations(spark: SparkSession, root: str) -> DataFrame:
    return rp.busiest_stations(*_t(spark, root, "stationvisit", "stations"), k=10)


BUSIEST_STATIONS_SQL = """
WITH c AS (
  SELECT station_id, count(*) AS departures FROM stationvisit
  WHERE departure_time IS NOT NULL AND station_id IS NOT NULL GROUP BY 1
), r AS (SELECT *, CAST(rank() OVER (ORDER BY departures DESC) AS INT) AS rank FROM c)
SELECT r.station_id, s.name, r.departures, r.rank
FROM r LEFT JOIN stations s USING (station_id) WHERE r.rank <= 10
"""


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return rp.customer_spend(*_t(spark, root, "bookings", "payments"))


CUSTOMER_SPEND_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE},
p AS (SELECT * FROM cur WHERE status_id = 1 AND customer_id IS NOT NULL),
s AS (
  SELECT customer_id, sum(coalesce(amount, 0)) AS spent
  FROM (SELECT DISTINCT customer_id, payment_id FROM p WHERE payment_id IS NOT NULL)
  LEFT JOIN payments USING (payment_id) GROUP BY 1
)
SELECT customer_id, count(*) AS paid_bookings, CAST(coalesce(any_value(s.spent), 0) AS BIGINT) AS spent,
  min(booking_date) AS first_booking, max(booking_date) AS last_booking
FROM p LEFT JOIN s USING (customer_id) GROUP BY customer_id
"""


def booking_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return rp.booking_cohorts(read_table(spark, root, "bookings"))


BOOKING_COHORTS_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE},
a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', booking_date) AS DATE) AS month FROM cur
  WHERE customer_id IS NOT NULL AND booking_date IS NOT NULL
), c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1)
SELECT cohort_month,
  CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INT)
    AS month_offset,
  count(*) AS customers
FROM a JOIN c USING (customer_id) GROUP BY 1, 2
"""


def train_month_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rp.train_month_revenue(*_t(spark, root, "bookings", "payments", "schedules"))


TRAIN_MONTH_REVENUE_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE},
q AS (
  SELECT b.booking_id, b.payment_id, s.train_id, s.departure_time FROM cur b
  JOIN schedules s ON s.schedule_id = b.schedule_id
  WHERE b.status_id = 1 AND b.payment_id IS NOT NULL AND s.train_id IS NOT NULL
    AND s.departure_time IS NOT NULL
), o AS (SELECT payment_id, min(booking_id) AS booking_id FROM q GROUP BY 1),
m AS (SELECT o.booking_id, coalesce(p.amount, 0) AS money FROM o LEFT JOIN payments p USING (payment_id))
SELECT train_id, CAST(date_trunc('month', departure_time) AS DATE) AS month, count(*) AS bookings,
  CAST(coalesce(sum(money), 0) AS BIGINT) AS revenue
FROM q LEFT JOIN m USING (booking_id) GROUP BY 1, 2
"""

_LEAD_CTE = f"""{CURRENT_BOOKINGS_CTE},
l AS (
  SELECT b.*, t.type_id,
    date_diff('day', b.booking_date, CAST(s.departure_time AS DATE)) AS lead_days
  FROM cur b JOIN schedules s ON s.schedule_id = b.schedule_id
  LEFT JOIN trains t ON t.train_id = s.train_id
  WHERE b.status_id IS NOT NULL AND b.booking_date IS NOT NULL AND s.departure_time IS NOT NULL
)"""


def cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    return rp.cancellation_rates(*_t(spark, root, "bookings", "schedules", "trains"))


CANCELLATION_RATES_SQL = f"""
WITH {_LEAD_CTE}
SELECT type_id,
  CASE WHEN lead_days <= 0 THEN 'same_day' WHEN lead_days <= 7 THEN 'week'
       WHEN lead_days <= 30 THEN 'month' ELSE 'early' END AS lead_bucket,
  count(*) AS bookings, count(*) FILTER (WHERE status_id IN (3, 4, 5)) AS lost,
  count(*) FILTER (WHERE status_id IN (3, 4, 5)) / count(*) AS rate
FROM l GROUP BY 1, 2
"""


def lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return rp.lead_time_quantiles(*_t(spark, root, "bookings", "schedules", "trains"))


# Exact quantiles: the value at rank ceil(q * n) in ascending order.
LEAD_TIME_QUANTILES_SQL = f"""
WITH {_LEAD_CTE},
h AS (
  SELECT type_id, lead_days,
    row_number() OVER (PARTITION BY type_id ORDER BY lead_days) AS r,
    count(*) OVER (PARTITION BY type_id) AS n
  FROM l WHERE status_id IN (1, 2)
)
SELECT type_id, any_value(n) AS n,
  CAST(max(lead_days) FILTER (WHERE r = ceil(0.5 * n)) AS INT) AS p50,
  CAST(max(lead_days) FILTER (WHERE r = ceil(0.9 * n)) AS INT) AS p90
FROM h GROUP BY type_id
"""


def distinct_travellers_approx(spark: SparkSession, root: str) -> DataFrame:
    return rp.distinct_travellers_approx(*_t(spark, root, "bookedseats", "bookings", "schedules"))


# Exact distinct counts; the job's estimate must lie within 5 % of these.
DISTINCT_TRAVELLERS_EXACT_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE}
SELECT s.train_id, count(DISTINCT t.passenger_id) AS travellers
FROM bookedseats t JOIN cur b USING (booking_id)
JOIN schedules s ON s.schedule_id = b.schedule_id
WHERE b.status_id IN (1, 2) AND s.train_id IS NOT NULL
GROUP BY 1
"""


def payments_by_method(spark: SparkSession, root: str) -> DataFrame:
    return rp.payments_by_method(*_t(spark, root, "payments", "bookings"))


PAYMENTS_BY_METHOD_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE}
SELECT payment_method_id, count(*) AS payments, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
FROM payments WHERE payment_id IN (SELECT payment_id FROM cur WHERE payment_id IS NOT NULL)
GROUP BY 1
"""


def purchase_history(spark: SparkSession, root: str) -> DataFrame:
    return rp.purchase_history(*_t(spark, root, "bookings", "stations", "payments", "bookedseats"))


PURCHASE_HISTORY_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE},
tr AS (
  SELECT booking_id, list_sort(list(DISTINCT passenger_id)) AS travellers
  FROM bookedseats WHERE passenger_id IS NOT NULL GROUP BY 1
)
SELECT b.customer_id,
  CAST(row_number() OVER (PARTITION BY b.customer_id
       ORDER BY b.booking_date DESC NULLS LAST, b.booking_id DESC) AS INT) AS rank,
  b.booking_id, b.booking_date, f.name AS from_station, t.name AS to_station, b.status_id,
  p.amount, coalesce(tr.travellers, []) AS travellers
FROM cur b
LEFT JOIN stations f ON f.station_id = b.from_station_id
LEFT JOIN stations t ON t.station_id = b.to_station_id
LEFT JOIN payments p ON p.payment_id = b.payment_id
LEFT JOIN tr ON tr.booking_id = b.booking_id
WHERE b.customer_id IS NOT NULL
"""


def travel_history(spark: SparkSession, root: str) -> DataFrame:
    return rp.travel_history(*_t(spark, root, "bookedseats", "bookings", "schedules"))


TRAVEL_HISTORY_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE}
SELECT DISTINCT t.passenger_id, s.train_id, CAST(s.departure_time AS DATE) AS travel_date
FROM bookedseats t JOIN cur b USING (booking_id)
JOIN schedules s ON s.schedule_id = b.schedule_id
WHERE b.status_id = 1 AND s.departure_time < TIMESTAMP '2025-10-01 00:00:00'
  AND t.passenger_id IS NOT NULL AND s.train_id IS NOT NULL
"""


def run_load_factor(spark: SparkSession, root: str) -> DataFrame:
    return rp.run_load_factor(
        *_t(spark, root, "schedules", "bookings", "bookedseats", "carriages", "seats")
    )


RUN_LOAD_FACTOR_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE},
st AS (
  SELECT s.seat_id, c.train_id, coalesce(lower(trim(s.availability)) = 'blocked', false) AS blocked
  FROM seats s JOIN carriages c ON c.carriage_id = s.carriage_id WHERE c.train_id IS NOT NULL
), cap AS (SELECT train_id, count(*) AS capacity FROM st WHERE NOT blocked GROUP BY 1),
held AS (
  SELECT b.schedule_id, count(DISTINCT t.seat_id) AS held
  FROM bookedseats t JOIN cur b USING (booking_id)
  JOIN schedules r ON r.schedule_id = b.schedule_id
  JOIN st ON st.seat_id = t.seat_id AND st.train_id = r.train_id
  WHERE b.status_id IN (1, 2)
  GROUP BY 1
)
SELECT r.schedule_id, coalesce(cap.capacity, 0) AS capacity, coalesce(held.held, 0) AS held,
  CASE WHEN coalesce(cap.capacity, 0) > 0 THEN coalesce(held.held, 0) / cap.capacity END AS load
FROM schedules r LEFT JOIN cap ON cap.train_id = r.train_id
LEFT JOIN held ON held.schedule_id = r.schedule_id
"""


def booking_pace(spark: SparkSession, root: str) -> DataFrame:
    return rp.booking_pace(*_t(spark, root, "bookings", "bookedseats", "schedules", "trains"))


BOOKING_PACE_SQL = """
WITH versions AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY booking_id ORDER BY changed_at) AS until
  FROM (SELECT DISTINCT * FROM bookings)
), sold AS (
  SELECT booking_id, count(*) AS n FROM (SELECT DISTINCT * FROM bookedseats) GROUP BY 1
), days AS (
  SELECT r.schedule_id, t.type_id, CAST(d AS INT) AS days_before, r.departure_time - d * INTERVAL 1 DAY AS moment
  FROM schedules r LEFT JOIN trains t USING (train_id), range(91) x(d) WHERE r.departure_time IS NOT NULL
), held AS (
  SELECT d.schedule_id, d.days_before, sum(n) AS n FROM days d
  JOIN versions v ON v.schedule_id = d.schedule_id AND v.status_id IN (1, 2)
    AND v.changed_at <= d.moment AND (v.until IS NULL OR v.until > d.moment)
  JOIN sold USING (booking_id) GROUP BY 1, 2
)
SELECT type_id, days_before, count(*) AS runs, CAST(coalesce(sum(n), 0) AS BIGINT) AS held, coalesce(sum(n), 0) / count(*) AS per_run
FROM days LEFT JOIN held USING (schedule_id, days_before) GROUP BY 1, 2
"""

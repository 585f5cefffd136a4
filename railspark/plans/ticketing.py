"""Jobs for timetables, availability, fares, allocation and audits, with
their reference SQL (written as direct, unoptimised statements)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.operators import ids, seating
from railspark.operators import ticketing as tk
from railspark.plans.workload import CURRENT_BOOKINGS_CTE
from railspark.session import new_work_dir
from railspark.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# Stop-order span [lf, lt) of every leg of a current booking; legs whose
# stations cannot be found on the run span everything.
LEG_SPAN_CTE = f"""{CURRENT_BOOKINGS_CTE},
legs AS (
  SELECT DISTINCT schedule_id, from_station_id, to_station_id FROM cur
  WHERE schedule_id IS NOT NULL AND from_station_id IS NOT NULL AND to_station_id IS NOT NULL
), sa AS (
  SELECT l.*, (SELECT min(v.station_order) FROM stationvisit v
               WHERE v.schedule_id = l.schedule_id AND v.station_id = l.from_station_id) AS a
  FROM legs l
), sb AS (
  SELECT sa.*, (SELECT min(v.station_order) FROM stationvisit v
                WHERE v.schedule_id = sa.schedule_id AND v.station_id = sa.to_station_id
                  AND v.station_order > sa.a) AS b
  FROM sa
), span AS (
  SELECT schedule_id, from_station_id, to_station_id,
    CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN a ELSE 0 END AS lf,
    CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN b ELSE 2147483647 END AS lt
  FROM sb
), held AS (
  SELECT t.booked_seats_id, t.seat_id, b.schedule_id,
    coalesce(sp.lf, 0) AS c, coalesce(sp.lt, 2147483647) AS d
  FROM (SELECT DISTINCT * FROM bookedseats) t JOIN cur b USING (booking_id)
  LEFT JOIN span sp ON sp.schedule_id = b.schedule_id
    AND sp.from_station_id = b.from_station_id AND sp.to_station_id = b.to_station_id
  WHERE b.status_id IN (1, 2) AND b.schedule_id IS NOT NULL
)"""

RUN_SEATS_CTE = """run_seats AS (
  SELECT r.schedule_id, x.seat_id FROM schedules r
  JOIN carriages c ON c.train_id = r.train_id JOIN seats x ON x.carriage_id = c.carriage_id
  WHERE NOT coalesce(lower(trim(x.availability)) = 'blocked', false)
)"""


def timetable(spark: SparkSession, root: str) -> DataFrame:
    return tk.timetable(*_t(spark, root, "stationvisit", "stations"))


TIMETABLE_SQL = """
WITH o AS (
  SELECT v.*,
    row_number() OVER (PARTITION BY schedule_id ORDER BY station_order NULLS LAST, station_visit_id)
      AS stop_rank,
    lead(arrival_time) OVER (PARTITION BY schedule_id
                             ORDER BY station_order NULLS LAST, station_visit_id) AS next_arrival
  FROM stationvisit v
)
SELECT o.station_visit_id, o.schedule_id, CAST(o.stop_rank AS INT) AS stop_rank, o.station_id,
  s.name AS station_name, s.location, o.arrival_time, o.departure_time,
  CAST(trunc((epoch_us(o.departure_time) - epoch_us(o.arrival_time)) / 60e6) AS BIGINT)
    AS dwell_minutes,
  CAST(trunc((epoch_us(o.next_arrival) - epoch_us(o.departure_time)) / 60e6) AS BIGINT)
    AS next_minutes
FROM o LEFT JOIN stations s ON s.station_id = o.station_id
"""


def search_trips(spark: SparkSession, root: str) -> DataFrame:
    bookings, schedules, stationvisit = _t(spark, root, "bookings", "schedules", "stationvisit")
    return tk.search_trips(tk.trip_requests(bookings, schedules), stationvisit)


SEARCH_TRIPS_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE},
req AS (
  SELECT DISTINCT b.from_station_id AS origin_station_id, b.to_station_id AS destination_station_id,
    CAST(s.departure_time AS DATE) AS travel_date
  FROM cur b JOIN schedules s ON s.schedule_id = b.schedule_id
  WHERE b.from_station_id IS NOT NULL AND b.to_station_id IS NOT NULL
    AND s.departure_time IS NOT NULL
), board AS (
  SELECT r.*, o.schedule_id, o.station_order AS o, o.departure_time,
    (SELECT min(d.station_order) FROM stationvisit d WHERE d.schedule_id = o.schedule_id
       AND d.station_id = r.destination_station_id AND d.station_order > o.station_order) AS d_order
  FROM req r JOIN stationvisit o ON o.station_id = r.origin_station_id
   AND CAST(o.departure_time AS DATE) = r.travel_date
  WHERE o.station_order IS NOT NULL AND o.schedule_id IS NOT NULL
), best AS (
  SELECT origin_station_id, destination_station_id, travel_date, schedule_id,
    arg_min(struct_pack(o := o, d_order := d_order, departure_time := departure_time),
            struct_pack(t := departure_time, o := o)) AS b
  FROM board WHERE d_order IS NOT NULL
  GROUP BY ALL
)
SELECT origin_station_id, destination_station_id, travel_date, schedule_id,
  b.departure_time AS departure_time,
  (SELECT min(v.arrival_time) FROM stationvisit v WHERE v.schedule_id = best.schedule_id
     AND v.station_id = best.destination_station_id AND v.station_order = b.d_order) AS arrival_time
FROM best
"""


def free_seats_for_leg(spark: SparkSession, root: str) -> DataFrame:
    return tk.free_seats_for_leg(
        *_t(spark, root, "bookings", "bookedseats", "schedules", "stationvisit", "carriages", "seats")
    )


FREE_SEATS_FOR_LEG_SQL = f"""
WITH {LEG_SPAN_CTE}, {RUN_SEATS_CTE},
req AS (
  SELECT DISTINCT b.schedule_id, b.from_station_id, b.to_station_id, sp.lf AS a, sp.lt AS b
  FROM cur b JOIN span sp USING (schedule_id, from_station_id, to_station_id)
  WHERE b.status_id = 2
)
SELECT q.schedule_id, q.from_station_id, q.to_station_id,
  (SELECT count(*) FROM run_seats rs WHERE rs.schedule_id = q.schedule_id
     AND NOT EXISTS (SELECT 1 FROM held h WHERE h.schedule_id = rs.schedule_id
                     AND h.seat_id = rs.seat_id AND q.a < h.d AND h.c < q.b)) AS free_seats
FROM req q
"""


def offer_trips(spark: SparkSession, root: str) -> DataFrame:
    """What the service can offer for every trip that bookings asked for."""
    tables = _t(spark, root, "bookings", "bookedseats", "schedules", "stationvisit", "carriages", "seats", "prices")
    return tk.offer_trips(tk.trip_requests(tables[0], tables[2]), *tables)


OFFER_TRIPS_SQL = f"""
WITH {LEG_SPAN_CTE},
req AS (
  SELECT DISTINCT b.from_station_id AS f, b.to_station_id AS t, CAST(s.departure_time AS DATE) AS travel_date
  FROM cur b JOIN schedules s USING (schedule_id)
  WHERE b.from_station_id IS NOT NULL AND b.to_station_id IS NOT NULL AND s.departure_time IS NOT NULL
), trip AS (
  SELECT r.f, r.t, r.travel_date, o.schedule_id, o.station_order AS a, min(d.station_order) AS b
  FROM req r JOIN stationvisit o ON o.station_id = r.f AND CAST(o.departure_time AS DATE) = r.travel_date
  JOIN stationvisit d ON d.schedule_id = o.schedule_id AND d.station_id = r.t AND d.station_order > o.station_order
  GROUP BY r.f, r.t, r.travel_date, o.schedule_id, o.station_order, o.departure_time
  QUALIFY row_number() OVER (PARTITION BY r.f, r.t, r.travel_date, o.schedule_id
                             ORDER BY o.departure_time, o.station_order) = 1
), leg AS (
  SELECT DISTINCT schedule_id, a, b FROM trip
), free AS (
  SELECT l.schedule_id, l.a, l.b, c.carriage_class_id, count(*) AS free_seats
  FROM leg l JOIN schedules r USING (schedule_id) JOIN carriages c USING (train_id) JOIN seats x USING (carriage_id)
  WHERE NOT coalesce(lower(trim(x.availability)) = 'blocked', false)
    AND NOT EXISTS (SELECT 1 FROM held h WHERE h.schedule_id = l.schedule_id AND h.seat_id = x.seat_id
                    AND l.a < h.d AND h.c < l.b)
  GROUP BY ALL
), fare AS (
  SELECT * FROM prices WHERE age_category_id = 1
  QUALIFY row_number() OVER (PARTITION BY schedule_id, carriage_class_id ORDER BY price_id DESC) = 1
)
SELECT f AS origin_station_id, t AS destination_station_id, travel_date, schedule_id, free.carriage_class_id, free_seats, price
FROM trip JOIN free USING (schedule_id, a, b) LEFT JOIN fare USING (schedule_id, carriage_class_id)
"""


def leg_peak_load(spark: SparkSession, root: str) -> DataFrame:
    return tk.leg_peak_load(*_t(spark, root, "schedules", "stationvisit", "bookings", "bookedseats"))


LEG_PEAK_LOAD_SQL = f"""
WITH {LEG_SPAN_CTE},
seg AS (
  SELECT v.schedule_id, CAST(k.k AS INT) AS segment_order
  FROM (SELECT schedule_id, max(station_order) AS m FROM stationvisit
        WHERE schedule_id IN (SELECT schedule_id FROM schedules) GROUP BY 1) v,
       LATERAL (SELECT unnest(range(1, v.m)) AS k) k
), cnt AS (
  SELECT s.schedule_id, s.segment_order,
    (SELECT count(*) FROM held h WHERE h.schedule_id = s.schedule_id
       AND h.c <= s.segment_order AND s.segment_order < h.d) AS tickets
  FROM seg s
)
SELECT schedule_id, segment_order, tickets,
  tickets = max(tickets) OVER (PARTITION BY schedule_id) AS is_peak
FROM cnt
"""


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return tk.double_bookings(*_t(spark, root, "bookings", "bookedseats", "stationvisit"))


DOUBLE_BOOKINGS_SQL = f"""
WITH {LEG_SPAN_CTE}
SELECT x.schedule_id, x.seat_id, x.booked_seats_id AS ticket_a, y.booked_seats_id AS ticket_b
FROM held x JOIN held y ON x.schedule_id = y.schedule_id AND x.seat_id = y.seat_id
 AND x.booked_seats_id < y.booked_seats_id AND x.c < y.d AND y.c < x.d
"""


def train_composition(spark: SparkSession, root: str) -> DataFrame:
    return tk.train_composition(*_t(spark, root, "trains", "carriages", "seats"))


TRAIN_COMPOSITION_SQL = """
WITH c AS (
  SELECT c.train_id, c.carriage_class_id,
    (SELECT count(*) FROM seats s WHERE s.carriage_id = c.carriage_id) AS n
  FROM carriages c WHERE c.train_id IN (SELECT train_id FROM trains)
)
SELECT t.train_id, t.type_id, c.carriage_class_id, false AS is_total,
  count(*) AS carriages, CAST(sum(n) AS BIGINT) AS seats
FROM c JOIN trains t USING (train_id) GROUP BY t.train_id, t.type_id, c.carriage_class_id
UNION ALL
SELECT t.train_id, t.type_id, NULL, true,
  (SELECT count(*) FROM c WHERE c.train_id = t.train_id),
  CAST((SELECT coalesce(sum(n), 0) FROM c WHERE c.train_id = t.train_id) AS BIGINT)
FROM trains t
"""


def quote_fares(spark: SparkSession, root: str) -> DataFrame:
    return tk.quote_fares(
        *_t(spark, root, "bookedseats", "bookings", "seats", "carriages", "passengers",
            "schedules", "prices")
    )


QUOTE_FARES_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE},
t AS (
  SELECT t.booked_seats_id, b.schedule_id, c.carriage_class_id,
    coalesce(p.age_category_id,
      CASE WHEN p.date_of_birth IS NULL OR r.departure_time IS NULL THEN NULL
        ELSE (WITH y AS (SELECT year(r.departure_time) - year(p.date_of_birth)
                - CASE WHEN month(r.departure_time) < month(p.date_of_birth)
                         OR (month(r.departure_time) = month(p.date_of_birth)
                             AND day(r.departure_time) < day(p.date_of_birth)) THEN 1 ELSE 0 END AS y)
              SELECT CASE WHEN y < 2 THEN 3 WHEN y < 14 THEN 2 WHEN y >= 60 THEN 5 ELSE 1 END FROM y)
      END) AS age_category_id
  FROM (SELECT DISTINCT * FROM bookedseats) t
  LEFT JOIN cur b ON b.booking_id = t.booking_id
  LEFT JOIN seats s ON s.seat_id = t.seat_id
  LEFT JOIN carriages c ON c.carriage_id = s.carriage_id
  LEFT JOIN passengers p ON p.passenger_id = t.passenger_id
  LEFT JOIN schedules r ON r.schedule_id = b.schedule_id
), pr AS (
  SELECT schedule_id, carriage_class_id, age_category_id, arg_max_null(price, price_id) AS price
  FROM prices GROUP BY ALL
)
SELECT t.booked_seats_id, t.schedule_id, t.carriage_class_id, CAST(t.age_category_id AS INT)
  AS age_category_id, pr.price
FROM t LEFT JOIN pr USING (schedule_id, carriage_class_id, age_category_id)
"""


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    return tk.reconcile_payments(
        *_t(spark, root, "payments", "bookings", "bookedseats", "seats", "carriages", "passengers", "schedules", "prices")
    )


RECONCILE_PAYMENTS_SQL = f"""
WITH fares AS ({QUOTE_FARES_SQL}), {CURRENT_BOOKINGS_CTE},
paid AS (
  SELECT booking_id, payment_id FROM cur WHERE status_id = 1
), t AS (
  SELECT payment_id, count(*) AS tickets, count(*) - count(price) AS unpriced, coalesce(sum(price), 0)::BIGINT AS fares
  FROM paid JOIN (SELECT DISTINCT * FROM bookedseats) USING (booking_id) JOIN fares USING (booked_seats_id)
  GROUP BY payment_id
), n AS (SELECT payment_id, count(*) AS bookings FROM paid GROUP BY payment_id)
SELECT payment_id, bookings, coalesce(tickets, 0) AS tickets, coalesce(unpriced, 0) AS unpriced,
  coalesce(fares, 0) AS fares, amount,
  CASE WHEN coalesce(unpriced, 0) = 0 THEN amount - coalesce(fares, 0) END AS difference
FROM payments JOIN n USING (payment_id) LEFT JOIN t USING (payment_id)
"""


def audit_operations(spark: SparkSession, root: str) -> DataFrame:
    return tk.audit_operations(
        *_t(spark, root, "schedules", "bookings", "bookedseats", "seats", "carriages")
    )


AUDIT_OPERATIONS_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE}
SELECT 'arrives_before_departs' AS rule, schedule_id AS key_a, CAST(NULL AS BIGINT) AS key_b
FROM schedules WHERE arrival_time < departure_time
UNION ALL
SELECT 'overlapping_runs', a.schedule_id, b.schedule_id
FROM schedules a JOIN schedules b ON a.train_id = b.train_id AND a.schedule_id < b.schedule_id
WHERE a.departure_time <= a.arrival_time AND b.departure_time <= b.arrival_time
  AND a.departure_time <= b.arrival_time AND b.departure_time <= a.arrival_time
UNION ALL
SELECT 'seat_on_other_train', t.booked_seats_id, NULL
FROM (SELECT DISTINCT * FROM bookedseats) t JOIN cur b USING (booking_id)
JOIN schedules r ON r.schedule_id = b.schedule_id
JOIN seats s ON s.seat_id = t.seat_id JOIN carriages c ON c.carriage_id = s.carriage_id
WHERE c.train_id <> r.train_id
"""


def allocate_seats(spark: SparkSession, root: str) -> DataFrame:
    """Give reserved parties their seats and store these as new tickets."""
    b, s, sch, car, st = _t(spark, root, "bookings", "bookedseats", "schedules", "carriages", "seats")
    path = new_work_dir(spark, "allocation")
    tk.allocate_seats(b, s, sch, car, st).write.parquet(f"{path}/given")
    given = spark.read.parquet(f"{path}/given")
    store_tickets(s, given, f"{path}/bookedseats")
    return given


def store_tickets(bookedseats: DataFrame, given: DataFrame, path: str) -> DataFrame:
    """Append a ticket row for every seat given to the tickets under ``path``,
    with ids above those of ``bookedseats``; who travels is not known yet."""
    new = given.select("booking_id", F.lit(None).cast("long").alias("passenger_id"), "seat_id")
    order = [F.col("booking_id"), F.col("seat_id")]
    return ids.store_appended(bookedseats, new, "booked_seats_id", order, F.floor(F.col("booking_id") / 100_000), path)


ALLOCATE_SEATS_SQL = f"""
WITH {CURRENT_BOOKINGS_CTE}, {RUN_SEATS_CTE},
sizes AS (SELECT booking_id, count(*) AS size FROM (SELECT DISTINCT * FROM bookedseats) GROUP BY 1),
parties AS (
  SELECT b.booking_id, b.schedule_id, s.size,
    sum(s.size) OVER (PARTITION BY b.schedule_id ORDER BY b.changed_at, b.booking_id
                      ROWS UNBOUNDED PRECEDING) AS upto
  FROM cur b JOIN sizes s USING (booking_id)
  WHERE b.status_id = 2 AND b.schedule_id IS NOT NULL
), free AS (
  SELECT schedule_id, seat_id,
    row_number() OVER (PARTITION BY schedule_id ORDER BY seat_id) AS pos
  FROM run_seats rs
  WHERE NOT EXISTS (SELECT 1 FROM bookedseats t JOIN cur b USING (booking_id)
                    WHERE b.status_id = 1 AND b.schedule_id = rs.schedule_id
                      AND t.seat_id = rs.seat_id)
), cap AS (SELECT schedule_id, count(*) AS capacity FROM free GROUP BY 1)
SELECT p.booking_id, p.schedule_id, f.seat_id
FROM parties p JOIN cap USING (schedule_id)
JOIN free f ON f.schedule_id = p.schedule_id AND f.pos > p.upto - p.size AND f.pos <= p.upto
WHERE p.upto <= cap.capacity
"""


NOTIFY_CUT = "2025-06-01 00:00:00"


def notify_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Notifications between the state of the cut and now, for the accounts that
    subscribed to a run: runs that were sold out then and have seats now, and
    runs of which the first fare was listed only since. Fares that were never
    listed are not on sale."""
    b, s, sch, car, st, pr, listed, subscribed = _t(
        spark, root, "bookings", "bookedseats", "schedules", "carriages", "seats", "prices", "pricelistings", "subscriptions",
    )
    cut = F.lit(NOTIFY_CUT).cast("timestamp_ntz")
    on_sale = pr.join(listed.where("listed_at IS NOT NULL").groupBy("price_id").agg(F.min("listed_at").alias("listed_at")), "price_id")
    return tk.notify(
        tk.run_free_seats(b.where(F.col("changed_at") < cut), s, sch, car, st),
        tk.run_free_seats(b, s, sch, car, st),
        on_sale.where(F.col("listed_at") < cut),
        on_sale,
        subscribed.dropna(subset=["account_id", "schedule_id"]),
    )


def reseat_runs(spark: SparkSession, root: str) -> DataFrame:
    """Give every held ticket a seat for its leg and store the result, with the
    parties that found none in a table of their own."""
    bookings, bookedseats, *rest = _t(spark, root, "bookings", "bookedseats", "schedules", "stationvisit", "carriages", "seats")
    base = new_work_dir(spark, "reseated")
    held = tk.held_tickets(tk.current_bookings(bookings), tk.tickets(bookedseats))
    seating.reseat(held, *rest).write.parquet(f"{base}/tickets")
    stored = spark.read.parquet(f"{base}/tickets")
    stored.where("NOT seated").groupBy("schedule_id", "booking_id").agg(F.count(F.lit(1)).alias("tickets")).write.parquet(f"{base}/left_out")
    return stored.drop("booking_id")

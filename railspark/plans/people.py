"""Jobs for passenger identity, account sign-ups and network reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.operators import identity, ids, network
from railspark.schema import TABLES
from railspark.session import new_work_dir
from railspark.sources.tables import read_table


def duplicate_passengers(spark: SparkSession, root: str) -> DataFrame:
    return identity.duplicate_passengers(read_table(spark, root, "passengers"))


DUPLICATE_PASSENGERS_SQL = """
WITH k AS (
  SELECT passenger_id, date_of_birth,
    lower(regexp_replace(regexp_replace(full_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS nk
  FROM passengers WHERE full_name IS NOT NULL AND date_of_birth IS NOT NULL
), g AS (
  SELECT nk, date_of_birth, min(passenger_id) AS group_id, count(*) AS size
  FROM k GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT k.passenger_id, g.group_id, g.size FROM k JOIN g USING (nk, date_of_birth)
"""


def import_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Load the records taken at ticket counters into a stored passengers table."""
    path = new_work_dir(spark, "passenger-imports")
    read_table(spark, root, "passengers").write.parquet(f"{path}/passengers")
    return store_imports(read_table(spark, root, "passengerimports"), f"{path}/passengers", f"{path}/first")


def store_imports(imports: DataFrame, passengers_path: str, path: str) -> DataFrame:
    """Add the new people among ``imports`` to the passengers table stored at
    ``passengers_path``, with the values of their first import. Decisions and
    rejected records are written under ``path``; the decisions are returned.
    Importing the same records again adds nobody."""
    spark = imports.sparkSession
    stored = spark.read.schema(TABLES["passengers"]).parquet(passengers_path)
    identity.match_imports(imports, stored).write.parquet(f"{path}/decisions")
    decided = spark.read.parquet(f"{path}/decisions")
    rejected = decided.where("outcome = 'rejected'").select("import_id")
    imports.join(rejected, "import_id", "left_semi").write.parquet(f"{path}/rejected")
    first = decided.where("outcome = 'new'").groupBy("passenger_id").agg(F.min("import_id").alias("import_id"))
    imports.join(first, "import_id").select(*TABLES["passengers"].fieldNames()).write.mode("append").parquet(passengers_path)
    return decided


IMPORT_PASSENGERS_SQL = """
WITH k AS (
  SELECT import_id, date_of_birth,
    lower(regexp_replace(regexp_replace(full_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS nk
  FROM passengerimports
), p AS (
  SELECT date_of_birth, min(passenger_id) AS passenger_id,
    lower(regexp_replace(regexp_replace(full_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS nk
  FROM passengers GROUP BY ALL
), n AS (
  SELECT nk, date_of_birth,
    (SELECT max(passenger_id) FROM passengers) + row_number() OVER (ORDER BY min(import_id)) AS passenger_id
  FROM k ANTI JOIN p USING (nk, date_of_birth) WHERE nk <> '' AND date_of_birth IS NOT NULL GROUP BY ALL
)
SELECT k.import_id, CASE WHEN k.nk <> '' THEN coalesce(p.passenger_id, n.passenger_id) END AS passenger_id,
  CASE WHEN k.nk IS NULL OR k.nk = '' OR k.date_of_birth IS NULL THEN 'rejected'
       WHEN p.passenger_id IS NOT NULL THEN 'existing' ELSE 'new' END AS outcome
FROM k LEFT JOIN p USING (nk, date_of_birth) LEFT JOIN n USING (nk, date_of_birth)
"""


def contact_clusters(spark: SparkSession, root: str) -> DataFrame:
    return identity.contact_clusters(read_table(spark, root, "accounts"))


def register_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Decide the sign-ups and store the accepted ones as new accounts."""
    signups = read_table(spark, root, "accounts")
    path = new_work_dir(spark, "sign-ups")
    identity.register_accounts(signups).write.parquet(f"{path}/decisions")
    decided = spark.read.parquet(f"{path}/decisions")
    store_accounts(signups, decided, f"{path}/accounts")
    return decided


def store_accounts(signups: DataFrame, decided: DataFrame, path: str) -> DataFrame:
    """Append the accepted sign-ups to the accounts under ``path``, in the order
    they came in, with ids above those of all sign-ups."""
    accepted = signups.join(decided.where("accepted").select("account_id"), "account_id", "left_semi")
    new = accepted.withColumnRenamed("account_id", "signup_id")
    piece = F.floor(F.col("signup_id") / 100_000)
    return ids.store_appended(signups, new, "account_id", [F.col("signup_id")], piece, path)


def earliest_arrival(spark: SparkSession, root: str) -> DataFrame:
    return network.earliest_arrival(
        read_table(spark, root, "stationvisit"), 1, "2025-01-01 00:00:00", 48
    )


def stations_within_changes(spark: SparkSession, root: str) -> DataFrame:
    return network.stations_within_changes(read_table(spark, root, "stationvisit"), 1, 3)


STATIONS_WITHIN_CHANGES_SQL = """
WITH RECURSIVE s AS (
  SELECT schedule_id, station_id, station_order AS o FROM stationvisit
  WHERE schedule_id IS NOT NULL AND station_id IS NOT NULL AND station_order IS NOT NULL
), bfs(station_id, runs) AS (
  SELECT CAST(1 AS BIGINT), 0
  UNION ALL
  SELECT DISTINCT b.station_id, r.runs + 1
  FROM bfs r JOIN s a ON a.station_id = r.station_id
  JOIN s b ON b.schedule_id = a.schedule_id AND b.o > a.o
  WHERE r.runs < 3
)
SELECT station_id, CAST(min(runs) AS INT) AS runs FROM bfs GROUP BY 1
HAVING min(runs) > 0
"""

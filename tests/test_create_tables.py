from railspark.plans import storage as plans
from railspark.schema import TABLES
from railspark.sources.tables import create_table
from tests.compare import assert_same_rows


def test_create_tables(spark, root, con):
    assert assert_same_rows(plans.create_tables(spark, root), con, plans.CREATE_TABLES_SQL) > 0


def test_creating_again_changes_nothing(spark, root, tmp_path):
    first = sorted(plans.created_columns(spark, root, str(tmp_path)).collect())
    assert sorted(plans.created_columns(spark, root, str(tmp_path)).collect()) == first


def test_create_table_keeps_an_existing_table(spark, tmp_path):
    root = str(tmp_path)
    first = spark.createDataFrame([(1, "Central", "Moscow")], "a long, b string, c string").toDF(
        "station_id", "name", "location")
    assert create_table(spark, root, "Stations", first).count() == 1
    again = spark.createDataFrame([(2, "North", "Omsk"), (3, "South", "Ufa")],
                                  "station_id int, name string, location string")
    kept = create_table(spark, root, "stations", again)
    assert [r.station_id for r in kept.collect()] == [1]
    assert kept.schema == TABLES["stations"]
    empty = create_table(spark, root, "payments")
    assert empty.count() == 0 and empty.schema == TABLES["payments"]

import pytest
from pyspark.sql import functions as F

from railspark.operators import integrity as ig
from railspark.plans import integrity as plans
from tests.compare import assert_same_rows, sql_rows

CASES = [
    ("check_primary_keys", plans.CHECK_PRIMARY_KEYS_SQL),
    ("check_foreign_keys", plans.CHECK_FOREIGN_KEYS_SQL),
    ("check_value_lengths", plans.CHECK_VALUE_LENGTHS_SQL),
    ("validate_constraints", plans.VALIDATE_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, con, name, sql):
    n = assert_same_rows(getattr(plans, name)(spark, root), con, sql)
    assert n > 0 or name == "check_foreign_keys"


def test_ingest_tables_counts(spark, root, con):
    got = {r.table_name: r for r in plans.ingest_tables(spark, root).collect()}
    _, exp = sql_rows(con, plans.kept_counts_sql())
    assert set(got) == {t for t, _, _ in exp}
    _, bad = sql_rows(con, "SELECT table_name, count(DISTINCT row_key) FROM ("
                      + plans.VALIDATE_CONSTRAINTS_SQL + ") GROUP BY 1")
    bad = dict(bad)
    for t, read, kept in exp:
        g = got[t]
        assert (g.rows_read, g.rows_kept) == (read, kept), t
        assert g.rows_accepted + g.rows_rejected == g.rows_kept
        assert g.rows_rejected >= bad.get(t, 0) > 0 or bad.get(t, 0) == 0


def test_injected_faults_found_exactly(spark):
    # made-up rows with one fault of each kind
    trains = spark.createDataFrame(
        [(1, 1, 10, "a"), (2, 1, 11, "x" * 256), (2, 2, 12, None), (3, None, None, None)],
        "train_id long, type_id int, number int, name string")
    carriages = spark.createDataFrame(
        [(10, 1, 1, 1), (11, 99, 1, 1), (12, None, 1, 1)],
        "carriage_id long, train_id long, number int, carriage_class_id int")
    out = ig.validate_constraints({"trains": trains, "carriages": carriages})
    rows = {(r.table_name, r.rule, r.row_key) for r in out.collect()}
    assert rows == {
        ("trains", "primary_key", 2),
        ("trains", "length:name", 2),
        ("carriages", "foreign_key:train_id", 11),
    }
    v = ig.validate({"trains": trains, "carriages": carriages})
    acc, rej = v["carriages"]
    assert acc.count() == 2 and rej.count() == 1


def test_foreign_keys_stream_child_rows_past_the_parents(spark):
    trains = spark.range(1, 4).selectExpr("id AS train_id")
    # most rows name one train; some come twice, one names none, two trains are missing
    carriages = spark.createDataFrame(
        [(i, 1) for i in range(50)] + [(60, 7), (60, 7), (60, 8), (61, 7), (62, None), (None, 7), (None, 7)],
        "carriage_id long, train_id long")
    out = ig.check_foreign_keys({"trains": trains, "carriages": carriages})
    got = sorted(((r.row_key, r.value) for r in out.collect()), key=str)
    assert got == [(60, 7), (60, 8), (61, 7), (None, 7)]
    # below the join nothing sorts or groups, so no task gathers child rows
    plan = out._jdf.queryExecution().sparkPlan().toString()
    join = plan.index("ShuffledHashJoin")
    assert "LeftAnti, BuildRight" in plan[join:]
    assert "Aggregate" not in plan[join:] and "SortMergeJoin" not in plan


def test_batch_validation_judges_only_the_batch(spark):
    trains = spark.createDataFrame([(1, 1, 1, "a")], "train_id long, type_id int, number int, name string")
    batch = spark.createDataFrame([(1, 2, 2, "b"), (2, 2, 2, "c")],
                                  "train_id long, type_id int, number int, name string")
    acc, rej = ig.validate({"trains": trains}, {"trains": batch})["trains"]
    assert [r.train_id for r in acc.collect()] == [2]
    assert [r.failed_rules for r in rej.collect()] == [["primary_key"]]


def test_review_stars_null_passes(spark):
    reviews = spark.createDataFrame([(1, 0), (2, 1), (3, 5), (4, 6), (5, None)],
                                    "review_id long, stars int")
    assert {r.review_id for r in ig.check_review_stars(reviews).collect()} == {1, 4}

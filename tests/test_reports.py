import pytest

from railspark.plans import reports as plans
from tests.compare import assert_same_rows, spark_rows, sql_rows

CASES = [
    ("daily_bookings", plans.DAILY_BOOKINGS_SQL),
    ("top_station_pairs", plans.TOP_STATION_PAIRS_SQL),
    ("busiest_stations", plans.BUSIEST_STATIONS_SQL),
    ("customer_spend", plans.CUSTOMER_SPEND_SQL),
    ("booking_cohorts", plans.BOOKING_COHORTS_SQL),
    ("train_month_revenue", plans.TRAIN_MONTH_REVENUE_SQL),
    ("cancellation_rates", plans.CANCELLATION_RATES_SQL),
    ("payments_by_method", plans.PAYMENTS_BY_METHOD_SQL),
    ("purchase_history", plans.PURCHASE_HISTORY_SQL),
    ("travel_history", plans.TRAVEL_HISTORY_SQL),
    ("run_load_factor", plans.RUN_LOAD_FACTOR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, con, name, sql):
    n = assert_same_rows(getattr(plans, name)(spark, root), con, sql)
    assert n > 0


def test_lead_time_quantiles_within_rank_error(spark, root, con):
    got = {r[0]: r for r in spark_rows(plans.lead_time_quantiles(spark, root))}
    _, exp = sql_rows(con, plans.LEAD_TIME_QUANTILES_SQL)
    assert len(got) == len(exp)
    for type_id, n, p50, p90 in exp:
        g = got[type_id]
        assert g[1] == n
        # values may differ only where the sorted list is flat within 1 % of n
        lead = [r[0] for r in con.execute(
            "WITH " + plans._LEAD_CTE + " SELECT lead_days FROM l WHERE status_id IN (1, 2) "
            "AND type_id IS NOT DISTINCT FROM ? ORDER BY lead_days", [type_id]).fetchall()]
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, g[2]), (0.9, g[3])):
            import math
            k = math.ceil(q * n) - 1
            window = lead[max(0, k - tol): k + tol + 1]
            assert window[0] <= v <= window[-1]


def test_distinct_travellers_within_five_percent(spark, root, con):
    got = dict(spark_rows(plans.distinct_travellers_approx(spark, root)))
    _, exp = sql_rows(con, plans.DISTINCT_TRAVELLERS_EXACT_SQL)
    assert len(got) == len(exp) > 0
    for train_id, exact in exp:
        assert abs(got[train_id] - exact) <= 0.05 * exact


def test_purchase_history_rank_is_dense_per_customer(spark, root):
    rows = plans.purchase_history(spark, root).select("customer_id", "rank").collect()
    by = {}
    for c, r in rows:
        by.setdefault(c, []).append(r)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by.values())

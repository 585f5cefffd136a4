"""Every job that has reference SQL, run on the small tables that hold NULLs,
repeated rows and repeated keys, and compared with the SQL on DuckDB."""

import pytest

from railspark.plans import integrity, reports, storage, ticketing, workload
from tests import test_integrity, test_reports, test_storage, test_ticketing, test_workload
from tests.compare import assert_same_rows, duck

MODULES = (
    (workload, test_workload.CASES),
    (reports, test_reports.CASES),
    (ticketing, test_ticketing.CASES),
    (integrity, test_integrity.CASES),
    (storage, test_storage.CASES),
)
CASES = [(module, name, sql) for module, cases in MODULES for name, sql in cases]


@pytest.fixture(scope="module")
def odd_con(odd_root):
    return duck(odd_root)


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_odd_rows_match_sql(spark, odd_root, odd_con, module, name, sql):
    assert_same_rows(getattr(module, name)(spark, odd_root), odd_con, sql)

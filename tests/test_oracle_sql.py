"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

from pathlib import Path

import pytest

from runaudit.plans import jobs
from tests.compare import assert_same

SQL_FILES = {p.stem: (p, jobs) for p in (Path(jobs.__file__).parent / "sql").glob("*.sql")}
CASES = sorted(SQL_FILES)


@pytest.fixture(scope="module")
def isolated_store(spark, tmp_path_factory):
    spark.conf.set("runaudit.store.dir", str(tmp_path_factory.mktemp("store")))
    yield
    spark.conf.unset("runaudit.store.dir")


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, sf001, isolated_store, name):
    path, module = SQL_FILES[name]
    df = getattr(module, name)(spark, sf001)
    assert_same(df, path.read_text(), sf001)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql_on_odd_rows(spark, odd, isolated_store, name):
    """The same on the small tables with NULLs, repeated rows and repeated keys."""
    path, module = SQL_FILES[name]
    assert_same(getattr(module, name)(spark, odd), path.read_text(), odd)

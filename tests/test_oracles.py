"""Each job with reference SQL returns the same rows as that SQL on the same tables."""

import pytest

from supplycast.plans.catalog import JOBS, KEYS
from supplycast.plans.oracles import reference_sql
from tests.frames import assert_same, duck

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, mid_dir, name):
    expected = duck(mid_dir, SQL[name])
    actual = JOBS[name](spark, mid_dir).toPandas()
    assert_same(actual, expected, KEYS[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    expected = duck(odd_dir, SQL[name])
    actual = JOBS[name](spark, odd_dir).toPandas()
    assert_same(actual, expected, KEYS[name])

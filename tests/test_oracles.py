"""Each job with SQL stating its result returns exactly the rows of that SQL."""

import pytest

from tests.compare import diff, duck_rows, spark_rows
from zoneflow import jobs
from zoneflow.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_its_sql(spark, data_dir, name, scale):
    root = data_dir / scale
    got = spark_rows(getattr(jobs, name)(spark, str(root)))
    expected = duck_rows(ORACLES[name], root)
    assert got == expected, diff(expected, got)


# Jobs that migrate stop on the odd tables (a current row lacks its decree date), which SQL cannot state.
@pytest.mark.parametrize("name", sorted(n for n in ORACLES if "migrat" not in n))
def test_job_matches_its_sql_on_odd_rows(spark, data_dir, name):
    root = data_dir / "odd"
    got = spark_rows(getattr(jobs, name)(spark, str(root)))
    expected = duck_rows(ORACLES[name], root)
    assert got == expected, diff(expected, got)

"""Every job with expected SQL returns the same rows as DuckDB at sf0.01."""

import pytest

from hearthbook.plans import daily, imports, maintenance, reports
from hearthbook.plans.sql import expected_names, expected_sql
from hearthbook.streaming import jobs as streams
from tests.compare import duck_rows, same_rows

MODULES = [reports, imports, maintenance, daily, streams]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", expected_names())
def test_job_matches_expected_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    cols, ref = duck_rows(sf001, expected_sql(name))
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = [tuple(r) for r in df.collect()]
    problem = same_rows(got, ref)
    assert problem is None, problem

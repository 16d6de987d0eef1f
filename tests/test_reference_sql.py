"""Every job that has reference SQL returns the same rows as the SQL, on two inputs."""

import pytest

from storelens.plans.catalog import JOBS
from storelens.plans.reference_sql import available, reference_sql
from tests.compare import assert_same, duck

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), duck(sf001), reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), duck(odd), reference_sql(name))


def test_report_order(spark, sf001):
    """The channel report is ranked by rate, then source and medium."""
    assert_same(JOBS["channel_conversion_report"](spark, sf001), duck(sf001), reference_sql("channel_conversion_report"), ordered=True)

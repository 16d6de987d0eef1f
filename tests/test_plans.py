"""Plan checks: built-in expressions only, time bounds in the scan, one session shuffle per funnel."""

import re

from storelens.plans.catalog import JOBS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(spark, name, data_dir) -> list[str]:
    """Shuffles of a job's plan from the scan up, without those that only repeat another."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(JOBS[name](spark, data_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return [re.sub(r"#\d+L?", "", ln[ln.index("Exchange ") :]) for ln in reversed(plan.splitlines()) if re.search(r"- Exchange (hash|Single)", ln)]


def test_funnel_shuffles_events_once_by_session_and_slice(spark, sf001):
    """What follows are one row per slice and one per task."""
    by_slice, by_session, total = _exchanges(spark, "closed_funnel", sf001)
    assert "hashpartitioning(user_pseudo_id, ga_session_id, _slice, " in by_slice
    assert "hashpartitioning(user_pseudo_id, ga_session_id, 8" in by_session and "SinglePartition" in total


def _formatted(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_funnel_name_filter_pushed(spark, sf001):
    text = _formatted(spark, JOBS["closed_funnel"](spark, sf001))
    pushed = [ln for ln in text.splitlines() if ln.startswith("PushedFilters")]
    assert pushed and "In(event_name" in pushed[0] and "GreaterThanOrEqual(event_timestamp" in pushed[0]


def test_column_pruning_reaches_the_scan(spark, sf001):
    text = _formatted(spark, JOBS["channel_session_counts"](spark, sf001))
    schema = [ln for ln in text.splitlines() if ln.startswith("ReadSchema")][0]
    assert "items" not in schema and "ecommerce" not in schema and "geo" not in schema


def test_copy_removal_shares_the_exchange_of_the_page_table(spark, sf001):
    """The page table removes exact copies and numbers pages with one shuffle of the raw rows; the other holds one row per slice."""
    exchanges = _exchanges(spark, "page_sequence", sf001)
    assert sum("hashpartitioning(user_pseudo_id, _ga_session_id, _slice, " in e for e in exchanges) == 1
    assert sum("hashpartitioning(user_pseudo_id, ga_session_id, 8" in e for e in exchanges) == 1 and len(exchanges) == 2

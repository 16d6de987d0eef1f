"""Unusual days planted among made-up daily sessions."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from storelens.operators.anomalies import daily_measures, moving_segments, unusual_days

START = date(2020, 11, 1)


def _found(spark, rows):
    measures = {"sessions": (F.lit(True), None), "view_rate": (F.col("viewed"), F.lit(True))}
    sessions = spark.createDataFrame(rows, "local_date date, device string, viewed boolean")
    daily = daily_measures(sessions, measures, {"device": F.col("device")})
    alerts = unusual_days(daily, measures)
    moved = {(r["local_date"], r["measure"]): (r["segment"], r["contribution"]) for r in moving_segments(daily, alerts).collect()}
    return {(r["local_date"], r["measure"]): r for r in alerts.collect()}, moved


def _day(n, mobile=100, desktop=100, mobile_views=50):
    day = START + timedelta(days=n)
    return [(day, "mobile", i < mobile_views) for i in range(mobile)] + [(day, "desktop", i < 50) for i in range(desktop)]


def test_planted_days_are_flagged_with_their_segment(spark):
    plain, outage, broken, rush = range(30), 20, 24, 28
    rows = [r for n in plain if n != outage for r in _day(n, desktop=400 if n == rush else 100 + n % 3, mobile_views=0 if n == broken else 50)]
    alerts, moved = _found(spark, rows)
    day = {n: START + timedelta(days=n) for n in (outage, broken, rush)}
    assert set(alerts) == {(day[outage], "sessions"), (day[broken], "view_rate"), (day[rush], "sessions"), (day[rush], "view_rate")}
    assert alerts[day[outage], "sessions"]["value"] == 0 and alerts[day[broken], "view_rate"]["value"] < alerts[day[broken], "view_rate"]["low"]
    assert moved[day[broken], "view_rate"][0] == "mobile" and moved[day[rush], "sessions"][0] == "desktop"
    assert moved[day[rush], "sessions"][1] > 290


def test_segments_make_up_the_whole_change(spark):
    """With a single device, its contribution is the difference to the pooled rate of the days before."""
    rows = [r for n in range(10) for r in _day(n, desktop=0, mobile_views=5 if n == 9 else 50)]
    alerts, moved = _found(spark, rows)
    assert list(alerts) == [(START + timedelta(days=9), "view_rate")]
    assert abs(next(iter(moved.values()))[1] - (0.05 - 0.5)) < 1e-12


def test_no_sessions_give_no_alerts(spark):
    assert _found(spark, []) == ({}, {})

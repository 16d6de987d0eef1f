"""Retention from stored daily starts, the survival curve and the stratified comparison. Browsers and sessions are made up."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from storelens.operators.stratified import stratified_comparison
from storelens.operators.survival import survival_curve
from storelens.plans.retention import retention_by_week_start, store_session_starts, stored_retention
from tests.rows import T0, event, frame


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_deliveries_in_any_order(spark, tmp_path):
    """Late, repeated and stopped deliveries leave what one batch job finds."""
    rng = random.Random(1)
    rows = [event(f"u{rng.randrange(20)}", rng.randrange(60), "session_start", T0 + timedelta(hours=rng.randrange(900))) for _ in range(300)]
    for r in rng.sample(rows, 40):
        r["event_date"] = f"{date(2020, 11, 5) + timedelta(days=rng.randrange(40)):%Y%m%d}"
    frame(spark, rows).write.parquet(str(tmp_path / "ga_events.parquet"))
    days = sorted({r["event_date"] for r in rows})
    for day in days:
        frame(spark, [r for r in rows if r["event_date"] == day]).coalesce(1).write.parquet(str(tmp_path / f"events_{day}"))
    rng.shuffle(days)
    root = str(tmp_path / "starts")
    for part in (days[:20], days[10:30], days[30:], days[:1]):
        store_session_starts(spark, [str(tmp_path / f"events_{d}") for d in part], root)
    want = _rows(retention_by_week_start(spark, str(tmp_path)))
    assert _rows(stored_retention(spark, root)) == want and len({r[0] for r in want}) == 7


def test_a_late_start_moves_the_cohort(spark, tmp_path):
    root = str(tmp_path / "starts")

    def deliver(day, at):
        frame(spark, [{**event("u", at.day, "session_start", at), "event_date": day}]).write.parquet(str(tmp_path / f"events_{day}"))
        store_session_starts(spark, [str(tmp_path / f"events_{day}")], root)
        found = stored_retention(spark, root).where("week_start = 'Sunday' and retained_users > 0")
        return [(str(r["cohort"]), r["period"], r["sessions"]) for r in found.orderBy("period").collect()]

    assert deliver("20201111", T0 + timedelta(days=8)) == [("2020-11-08", 0, 1)]
    assert deliver("20201113", T0 + timedelta(days=5)) == [("2020-11-01", 0, 1), ("2020-11-01", 1, 1)]


def test_survival_by_hand(spark):
    """Five browsers: two return after one day and one after three; one is lost sight of on day one, one on day four."""
    spells = spark.createDataFrame([(1, True), (1, True), (3, True), (1, False), (4, False)], "days int, returned boolean")
    want = [(0, 5, 0, 0, 1.0), (1, 5, 2, 1, 0.6), (2, 2, 0, 0, 0.6), (3, 2, 1, 0, 0.3), (4, 1, 0, 1, 0.3)]
    found = [tuple(r) for r in survival_curve(spells).orderBy("day").collect()]
    assert [r[:4] for r in found] == [r[:4] for r in want]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in want])
    assert survival_curve(spells.limit(0)).count() == 0


def test_stratified_comparison_by_hand(spark):
    """Phones view less in both systems; the systems themselves do not differ once the device is equal."""
    counts = {("phone", "x"): (10, 30), ("phone", "y"): (5, 15), ("desktop", "x"): (10, 10), ("desktop", "y"): (30, 30), ("tv", None): (1, 1)}
    rows = [(d, o, i < with_view) for (d, o), (with_view, without) in counts.items() for i in range(with_view + without)]
    sessions = spark.createDataFrame(rows, "device string, os string, viewed boolean")
    found = {(r["dimension"], r["device"], r["os"]): r for r in stratified_comparison(sessions, {"device": ["device"], "os": ["os"]}, F.col("viewed")).collect()}
    phone = found["device", "phone", None]
    up, down = 10 * 10 / 60 + 5 * 30 / 80, 30 * 10 / 60 + 15 * 30 / 80
    excess = 10 - 40 * 20 / 60 + 5 - 20 * 35 / 80
    spread = 40 * 20 * 20 * 40 / (60**2 * 59) + 20 * 60 * 35 * 45 / (80**2 * 79)
    assert (phone["sessions"], phone["view_rate"], phone["compared_sessions"]) == (60, 0.25, 60)
    assert (phone["odds_ratio"], phone["chi2"]) == pytest.approx((up / down, excess**2 / spread))
    assert found["os", None, "x"]["odds_ratio"] == pytest.approx(1) and found["os", None, "x"]["chi2"] == pytest.approx(0)
    alone = found["device", "tv", None]
    assert (alone["compared_sessions"], alone["odds_ratio"], alone["chi2"]) == (0, None, None)

"""Jobs on a hand-built export of eight sessions (made-up browsers u1..u5)."""

import pytest

from storelens.plans.catalog import JOBS
from tests.rows import frame, session

SESSIONS = [
    ("u1", 1, 0, "S H C V A P"),   # the whole funnel
    ("u2", 2, 0, "S H H H"),       # repeating HOME
    ("u3", 3, 1, "S C H C"),       # returning from CATEGORY
    ("u1", 4, 8, "S A V P"),       # out of order: stops at view_item
    ("u4", 5, 8, "V A P"),         # no start: never enters
    ("u2", 6, 15, "S"),            # no URL; a return after a skipped week
    ("u5", 7, 9, "S A V A"),       # the second add_to_cart counts
    ("u1", 8, 10, "S H"),          # a bounce; second session in one week
]


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    rows = [e for u, sid, day, codes in SESSIONS for e in session(u, sid, day, codes)]
    d = tmp_path_factory.mktemp("small-export")
    frame(spark, rows + rows[:3]).write.parquet(str(d / "ga_events.parquet"))  # three exact repeats
    return str(d)


def steps(df):
    return [r["sessions"] for r in df.orderBy("step_index").collect()]


def test_ordered_funnel(spark, export):
    assert steps(JOBS["closed_funnel"](spark, export)) == [7, 3, 2, 1]


def test_unordered_funnel(spark, export):
    assert steps(JOBS["unordered_funnel"](spark, export)) == [7, 3, 3, 2]


def test_first_visit_funnel(spark, export):
    assert steps(JOBS["first_visit_funnel"](spark, export)) == [4, 2, 2, 1]


def test_bottleneck_is_view_item(spark, export):
    rows = JOBS["funnel_bottleneck"](spark, export).where("device_category = '(all)' and is_bottleneck").collect()
    assert [r["step"] for r in rows] == ["view_item"]


def test_landings(spark, export):
    got = {r["landing_type"]: r["sessions"] for r in JOBS["landing_distribution"](spark, export).collect()}
    assert got == {"HOME": 3, "CHECKOUT": 2, "CATEGORY": 1, "PRODUCT": 1}


def test_transitions_and_kpi(spark, export):
    moves = {}
    for r in JOBS["page_transitions"](spark, export).collect():
        moves[(r["from_type"], r["to_type"])] = moves.get((r["from_type"], r["to_type"]), 0) + r["moves"]
    assert moves == {("HOME", "HOME"): 2, ("HOME", "CATEGORY"): 2, ("HOME", "(exit)"): 2,
                     ("CATEGORY", "HOME"): 1, ("CATEGORY", "(exit)"): 2}
    pages = JOBS["page_sequence"](spark, export)
    assert pages.count() == sum(moves.values())
    assert pages.where("next_type = '(exit)'").count() == pages.select("user_pseudo_id", "ga_session_id").distinct().count()


def test_retention(spark, export):
    rows = {(str(r["cohort"]), r["period"]): (r["retained_users"], r["sessions"])
            for r in JOBS["weekly_range_retention"](spark, export).collect()}
    assert rows[("2020-11-02", 0)] == (3, 3)
    assert rows[("2020-11-02", 1)] == (1, 2)
    assert rows[("2020-11-02", 2)] == (1, 1)
    assert rows[("2020-11-09", 0)] == (1, 1)
    assert rows[("2020-11-09", 1)] == (0, 0)
    for r in JOBS["weekly_range_retention"](spark, export).where("period = 0").collect():
        assert r["retention_rate"] == 1.0

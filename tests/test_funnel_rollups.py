"""Finer breakdowns add up to the coarser tables they refine."""

import pytest

from storelens.plans.navigation import exit_patterns, page_sequence, session_depth_by_channel
from storelens.plans.funnels import (
    funnel_by_landing_type,
    landing_path_funnel,
    new_vs_returning_funnel,
    returning_user_funnel_by_week,
)


def _sum_by(df, key_cols):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in key_cols)
        out[k] = out.get(k, 0) + r["sessions"]
    return out


@pytest.fixture(params=["sf001", "odd"])
def export(request):
    return request.getfixturevalue(request.param)


def test_landing_paths_add_up_to_landing_types(spark, export):
    paths = landing_path_funnel(spark, export, min_sessions=0)
    types = funnel_by_landing_type(spark, export).where("landing_type IS NOT NULL")
    assert _sum_by(paths, ["landing_type", "step_index"]) == _sum_by(types, ["landing_type", "step_index"])


def test_landing_path_threshold_keeps_whole_funnels(spark, export):
    everything = landing_path_funnel(spark, export, min_sessions=0).collect()
    entered = {r["normalized_landing_page"]: r["sessions"] for r in everything if r["step_index"] == 1}
    cut = sorted(entered.values())[len(entered) // 2]
    kept = landing_path_funnel(spark, export, min_sessions=cut).collect()
    want = {p for p, n in entered.items() if n >= cut}
    assert {r["normalized_landing_page"] for r in kept} == want
    steps = {r["step_index"] for r in everything}
    assert len(kept) == len(want) * len(steps)


def test_returning_weeks_add_up_to_returning_rows(spark, export):
    weeks = returning_user_funnel_by_week(spark, export)
    assert all(r["week_start"].weekday() == 0 for r in weeks.select("week_start").distinct().collect())
    total = _sum_by(weeks, ["step_index"])
    rows = new_vs_returning_funnel(spark, export).where("visitor_type = 'returning'")
    assert total == _sum_by(rows, ["step_index"])


def test_channel_depth_adds_up_to_exit_patterns_and_pages(spark, export):
    rows = session_depth_by_channel(spark, export).collect()
    kinds = ("bounces", "browsed_without_product", "reached_product")
    got = {}
    for r in rows:
        assert r["sessions"] == sum(r[k] for k in kinds)
        for k, name in zip(kinds, ("bounce", "browsed_without_product", "reached_product")):
            if r[k]:
                got[(r["landing_type"], name)] = got.get((r["landing_type"], name), 0) + r[k]
    want = {}
    for r in exit_patterns(spark, export).collect():
        want[(r["landing_type"], r["exit_kind"])] = want.get((r["landing_type"], r["exit_kind"]), 0) + r["sessions"]
    assert got == want
    pages = {}
    for r in rows:
        pages[r["landing_type"]] = pages.get(r["landing_type"], 0) + r["pages"]
    want_pages = {r["landing_type"]: r["count"] for r in page_sequence(spark, export).groupBy("landing_type").count().collect()}
    assert pages == want_pages


def test_channel_landing_cells_add_up_to_channels(spark, export):
    from storelens.plans.channels import channel_conversion_report, channel_landing_matrix

    cells = channel_landing_matrix(spark, export, min_sessions=0).collect()
    got = {}
    for r in cells:
        k = (r["trim_source"], r["source"], r["medium"])
        s, v = got.get(k, (0, 0))
        got[k] = (s + r["session_cnt"], v + r["view_cnt"])
    want = {(r["trim_source"], r["source"], r["medium"]): (r["session_cnt"], r["view_cnt"])
            for r in channel_conversion_report(spark, export, min_sessions=0).collect()}
    assert got == want
    kept = channel_landing_matrix(spark, export, min_sessions=3).collect()
    assert {(r["source"], r["medium"], r["landing_type"]) for r in kept} == {
        (r["source"], r["medium"], r["landing_type"]) for r in cells if r["session_cnt"] >= 3
    }

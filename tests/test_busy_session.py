"""A session with most of all events is worked off in many tasks, with the same result as in one. Browsers and events are made up."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from storelens.operators.events import session_events
from storelens.operators.paths import page_sequence
from storelens.operators.sessions import DEFAULT_STEPS, summarize_sessions
from tests.rows import T0, event, frame

NAMES = [*DEFAULT_STEPS, "page_view", "scroll"]
PAGES = {"HOME": "/", "CATEGORY": "/category/a", "PRODUCT": "/product/1"}


@pytest.fixture(scope="module")
def rows():
    """One session of 3,000 events over 60 hours and 150 short ones, many events at the same instant or on the hour."""
    rng = random.Random(5)
    out = []
    for user, events, minutes in [("busy", 3000, 3600), *((f"u{i}", rng.randint(1, 12), 130) for i in range(150))]:
        names = rng.choice([NAMES, NAMES[1:], NAMES[:3]])
        for i in range(events):
            at = T0 + timedelta(minutes=rng.randrange(0, minutes, 10))
            kind = rng.choice(list(PAGES))
            out.append(event(user, 1, rng.choice(names), at, url=f"https://shop.example.com{PAGES[kind]}", idx=i))
    return out


def _in_order(rows):
    sessions = {}
    for r in sorted(rows, key=lambda r: (r["event_timestamp"], r["batch_event_index"], r["event_name"])):
        sessions.setdefault(r["user_pseudo_id"], []).append(r)
    return sessions


@pytest.mark.parametrize("steps", [DEFAULT_STEPS, DEFAULT_STEPS[:2], DEFAULT_STEPS[:1], ("view_item", "view_item", "purchase")])
def test_funnel_steps_across_slices(spark, rows, steps):
    want = {}
    for user, events in _in_order(rows).items():
        reached = []
        for e in events:
            if len(reached) < len(steps) and e["event_name"] == steps[len(reached)]:
                reached.append(e["batch_event_index"])
        want[user] = (reached + [None] * len(steps))[: len(steps)]
    found = summarize_sessions(session_events(frame(spark, rows)), steps=steps)
    columns = [F.col(f"_reach_{i}.idx") for i in range(1, len(steps) + 1)]
    assert {r[0]: list(r)[1:] for r in found.select("user_pseudo_id", *columns).collect()} == want


def test_page_numbers_across_slices(spark, rows):
    want = []
    for user, events in _in_order(rows).items():
        kinds = [next(k for k, path in PAGES.items() if r["event_params"][1]["value"]["string_value"].endswith(f"com{path}")) for r in events if r["event_name"] == "page_view"]
        for i, kind in enumerate(kinds):
            onward = kinds[i + 1] if i + 1 < len(kinds) else "(exit)"
            want.append((user, i + 1, kind, onward, kinds[0], len(kinds), " > ".join(kinds[:5]) if i == 0 else None))
    found = page_sequence(session_events(frame(spark, rows)))
    found = found.select("user_pseudo_id", "position", "page_type", "next_type", "landing_type", "depth", "opening_path")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_busy_session_is_spread(spark, rows):
    """No task gets more than a fraction of its events."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        events = session_events(frame(spark, rows)).where("user_pseudo_id = 'busy'")
        sizes = [r["count"] for r in events.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 3

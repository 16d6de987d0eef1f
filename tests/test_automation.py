"""Made-up browsers: one that loops on HOME like a monitor, and shoppers that must not be taken for one."""

from tests.rows import frame, session

from storelens.operators.automation import automated_browsers
from storelens.operators.events import session_events
from storelens.operators.paths import page_sequence


def test_only_the_monitor_is_found(spark):
    rows = []
    for n in range(10):
        rows += session("monitor", n, n, "S H H H")
        rows += session("shopper", n, n, "S H C")
        rows += session("reader", n, n, "S" + " H" * (n + 1))
    rows += session("visitor", 1, 0, "S H H H")
    found = automated_browsers(page_sequence(session_events(frame(spark, rows))), min_sessions=5).collect()
    assert [(r["user_pseudo_id"], r["sessions"], r["pages"], r["home_share"], r["same_depth_share"]) for r in found] == [
        ("monitor", 10, 30, 1.0, 1.0)
    ]

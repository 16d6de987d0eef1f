"""The lift of channels per landing type, recomputed from its own counts."""

import math

from storelens.plans.channels import channel_landing_lift


def test_lift_and_z(spark, sf001):
    rows = channel_landing_lift(spark, sf001).collect()
    assert min(r["sessions"] for r in rows) < 100
    for r in rows:
        others = [o for o in rows if o["landing_type"] == r["landing_type"] and o is not r]
        m, x = sum(o["sessions"] for o in others), sum(o["view_sessions"] for o in others)
        p = (x + r["view_sessions"]) / (m + r["sessions"])
        rate = r["view_sessions"] / r["sessions"]
        assert math.isclose(r["diff"], rate - p, abs_tol=1e-12)
        assert r["lift"] is None if p == 0 else math.isclose(r["lift"], rate / p - 1, abs_tol=1e-9)
        if m == 0 or p in (0, 1):
            assert r["z"] is None
        else:
            assert math.isclose(r["z"], (rate - x / m) / math.sqrt(p * (1 - p) * (1 / r["sessions"] + 1 / m)), abs_tol=1e-9)

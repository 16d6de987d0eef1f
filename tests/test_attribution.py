"""Channel credit against a dense solution of the chain in which each channel is removed in turn."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators.attribution import removal_effects
from storelens.plans import common
from storelens.plans.channels import multi_touch_attribution
from storelens.plans.commerce import purchase_transactions
from storelens.storage import RoundTables
from tests.rows import T0

SCHEMA = "user_pseudo_id string, ga_session_id bigint, started timestamp, channel string, sale boolean"


def brute_force(rows):
    browsers, moves = defaultdict(list), Counter()
    for user, sid, started, channel, sale in rows:
        browsers[user].append((started, sid, channel, sale))
    for own in browsers.values():
        at = "start"
        for _, _, channel, sale in sorted(own):
            moves[at, channel] += 1
            at = channel
            if sale:
                moves[at, "sale"] += 1
                at = "start"
        if at != "start":
            moves[at, "none"] += 1
    names = ["start", *sorted({r[3] for r in rows})]

    def sales(removed):
        chain, direct = np.zeros((len(names), len(names))), np.zeros(len(names))
        for i, a in enumerate(names):
            out = sum(n for (src, _), n in moves.items() if src == a)
            direct[i] = moves[a, "sale"] / out
            for j, b in enumerate(names):
                chain[i, j] = 0 if b == removed else moves[a, b] / out
        return np.linalg.solve(np.eye(len(names)) - chain, direct)[0]

    whole = sales(None)
    return {c: 1 - sales(c) / whole if whole else None for c in names[1:]}


def effects(spark, rows):
    found = removal_effects(spark.createDataFrame(rows, SCHEMA), RoundTables(spark, "test")).collect()
    return {r["channel"]: r["removal_effect"] for r in found}


def test_removal_effects_equal_the_solved_chain(spark):
    rng = np.random.default_rng(5)
    rows = [
        (f"u{rng.integers(12)}", i, T0 + timedelta(hours=int(rng.integers(90))), "abcd"[rng.integers(4)], bool(rng.random() < 0.2))
        for i in range(120)
    ]
    rows += [("last", 1, T0, "a", False), ("last", 2, T0, "never sells", False)]
    assert effects(spark, rows) == pytest.approx(brute_force(rows), abs=1e-9)
    assert effects(spark, rows)["never sells"] == pytest.approx(0, abs=1e-12)


def test_no_sales_and_no_sessions(spark):
    assert effects(spark, [("u", 1, T0, "a", False)]) == {"a": None}
    assert effects(spark, []) == {}


def test_all_revenue_is_shared(spark, sf001):
    got = multi_touch_attribution(spark, sf001).toPandas()
    assert not got.duplicated(["source", "medium"]).any()
    assert got["sessions"].sum() == common.sessions(spark, sf001).count()
    assert got["credit_share"].sum() == pytest.approx(1)
    assert got["revenue_usd"].sum() == pytest.approx(purchase_transactions(spark, sf001).agg(F.sum("revenue_usd")).first()[0])

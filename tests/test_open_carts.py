"""Open carts from a stream against a row-by-row replay of every browser's events."""

from collections import defaultdict
from datetime import timedelta

import pytest

from storelens.sources.export import read_table
from storelens.streaming import jobs
from tests.rows import T0, event, frame


def item(item_id, quantity, price):
    return {"item_id": item_id, "quantity": quantity, "price_in_usd": price}


def at(minute, name, user="u", items=None, tid=None, customer=None, idx=None):
    row = event(user, 1, name, T0 + timedelta(minutes=minute), items=items, tid=tid, revenue=1.0, idx=idx)
    return row | {"user_id": customer}


def replay(rows):
    browsers, carts = defaultdict(list), defaultdict(list)
    for r in rows:
        if r["user_pseudo_id"] is not None:
            browsers[r["user_pseudo_id"]].append(r)
    for user, own in browsers.items():
        own.sort(key=lambda r: (r["event_timestamp"], r["batch_event_index"] is None, r["batch_event_index"] or 0, r["event_name"]))
        cart, paid = [], set()
        for r in own:
            if r["event_name"] == "add_to_cart":
                cart += [(i, r["event_timestamp"]) for i in r["items"]]
            elif r["event_name"] == "purchase":
                tid = r["ecommerce"] and r["ecommerce"]["transaction_id"]
                if tid in (None, "(not set)") or tid not in paid:
                    cart = []
                paid.add(tid)
        known = [(r["event_timestamp"], r["user_id"]) for r in own if r["user_id"] is not None]
        customer = min(c for t, c in known if t == max(known)[0]) if known else None
        for i, t in cart:
            carts[user, i["item_id"], customer].append((i["quantity"], i["price_in_usd"], t))
    out = {}
    for (user, item_id, customer), entries in carts.items():
        amounts = [q for q, _, _ in entries if q is not None]
        values = [q * p for q, p, _ in entries if q is not None and p is not None]
        out[user, item_id] = (sum(amounts) if amounts else None, pytest.approx(sum(values)) if values else None, max(t for *_, t in entries), customer)
    return out


def stream(spark, scratch):
    jobs.stream_open_carts(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint")
    rows = jobs.open_carts_result(spark, f"{scratch}/table").collect()
    found = {(r["user_pseudo_id"], r["item_id"]): (r["quantity"], r["value_usd"], r["added_at"], r["user_id"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_late_purchases_and_repeats(spark, scratch):
    """Made-up browsers: u buys late, v reloads its receipt, w adds unknown items and signs in twice."""
    first = [
        at(1, "add_to_cart", items=[item("a", 1, 2.0)]),
        at(9, "add_to_cart", items=[item("a", 2, 2.0), item("b", None, 3.0)]),
        at(1, "purchase", "v", tid="t"),
        at(2, "add_to_cart", "v", items=[item("a", 1, None)]),
        at(3, "purchase", "v", tid="t"),
        at(2, "add_to_cart", "w", items=[item(None, 1, 1.0), item("(not set)", 1, 1.0)], customer="c2"),
        at(2, "page_view", "w", customer="c1"),
        at(4, "purchase", "x", tid="(not set)"),
        at(5, "add_to_cart", "x", items=[item("a", 1, 1.0)]),
        at(5, "purchase", "x", tid="(not set)"),
    ]
    second = [at(5, "purchase", tid="s"), first[1], at(8, "page_view", "w", customer="c3"), at(0, "add_to_cart", None, items=[item("a", 1, 1.0)])]
    frame(spark, first).write.parquet(f"{scratch}/landing/1")
    found = stream(spark, scratch)
    assert found == replay([r for r in frame(spark, first).collect()])
    assert found["u", "a"][0] == 3 and found["w", None][3] == "c1"
    frame(spark, second).write.parquet(f"{scratch}/landing/2")
    found = stream(spark, scratch)
    assert found == replay(frame(spark, first + second).dropDuplicates().collect())
    assert found["u", "a"][0] == 2 and found["w", None][3] == "c3" and ("v", "a") in found and ("x", "a") not in found


def test_whole_export(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "ga_events")
    raw.write.parquet(f"{scratch}/landing/1")
    found = stream(spark, scratch)
    assert found and found == replay(raw.dropDuplicates().collect())

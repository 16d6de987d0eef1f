"""Product jobs on small made-up sessions, with results worked out by hand."""

from datetime import timedelta

from tests.rows import T0, event, frame

from storelens.operators import products as P
from storelens.operators.events import session_events

CATALOG = "item_id string, item_name string, item_category string, price_in_usd double, is_active boolean"


def item(item_id, position=None):
    return {"item_id": item_id, "item_name": None, "item_category": None, "price_in_usd": None, "quantity": None,
            "item_list_name": position and "list", "item_list_index": position}


def entries(spark, *sessions):
    """Sessions as lists of (event name, items), one minute apart."""
    rows = [
        event(f"b{n}", n, name, T0 + timedelta(minutes=minute), idx=minute, items=items)
        for n, steps in enumerate(sessions, 1)
        for minute, (name, items) in enumerate(steps)
    ]
    return P.product_events(session_events(frame(spark, rows)))


def test_a_view_credits_only_the_latest_listing(spark):
    found = P.listing_positions(entries(spark, [
        ("view_item_list", [item("a", "1"), item("b", "2"), item("a", "3"), item(None, "4"), item("(not set)", "4")]),
        ("view_item", [item("a")]),
        ("view_item_list", [item("b", "1")]),
        ("view_item", [item("b")]),
        ("view_item_list", [item("a", "1")]),
    ]))
    got = {r["item_list_index"]: (r["impressions"], r["products"], r["opened"], r["open_rate"]) for r in found.collect()}
    assert got == {"1": (3, 2, 2, 2 / 3), "2": (1, 1, 0, 0.0), "3": (1, 1, 1, 1.0)}


def test_price_bands_and_later_purchases(spark):
    catalog = spark.createDataFrame(
        [("a", "A", "x", 1.0, True), ("b", "B", "x", 1.0, True), ("c", "C", "x", 2.0, True), ("d", "D", "x", 3.0, True), ("e", "E", "x", 0.0, True)],
        CATALOG,
    )
    assert {r[0]: r[2] for r in P.price_bands(catalog).collect()} == {"a": 1, "b": 1, "c": 3, "d": 4, "e": None}
    found = P.price_effect(entries(
        spark,
        [("add_to_cart", [item("a")]), ("view_item", [item("a")]), ("view_item", [item("d")]), ("add_to_cart", [item("d")]), ("purchase", [item("d")])],
        [("view_item", [item("b"), item("z")]), ("purchase", [item("b")]), ("view_item", [item("e")])],
    ), catalog)
    got = {(r["item_category"], r["price_band"]): (r["products"], r["views"], r["carted"], r["bought"]) for r in found.collect()}
    assert got == {("x", 1): (2, 2, 0, 1), ("x", 4): (1, 1, 1, 1), ("x", None): (1, 1, 0, 0), (None, None): (1, 1, 0, 0)}


def test_recommendations_rank_by_shared_sessions(spark):
    catalog = spark.createDataFrame([(i, i.upper(), "x", 1.0, i != "d") for i in "abcd"], CATALOG)
    found = P.viewed_together(entries(
        spark,
        [("view_item", [item("a"), item("b")]), ("view_item", [item("a")])],
        [("view_item", [item("a"), item("b"), item("c"), item("d")])],
        [("view_item", [item("c")])],
    ), catalog)
    got = {(r["item_id"], r["rank"]): (r["recommended_item_id"], r["recommended_name"], r["sessions_together"], r["similarity"]) for r in found.collect()}
    assert got == {
        ("a", 1): ("b", "B", 2, 1.0), ("a", 2): ("c", "C", 1, 1 / 3),
        ("b", 1): ("a", "A", 2, 1.0), ("b", 2): ("c", "C", 1, 1 / 3),
        ("c", 1): ("a", "A", 1, 1 / 3), ("c", 2): ("b", "B", 1, 1 / 3),
    }


def test_better_places_do_not_raise_appeal(spark):
    """Both products are opened as often as is usual for their places; the third one is opened less, and the inactive one is left out."""
    catalog = spark.createDataFrame([(i, i.upper(), "x", 1.0, i != "d") for i in "abcd"], CATALOG)
    top = [("view_item_list", [item("a", "1"), item("b", "2")]), ("view_item", [item("a")])]
    both = [("view_item_list", [item("a", "1"), item("b", "2"), item("c", "1"), item("d", "2")]), ("view_item", [item("a"), item("b")])]
    found = P.listing_order(entries(spark, top, both), catalog).orderBy("rank").collect()
    assert [(r["item_id"], r["impressions"], r["opened"]) for r in found] == [("a", 2, 2), ("b", 2, 1), ("c", 1, 0)]
    assert [round(r["appeal"], 9) for r in found] == [round(x, 9) for x in (3 / (4 / 3 + 1), 2 / (2 / 3 + 1), 1 / (2 / 3 + 1))]

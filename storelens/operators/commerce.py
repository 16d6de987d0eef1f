"""Commerce: purchase transactions, revenue rollups and the product funnel.

The export may send a ``purchase`` twice for one ``transaction_id`` (a page reload, at a
later time). A transaction therefore counts once, with the values of its earliest row;
on equal times the row with the larger revenue wins. The earliest row is found with one
``min(struct(order, payload))`` per transaction, which aggregates partially on the map
side, so even a transaction id repeated across a large share of the rows is no hot spot.
Ids that are NULL or ``(not set)`` cannot be collapsed and are left to the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.ordering import ORDER
from storelens.functions.rates import ratio

NOT_SET = "(not set)"


def valid_transaction(col: str = "transaction_id") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != F.lit(NOT_SET))


def earliest_row_key() -> list[Column]:
    """Sort fields that choose a transaction's row: earliest time, then larger revenue (NULL last)."""
    return [
        F.col("event_timestamp").alias("_ts"),
        F.col("revenue_usd").isNull().alias("_rev_null"),
        (-F.col("revenue_usd")).alias("_neg_rev"),
    ]


def purchase_transactions(purchases: DataFrame) -> DataFrame:
    """One row per valid transaction id from flat purchase events (distinct rows)."""
    payload = ["user_pseudo_id", "ga_session_id", "event_timestamp", "local_date", "revenue_usd", "item_quantity",
               "source", "medium"]
    tx = purchases.where(valid_transaction())
    agg = tx.groupBy("transaction_id").agg(
        F.min(F.struct(*earliest_row_key(), *[F.col(c) for c in payload])).alias("_first"),
        F.count(F.lit(1)).alias("purchase_events"),
    )
    return agg.select(
        "transaction_id",
        F.col("_first.user_pseudo_id").alias("user_pseudo_id"),
        F.col("_first.ga_session_id").alias("ga_session_id"),
        F.col("_first.event_timestamp").alias("first_purchase_ts"),
        F.col("_first.local_date").alias("local_date"),
        F.col("_first.revenue_usd").alias("revenue_usd"),
        F.col("_first.item_quantity").alias("item_quantity"),
        F.col("purchase_events"),
        F.col("_first.source").alias("source"),
        F.col("_first.medium").alias("medium"),
    )


def revenue_by_channel(transactions: DataFrame) -> DataFrame:
    out = transactions.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("revenue_usd").alias("revenue_usd"),
        F.count_distinct("user_pseudo_id").alias("purchasers"),
    )
    return out.withColumn("revenue_per_transaction", ratio("revenue_usd", "transactions"))


ITEM_EVENTS = ("view_item_list", "view_item", "add_to_cart", "purchase")


def item_entries(events: DataFrame) -> DataFrame:
    """One row per item entry of product events; a valid transaction contributes only its earliest row."""
    ev = events.where(F.col("event_name").isin(*ITEM_EVENTS))
    is_purchase = F.col("event_name") == F.lit("purchase")
    plain = ev.where(~is_purchase | ~valid_transaction()).select("event_name", "items")
    firsts = (
        ev.where(is_purchase & valid_transaction())
        .groupBy("transaction_id")
        .agg(F.min(F.struct(*earliest_row_key(), F.col("items"))).alias("_f"))
        .select(F.lit("purchase").alias("event_name"), F.col("_f.items").alias("items"))
    )
    both = plain.unionByName(firsts)
    return both.select("event_name", F.inline("items"))


def item_funnel(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product: impressions, detail views, cart adds, purchased quantity and item revenue.

    The catalog join is left to the optimizer: with adaptive execution Spark broadcasts
    the catalog only when its measured size is under the broadcast threshold and falls
    back to a shuffle join otherwise.
    """
    e = entries.where(F.col("item_id").isNotNull() & (F.col("item_id") != F.lit(NOT_SET)))
    name = F.col("event_name")
    def qty_sum(n: str) -> Column:
        return F.coalesce(F.sum(F.when(name == F.lit(n), F.col("quantity"))), F.lit(0)).cast("long")

    out = e.groupBy("item_id").agg(
        F.count_if(name == F.lit("view_item_list")).alias("list_impressions"),
        F.count_if(name == F.lit("view_item")).alias("views"),
        qty_sum("add_to_cart").alias("cart_adds"),
        qty_sum("purchase").alias("purchased_quantity"),
        F.coalesce(
            F.sum(F.when(name == F.lit("purchase"), F.col("price_in_usd") * F.col("quantity"))), F.lit(0.0)
        ).alias("item_revenue_usd"),
    )
    cat = catalog.select("item_id", "item_name", "item_category")
    joined = out.join(cat, "item_id", "left")
    return joined.select(
        "item_id", "item_name", "item_category", "list_impressions", "views", "cart_adds", "purchased_quantity",
        "item_revenue_usd",
    )


def category_performance(items: DataFrame) -> DataFrame:
    cat = F.coalesce(F.col("item_category"), F.lit("(unknown)"))
    out = items.groupBy(cat.alias("category")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("views").cast("long").alias("views"),
        F.sum("cart_adds").cast("long").alias("cart_adds"),
        F.sum("purchased_quantity").cast("long").alias("purchased_quantity"),
        F.sum("item_revenue_usd").alias("item_revenue_usd"),
    )
    return out.withColumn("view_to_cart_rate", ratio("cart_adds", "views"))


def open_carts(shopping: DataFrame, row_id: str) -> DataFrame:
    """Per browser and item, what was added to the cart after the browser's last purchase.

    ``shopping`` has distinct ``add_to_cart`` and ``purchase`` rows with their order. A purchase that a
    browser sends again under the same transaction id counts at its earliest row only.
    """
    purchase = F.when(valid_transaction(), F.struct(F.col("transaction_id"), F.lit(None).cast("string").alias("row")))
    purchase = purchase.otherwise(F.struct(F.lit(None).cast("string").alias("transaction_id"), F.col(row_id).alias("row")))
    bought = shopping.where(F.col("event_name") == F.lit("purchase")).groupBy("user_pseudo_id", purchase.alias("purchase"))
    last = bought.agg(F.min(ORDER).alias("at")).groupBy("user_pseudo_id").agg(F.max("at").alias("last"))
    added = shopping.where(F.col("event_name") == F.lit("add_to_cart")).join(last, "user_pseudo_id", "left")
    added = added.where(F.col("last").isNull() | (F.col(ORDER) > F.col("last")))
    entries = added.select("user_pseudo_id", F.col(f"{ORDER}.ts").alias("at"), F.explode("items").alias("item"))
    return entries.groupBy("user_pseudo_id", F.col("item.item_id").alias("item_id")).agg(
        F.sum("item.quantity").cast("long").alias("quantity"),
        F.sum(F.col("item.price_in_usd") * F.col("item.quantity")).alias("value_usd"),
        F.max("at").alias("added_at"),
    )

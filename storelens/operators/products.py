"""Products within sessions: what becomes of a listing or a view, and which products are viewed together.

Sessions are reduced to one row per product before anything else, so a browser with very many
sessions is spread over all tasks. Entries without a usable product id are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.ordering import ORDER
from storelens.functions.rates import ratio
from storelens.operators.commerce import NOT_SET
from storelens.operators.events import SESSION_KEYS


def product_events(events: DataFrame) -> DataFrame:
    """One row per event and item entry with a product id."""
    rows = events.select(*SESSION_KEYS, "event_name", ORDER, F.explode("items").alias("item"))
    rows = rows.select(*SESSION_KEYS, "event_name", ORDER, "item.item_id", "item.item_list_name", "item.item_list_index")
    return rows.where(F.col("item_id").isNotNull() & (F.col("item_id") != F.lit(NOT_SET)))


def listing_impressions(entries: DataFrame) -> DataFrame:
    """Impressions and how many of them were opened, per list name, position and product.

    An impression is opened if the next event of its session that lists or shows the product
    shows it. Events equal in order are taken together, as neither comes after the other.
    """
    listed = F.col("event_name") == F.lit("view_item_list")
    moments = entries.groupBy(*SESSION_KEYS, "item_id", ORDER).agg(
        F.collect_list(F.when(listed, F.struct("item_list_name", "item_list_index"))).alias("positions")
    )
    after = Window.partitionBy(*SESSION_KEYS, "item_id").orderBy(ORDER)
    moments = moments.withColumn("opened", F.coalesce(F.lead(F.size("positions") == 0).over(after), F.lit(False)))
    shown = moments.select("item_id", "opened", F.inline("positions"))
    return shown.groupBy("item_list_name", "item_list_index", "item_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if("opened").alias("opened")
    )


def listing_positions(entries: DataFrame) -> DataFrame:
    """Impressions, products and opened impressions per list name and position."""
    out = listing_impressions(entries).groupBy("item_list_name", "item_list_index").agg(
        F.sum("impressions").alias("impressions"), F.count(F.lit(1)).alias("products"), F.sum("opened").alias("opened")
    )
    return out.withColumn("open_rate", ratio("opened", "impressions"))


def listing_order(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Active products of each list in the order of their appeal: how often they were opened against what is usual for the places they had.

    A place's usual open rate is that of all lists, NULL being a place too. One open is added on both sides, so that rarely shown
    products stay near 1. Equal appeal (to nine decimals) is ordered by product id.
    """
    shown = listing_impressions(entries)
    places = shown.groupBy(F.col("item_list_index").alias("_place")).agg((F.sum("opened") / F.sum("impressions")).alias("_usual"))
    active = catalog.where("is_active").select("item_id")
    products = (
        shown.join(active, "item_id")
        .join(places, F.col("item_list_index").eqNullSafe(F.col("_place")))
        .groupBy("item_list_name", "item_id")
        .agg(F.sum("impressions").alias("impressions"), F.sum("opened").alias("opened"), F.sum(F.col("impressions") * F.col("_usual")).alias("expected_opens"))
        .withColumn("appeal", (F.col("opened") + 1) / (F.col("expected_opens") + 1))
    )
    best = Window.partitionBy("item_list_name").orderBy(F.round("appeal", 9).desc(), "item_id")
    rank = F.row_number().over(best).cast("long").alias("rank")
    return products.select("item_list_name", "item_id", rank, "impressions", "opened", "expected_opens", "appeal")


def price_bands(catalog: DataFrame) -> DataFrame:
    """``item_id, item_category, price_band``: quarters of a category's priced products, 1 the cheapest, NULL without a price."""
    priced = F.col("price_in_usd") > 0
    category = Window.partitionBy("item_category", priced)
    cheaper = F.rank().over(category.orderBy("price_in_usd")) - 1
    band = 1 + F.floor(4 * cheaper / F.count(F.lit(1)).over(category))
    return catalog.select("item_id", "item_category", F.when(priced, band).cast("long").alias("price_band"))


def price_effect(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Viewed products put in the cart and bought later in the session, per category and price band."""

    def when(name: str):
        return F.when(F.col("event_name") == F.lit(name), F.col(ORDER))

    views = entries.groupBy(*SESSION_KEYS, "item_id").agg(
        F.min(when("view_item")).alias("viewed"), F.max(when("add_to_cart")).alias("carted"), F.max(when("purchase")).alias("bought")
    )
    products = views.where(F.col("viewed").isNotNull()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("carted") > F.col("viewed")).alias("carted"),
        F.count_if(F.col("bought") > F.col("viewed")).alias("bought"),
    )
    out = products.join(price_bands(catalog), "item_id", "left").groupBy("item_category", "price_band").agg(
        F.count(F.lit(1)).alias("products"), *[F.sum(c).alias(c) for c in ("views", "carted", "bought")]
    )
    return out.withColumn("cart_rate", ratio("carted", "views")).withColumn("buy_rate", ratio("bought", "views"))


def viewed_together(entries: DataFrame, catalog: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` active products most alike to each one by the share of viewing sessions that saw both.

    Pairs are counted before they are shuffled, so no more than the square of the catalog leaves a task.
    """
    active = catalog.where("is_active").select("item_id", "item_name")
    views = entries.select(*SESSION_KEYS, "item_id").distinct().join(active.select("item_id"), "item_id")
    totals = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("sessions"))
    other = views.withColumnRenamed("item_id", "recommended_item_id")
    pairs = views.join(other, list(SESSION_KEYS)).where(F.col("item_id") != F.col("recommended_item_id"))
    pairs = pairs.groupBy("item_id", "recommended_item_id").agg(F.count(F.lit(1)).alias("sessions_together"))
    others = totals.select(F.col("item_id").alias("recommended_item_id"), F.col("sessions").alias("other_sessions"))
    either = F.col("sessions") + F.col("other_sessions") - F.col("sessions_together")
    scored = pairs.join(totals, "item_id").join(others, "recommended_item_id").withColumn("similarity", F.col("sessions_together") / either)
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.desc("sessions_together"), "recommended_item_id")
    top = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    names = active.select(F.col("item_id").alias("recommended_item_id"), F.col("item_name").alias("recommended_name"))
    return top.join(names, "recommended_item_id").select(
        "item_id", "rank", "recommended_item_id", "recommended_name", "sessions_together", "similarity"
    )

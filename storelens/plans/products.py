"""Product jobs: listing positions, price and purchase, and products viewed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import products as P
from storelens.plans import common
from storelens.sources.export import read_table


def listing_position_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often products shown in listings are then opened, by list and position."""
    return P.listing_positions(P.product_events(common.events(spark, data_dir, distinct=True, names=["view_item_list", "view_item"])))


def listing_sort_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order of each listing that puts the products shoppers open most first, corrected for where each was shown."""
    ev = common.events(spark, data_dir, distinct=True, names=["view_item_list", "view_item"])
    return P.listing_order(P.product_events(ev), read_table(spark, data_dir, "product_catalog"))


def price_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart and purchase rates of viewed products by price level within their category."""
    ev = common.events(spark, data_dir, distinct=False, names=["view_item", "add_to_cart", "purchase"])
    return P.price_effect(P.product_events(ev), read_table(spark, data_dir, "product_catalog"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each active product, the ten others most alike by shared viewing sessions."""
    ev = common.events(spark, data_dir, distinct=False, names=["view_item"])
    return P.viewed_together(P.product_events(ev), read_table(spark, data_dir, "product_catalog"))

"""Graph jobs: cross-device identities, PageRank of page paths and page-type absorption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.graphs import absorption, connected_identities, pagerank
from storelens.plans import common
from storelens.sources.export import read_table
from storelens.storage import RoundTables


def cross_device_identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser ids grouped into identities through signed-in customer ids, to any depth."""
    ev = common.ga_events(spark, data_dir).select("user_pseudo_id", "user_id")
    us = read_table(spark, data_dir, "ga_users").select("user_pseudo_id", "user_id")
    both = ev.unionByName(us)
    edges = both.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("b"), F.col("user_id").alias("c")
    )
    browsers = both.where(F.col("user_pseudo_id").isNotNull()).select(F.col("user_pseudo_id").alias("b"))
    return connected_identities(edges, browsers)


def path_page_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of normalized page paths over observed page-to-page moves, with in-move counts."""
    # Written once, so that nodes, moves and in-moves don't each rebuild the page table from raw events.
    onward = common.pages(spark, data_dir).groupBy(F.col("page_path").alias("src"), F.col("next_path").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )
    onward = RoundTables(spark, "page-moves").keep_fixed(onward, "moves")
    moves = onward.where(F.col("dst").isNotNull())
    nodes = onward.select(F.col("src").alias("node"))
    ranks = pagerank(moves, nodes, damping=damping)
    inbound = moves.groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("in_moves"))
    out = ranks.join(inbound, "node", "left")
    return out.select(
        F.col("node").alias("page_path"), "rank", F.coalesce("in_moves", F.lit(0)).cast("long").alias("in_moves")
    )


def page_type_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of reaching a product page before leaving, and expected further pages, per page type."""
    pages = common.pages(spark, data_dir)
    moves = pages.groupBy(F.col("page_type").alias("from_type"), F.col("next_type").alias("to_type")).agg(
        F.count(F.lit(1)).alias("moves")
    )
    return absorption(moves)

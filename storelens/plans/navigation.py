"""Navigation jobs over the page table: the page table itself, landing mix, depth, exits,
repeat browsing, product reach, what follows CATEGORY, transitions and opening paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.rates import ratio
from storelens.operators import paths as P
from storelens.operators.engagement import page_engagement
from storelens.operators.journeys import return_paths, session_ends
from storelens.operators.landing import landing_distribution as _landing_distribution
from storelens.operators.sequences import context_tree, frequent_sequences
from storelens.plans import common
from storelens.plans.sessions import landing_page_report

PAGE_COLUMNS = ("user_pseudo_id", "ga_session_id", "position", "page_path", "page_type", "next_type", "landing_type", "depth")


def page_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page view with position, normalized path, type, next type, landing type and depth."""
    return common.pages(spark, data_dir).select(*PAGE_COLUMNS)


def landing_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and share of sessions per landing page type."""
    return _landing_distribution(landing_page_report(spark, data_dir))


def exploration_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.exploration_depth(common.pages(spark, data_dir))


def exit_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.exit_patterns(common.pages(spark, data_dir))


def repeat_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.repeat_browsing(common.pages(spark, data_dir))


def product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.product_reach(common.pages(spark, data_dir))


def category_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.category_return(common.pages(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.page_transitions(common.pages(spark, data_dir))


def frequent_page_sequences(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Sequences of page types that at least ``share`` of all sessions follow anywhere along their way."""
    return frequent_sequences(common.pages(spark, data_dir), share)


def navigation_context_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pages seen before the current one change what visitors do next."""
    return context_tree(common.pages(spark, data_dir))


def top_opening_paths(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return P.top_opening_paths(common.pages(spark, data_dir), k=k)


def kpi_category_to_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI: CATEGORY -> PRODUCT move rate, per CATEGORY page and per session that saw CATEGORY."""
    return P.category_to_product_kpi(common.pages(spark, data_dir))


def landing_url_bounce_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized landing path: sessions, bounces (at most one page), bounce rate and
    sessions with any view_item.

    Landing sessions and page depths are both keyed by session; they are joined on that
    key and then grouped by path. Paths compare byte for byte.
    """
    s = common.sessions(
        spark, data_dir, steps=None, first_attrs=(), typed_landing=True,
        extra={"_viewed": (F.max, F.col("event_name") == F.lit("view_item"))},
    ).where(F.col("landing_page").isNotNull())
    depth = common.pages(spark, data_dir).where(F.col("position") == 1).select(
        "user_pseudo_id", "ga_session_id", "depth"
    )
    joined = s.join(depth, ["user_pseudo_id", "ga_session_id"], "left")
    out = joined.groupBy("normalized_landing_page", "landing_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.coalesce(F.col("depth"), F.lit(0)) <= 1).alias("bounces"),
        F.count_if(F.col("_viewed")).alias("view_sessions"),
    )
    return out.select(
        "normalized_landing_page", "landing_type", "sessions", "bounces",
        ratio("bounces", "sessions").alias("bounce_rate"), "view_sessions",
    )


def session_depth_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages per session and manner of exit per raw source and medium and landing type.

    Separates channel quality from landing structure: a channel whose visitors bounce on
    the same landing type as others is judged by its own depth and product reach there.
    Sessions are those with at least one page; the channel is the source and medium of the
    session's first event, before any cleaning.
    """
    paths = P.session_paths(common.pages(spark, data_dir))
    channels = common.sessions(spark, data_dir, steps=None, first_attrs=("source", "medium"))
    return P.depth_by_channel(paths, channels)


def cross_session_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which page type browsers leave, where they land next time and whether they then reach a product."""
    return return_paths(session_ends(common.events(spark, data_dir, distinct=False, names=["page_view"])))


def page_engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, time, scrolling to the end and exits per page: do visitors look through its products or leave?"""
    views = common.events(spark, data_dir, distinct=False, names=["page_view"])
    return page_engagement(common.events(spark, data_dir, distinct=True), views)

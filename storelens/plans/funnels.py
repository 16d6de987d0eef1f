"""Funnel jobs: the ordered closed funnel overall and per segment, the unordered variant,
first visits, the post-product funnel, bottlenecks and funnel-derived conversion tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.localtime import monday_of
from storelens.functions.ordering import ORDER
from storelens.functions.rates import ratio
from storelens.operators.funnel import bottleneck, funnel_by_grouping_sets, funnel_table, rebased_funnel
from storelens.operators.sessions import DEFAULT_STEPS, first_visits, step_presence
from storelens.operators.stratified import stratified_comparison
from storelens.plans import common


def closed_funnel(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS) -> DataFrame:
    """Sessions reaching each step through all earlier ones, in order."""
    return funnel_table(common.sessions(spark, data_dir, steps=steps, first_attrs=()), steps)


def unordered_funnel(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS) -> DataFrame:
    """Started sessions containing every step up to each one, in any order."""
    ev = common.events(spark, data_dir, distinct=False, names=list(steps))
    return funnel_table(step_presence(ev, steps), steps)


def first_visit_funnel(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS) -> DataFrame:
    """The ordered funnel over each user's first started session in the window."""
    s = common.sessions(spark, data_dir, steps=steps, first_attrs=())
    return funnel_table(first_visits(s), steps)


SEGMENTS = {"channel": ("source", "medium"), "device": ("device_category",), "os": ("operating_system",)}


def view_drop_stratified_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a channel, device or operating system reaches the product view more or less often than others when the other two are equal."""
    s = common.sessions(spark, data_dir, steps=DEFAULT_STEPS[:2], first_attrs=[c for columns in SEGMENTS.values() for c in columns])
    return stratified_comparison(s.where(F.col("reached_1")), SEGMENTS, F.col("reached_2"))


def funnel_by_segment(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS) -> DataFrame:
    """The funnel per channel, per device category and per operating system, in one aggregation."""
    s = common.sessions(spark, data_dir, steps=steps, first_attrs=("source", "medium", "device_category", "operating_system"))
    return funnel_by_grouping_sets(s, SEGMENTS, steps)


def post_product_funnel(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS) -> DataFrame:
    """Conversion to purchase among sessions that reached view_item, rates rebased on that step."""
    s = common.sessions(spark, data_dir, steps=steps, first_attrs=())
    return rebased_funnel(s, steps, base=2).withColumnRenamed("rate_from_base", "rate_from_view")


def funnel_bottleneck(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS) -> DataFrame:
    """Loss per step for each device category and for all sessions, flagging the worst step."""
    s = common.sessions(spark, data_dir, steps=steps, first_attrs=("device_category",))
    seg = F.explode(F.array(F.col("device_category"), F.lit("(all)"))).alias("segment")
    both = s.select(seg, *[F.col(f"reached_{i}") for i in range(1, len(steps) + 1)])
    f = funnel_table(both, steps, by=["segment"])
    out = bottleneck(f, by=["segment"])
    return out.select(
        F.col("segment").alias("device_category"), "step_index", "step", "sessions", "lost", "step_rate", "is_bottleneck"
    )


def funnel_by_landing_type(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS) -> DataFrame:
    """The funnel per landing page type (NULL for sessions without a URL)."""
    s = common.sessions(spark, data_dir, steps=steps, first_attrs=(), typed_landing=True)
    return funnel_table(s, steps, by=["landing_type"])


def _sessions_by_visitor_type(spark: SparkSession, data_dir: str, steps) -> DataFrame:
    """Session progress with ``visitor_type``: new (session number 1), returning, or unknown.

    The session number is the first non-NULL ``ga_session_number`` in event order.
    """
    first_number = (F.min, F.when(F.col("ga_session_number").isNotNull(), F.struct(F.col(ORDER), F.col("ga_session_number"))))
    s = common.sessions(spark, data_dir, steps=steps, first_attrs=(), extra={"_gsn": first_number})
    n = F.col("_gsn.ga_session_number")
    kind = F.when(n.isNull(), F.lit("unknown")).when(n == 1, F.lit("new")).otherwise(F.lit("returning"))
    return s.withColumn("visitor_type", kind)


def new_vs_returning_funnel(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS) -> DataFrame:
    """The funnel for new (session number 1) versus returning browsers' sessions."""
    return funnel_table(_sessions_by_visitor_type(spark, data_dir, steps), steps, by=["visitor_type"])


def returning_user_funnel_by_week(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS) -> DataFrame:
    """The funnel of returning browsers' sessions per Monday week of the session's local start date.

    Shows whether repeat visitors convert better or worse as the period goes on. Visitor
    type is decided as in ``new_vs_returning_funnel``, so the weeks add up to its
    returning rows.
    """
    s = _sessions_by_visitor_type(spark, data_dir, steps).where(F.col("visitor_type") == F.lit("returning"))
    return funnel_table(s.withColumn("week_start", monday_of(F.col("local_date"))), steps, by=["week_start"])


def landing_path_funnel(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS, min_sessions: int = 0) -> DataFrame:
    """The funnel per normalized landing path, of all paths or those with at least ``min_sessions`` started sessions.

    Finer than ``funnel_by_landing_type``: it singles out the landing URLs that lose shoppers
    inside one page type. A threshold keeps rates on a few sessions out of a ranking; sessions without a URL form no path and are left out. The
    per-path counts are one aggregation with map-side combining, so a landing path that
    holds a large share of all sessions (the home page) is not one hot task; the threshold
    is a window over that small result, keyed like the aggregation, so it adds no shuffle.
    """
    s = common.sessions(spark, data_dir, steps=steps, first_attrs=(), typed_landing=True)
    s = s.where(F.col("normalized_landing_page").isNotNull())
    by = ["normalized_landing_page", "landing_type"]
    f = funnel_table(s, steps, by=by)
    entered = F.max(F.when(F.col("step_index") == 1, F.col("sessions"))).over(Window.partitionBy(*by))
    return f.withColumn("_entered", entered).where(F.col("_entered") >= F.lit(min_sessions)).drop("_entered")


def geo_conversion(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS) -> DataFrame:
    """View and purchase conversion of started sessions per country of the first event."""
    s = common.sessions(spark, data_dir, steps=steps, first_attrs=("country",)).where(F.col("reached_1"))
    out = s.groupBy("country").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("reached_2")).alias("view_sessions"),
        F.count_if(F.col(f"reached_{len(steps)}")).alias("purchase_sessions"),
    )
    return out.withColumn("view_rate", ratio("view_sessions", "sessions")).withColumn(
        "purchase_rate", ratio("purchase_sessions", "sessions")
    )


def checkout_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that begin checkout without a later purchase, per device category."""
    s = common.sessions(spark, data_dir, steps=("begin_checkout", "purchase"), first_attrs=("device_category",))
    s = s.where(F.col("reached_1"))
    out = s.groupBy("device_category").agg(
        F.count(F.lit(1)).alias("checkout_sessions"), F.count_if(F.col("reached_2")).alias("completed")
    )
    out = out.withColumn("abandoned", F.col("checkout_sessions") - F.col("completed"))
    return out.withColumn("abandonment_rate", ratio("abandoned", "checkout_sessions"))


def funnel_bottleneck_by_count(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS) -> DataFrame:
    """Like funnel_bottleneck, but the worst step is the one losing the most sessions."""
    s = common.sessions(spark, data_dir, steps=steps, first_attrs=("device_category",))
    seg = F.explode(F.array(F.col("device_category"), F.lit("(all)"))).alias("segment")
    both = s.select(seg, *[F.col(f"reached_{i}") for i in range(1, len(steps) + 1)])
    out = bottleneck(funnel_table(both, steps, by=["segment"]), by=["segment"], measure="count")
    return out.select(
        F.col("segment").alias("device_category"), "step_index", "step", "sessions", "lost", "step_rate", "is_bottleneck"
    )

"""KPI jobs: the view_item rate by landing type and the weekly UI KPI scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.localtime import local_date, monday_of
from storelens.functions.rates import ratio, rounded_ratio
from storelens.operators.anomalies import daily_measures, moving_segments, unusual_days
from storelens.operators.experiment import assignment_units, clean_exposures, compare_variants
from storelens.operators.paths import session_paths
from storelens.operators.rate_change import explained_changes
from storelens.plans import common
from storelens.storage import RoundTables
from storelens.sources.export import read_table

VIEW_STEPS = ("session_start", "view_item")


def kpi_view_item_rate_by_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Started sessions reaching view_item after their start, per landing type (NULL kept)."""
    s = common.sessions(spark, data_dir, steps=VIEW_STEPS, first_attrs=(), typed_landing=True).where(F.col("reached_1"))
    out = s.groupBy("landing_type").agg(
        F.count(F.lit(1)).alias("started_sessions"), F.count_if(F.col("reached_2")).alias("view_sessions")
    )
    return out.withColumn("view_item_rate", rounded_ratio("view_sessions", "started_sessions", 3))


def weekly_ui_kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Monday week of each session's earliest kept event: the HOME-landing view rate, the
    CATEGORY-to-PRODUCT session rate and the popular-versus-recommended lift of that week's units."""
    s = common.sessions(spark, data_dir, steps=VIEW_STEPS, first_attrs=(), typed_landing=True)
    s = s.withColumn("week", monday_of(F.col("local_date")))
    home = s.groupBy("week").agg(
        F.count_if(F.col("reached_1") & (F.col("landing_type") == F.lit("HOME"))).alias("home_started"),
        F.count_if(F.col("reached_2") & (F.col("landing_type") == F.lit("HOME"))).alias("_home_viewed"),
    )
    weeks = s.select("user_pseudo_id", "ga_session_id", "week")
    paths = session_paths(common.pages(spark, data_dir)).join(weeks, ["user_pseudo_id", "ga_session_id"])
    cat = paths.groupBy("week").agg(
        F.count_if(F.col("saw_category")).alias("_cat"), F.count_if(F.col("category_to_product") > 0).alias("_moved")
    )
    units = assignment_units(clean_exposures(read_table(spark, data_dir, "sort_exposures")))
    conv = s.where(F.col("reached_1")).select("user_pseudo_id", "ga_session_id", "week", F.col("reached_2").alias("converted"))
    lift = compare_variants(units.join(conv, ["user_pseudo_id", "ga_session_id"]), by=["week"])
    lift = lift.where(F.col("variant") == F.lit("popular")).select("week", F.col("lift").alias("variant_lift"))
    out = home.join(cat, "week", "left").join(lift, "week", "left")
    return out.select(
        "week",
        "home_started",
        ratio("_home_viewed", "home_started").alias("home_view_rate"),
        ratio("_moved", "_cat").alias("category_session_rate"),
        "variant_lift",
    )


def view_rate_change_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's change of the view_item rate, split into changed visitor mix and changed behaviour per landing type, channel and device."""
    s = common.sessions(spark, data_dir, steps=VIEW_STEPS, first_attrs=("source", "medium", "device_category"), typed_landing=True)
    s = s.where(F.col("reached_1")).withColumn("week", monday_of(local_date("_reach_1.ts")))
    dimensions = {"landing": ["landing_type"], "channel": ["source", "medium"], "device": ["device_category"]}
    return explained_changes(s, dimensions, "reached_2")


def kpi_anomaly_alerts(spark: SparkSession, data_dir: str, history: int = 28, limit: float = 4.0) -> DataFrame:
    """Days on which traffic, tracking or a KPI leaves the usual range of the ``history`` days before, with the segment
    of each dimension that moved it most.

    One row per day, measure and dimension; days without any session are judged too and have no segments (NULL dimension).
    Daily counts and alerts are written first, so that sessions are built once.
    """
    keys = ["user_pseudo_id", "ga_session_id"]
    s = common.sessions(spark, data_dir, first_attrs=("source", "medium", "device_category"), typed_landing=True)
    paths = session_paths(common.pages(spark, data_dir)).select(*keys, "saw_category", (F.col("category_to_product") > 0).alias("moved"))
    started, home = F.col("reached_1"), F.col("landing_type") == F.lit("HOME")
    measures = {
        "sessions": (F.lit(True), None),
        "purchasing_sessions": (F.col("reached_4"), None),
        "sessions_without_start_rate": (~F.col("has_start"), F.lit(True)),
        "view_item_rate": (F.col("reached_2"), started),
        "home_view_item_rate": (F.col("reached_2") & home, started & home),
        "category_to_product_rate": (F.col("moved"), F.col("saw_category")),
    }
    dimensions = {
        "landing": F.col("landing_type"),
        "channel": F.concat_ws(" / ", F.coalesce("source", F.lit("(none)")), F.coalesce("medium", F.lit("(none)"))),
        "device": F.col("device_category"),
    }
    tables = RoundTables(spark, "kpi-alerts")
    daily = tables.keep_fixed(daily_measures(s.join(paths, keys, "left"), measures, dimensions), "daily")
    alerts = tables.keep_fixed(unusual_days(daily, measures, history, limit=limit), "alerts")
    return alerts.drop("days").join(moving_segments(daily, alerts, history), ["local_date", "measure"], "left")

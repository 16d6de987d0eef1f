"""Traffic jobs: the weekday/hour heatmap, approximate daily browsers, approximate session
duration quantiles, heavy-hitter landing paths, site search conversion and session
numbers derived from session_start markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.localtime import iso_weekday, local_date, local_ts
from storelens.functions.ordering import ORDER
from storelens.functions.rates import ratio
from storelens.functions.urls import search_term_key
from storelens.operators.automation import automated_browsers
from storelens.operators.events import ROW_ID, SESSION_KEYS, row_fingerprint
from storelens.operators.running import running_count
from storelens.plans import common
from storelens.plans.sessions import landing_page_report


def hourly_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, session starts and distinct users per local weekday (1 = Monday) and hour."""
    ev = common.events(spark, data_dir, distinct=True)
    t = local_ts("event_timestamp")
    df = ev.select(
        iso_weekday(F.to_date(t)).alias("weekday"),
        F.hour(t).cast("long").alias("hour"),
        "event_name",
        "user_pseudo_id",
    )
    return df.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == F.lit("session_start")).alias("session_starts"),
        F.count_distinct("user_pseudo_id").alias("users"),
    )


def approx_daily_unique_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct browsers per local day (relative error about ``rsd``) and exact rows."""
    raw = common.ga_events(spark, data_dir).where(F.col("user_pseudo_id").isNotNull())
    return raw.groupBy(local_date("event_timestamp").alias("local_date")).agg(
        F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact session counts and sketch-based p50/p90/p99 of started-session duration per device."""
    s = common.sessions(spark, data_dir, steps=None, first_attrs=("device_category",)).where(F.col("has_start"))
    secs = (F.unix_micros("session_end_ts") - F.unix_micros("session_start_ts")) / F.lit(1e6)
    q = F.percentile_approx(secs, [0.5, 0.9, 0.99], accuracy)
    out = s.groupBy("device_category").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return out.select("device_category", "sessions", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_landing_paths(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Normalized landing paths holding at least ``min_share`` of landings.

    Paths can be long (tracking tags), so sessions are counted per 64-bit hash of the path
    and only the hashes at or above a slightly lower share are kept. At most
    ``1 / (0.9 * min_share)`` hashes can pass, a proven bound, so the candidate set is
    broadcast to recover the path text.
    """
    landings = landing_page_report(spark, data_dir).select(
        "normalized_landing_page", F.xxhash64("normalized_landing_page").alias("_h")
    )
    counts = landings.groupBy("_h").agg(F.count(F.lit(1)).alias("n"))
    # N is one aggregated row; it is attached through a broadcast equi-join on a constant key.
    total = landings.agg(F.count(F.lit(1)).alias("_N")).withColumn("_one", F.lit(1))
    counts = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")
    candidates = counts.where(F.col("n") >= F.lit(0.9 * min_share) * F.col("_N"))
    texts = landings.join(F.broadcast(candidates), "_h").groupBy("_h", "n", "_N").agg(
        F.min("normalized_landing_page").alias("normalized_landing_page")
    )
    return texts.where(F.col("n") >= F.lit(min_share) * F.col("_N")).select(
        "normalized_landing_page",
        F.col("n").cast("double").alias("approx_sessions"),
        (F.col("n") / F.col("_N")).alias("share"),
    )


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browsers driven by monitors or crawlers, whose HOME-only sessions distort landing and navigation figures."""
    return automated_browsers(common.pages(spark, data_dir))


def search_term_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized site search term: searches, searching sessions and sessions with a
    product view after their first search for the term."""
    ev = common.events(spark, data_dir, distinct=True, names=["view_search_results", "view_item"])
    w = Window.partitionBy(*SESSION_KEYS)
    ev = ev.withColumn("_last_view", F.max(F.when(F.col("event_name") == F.lit("view_item"), F.col(ORDER))).over(w))
    searches = ev.where((F.col("event_name") == F.lit("view_search_results")) & F.col("search_term").isNotNull())
    searches = searches.withColumn("term", search_term_key(F.col("search_term"))).where(F.col("term") != F.lit(""))
    per = searches.groupBy("term", *SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.min(ORDER).alias("_first"), F.max("_last_view").alias("_last_view")
    )
    out = per.groupBy("term").agg(
        F.sum("n").cast("long").alias("searches"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_last_view") > F.col("_first")).alias("product_sessions"),
    )
    return out.withColumn("product_rate", ratio("product_sessions", "sessions"))


def session_keys_from_markers(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Session numbers per browser from session_start markers, ignoring the session id parameter.

    Each session_start opens the next session; events before a browser's first start get 0.
    """
    raw = common.ga_events(spark, data_dir).where(F.col("user_pseudo_id").isNotNull())
    df = row_fingerprint(raw).select("user_pseudo_id", "event_timestamp", "event_name", "batch_event_index", ROW_ID)
    is_start = F.col("event_name") == F.lit("session_start")
    order = [
        F.col("event_timestamp").asc(),
        (F.col("event_name") != F.lit("session_start")).asc(),
        F.col("batch_event_index").asc_nulls_last(),
        F.col("event_name").asc(),
    ]
    return running_count(df, "user_pseudo_id", "event_timestamp", order, is_start, "session_index", bucket_seconds, distinct=True).drop(ROW_ID)

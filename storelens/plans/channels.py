"""Channel jobs: raw channel counts, the cleaned conversion report, the redaction audit,
and session-scoped channel attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.ordering import ORDER
from storelens.functions.urls import OWN_HOST
from storelens.functions.rates import rounded_ratio
from storelens.operators.attribution import removal_effects
from storelens.operators.channels import (
    channel_counts,
    conversion_report,
    drop_redacted_channels,
    filter_min_sessions,
    redaction_audit,
    relabel_self_referral,
)
from storelens.plans import common
from storelens.plans.commerce import purchase_transactions
from storelens.storage import RoundTables

VIEW_STEPS = ("session_start", "view_item")


def channel_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw (source, medium) of each session's first event: started sessions and those
    reaching view_item after their first start. Nothing is dropped or relabelled."""
    s = common.sessions(spark, data_dir, steps=VIEW_STEPS, first_attrs=("source", "medium"))
    return channel_counts(s)


def channel_conversion_report(
    spark: SparkSession, data_dir: str, min_sessions: int = 100, own_hosts=(OWN_HOST,)
) -> DataFrame:
    """The channel report: redacted and NULL channels dropped, the store's own host relabelled
    'Self-Referral', channels under ``min_sessions`` dropped, ranked by rounded rate."""
    return conversion_report(channel_session_counts(spark, data_dir), own_hosts=own_hosts, min_sessions=min_sessions)


def write_channel_conversion_report(spark: SparkSession, data_dir: str, output: str, min_sessions: int = 100) -> str:
    """Job: compute the report from the export at ``data_dir`` and write it, in rank order, to ``output``.

    The report has one row per channel, so it is written as one ordered file.
    """
    report = channel_conversion_report(spark, data_dir, min_sessions=min_sessions)
    report.coalesce(1).write.mode("overwrite").parquet(output)
    return output


def redacted_channel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many channels and started sessions are redacted, NULL or kept before the report drops them."""
    return redaction_audit(channel_session_counts(spark, data_dir))


def session_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel from the session's own campaign parameters (first event carrying a ``source``
    parameter), falling back to ('(direct)', '(none)'); with view and purchase sessions and
    how often the browser's first-touch source differs."""
    tagged = (F.min, F.when(F.col("has_param_source"), F.struct(F.col(ORDER), F.col("param_source"), F.col("param_medium"))))
    s = common.sessions(
        spark,
        data_dir,
        steps=VIEW_STEPS,
        first_attrs=("source",),
        extra={"_tag": tagged, "_purchase": (F.max, F.col("event_name") == F.lit("purchase"))},
    )
    s = s.where(F.col("reached_1"))
    has_tag = F.col("_tag").isNotNull()
    s = s.select(
        F.when(has_tag, F.col("_tag.param_source")).otherwise(F.lit("(direct)")).alias("s_source"),
        F.when(has_tag, F.col("_tag.param_medium")).otherwise(F.lit("(none)")).alias("s_medium"),
        F.col("source").alias("first_touch_source"),
        "reached_2",
        "_purchase",
    )
    out = s.groupBy(F.col("s_source").alias("source"), F.col("s_medium").alias("medium")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("reached_2")).alias("view_sessions"),
        F.count_if(F.col("_purchase")).alias("purchase_sessions"),
        F.count_if(~F.col("first_touch_source").eqNullSafe(F.col("s_source"))).alias("first_touch_differs"),
    )
    return out


def channel_landing_matrix(
    spark: SparkSession, data_dir: str, min_sessions: int = 0, own_hosts=(OWN_HOST,)
) -> DataFrame:
    """Started sessions and view_item rate per cleaned channel and landing type.

    Shows which landings each channel should point to: the channel report split by the
    landing page type of the session, cleaned the same way (redacted and NULL channels
    dropped, the store's own host relabelled). Every cell is returned unless the caller asks
    for at least ``min_sessions`` started sessions per channel and landing type. Sessions without a URL form the NULL landing type.
    """
    s = common.sessions(spark, data_dir, steps=VIEW_STEPS, first_attrs=("source", "medium"), typed_landing=True)
    cells = channel_counts(s, by=("source", "medium", "landing_type"))
    cells = filter_min_sessions(relabel_self_referral(drop_redacted_channels(cells), own_hosts), min_sessions)
    return cells.select(
        "trim_source",
        "source",
        "medium",
        "landing_type",
        "session_cnt",
        "view_cnt",
        rounded_ratio(F.col("view_cnt"), F.col("session_cnt"), 3).alias("conversion_rate"),
    )


def channel_landing_lift(spark: SparkSession, data_dir: str, own_hosts=(OWN_HOST,)) -> DataFrame:
    """How each channel's view_item rate on a landing type compares with that landing type over all channels.

    ``z`` holds the channel against all other channels of the landing type; it is NULL where
    there are none, or where all or no sessions reach a product view.
    """
    cells = channel_landing_matrix(spark, data_dir, own_hosts=own_hosts)
    sessions, views = F.col("session_cnt").cast("double"), F.col("view_cnt").cast("double")
    landing = Window.partitionBy("landing_type")
    cells = cells.withColumn("_all", F.sum(sessions).over(landing)).withColumn("_viewed", F.sum(views).over(landing))
    rate, mean, others = views / sessions, F.col("_viewed") / F.col("_all"), F.col("_all") - sessions
    error = F.sqrt(mean * (1 - mean) * (1 / sessions + F.try_divide(F.lit(1.0), others)))
    return cells.select(
        "trim_source",
        "source",
        "medium",
        "landing_type",
        F.col("session_cnt").alias("sessions"),
        F.col("view_cnt").alias("view_sessions"),
        rate.alias("view_rate"),
        mean.alias("landing_rate"),
        (rate - mean).alias("diff"),
        F.try_divide(rate - mean, mean).alias("lift"),
        F.try_divide(rate - F.try_divide(F.col("_viewed") - views, others), error).alias("z"),
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's revenue shared among all channels of the sessions that lead to a sale, by their removal effects.

    A session's channel is that of its first event with a ``source`` parameter value, else ('(direct)', '(none)').
    """
    tables = RoundTables(spark, "multi-touch-attribution")
    tagged = (F.min, F.when(F.col("param_source").isNotNull(), F.struct(F.col(ORDER), F.col("param_source"), F.col("param_medium"))))
    s = common.sessions(
        spark, data_dir, steps=None, first_attrs=(), extra={"_tag": tagged, "sale": (F.max, F.col("event_name") == F.lit("purchase"))}
    )
    has_tag = F.col("_tag").isNotNull()
    named = F.struct(
        F.when(has_tag, F.col("_tag.param_source")).otherwise(F.lit("(direct)")).alias("source"),
        F.when(has_tag, F.col("_tag.param_medium")).otherwise(F.lit("(none)")).alias("medium"),
    )
    # As text, a channel without a medium is an ordinary key of joins.
    s = s.select("user_pseudo_id", "ga_session_id", F.col("session_start_ts").alias("started"), F.to_json(named).alias("channel"), "sale")
    effects = tables.keep_fixed(removal_effects(tables.keep_fixed(s, "sessions"), tables), "effects")
    total = effects.agg(F.sum("removal_effect")).first()[0]
    revenue = purchase_transactions(spark, data_dir).agg(F.sum("revenue_usd")).first()[0] or 0.0
    share = F.col("removal_effect") / F.lit(total).cast("double")
    channel = F.from_json("channel", "source string, medium string")
    return effects.select(
        channel["source"].alias("source"),
        channel["medium"].alias("medium"),
        "sessions",
        "sale_sessions",
        "removal_effect",
        share.alias("credit_share"),
        (share * F.lit(revenue)).alias("revenue_usd"),
    )

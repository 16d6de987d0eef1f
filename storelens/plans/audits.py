"""Audit jobs over the raw export, and the cross-output reconciliation of the period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.audits import event_quality, late_arrivals, param_profile
from storelens.plans import common
from storelens.plans.channels import channel_session_counts
from storelens.plans.funnels import closed_funnel
from storelens.plans.sessions import sessions_with_landing


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export shard date: rows, repeats, missing ids, late/early rows and sessions without a start."""
    return event_quality(common.ga_events(spark, data_dir))


def write_event_quality_audit(spark: SparkSession, data_dir: str, events_location: str) -> str:
    """Job: write the audit beside a loaded event table, at ``<events_location>/_audit/event_quality``."""
    out = f"{events_location.rstrip('/')}/_audit/event_quality"
    event_quality_audit(spark, data_dir).coalesce(1).write.mode("overwrite").parquet(out)
    return out


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(common.ga_events(spark, data_dir))


def event_param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return param_profile(common.ga_events(spark, data_dir))


class ReconciliationError(AssertionError):
    """A count of the period disagrees between outputs."""


def data_window_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Started sessions of the period as counted by the funnel, the channel counts and the landings."""
    step1 = closed_funnel(spark, data_dir).where(F.col("step_index") == 1).select(
        F.lit("funnel_step1").alias("check"), F.col("sessions").alias("value")
    )
    chan = channel_session_counts(spark, data_dir).agg(
        F.lit("channel_sessions").alias("check"), F.coalesce(F.sum("session_cnt"), F.lit(0)).cast("long").alias("value")
    )
    land = sessions_with_landing(spark, data_dir).where(F.col("has_start"))
    typed = F.col("landing_type").isNotNull()
    landing = land.agg(F.count_if(typed).alias("t"), F.count_if(~typed).alias("m"), F.count(F.lit(1)).alias("all")).select(
        F.inline(F.array(
            F.struct(F.lit("landing_typed").alias("check"), F.col("t").alias("value")),
            F.struct(F.lit("landing_missing").alias("check"), F.col("m").alias("value")),
            F.struct(F.lit("started_sessions").alias("check"), F.col("all").alias("value")),
        ))
    )
    checks = step1.unionByName(chan).unionByName(landing)
    w = Window.partitionBy(F.lit(0))
    expected = F.max(F.when(F.col("check") == F.lit("started_sessions"), F.col("value"))).over(w)
    pair = F.sum(F.when(F.col("check").isin("landing_typed", "landing_missing"), F.col("value"))).over(w)
    out = checks.withColumn("expected", expected)
    ok = F.when(F.col("check").isin("landing_typed", "landing_missing"), pair == F.col("expected")).otherwise(
        F.col("value") == F.col("expected")
    )
    return out.withColumn("ok", ok).select("check", "value", "expected", "ok")


def run_data_window_reconciliation(spark: SparkSession, data_dir: str) -> list:
    """Job: compute the checks (five rows) and raise ReconciliationError if any is not ok."""
    rows = data_window_reconciliation(spark, data_dir).collect()
    bad = [r for r in rows if not r["ok"]]
    if bad:
        raise ReconciliationError("; ".join(f"{r['check']}={r['value']} expected {r['expected']}" for r in bad))
    return rows

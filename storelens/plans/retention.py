"""Retention jobs: weekly range retention, the pooled curve and first-visit-anchored ranges.

Retention can also be kept current as each day's export arrives: ``store_session_starts`` writes what retention
needs of the delivered days, and ``stored_retention`` works it out from what is stored, without the events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.localtime import as_date
from storelens.operators import retention as R
from storelens.operators.events import DEFAULT_WINDOW, session_events
from storelens.operators.retention import anchored_retention, retention_curve as _curve, weekly_retention
from storelens.operators.survival import survival_curve
from storelens.plans import common
from storelens.sources.export import check_files, read_path


def session_starts(spark: SparkSession, data_dir: str, window=DEFAULT_WINDOW) -> DataFrame:
    ev = common.events(spark, data_dir, distinct=False, window=window, names=["session_start"])
    return ev.select("user_pseudo_id", "ga_session_id", "local_date")


def weekly_range_retention(spark: SparkSession, data_dir: str, window=DEFAULT_WINDOW) -> DataFrame:
    """Per Monday-week cohort of first session start: users and sessions starting in each later week."""
    return weekly_retention(session_starts(spark, data_dir, window), window[1])


def retention_curve(spark: SparkSession, data_dir: str, window=DEFAULT_WINDOW) -> DataFrame:
    """Weekly decay pooled over cohorts, complete periods only."""
    return _curve(weekly_range_retention(spark, data_dir, window))


def first_visit_anchored_retention(spark: SparkSession, data_dir: str, window=DEFAULT_WINDOW) -> DataFrame:
    """Seven-day ranges counted from each user's first session start."""
    return anchored_retention(session_starts(spark, data_dir, window), window[1])


def retention_by_week_start(spark: SparkSession, data_dir: str, window=DEFAULT_WINDOW) -> DataFrame:
    """Weekly range retention for weeks that start on each of the seven weekdays."""
    return R.retention_by_week_start(session_starts(spark, data_dir, window), window[1])


def return_survival_curve(spark: SparkSession, data_dir: str, window=DEFAULT_WINDOW) -> DataFrame:
    """How soon browsers start a second session, those without one counting as unfinished at the end of the period.

    Only a browser's first two sessions matter. The rank limit is applied before the shuffle too, so a
    browser with very many sessions sends two rows per task.
    """
    ev = common.events(spark, data_dir, distinct=False, window=window, names=["session_start"])
    sessions = ev.groupBy(R.USER, R.SESSION).agg(F.min(F.struct("event_timestamp", "local_date")).alias("start"))
    in_order = Window.partitionBy(R.USER).orderBy("start", R.SESSION)
    firsts = sessions.withColumn("_place", F.row_number().over(in_order)).where(F.col("_place") <= 2)
    browsers = firsts.groupBy(R.USER).agg(
        F.min("start.local_date").alias("first"), F.max("start.local_date").alias("second"), (F.count(F.lit(1)) > 1).alias("returned")
    )
    until = F.when(F.col("returned"), F.col("second")).otherwise(F.lit(as_date(window[1])))
    return survival_curve(browsers.select(F.datediff(until, "first").alias("days"), "returned"))


def store_session_starts(spark: SparkSession, delivered: Sequence[str], root: str) -> None:
    """Job: write the distinct session starts of newly delivered daily tables to ``root``, a folder for each export date.

    A date that is delivered again replaces its own folder and no other. After a stop, give the same tables again.
    """
    check_files(spark, delivered, "ga_events")
    raw = read_path(spark, delivered, "ga_events", validate=False)
    starts = session_events(raw, window=None, distinct=False, names=["session_start"])
    starts = starts.select("event_date", R.USER, R.SESSION, "local_date").distinct()
    starts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(root)


def stored_retention(spark: SparkSession, root: str, window=DEFAULT_WINDOW) -> DataFrame:
    """``retention_by_week_start`` of everything that ``store_session_starts`` has written to ``root``."""
    starts = spark.read.schema(f"{R.USER} string, {R.SESSION} long, local_date date").parquet(root)
    return R.retention_by_week_start(starts.where(F.col("local_date").between(*map(F.lit, window))), window[1])

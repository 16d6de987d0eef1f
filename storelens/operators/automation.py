"""Browsers that behave like monitors or crawlers rather than shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.rates import ratio
from storelens.operators.events import SESSION_KEYS


def automated_browsers(pages: DataFrame, min_sessions: int = 20, min_share: float = 0.9) -> DataFrame:
    """Browsers with many sessions whose pages are nearly all HOME and whose length is nearly always the same.

    Pages are judged one by one, because a single oddly written address would acquit a whole session.

    ``pages`` is the page table. Sessions are counted per browser and depth first, so a busy browser
    reaches the last step as a few rows. One row per browser found, with the evidence against it.
    """
    sessions = pages.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("depth"), F.count_if(F.col("page_type") == F.lit("HOME")).alias("home")
    )
    depths = sessions.groupBy("user_pseudo_id", "depth").agg(F.count(F.lit(1)).alias("n"), F.sum("home").alias("home"))
    browsers = depths.groupBy("user_pseudo_id").agg(
        F.sum("n").alias("sessions"),
        F.sum(F.col("n") * F.col("depth")).alias("pages"),
        F.sum("home").alias("home_pages"),
        F.max("n").alias("same_depth_sessions"),
    )
    browsers = browsers.withColumn("home_share", ratio("home_pages", "pages")).withColumn(
        "same_depth_share", ratio("same_depth_sessions", "sessions")
    )
    return browsers.where(
        (F.col("sessions") >= min_sessions) & (F.col("home_share") >= min_share) & (F.col("same_depth_share") >= min_share)
    )

"""Landing pages: the first URL of each session, normalized and typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.urls import normalize_path, page_type, strip_site_origin


def with_landing_type(sessions: DataFrame, url: str = "landing_page") -> DataFrame:
    """Add ``normalized_landing_page`` and ``landing_type``; both NULL when the session has no URL."""
    has = F.col(url).isNotNull()
    norm = F.when(has, normalize_path(F.col(url)))
    return sessions.withColumn("normalized_landing_page", norm).withColumn(
        "landing_type", F.when(has, page_type(F.col("normalized_landing_page")))
    )


def url_table(urls: DataFrame, col: str = "page_location") -> DataFrame:
    """One row per distinct URL with its site-stripped path, normalized path and page type."""
    d = urls.where(F.col(col).isNotNull()).select(col).distinct()
    return d.select(
        F.col(col).alias("page_location"),
        strip_site_origin(F.col(col)).alias("cleaned_path"),
        normalize_path(F.col(col)).alias("normalized_path"),
    ).withColumn("page_type", page_type(F.col("normalized_path")))


def landing_distribution(landings: DataFrame) -> DataFrame:
    """Sessions and share of sessions per landing type (the result is at most one row per type)."""
    counts = landings.groupBy("landing_type").agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(_whole())
    return counts.withColumn("share", F.col("sessions") / total)


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))

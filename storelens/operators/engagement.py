"""What visitors do on each page: views, time, scrolling to the end, and leaving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.ordering import ORDER
from storelens.functions.rates import ratio
from storelens.functions.urls import normalize_path, page_type, path_before_query
from storelens.operators.events import SESSION_KEYS


def page_of(url: Column) -> Column:
    """The normalized path without query, fragment and trailing slashes; '/' if nothing is left."""
    path = F.regexp_replace(path_before_query(normalize_path(url)), r"/+\z", "")
    return F.when(path == F.lit(""), F.lit("/")).otherwise(path)


def page_engagement(events: DataFrame, views: DataFrame) -> DataFrame:
    """One row per viewed page. ``events`` are distinct; ``views`` are the page views, which may hold exact copies.

    Events are summed up per session and page before they are put together per page. A session exits on the page of its
    last view; of views equal in order, on the page largest in byte order.
    """
    viewed = F.col("event_name") == F.lit("page_view")
    located = F.col("page_location").isNotNull()
    visits = events.where(located).groupBy(*SESSION_KEYS, page_of(F.col("page_location")).alias("page")).agg(
        F.count_if(viewed).alias("_views"), F.sum("engagement_msec").alias("_msec"), F.max(F.col("event_name") == F.lit("scroll")).alias("_scrolled")
    )
    pages = visits.groupBy("page").agg(
        F.sum("_views").alias("views"),
        F.count_if(F.col("_views") > 0).alias("sessions"),
        (F.coalesce(F.sum("_msec"), F.lit(0)) / 1000).alias("engaged_seconds"),
        F.count_if((F.col("_views") > 0) & F.col("_scrolled")).alias("scrolled_sessions"),
    )
    last = F.max(F.struct(F.col(ORDER), page_of(F.col("page_location")).alias("page"))).alias("_last")
    exits = views.where(viewed & located).groupBy(*SESSION_KEYS).agg(last).groupBy("_last.page").agg(F.count(F.lit(1)).alias("exits"))
    return pages.where("views > 0").join(exits, "page", "left").select(
        "page",
        page_type(F.col("page")).alias("page_type"),
        "views",
        "sessions",
        "engaged_seconds",
        ratio("engaged_seconds", "views").alias("seconds_per_view"),
        "scrolled_sessions",
        F.coalesce("exits", F.lit(0)).alias("exits"),
    )

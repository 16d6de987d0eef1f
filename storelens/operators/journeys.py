"""Browsers across sessions: how one session ends and what the same browser does in its next one.

Sessions are put in order per browser and time slice, and one row per slice links the slices, so a browser
with a large share of all sessions is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.ordering import ORDER, SLICE, time_slice
from storelens.functions.urls import normalize_path, page_type
from storelens.operators.events import SESSION_KEYS
from storelens.operators.quantiles import kth_smallest

NO_RETURN = "(no return)"


def session_ends(events: DataFrame) -> DataFrame:
    """One row per session with pages: time and type of its first and last page, and whether any is a PRODUCT page."""
    views = events.where((F.col("event_name") == F.lit("page_view")) & F.col("page_location").isNotNull())
    page = F.struct(F.col(ORDER), F.col("page_location"))
    product = page_type(normalize_path(F.col("page_location"))) == F.lit("PRODUCT")
    ends = views.groupBy(*SESSION_KEYS).agg(F.min(page).alias("_first"), F.max(page).alias("_last"), F.max(product).alias("reached_product"))
    return ends.select(
        *SESSION_KEYS,
        F.col(f"_first.{ORDER}.ts").alias("first_page_ts"),
        F.col(f"_last.{ORDER}.ts").alias("last_page_ts"),
        page_type(normalize_path(F.col("_first.page_location"))).alias("landing_type"),
        page_type(normalize_path(F.col("_last.page_location"))).alias("last_type"),
        "reached_product",
    )


def with_next_session(sessions: DataFrame, user: str = "user_pseudo_id", session: str = "ga_session_id") -> DataFrame:
    """Add ``found_before`` (this or an earlier session reached a product) and ``next``, the browser's next session or NULL.

    Sessions follow each other by the time of their first page, ties by session id.
    """
    sliced = sessions.withColumn(SLICE, time_slice("first_page_ts"))
    entry = F.struct("first_page_ts", "landing_type", "reached_product")
    inside = Window.partitionBy(user, SLICE).orderBy("first_page_ts", session)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = sliced.groupBy(user, SLICE).agg(
        F.min_by(entry, F.struct("first_page_ts", session)).alias("_head"), F.max("reached_product").alias("_any")
    )
    in_turn = Window.partitionBy(user).orderBy(SLICE)
    earlier = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    links = slices.select(user, SLICE, F.lead("_head").over(in_turn).alias("_then"), F.max("_any").over(earlier).alias("_before"))
    rows = sliced.withColumns({"_next": F.lead(entry).over(inside), "_found": F.max("reached_product").over(so_far)})
    return (
        rows.join(links, [user, SLICE])
        .withColumn("next", F.coalesce("_next", "_then"))
        .withColumn("found_before", F.col("_found") | F.coalesce("_before", F.lit(False)))
        .drop(SLICE, "_next", "_found", "_then", "_before")
    )


def return_paths(sessions: DataFrame) -> DataFrame:
    """Sessions by last page type, product found so far and where the browser lands next time (``NO_RETURN`` if it doesn't).

    ``median_gap_hours`` is the lower median of the hours between the last page and the next session's first one.
    """
    keys = ["last_type", "found_before", "next_landing"]
    hours = (F.unix_micros("next.first_page_ts") - F.unix_micros("last_page_ts")) / F.lit(3_600_000_000)
    moves = with_next_session(sessions).select(
        "last_type",
        "found_before",
        F.coalesce("next.landing_type", F.lit(NO_RETURN)).alias("next_landing"),
        F.coalesce("next.reached_product", F.lit(False)).alias("_next_product"),
        hours.alias("median_gap_hours"),
    )
    counts = moves.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"), F.count_if("_next_product").alias("next_product_sessions"))
    ranks = counts.select(*keys, F.ceil(F.col("sessions") / 2).alias("k"))
    medians = kth_smallest(moves.where("median_gap_hours IS NOT NULL").select(*keys, "median_gap_hours"), keys, "median_gap_hours", ranks)
    share = F.col("sessions") / F.sum("sessions").over(Window.partitionBy("last_type", "found_before"))
    return (
        counts.withColumn("share", share)
        .join(medians, keys, "left")
        .select(*keys, "sessions", "share", "next_product_sessions", "median_gap_hours")
    )

"""Navigation paths: pages in order within each session, and the moves between page types.

A page is a ``page_view`` event with a page_location. ``page_sequence`` numbers the pages of
a session in event order and adds the next page's type (``(exit)`` after the last), the
landing type (type of page 1), the session depth and the opening path. Pages are numbered per session and time
slice; the first page of each slice, one row, tells the pages before it what comes next and those after it how
many came before. Page views are shuffled once, and a session with a large share of them is spread over many tasks.
Every navigation rollup below is a further aggregation of the page table. Consecutive repeats such as
HOME then HOME are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.ordering import ORDER, SLICE, time_slice
from storelens.functions.rates import ratio
from storelens.functions.urls import EXIT, normalize_path, page_type
from storelens.operators.events import SESSION_KEYS

OPENING_LENGTH = 5
PATH_SEPARATOR = " > "


def page_sequence(events: DataFrame, keys=SESSION_KEYS, opening_length: int = OPENING_LENGTH) -> DataFrame:
    """One row per page: keys, position, page_path, page_type, next_type, next_path, landing_type, depth, opening_path.

    ``opening_path`` (types of the first ``opening_length`` pages joined with ' > ') is
    filled on position 1 only.
    """
    pages = events.where((F.col("event_name") == F.lit("page_view")) & F.col("page_location").isNotNull())
    pages = pages.withColumn("page_path", normalize_path(F.col("page_location"))).withColumn(
        "page_type", page_type(F.col("page_path"))
    )
    if SLICE not in pages.columns:
        pages = pages.withColumn(SLICE, time_slice())
    w = Window.partitionBy(*keys, SLICE).orderBy(F.col(ORDER), F.col("page_location"))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opening = w.rowsBetween(Window.currentRow, opening_length - 1)
    numbered = pages.select(
        *keys,
        SLICE,
        F.row_number().over(w).alias("_place"),
        "page_path",
        "page_type",
        F.lead("page_type").over(w).alias("_next_type"),
        F.lead("page_path").over(w).alias("_next_path"),
        F.count(F.lit(1)).over(whole).alias("_pages"),
        F.collect_list("page_type").over(opening).alias("_opening"),
    )
    slices = Window.partitionBy(*keys).orderBy(SLICE)
    before = slices.rowsBetween(Window.unboundedPreceding, -1)
    session = slices.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    onward = F.flatten(F.collect_list("_opening").over(slices.rowsBetween(Window.currentRow, opening_length - 1)))
    heads = numbered.where(F.col("_place") == 1).select(
        *keys,
        SLICE,
        F.coalesce(F.sum("_pages").over(before), F.lit(0)).alias("_before"),
        F.lead("page_type").over(slices).alias("_then_type"),
        F.lead("page_path").over(slices).alias("_then_path"),
        F.first("page_type").over(session).alias("landing_type"),
        F.sum("_pages").over(session).alias("depth"),
        F.array_join(F.slice(onward, 1, opening_length), PATH_SEPARATOR).alias("_first_types"),
    )
    position = (F.col("_before") + F.col("_place")).cast("long")
    return numbered.join(heads, [*keys, SLICE]).select(
        *keys,
        position.alias("position"),
        "page_path",
        "page_type",
        F.coalesce("_next_type", "_then_type", F.lit(EXIT)).alias("next_type"),
        F.coalesce("_next_path", "_then_path").alias("next_path"),
        "landing_type",
        "depth",
        F.when(position == 1, F.col("_first_types")).alias("opening_path"),
    )


def exploration_depth(pages: DataFrame) -> DataFrame:
    """Histogram of pages per session by landing type, with the share within the landing type."""
    firsts = pages.where(F.col("position") == 1)
    counts = firsts.groupBy("landing_type", "depth").agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy("landing_type"))
    return counts.withColumn("share", F.col("sessions") / total)


def session_paths(pages: DataFrame, keys=SESSION_KEYS) -> DataFrame:
    """Per session: landing type, last type, depth and whether any page is PRODUCT (one aggregation)."""
    return pages.groupBy(*keys).agg(
        F.first("landing_type").alias("landing_type"),
        F.max_by("page_type", "position").alias("last_type"),
        F.max("depth").alias("depth"),
        F.max(F.col("page_type") == F.lit("PRODUCT")).alias("reached_product"),
        F.count_if((F.col("page_type") == F.lit("CATEGORY")) & (F.col("next_type") == F.lit("PRODUCT"))).alias(
            "category_to_product"
        ),
        F.max(F.col("page_type") == F.lit("CATEGORY")).alias("saw_category"),
        F.count_if(F.col("page_type") == F.lit("CATEGORY")).alias("category_pages"),
    )


def exit_kind() -> Column:
    """How a session of ``session_paths`` ended: it reached a product page, bounced after one page, or neither."""
    return (
        F.when(F.col("reached_product"), F.lit("reached_product"))
        .when(F.col("depth") == 1, F.lit("bounce"))
        .otherwise(F.lit("browsed_without_product"))
    )


def exit_patterns(pages: DataFrame) -> DataFrame:
    s = session_paths(pages)
    return s.groupBy("landing_type", "last_type", exit_kind().alias("exit_kind")).agg(F.count(F.lit(1)).alias("sessions"))


def depth_by_channel(paths: DataFrame, channels: DataFrame, keys=SESSION_KEYS) -> DataFrame:
    """Depth and exit manner per (source, medium, landing_type) from per-session paths and channels.

    ``paths`` is ``session_paths``; ``channels`` has one row per session with ``source`` and
    ``medium``. Both are keyed by session, so the join is between two tables already
    partitioned by that key; a session without a channel row keeps NULL source and medium.
    """
    s = paths.join(channels.select(*keys, "source", "medium"), list(keys), "left").withColumn("_kind", exit_kind())
    out = s.groupBy("source", "medium", "landing_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("depth").cast("long").alias("pages"),
        F.count_if(F.col("_kind") == F.lit("bounce")).alias("bounces"),
        F.count_if(F.col("_kind") == F.lit("browsed_without_product")).alias("browsed_without_product"),
        F.count_if(F.col("_kind") == F.lit("reached_product")).alias("reached_product"),
    )
    return (
        out.withColumn("mean_depth", ratio("pages", "sessions"))
        .withColumn("bounce_rate", ratio("bounces", "sessions"))
        .withColumn("product_rate", ratio("reached_product", "sessions"))
    )


def repeat_browsing(pages: DataFrame) -> DataFrame:
    moves = pages.where(F.col("next_type") != F.lit(EXIT))
    out = moves.groupBy("landing_type", "page_type").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_if(F.col("page_type") == F.col("next_type")).alias("repeats"),
    )
    return out.withColumn("repeat_share", ratio("repeats", "moves"))


def product_reach(pages: DataFrame) -> DataFrame:
    s = session_paths(pages)
    out = s.groupBy("landing_type").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("reached_product")).alias("reached")
    )
    return out.withColumn("reach_rate", ratio("reached", "sessions"))


def category_return(pages: DataFrame) -> DataFrame:
    cat = pages.where(F.col("page_type") == F.lit("CATEGORY"))
    outcome = (
        F.when(F.col("next_type").isin("HOME", "CATEGORY"), F.lit("return"))
        .when(F.col("next_type") == F.lit("PRODUCT"), F.lit("product"))
        .when(F.col("next_type") == F.lit(EXIT), F.lit("exit"))
        .otherwise(F.lit("other"))
    )
    counts = cat.groupBy("landing_type", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("pages"))
    return counts.withColumn("share", F.col("pages") / F.sum("pages").over(Window.partitionBy("landing_type")))


def page_transitions(pages: DataFrame, by=("landing_type",)) -> DataFrame:
    counts = pages.groupBy(*by, F.col("page_type").alias("from_type"), F.col("next_type").alias("to_type")).agg(
        F.count(F.lit(1)).alias("moves")
    )
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy(*by, "from_type")))


def top_opening_paths(pages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common opening paths per landing type, ties broken by path text (byte order)."""
    firsts = pages.where(F.col("position") == 1)
    counts = firsts.groupBy("landing_type", F.col("opening_path").alias("path")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    w = Window.partitionBy("landing_type").orderBy(F.col("sessions").desc(), F.col("path").asc())
    total = F.sum("sessions").over(Window.partitionBy("landing_type"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("long")).withColumn(
        "share", F.col("sessions") / total
    )
    return ranked.where(F.col("rank") <= k).select("landing_type", "rank", "path", "sessions", "share")


def category_to_product_kpi(pages: DataFrame) -> DataFrame:
    """CATEGORY -> PRODUCT move rate per CATEGORY page and per session that saw CATEGORY (one aggregation)."""
    s = session_paths(pages)
    out = s.agg(
        F.sum("category_pages").cast("long").alias("category_pages"),
        F.sum("category_to_product").cast("long").alias("direct_moves"),
        F.count_if(F.col("saw_category")).alias("category_sessions"),
        F.count_if(F.col("category_to_product") > 0).alias("moving_sessions"),
    )
    return out.select(
        F.coalesce("category_pages", F.lit(0)).alias("category_pages"),
        F.coalesce("direct_moves", F.lit(0)).alias("direct_moves"),
        ratio("direct_moves", "category_pages").alias("move_rate"),
        "category_sessions",
        "moving_sessions",
        ratio("moving_sessions", "category_sessions").alias("session_rate"),
    )

"""Running counts per key that stay parallel when one key holds a large share of the rows.

A plain ``sum(...).over(Window.partitionBy(key).orderBy(...))`` sends every row of a key to
one task. ``running_count`` instead cuts each key's rows into time buckets: it counts the
marked rows per (key, bucket) with an aggregation, turns those counts into per-bucket
offsets with a window over the (small) bucket table, and finishes with a window per
(key, bucket) plus the offset. A key is then spread over as many tasks as it has buckets.
Ordering across buckets is consistent because the bucket is a floor of the leading sort
column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.params import string_param
from storelens.operators.events import ROW_ID, row_fingerprint

# At one instant these events come first, in this order; others follow by name.
FIRST_AT_AN_INSTANT = ("session_start", "view_item", "add_to_cart", "purchase")


def running_count(
    df: DataFrame,
    key: str,
    ts: str,
    order: Sequence[Column],
    marker: Column,
    out: str,
    bucket_seconds: int = 3600,
    distinct: bool = False,
) -> DataFrame:
    """Add ``out``: the number of rows with ``marker`` true up to and including this row, per ``key``.

    ``order`` is the full sort order within a key and must start with ``ts``.
    With ``distinct``, equal rows of ``df`` count once; one shuffle serves this, the counts and the windows.
    """
    width = F.lit(int(bucket_seconds) * 1_000_000)
    tagged = df.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / width)).withColumn(
        "_mark", marker.cast("long")
    ).where(F.col("_bucket").isNotNull())
    if distinct:
        tagged = tagged.repartition(key, "_bucket").dropDuplicates()
    counts = tagged.groupBy(key, "_bucket").agg(F.sum("_mark").alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = tagged.join(offsets, [key, "_bucket"])
    within = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn(out, (F.col("_offset") + F.sum("_mark").over(within)).cast("long")).drop(
        "_bucket", "_mark", "_offset"
    )


def event_sequence(raw: DataFrame, first: Sequence[str] = FIRST_AT_AN_INSTANT, bucket_seconds: int = 3600) -> DataFrame:
    """``event_seq``: the place of every distinct event among its browser's, from 1 and without gaps.

    For logs without a sequence column. Events of the same instant are ordered by the place of their name in
    ``first``, then by name and by ``page_location`` (NULL last); events equal in all of these take successive
    numbers. Rows without a browser id are left out. How the rows are stored makes no difference.
    """
    rows = row_fingerprint(raw.where(F.col("user_pseudo_id").isNotNull())).select(
        "user_pseudo_id", "event_timestamp", "event_name", string_param("page_location").alias("page_location"), ROW_ID
    )
    place = F.array_position(F.array(*map(F.lit, first)), F.col("event_name"))
    order = [
        F.col("event_timestamp").asc(),
        F.when(place > 0, place).otherwise(len(first) + 1).asc(),
        F.col("event_name").asc(),
        F.col("page_location").asc_nulls_last(),
    ]
    return running_count(rows, "user_pseudo_id", "event_timestamp", order, F.lit(True), "event_seq", bucket_seconds, distinct=True).drop(ROW_ID)

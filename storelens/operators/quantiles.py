"""Exact order statistics per group without collecting a group into one task.

``kth_smallest`` finds the k-th smallest value per group in two histogram passes. The
first counts values per (group, whole-unit bucket) and picks the bucket holding rank k
with a running sum over buckets; the second counts the distinct values inside that one
bucket and picks the value. Both windows run over aggregated rows whose number is bounded
by the value range and resolution, not by the number of input rows, so a group holding
most of the data is still spread over the cluster by the aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(hist: DataFrame, keys: Sequence[str], order: str, target: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("_n").over(w))
    return cum.where((F.col("_cum") - F.col("_n") < F.col(target)) & (F.col(target) <= F.col("_cum"))).withColumn(
        "_before", F.col("_cum") - F.col("_n")
    )


def kth_smallest(values: DataFrame, keys: Sequence[str], value: str, ranks: DataFrame, k: str = "k") -> DataFrame:
    """The ``k``-th smallest ``value`` (1-based) per group.

    ``values`` has columns ``keys + [value]`` (no NULL values); ``ranks`` has ``keys + [k]``.
    Returns ``keys + [value]`` for groups where rank k exists.
    """
    keys = list(keys)
    v = values.withColumn("_b", F.floor(F.col(value)).cast("long"))
    coarse = v.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n")).join(ranks, keys)
    bucket = _pick(coarse, keys, "_b", k).select(*keys, "_b", (F.col(k) - F.col("_before")).alias("_k2"))
    inside = v.join(bucket.select(*keys, "_b"), [*keys, "_b"], "left_semi")
    fine = inside.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).join(bucket.select(*keys, "_k2"), keys)
    return _pick(fine, keys, value, "_k2").select(*keys, value)

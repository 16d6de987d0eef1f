"""Comparing the segments of one dimension while the other dimensions are held equal."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.rates import ratio


def stratified_comparison(sessions: DataFrame, dimensions: dict[str, Sequence[str]], outcome: Column) -> DataFrame:
    """Each segment's share with ``outcome`` against all other sessions of the same strata (Mantel-Haenszel).

    ``dimensions`` maps a name to its columns; a stratum holds sessions equal in the columns of all other dimensions (NULL
    equals NULL). One row per dimension and segment: ``sessions``, ``view_rate``, ``compared_sessions`` (those in strata
    with other sessions too), the common ``odds_ratio`` and ``chi2`` with one degree of freedom, without continuity
    correction. Sessions are counted once per combination of all columns; everything else works on these counts.
    """
    columns = [c for names in dimensions.values() for c in names]
    cells = sessions.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"), F.count_if(outcome).alias("_with"))
    return reduce(DataFrame.unionByName, [_compare(cells, name, own, columns) for name, own in dimensions.items()])


def _compare(cells: DataFrame, name: str, own: Sequence[str], columns: Sequence[str]) -> DataFrame:
    stratum = Window.partitionBy(*[c for c in columns if c not in own])
    size, found = F.col("_n").cast("double"), F.col("_with").cast("double")
    tables = cells.withColumns({"n": F.sum(size).over(stratum), "a": found, "b": size - found})
    tables = tables.withColumn("c", F.sum(found).over(stratum) - F.col("a")).withColumn("d", F.expr("n - a - b - c"))
    spread = F.expr("if(n > 1, (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1)), 0)")
    sums = tables.groupBy(*own).agg(
        F.sum("_n").alias("sessions"),
        F.sum("_with").alias("_with"),
        F.sum(F.expr("if(c + d > 0, _n, 0)")).alias("compared_sessions"),
        F.sum(F.expr("a * d / n")).alias("_up"),
        F.sum(F.expr("b * c / n")).alias("_down"),
        F.sum(F.expr("a - (a + b) * (a + c) / n")).alias("_excess"),
        F.sum(spread).alias("_spread"),
    )
    shown = [F.col(c) if c in own else F.lit(None).cast(dict(cells.dtypes)[c]).alias(c) for c in columns]
    return sums.select(
        F.lit(name).alias("dimension"),
        *shown,
        "sessions",
        ratio("_with", "sessions").alias("view_rate"),
        "compared_sessions",
        ratio("_up", "_down").alias("odds_ratio"),
        ratio(F.col("_excess") * F.col("_excess"), "_spread").alias("chi2"),
    )

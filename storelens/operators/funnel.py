"""Closed conversion funnels over per-session progress.

A funnel table has one row per segment and step: ``step_index`` (from 1), ``step``,
``sessions`` reaching it, ``step_rate`` (sessions over the previous step's, NULL at step 1
or after a zero) and ``overall_rate`` (over step 1). Only sessions that reached step 1
enter, sessions are counted rather than events, and steps nobody reached keep a zero row.
The counts per segment are one aggregation; the step rows are produced by ``inline`` over
a fixed-size array, so no per-step join or self-join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.rates import ratio
from storelens.operators.sessions import DEFAULT_STEPS


def _step_structs(steps: Sequence[str], first: int = 1) -> list[Column]:
    rows = []
    for i in range(first, len(steps) + 1):
        prev = ratio(F.col(f"_n{i}"), F.col(f"_n{i - 1}")) if i > first else F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(i).cast("long").alias("step_index"),
                F.lit(steps[i - 1]).alias("step"),
                F.col(f"_n{i}").alias("sessions"),
                prev.alias("step_rate"),
                ratio(F.col(f"_n{i}"), F.col(f"_n{first}")).alias("overall_rate"),
            )
        )
    return rows


def funnel_table(progress: DataFrame, steps: Sequence[str] = DEFAULT_STEPS, by: Sequence[str] = ()) -> DataFrame:
    """Funnel rows per ``by`` segment from sessions with ``reached_i`` flags."""
    entered = progress.where(F.col("reached_1"))
    counts = entered.groupBy(*by).agg(
        *[F.count_if(F.col(f"reached_{i}")).alias(f"_n{i}") for i in range(1, len(steps) + 1)]
    )
    return counts.select(*[F.col(b) for b in by], F.inline(F.array(*_step_structs(steps))))


def rebased_funnel(progress: DataFrame, steps: Sequence[str] = DEFAULT_STEPS, base: int = 2) -> DataFrame:
    """Steps ``base``..k among sessions that reached step ``base``; ``rate_from_base`` over that step."""
    entered = progress.where(F.col(f"reached_{base}"))
    counts = entered.agg(*[F.count_if(F.col(f"reached_{i}")).alias(f"_n{i}") for i in range(base, len(steps) + 1)])
    return counts.select(F.inline(F.array(*_step_structs(steps, first=base)))).withColumnRenamed(
        "overall_rate", "rate_from_base"
    )


def funnel_by_grouping_sets(
    progress: DataFrame,
    dimensions: dict[str, Sequence[str]],
    steps: Sequence[str] = DEFAULT_STEPS,
) -> DataFrame:
    """The funnel for several segmentations in one aggregation (GROUPING SETS).

    ``dimensions`` maps a dimension name to its columns. ``grouping_id`` tells the sets
    apart, so a real NULL segment value is never confused with a rolled-up column.
    Columns outside a row's dimension are NULL.
    """
    entered = progress.where(F.col("reached_1"))
    all_cols = list(dict.fromkeys(c for cols in dimensions.values() for c in cols))
    sets = [[F.col(c) for c in cols] for cols in dimensions.values()]
    counts = entered.groupingSets(sets, *[F.col(c) for c in all_cols]).agg(
        F.grouping_id(*[F.col(c) for c in all_cols]).alias("_gid"),
        *[F.count_if(F.col(f"reached_{i}")).alias(f"_n{i}") for i in range(1, len(steps) + 1)],
    )
    n = len(all_cols)
    label = None
    for name, cols in dimensions.items():
        gid = sum(1 << (n - 1 - all_cols.index(c)) for c in all_cols if c not in cols)
        cond = F.col("_gid") == F.lit(gid)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return counts.select(label.alias("dimension"), *[F.col(c) for c in all_cols], F.inline(F.array(*_step_structs(steps))))


def bottleneck(funnel: DataFrame, by: Sequence[str] = (), measure: str = "rate") -> DataFrame:
    """Loss at steps 2..k and a flag on the worst step per segment.

    ``measure="rate"`` picks the lowest non-NULL ``step_rate``; ``"count"`` the most lost
    sessions. The earlier step wins a tie. The window runs over the small funnel table.
    """
    w_prev = Window.partitionBy(*by).orderBy("step_index")
    df = funnel.withColumn("lost", F.lag("sessions").over(w_prev) - F.col("sessions")).where(F.col("step_index") > 1)
    if measure == "rate":
        rank_order = [F.col("step_rate").asc_nulls_last(), F.col("step_index").asc()]
        eligible = F.col("step_rate").isNotNull()
    elif measure == "count":
        rank_order = [F.col("lost").desc(), F.col("step_index").asc()]
        eligible = F.col("lost").isNotNull()
    else:
        raise ValueError("measure must be 'rate' or 'count'")
    w_rank = Window.partitionBy(*by).orderBy(*rank_order)
    return df.withColumn("is_bottleneck", (F.row_number().over(w_rank) == 1) & eligible)

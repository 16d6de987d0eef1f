"""Why a rate changed from one week to the next: other visitors came, or the same kind of visitors behaved differently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def explained_changes(sessions: DataFrame, dimensions: dict[str, Sequence[str]], outcome: str, week: str = "week") -> DataFrame:
    """Each segment's part in the weekly change of the share of sessions with ``outcome``.

    ``dimensions`` maps a name to its columns; NULL is a value of its own. One row per dimension, week and segment that has sessions in
    the week or the one before, for weeks that follow a week with sessions. ``mix_effect`` is what the segment's changed share of all
    sessions adds, ``rate_effect`` what its changed rate adds; both together sum to the change of the whole rate. A segment without
    sessions in one of the weeks keeps its rate from the other. Sessions are counted once per combination of all columns.
    """
    columns = [c for names in dimensions.values() for c in names]
    types = dict(sessions.dtypes)
    cells = sessions.groupBy(week, *columns).agg(F.count(F.lit(1)).alias("n"), F.count_if(outcome).alias("v"))
    views = [
        F.struct(F.lit(name).alias("dimension"), *[(F.col(c) if c in own else F.lit(None).cast(types[c])).alias(c) for c in columns])
        for name, own in dimensions.items()
    ]
    segments = cells.select(week, "n", "v", F.inline(F.array(*views))).groupBy("dimension", week, *columns).agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    zero = F.lit(0).cast("long")
    now = segments.withColumns({"n0": zero, "v0": zero})
    before = segments.withColumns({week: F.date_add(week, 7), "n0": F.col("n"), "v0": F.col("v"), "n": zero, "v": zero})
    pairs = now.unionByName(before).groupBy("dimension", week, *columns).agg(*[F.sum(c).alias(c) for c in ("n", "v", "n0", "v0")])
    whole = Window.partitionBy("dimension", week)
    pairs = pairs.withColumns({f"all_{c}": F.sum(c).over(whole) for c in ("n", "v", "n0", "v0")}).where("all_n > 0 AND all_n0 > 0")
    rates = pairs.withColumns(
        {
            "share": F.expr("n / all_n"),
            "share0": F.expr("n0 / all_n0"),
            "rate": F.expr("IF(n > 0, v, v0) / IF(n > 0, n, n0)"),
            "rate0": F.expr("IF(n0 > 0, v0, v) / IF(n0 > 0, n0, n)"),
        }
    )
    return rates.select(
        "dimension",
        week,
        *columns,
        "share",
        "share0",
        "rate",
        "rate0",
        F.expr("(share - share0) * (rate + rate0 - all_v / all_n - all_v0 / all_n0) / 2").alias("mix_effect"),
        F.expr("(rate - rate0) * (share + share0) / 2").alias("rate_effect"),
    )

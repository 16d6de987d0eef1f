"""Days on which a measure leaves its usual range, and the segments that moved it.

A measure is a daily count (``part`` alone) or a rate (``part`` of ``whole``). What is usual follows from the days before: their median,
and their median distance from it or the measure's own sampling noise, whichever is wider. Days without any session count as zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Makes a median distance comparable with a standard deviation.
NORMAL_SPREAD = 1.4826

#: Which sessions count as part and as whole of each measure; a count has no whole.
Measures = dict[str, tuple[Column, Column | None]]


def _median(values: Column) -> Column:
    ordered = F.array_sort(values)
    low, high = F.floor((F.size(values) - 1) / 2).cast("int"), F.floor(F.size(values) / 2).cast("int")
    return (F.get(ordered, low) + F.get(ordered, high)) / 2


def daily_measures(sessions: DataFrame, measures: Measures, dimensions: dict[str, Column]) -> DataFrame:
    """``local_date, measure, dimension, segment, part, whole``: sessions that a measure counts, per day and segment.

    ``measures`` maps a name to the conditions for ``part`` and ``whole`` (None for a count). Rows with a NULL ``dimension`` are totals.
    """
    flags = [F.when(c, 1).otherwise(0) for pair in measures.values() for c in pair if c is not None]
    names = [f"{name}|{side}" for name, pair in measures.items() for side, c in zip(("part", "whole"), pair) if c is not None]
    views = [F.struct(F.lit(None).cast("string").alias("dimension"), F.lit(None).cast("string").alias("segment"))]
    views += [F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("segment")) for name, value in dimensions.items()]
    marked = sessions.select("local_date", *[f.alias(n) for f, n in zip(flags, names)], F.array(*views).alias("views"))
    counted = marked.groupBy("local_date", "views").agg(*[F.sum(f"`{n}`").alias(n) for n in names])
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("measure"), F.col(f"`{name}|part`").alias("part"), (F.lit(None).cast("long") if whole is None else F.col(f"`{name}|whole`")).alias("whole"))
            for name, (_, whole) in measures.items()
        ]
    )
    spread = counted.select("local_date", rows.alias("rows"), F.inline("views")).select("local_date", "dimension", "segment", F.inline("rows"))
    return spread.groupBy("local_date", "measure", "dimension", "segment").agg(F.sum("part").alias("part"), F.sum("whole").alias("whole"))


def unusual_days(daily: DataFrame, measures: Measures, history: int = 28, least: int = 7, limit: float = 4.0) -> DataFrame:
    """``local_date, measure, value, usual, low, high, days`` of totals outside ``usual`` by more than ``limit`` spreads.

    A day is judged if at least ``least`` of the ``history`` days before it have a value; ``days`` is how many do.
    """
    totals = daily.where("dimension IS NULL").select("local_date", "measure", "part", "whole")
    span = totals.agg(F.min("local_date").alias("a"), F.max("local_date").alias("b")).where("a IS NOT NULL")
    names = F.array(*[F.lit(name) for name in measures])
    days = span.select(F.explode(F.sequence("a", "b")).alias("local_date")).withColumn("measure", F.explode(names))
    counted = F.col("measure").isin([name for name, (_, whole) in measures.items() if whole is None])
    value = F.when(counted, F.coalesce("part", F.lit(0)).cast("double")).otherwise(F.try_divide(F.col("part").cast("double"), F.col("whole").cast("double")))
    rows = days.join(totals, ["local_date", "measure"], "left").withColumn("value", value)
    before = Window.partitionBy("measure").orderBy(F.unix_date("local_date")).rangeBetween(-history, -1)
    judged = rows.withColumn("_past", F.collect_list("value").over(before)).where((F.size("_past") >= least) & F.col("value").isNotNull())
    judged = judged.withColumn("usual", _median(F.col("_past")))
    distance = _median(F.transform("_past", lambda x: F.abs(x - F.col("usual")))) * NORMAL_SPREAD
    noise = F.when(counted, F.sqrt(F.greatest("usual", F.lit(1.0)))).otherwise(
        F.sqrt(F.greatest(F.col("usual") * (1 - F.col("usual")), 1 / (F.col("whole") + 1)) / F.col("whole"))
    )
    judged = judged.withColumn("_width", limit * F.greatest(distance, noise))
    bounds = judged.withColumn("low", F.greatest(F.col("usual") - F.col("_width"), F.lit(0.0))).withColumn("high", F.col("usual") + F.col("_width"))
    return bounds.where(F.abs(F.col("value") - F.col("usual")) > F.col("_width")).select(
        "local_date", "measure", "value", "usual", "low", "high", F.size("_past").alias("days")
    )


def moving_segments(daily: DataFrame, alerts: DataFrame, history: int = 28) -> DataFrame:
    """Per alert and dimension, the segment that moved the measure most in the alert's direction.

    ``contribution`` is in the measure's own unit: what the segment has beyond its usual part. For a rate that is its excess over the
    usual whole rate, so both more visitors of a weak segment and a weaker rate count; all segments together make up the whole change.
    """
    day = F.explode(F.sequence(F.date_sub("local_date", history), F.col("local_date")))
    spans = alerts.select("measure", F.col("local_date").alias("alert"), "days", (F.col("value") > F.col("usual")).alias("_up"), day.alias("local_date"))
    rows = daily.join(spans, ["measure", "local_date"])
    now = F.col("local_date") == F.col("alert")
    sums = rows.groupBy("measure", "alert", "days", "_up", "dimension", "segment").agg(
        *[F.coalesce(F.sum(F.when(now if recent else ~now, F.col(c))), F.lit(0)).alias(f"{c}{'' if recent else 0}") for c in ("part", "whole") for recent in (True, False)],
        F.max("whole").isNull().alias("_count"),
    )
    totals = sums.where("dimension IS NULL").select("measure", "alert", *[F.col(c).alias(f"all_{c}") for c in ("part", "whole", "part0", "whole0")])
    usual = F.try_divide("all_part0", "all_whole0")
    excess = F.try_divide(F.col("part") - usual * F.col("whole"), F.col("all_whole")) - F.try_divide(F.col("part0") - usual * F.col("whole0"), F.col("all_whole0"))
    more = F.when(F.col("_count"), F.col("part") - F.col("part0") / F.col("days")).otherwise(excess)
    moved = sums.where("dimension IS NOT NULL").join(totals, ["measure", "alert"], "left").withColumn("contribution", more)
    best = Window.partitionBy("measure", "alert", "dimension").orderBy(F.when(F.col("_up"), -F.col("contribution")).otherwise(F.col("contribution")), "segment")
    return (
        moved.withColumn("_place", F.row_number().over(best))
        .where("_place = 1")
        .select(F.col("alert").alias("local_date"), "measure", "dimension", "segment", "contribution")
    )

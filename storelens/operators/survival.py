"""How long something takes when not everyone has been observed until it happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(spells: DataFrame) -> DataFrame:
    """The share for which the event has not happened by each day: ``day, at_risk, returned, unfinished, not_returned``.

    ``spells`` has one row per subject: ``days`` observed (from 0) and whether it ``returned`` on the last of them; else
    its observation just ends there, and it counts as at risk up to that day (the product-limit estimate). There is a row
    for every day from 0 to the last on which anyone is at risk.
    """
    ends = spells.groupBy(F.col("days").cast("long").alias("day")).agg(
        F.count_if(F.col("returned")).alias("returned"), F.count_if(~F.col("returned")).alias("unfinished")
    )
    days = ends.agg(F.max("day").alias("last")).select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))).alias("day"))
    ends = days.join(ends, "day", "left").na.fill(0, ["returned", "unfinished"])
    # One row per day from here on.
    onward = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = ends.withColumn("at_risk", F.sum(F.col("returned") + F.col("unfinished")).over(onward))
    ends = ends.withColumn("not_returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far))
    return ends.select("day", "at_risk", "returned", "unfinished", "not_returned")

"""Range retention: per cohort of first session start, who starts a session in each later period.

A user is retained in period n if they start any session in it, whatever happened in the
periods between. Aggregations run before anything is keyed by user, so a browser with
very many sessions only ever contributes one row per (user, period) to a shuffle. Empty
cells are filled from a small grid of cohorts and periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.localtime import as_date, monday_of
from storelens.functions.rates import ratio

USER = "user_pseudo_id"
SESSION = "ga_session_id"
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _fill_grid(cells: DataFrame, cohorts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Left join observed cells onto every (cohort, period) of the grid, zero where absent."""
    grid = cohorts.select(*by, "cohort", "cohort_users", F.explode(F.sequence(F.lit(0), F.col("last_period"))).alias("p"))
    grid = grid.withColumn("period", F.col("p").cast("long")).drop("p")
    joined = grid.join(cells, [*by, "cohort", "period"], "left")
    return joined.select(
        *by,
        "cohort",
        "period",
        "cohort_users",
        F.coalesce("retained_users", F.lit(0)).cast("long").alias("retained_users"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
    ).withColumn("retention_rate", ratio("retained_users", "cohort_users"))


def weekly_retention(starts: DataFrame, end) -> DataFrame:
    """Calendar-week retention from session starts (user, session, local_date).

    Columns: cohort, period, cohort_users, retained_users, sessions, retention_rate,
    is_complete (the period's Sunday is on or before ``end``).
    """
    end_d = as_date(end)
    weeks = starts.withColumn("week", monday_of(F.col("local_date")))
    user_weeks = weeks.groupBy(USER, "week").agg(F.count_distinct(SESSION).alias("sessions"))
    # At most one row per user and week, so this window is bounded by the number of weeks.
    user_weeks = user_weeks.withColumn("cohort", F.min("week").over(Window.partitionBy(USER)))
    user_weeks = user_weeks.withColumn("period", (F.datediff("week", "cohort") / 7).cast("long"))
    cells = user_weeks.groupBy("cohort", "period").agg(
        F.count(F.lit(1)).alias("retained_users"), F.sum("sessions").alias("sessions")
    )
    end_week = monday_of(F.lit(end_d))
    cohorts = cells.where(F.col("period") == 0).select(
        "cohort",
        F.col("retained_users").alias("cohort_users"),
        (F.datediff(end_week, F.col("cohort")) / 7).cast("int").alias("last_period"),
    )
    out = _fill_grid(cells, cohorts)
    sunday = F.date_add(F.col("cohort"), (F.col("period") * 7 + 6).cast("int"))
    return out.withColumn("is_complete", sunday <= F.lit(end_d))


def active_days(starts: DataFrame) -> DataFrame:
    """``user_pseudo_id, dates, sessions``: how many sessions of a browser start on exactly these dates, usually a single one.

    Every kind of retention follows from this table. Sessions that start on the same dates are counted
    together, so that even the busiest browser has few rows when they are compared with each other.
    """
    days = starts.groupBy(USER, SESSION).agg(F.array_sort(F.collect_set("local_date")).alias("dates"))
    return days.groupBy(USER, "dates").agg(F.count(F.lit(1)).alias("sessions"))


def week_from(day: Column, first: Column) -> Column:
    """The first day of the week that holds ``day``, for weeks that start on weekday ``first`` (0 is Monday)."""
    return F.date_sub(day, (F.weekday(day) - first + 7) % 7)


def retention_by_week_start(starts: DataFrame, end, week_starts: Sequence[str] = WEEKDAYS) -> DataFrame:
    """``weekly_retention`` for weeks that begin on each of ``week_starts``, named in the first column."""
    end_d = as_date(end)
    firsts = F.array(*[F.struct(F.lit(name).alias("week_start"), F.lit(WEEKDAYS.index(name)).alias("first")) for name in week_starts])
    days = active_days(starts).select(USER, "dates", "sessions", F.inline(firsts))
    weeks = F.array_distinct(F.transform("dates", lambda d: week_from(d, F.col("first"))))
    user_weeks = days.select("week_start", "first", USER, "sessions", F.explode(weeks).alias("week"))
    user_weeks = user_weeks.groupBy("week_start", "first", USER, "week").agg(F.sum("sessions").alias("sessions"))
    user_weeks = user_weeks.withColumn("cohort", F.min("week").over(Window.partitionBy(USER, "week_start")))
    user_weeks = user_weeks.withColumn("period", (F.datediff("week", "cohort") / 7).cast("long"))
    cells = user_weeks.groupBy("week_start", "first", "cohort", "period").agg(
        F.count(F.lit(1)).alias("retained_users"), F.sum("sessions").alias("sessions")
    )
    cohorts = cells.where(F.col("period") == 0).select(
        "week_start",
        "cohort",
        F.col("retained_users").alias("cohort_users"),
        (F.datediff(week_from(F.lit(end_d), F.col("first")), F.col("cohort")) / 7).cast("int").alias("last_period"),
    )
    out = _fill_grid(cells.drop("first"), cohorts, ["week_start"])
    last_day = F.date_add(F.col("cohort"), (F.col("period") * 7 + 6).cast("int"))
    return out.withColumn("is_complete", last_day <= F.lit(end_d))


def anchored_retention(starts: DataFrame, end) -> DataFrame:
    """Seven-day ranges from each user's first start date; cohorts are Monday weeks of that date.

    Period n holds dates anchor+7n .. anchor+7n+6. Periods run up to the last one that
    starts on or before ``end`` for the cohort's earliest anchor; a cell is complete when
    every user's period ends by ``end``.
    """
    end_d = as_date(end)
    days = active_days(starts).withColumn("anchor", F.min(F.col("dates")[0]).over(Window.partitionBy(USER)))
    periods = F.array_distinct(F.transform("dates", lambda d: F.floor(F.datediff(d, F.col("anchor")) / 7).cast("long")))
    user_periods = days.select(USER, "anchor", "sessions", F.explode(periods).alias("period"))
    user_periods = user_periods.groupBy(USER, "anchor", "period").agg(F.sum("sessions").alias("sessions"))
    user_periods = user_periods.withColumn("cohort", monday_of(F.col("anchor")))
    cells = user_periods.groupBy("cohort", "period").agg(
        F.count(F.lit(1)).alias("retained_users"), F.sum("sessions").alias("sessions")
    )
    bounds = user_periods.where(F.col("period") == 0).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cohort_users"),
        F.min("anchor").alias("first_anchor"),
        F.max("anchor").alias("last_anchor"),
    )
    cohorts = bounds.withColumn("last_period", F.floor(F.datediff(F.lit(end_d), "first_anchor") / 7).cast("int"))
    out = _fill_grid(cells, cohorts.select("cohort", "cohort_users", "last_period"))
    out = out.join(bounds.select("cohort", "last_anchor"), "cohort")
    period_end = F.date_add(F.col("last_anchor"), (F.col("period") * 7 + 6).cast("int"))
    return out.withColumn("is_complete", period_end <= F.lit(end_d)).drop("last_anchor")


def retention_curve(retention: DataFrame) -> DataFrame:
    """Decay pooled over cohorts, complete cells only."""
    done = retention.where(F.col("is_complete"))
    out = done.groupBy("period").agg(
        F.sum("cohort_users").cast("long").alias("cohort_users"),
        F.sum("retained_users").cast("long").alias("retained_users"),
    )
    return out.withColumn("retention_rate", ratio("retained_users", "cohort_users"))


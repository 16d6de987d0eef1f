"""The listing sort-order experiment: assignment cleanup and the two-proportion comparison.

Exposures are cleaned (experiment id ignoring case, variant trimmed and lower-cased,
copies once). A user seen with two variants is excluded; each remaining user's unit is
the session of their earliest exposure. The comparison against the control is computed
over the small per-variant result, so no join or broadcast of event-sized data is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.rates import ratio

EXPERIMENT_ID = "plp_sort_2020q4"
CONTROL = "recommended"


def clean_exposures(exposures: DataFrame, experiment_id: str = EXPERIMENT_ID) -> DataFrame:
    """Exposures of one experiment, copies once, variant normalized (NULL kept)."""
    df = exposures.where(F.lower(F.col("experiment_id")) == F.lit(experiment_id.lower())).dropDuplicates()
    return df.withColumn("variant", F.lower(F.trim(F.col("variant"))))


def assignment_units(exposures: DataFrame) -> DataFrame:
    """One row per singly-assigned user: variant and the session of the earliest exposure."""
    named = exposures.where(F.col("variant").isNotNull())
    per_user = named.groupBy("user_pseudo_id").agg(
        F.count_distinct("variant").alias("_variants"),
        F.min(F.struct("exposed_at", "ga_session_id", "variant")).alias("_first"),
    )
    return per_user.where(F.col("_variants") == 1).select(
        "user_pseudo_id",
        F.col("_first.ga_session_id").alias("ga_session_id"),
        F.col("_first.variant").alias("variant"),
    )


def compare_variants(units: DataFrame, by: Sequence[str] = (), control: str = CONTROL) -> DataFrame:
    """Per variant: users, viewers, view_rate, and diff, lift and pooled z against the control.

    ``units`` has ``variant``, ``converted`` and the ``by`` columns. Lift and z are NULL for
    the control row, when the control is missing, or when a denominator is zero.
    """
    counts = units.groupBy(*by, "variant").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("converted")).alias("viewers")
    )
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    is_c = F.col("variant") == F.lit(control)
    n0 = F.max(F.when(is_c, F.col("users"))).over(w)
    x0 = F.max(F.when(is_c, F.col("viewers"))).over(w)
    df = counts.withColumn("_n0", n0).withColumn("_x0", x0).withColumn("view_rate", ratio("viewers", "users"))
    p0 = ratio("_x0", "_n0")
    diff = F.when(~is_c, F.col("view_rate") - p0)
    pooled = ratio(F.col("viewers") + F.col("_x0"), F.col("users") + F.col("_n0"))
    var = pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / F.col("users") + F.lit(1.0) / F.col("_n0"))
    z = F.when(~is_c & (var > 0), diff / F.sqrt(var))
    lift = F.when(~is_c, F.try_divide(diff, p0))
    out = df.withColumn("diff", diff).withColumn("lift", lift).withColumn("z", z)
    return out.select(*by, "variant", "users", "viewers", "view_rate", "diff", "lift", "z")


def exposure_audit(exposures: DataFrame) -> DataFrame:
    """Assignment quality: users per variant group, their exposures, late logs and the SRM chi-square."""
    per_user = exposures.groupBy("user_pseudo_id").agg(F.count_distinct("variant").alias("_k"), F.max("variant").alias("_v"))
    group = F.when(F.col("_k") >= 2, F.lit("both")).when(F.col("_k") == 1, F.col("_v")).otherwise(F.lit("unassigned"))
    users = per_user.select("user_pseudo_id", group.alias("variant_group"))
    late = (F.unix_micros("logged_at") - F.unix_micros("exposed_at")) > F.lit(3600 * 1_000_000)
    per_exposure = exposures.groupBy("user_pseudo_id", "exposure_id").agg(F.max(late).alias("_late"))
    joined = per_exposure.join(users, "user_pseudo_id")
    ex = joined.groupBy("variant_group").agg(
        F.count(F.lit(1)).alias("exposures"), F.count_if(F.col("_late")).alias("late_exposures")
    )
    us = users.groupBy("variant_group").agg(F.count(F.lit(1)).alias("users"))
    out = us.join(ex, "variant_group", "left")
    w = Window.partitionBy(F.lit(0))
    r = F.sum(F.when(F.col("variant_group") == F.lit("recommended"), F.col("users"))).over(w)
    p = F.sum(F.when(F.col("variant_group") == F.lit("popular"), F.col("users"))).over(w)
    r0, p0 = F.coalesce(r, F.lit(0)), F.coalesce(p, F.lit(0))
    m = (r0 + p0) / F.lit(2.0)
    chi = F.when(r0 + p0 > 0, (r0 - m) * (r0 - m) / m + (p0 - m) * (p0 - m) / m)
    return out.select(
        "variant_group",
        "users",
        F.coalesce("exposures", F.lit(0)).cast("long").alias("exposures"),
        F.coalesce("late_exposures", F.lit(0)).cast("long").alias("late_exposures"),
        chi.alias("srm_chi2"),
    )

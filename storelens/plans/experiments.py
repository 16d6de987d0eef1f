"""Experiment jobs: the sort-order A/B comparison overall and by device, and the exposure audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.experiment import CONTROL, assignment_units, clean_exposures, compare_variants, exposure_audit
from storelens.plans import common
from storelens.sources.export import read_table

VIEW_STEPS = ("session_start", "view_item")


def experiment_units(spark: SparkSession, data_dir: str, first_attrs=()) -> DataFrame:
    """Each singly-assigned user's unit session that has a session_start, with ``converted``.

    Sessions are built over the whole export (the unit session is named by the exposure),
    then joined to the units by session key.
    """
    units = assignment_units(clean_exposures(read_table(spark, data_dir, "sort_exposures")))
    s = common.sessions(spark, data_dir, steps=VIEW_STEPS, first_attrs=first_attrs, window=None)
    s = s.where(F.col("reached_1")).select("user_pseudo_id", "ga_session_id", F.col("reached_2").alias("converted"), *first_attrs)
    return units.join(s, ["user_pseudo_id", "ga_session_id"])


def sort_order_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """view_item rate of each sort-order variant's users, with diff, lift and z against 'recommended'.

    The control differs from itself by 0; its lift and z are NULL.
    """
    found = compare_variants(experiment_units(spark, data_dir))
    return found.withColumn("diff", F.when(F.col("variant") == F.lit(CONTROL), F.lit(0.0)).otherwise(F.col("diff")))


def ab_test_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same comparison within each device category of the unit session's first event."""
    units = experiment_units(spark, data_dir, first_attrs=("device_category",))
    return compare_variants(units, by=["device_category"])


def exposure_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per variant group, contamination, unassigned users, late logs and a sample-ratio test."""
    return exposure_audit(clean_exposures(read_table(spark, data_dir, "sort_exposures")))

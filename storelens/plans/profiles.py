"""Browser profile jobs over the daily user snapshots, and a store that keeps them current.

``store_snapshots`` keeps each delivery of snapshots as plain Parquet under its own name, and ``stored_profiles`` and
``stored_history`` work the tables out from all of them. They are functions of the set of distinct snapshots, so
deliveries in any order or twice give the same tables, and one that was stopped is simply stored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from storelens.operators.profiles import audience_membership, latest_profiles, profile_history
from storelens.sources.export import GA_USERS, read_table


def user_profile_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per browser from its latest snapshot, with its number of distinct snapshots."""
    return latest_profiles(read_table(spark, data_dir, "ga_users"))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per period in which a browser's tracked attributes stayed the same."""
    return profile_history(read_table(spark, data_dir, "ga_users"))


def audience_membership_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and new members per snapshot date and audience."""
    return audience_membership(read_table(spark, data_dir, "ga_users"))


def store_snapshots(batch: DataFrame, root: str, delivery: str) -> None:
    """Keep a delivery of ga_users rows; one of the same name is replaced."""
    batch.select(*GA_USERS.fieldNames()).write.mode("overwrite").parquet(f"{root}/delivery={delivery}")


def _stored(spark: SparkSession, root: str) -> DataFrame:
    schema = StructType([*GA_USERS.fields, StructField("delivery", StringType())])
    return spark.read.schema(schema).parquet(root).drop("delivery")


def stored_profiles(spark: SparkSession, root: str) -> DataFrame:
    """``user_profile_latest`` of all stored snapshots."""
    return latest_profiles(_stored(spark, root))


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """``user_profile_history`` of all stored snapshots."""
    return profile_history(_stored(spark, root))

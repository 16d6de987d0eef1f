"""Browser profiles from daily user snapshots.

For one browser and date the latest snapshot has the largest ``last_active`` time; ties
take ``user_id``, ``device.language`` and then the other columns, smallest first, NULL last. That choice is a
``min`` over a sort-key struct, so it aggregates partially and does not depend on the order
in which snapshots arrive, or on seeing one twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.localtime import STORE_TZ, export_date, local_date

USER = "user_pseudo_id"


def snapshot_key(with_date: bool) -> list[Column]:
    la = F.col("user_info.last_active_timestamp_micros")
    key = [
        la.isNull().alias("_la_null"),
        (-la).alias("_neg_la"),
        F.col("user_id").isNull().alias("_uid_null"),
        F.col("user_id").alias("_uid"),
        F.col("device.language").isNull().alias("_lang_null"),
        F.col("device.language").alias("_lang"),
    ]
    if with_date:
        key.insert(0, (-F.datediff(export_date("last_updated_date"), F.lit("1970-01-01"))).alias("_neg_day"))
    return key


PROFILE_FIELDS = {
    "last_updated_date": lambda: export_date("last_updated_date"),
    "user_id": lambda: F.col("user_id"),
    "last_active_ts": lambda: F.timestamp_micros(F.col("user_info.last_active_timestamp_micros")),
    "first_touch_ts": lambda: F.timestamp_micros(F.col("user_info.user_first_touch_timestamp_micros")),
    "device_category": lambda: F.col("device.category"),
    "operating_system": lambda: F.col("device.operating_system"),
    "browser": lambda: F.col("device.browser"),
    "language": lambda: F.col("device.language"),
    "country": lambda: F.col("geo.country"),
    "region": lambda: F.col("geo.region"),
    "city": lambda: F.col("geo.city"),
    "audience_count": lambda: F.size(
        F.array_distinct(F.filter(F.col("audiences.id"), lambda x: x.isNotNull()))
    ).cast("long"),
}


def latest_profiles(snapshots: DataFrame) -> DataFrame:
    """One row per browser from the latest snapshot of its largest date, plus its distinct snapshot count."""
    d = snapshots.dropDuplicates()
    # Snapshots that still tie are decided by the columns themselves, smallest first and NULL last.
    payload = [c for n, f in PROFILE_FIELDS.items() for c in (f().isNull().alias(f"_no_{n}"), f().alias(n))]
    best = d.groupBy(USER).agg(
        F.min(F.struct(*snapshot_key(True), *payload)).alias("_b"), F.count(F.lit(1)).alias("snapshots")
    )
    return best.select(USER, *[F.col(f"_b.{n}").alias(n) for n in PROFILE_FIELDS], "snapshots")


def daily_latest(snapshots: DataFrame, payload: dict[str, Column]) -> DataFrame:
    """Each browser's latest snapshot per ``last_updated_date``, with the ``payload`` columns."""
    d = snapshots.dropDuplicates()
    best = d.groupBy(USER, export_date("last_updated_date").alias("snapshot_date")).agg(
        F.min(F.struct(*snapshot_key(False), *[c.alias(n) for n, c in payload.items()])).alias("_b")
    )
    return best.select(USER, "snapshot_date", *[F.col(f"_b.{n}").alias(n) for n in payload])


TRACKED = ("user_id", "device_category", "language", "country")


def profile_history(snapshots: DataFrame) -> DataFrame:
    """Versions of (user_id, device category, language, country) per browser, by snapshot date.

    A version starts on a date whose tracked values differ (NULL-safely) from the previous
    date's. The window is per browser over one row per date, so it is bounded by the
    number of dates, however many events the browser has.
    """
    payload = {
        "user_id": F.col("user_id"),
        "device_category": F.col("device.category"),
        "language": F.col("device.language"),
        "country": F.col("geo.country"),
    }
    days = daily_latest(snapshots, payload)
    w = Window.partitionBy(USER).orderBy("snapshot_date")
    same = None
    for c in TRACKED:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    first = F.lag("snapshot_date").over(w).isNull()
    starts = days.withColumn("_new", first | ~same).where(F.col("_new"))
    starts = starts.withColumn("valid_to", F.lead("snapshot_date").over(w))
    return starts.select(
        USER,
        F.col("snapshot_date").alias("valid_from"),
        "valid_to",
        *TRACKED,
        F.col("valid_to").isNull().alias("is_current"),
    )


def audience_membership(snapshots: DataFrame, tz: str = STORE_TZ) -> DataFrame:
    """Per snapshot date and audience id: name, member browsers and browsers that joined that day."""
    days = daily_latest(snapshots, {"audiences": F.col("audiences")})
    ex = days.select(USER, "snapshot_date", F.explode("audiences").alias("a"))
    joined_day = local_date(F.timestamp_micros(F.col("a.membership_start_timestamp_micros")), tz)
    return ex.groupBy("snapshot_date", F.col("a.id").alias("audience_id")).agg(
        F.min("a.name").alias("audience_name"),
        F.count_distinct(USER).alias("members"),
        F.count_distinct(F.when(joined_day == F.col("snapshot_date"), F.col(USER))).alias("new_members"),
    )

"""Conversion by acquisition channel (source and medium).

``channel_counts`` gives, per raw (source, medium) of the session's first event, the
started sessions and those that reached ``view_item`` after their first start. The report
then drops redacted and NULL channels, relabels the store's own host as a self-referral,
keeps channels with enough sessions and ranks them by a rate rounded half-up. The relabel
is exact equality with one host and rows are not regrouped after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.rates import rounded_ratio
from storelens.functions.urls import OWN_HOST

# The marker the export writes in place of a source or medium it has deleted.
REDACTED = "(data deleted)"
SELF_REFERRAL = "Self-Referral"


def channel_counts(progress: DataFrame, by: Sequence[str] = ("source", "medium")) -> DataFrame:
    """``session_cnt`` (started sessions) and ``view_cnt`` (those reaching step 2) per channel."""
    started = progress.where(F.col("reached_1"))
    return started.groupBy(*by).agg(
        F.count(F.lit(1)).alias("session_cnt"),
        F.count_if(F.col("reached_2")).alias("view_cnt"),
    )


def drop_redacted_channels(df: DataFrame, marker: str = REDACTED) -> DataFrame:
    """Drop rows whose source or medium is the marker; NULLs go too, as ``!=`` is not true for them."""
    return df.where((F.col("source") != F.lit(marker)) & (F.col("medium") != F.lit(marker)))


def relabel_self_referral(df: DataFrame, own_hosts: Sequence[str] = (OWN_HOST,)) -> DataFrame:
    """Add ``trim_source``: 'Self-Referral' for the store's own host, else ``source``."""
    return df.withColumn(
        "trim_source",
        F.when(F.col("source").isin(list(own_hosts)), F.lit(SELF_REFERRAL)).otherwise(F.col("source")),
    )


def filter_min_sessions(df: DataFrame, min_sessions: int = 100, col: str = "session_cnt") -> DataFrame:
    return df.where(F.col(col) >= F.lit(min_sessions))


def conversion_report(
    channels: DataFrame,
    own_hosts: Sequence[str] = (OWN_HOST,),
    min_sessions: int = 100,
    marker: str = REDACTED,
) -> DataFrame:
    """Cleaned, thresholded channels ranked by rounded conversion rate, then source and medium."""
    df = filter_min_sessions(relabel_self_referral(drop_redacted_channels(channels, marker), own_hosts), min_sessions)
    return df.select(
        "trim_source",
        "source",
        "medium",
        "session_cnt",
        "view_cnt",
        rounded_ratio(F.col("view_cnt"), F.col("session_cnt"), 3).alias("conversion_rate"),
    ).orderBy(F.col("conversion_rate").desc_nulls_last(), F.col("source").asc(), F.col("medium").asc())


def redaction_audit(channels: DataFrame, marker: str = REDACTED) -> DataFrame:
    """How many channels and started sessions are redacted, NULL or kept."""
    status = (
        F.when((F.col("source") == F.lit(marker)) | (F.col("medium") == F.lit(marker)), F.lit("redacted"))
        .when(F.col("source").isNull() | F.col("medium").isNull(), F.lit("null"))
        .otherwise(F.lit("kept"))
    )
    return channels.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("channels"), F.sum("session_cnt").cast("long").alias("sessions")
    )

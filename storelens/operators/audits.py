"""Data-quality audits of the raw export: repeats, missing ids, late shards and parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.localtime import STORE_TZ, export_date, local_date
from storelens.functions.params import int_param, value_type
from storelens.operators.events import ROW_ID, row_fingerprint


def rows_with_copies(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of the distinct raw rows with ``_copies``, the number of times each was delivered."""
    return row_fingerprint(raw).groupBy(*columns, ROW_ID).agg(F.count(F.lit(1)).alias("_copies")).drop(ROW_ID)


def event_quality(raw: DataFrame, tz: str = STORE_TZ) -> DataFrame:
    """Per export shard date: rows, repeated rows, rows lacking an id, late and early rows, and
    sessions seen in the shard that have no session_start anywhere in the input."""
    rows = rows_with_copies(
        raw,
        "event_date",
        "user_pseudo_id",
        int_param("ga_session_id").alias("sid"),
        (F.col("event_name") == F.lit("session_start")).alias("is_start"),
        export_date("event_date").alias("shard_day"),
        local_date("event_timestamp", tz).alias("local_day"),
    )
    c = F.col("_copies")
    per_shard = rows.groupBy("event_date").agg(
        F.sum(c).cast("long").alias("rows"),
        (F.sum(c) - F.count(F.lit(1))).cast("long").alias("repeat_rows"),
        F.coalesce(F.sum(F.when(F.col("user_pseudo_id").isNull(), c)), F.lit(0)).cast("long").alias("missing_user"),
        F.coalesce(F.sum(F.when(F.col("sid").isNull(), c)), F.lit(0)).cast("long").alias("missing_session_id"),
        F.coalesce(F.sum(F.when(F.col("shard_day") > F.col("local_day"), c)), F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("shard_day") < F.col("local_day"), c)), F.lit(0)).cast("long").alias("early_rows"),
    )
    keyed = rows.where(F.col("user_pseudo_id").isNotNull() & F.col("sid").isNotNull())
    shard_sessions = keyed.groupBy("user_pseudo_id", "sid", "event_date").agg(F.max("is_start").alias("_s"))
    # One row per session and shard, so this window is bounded by the number of shards.
    shard_sessions = shard_sessions.withColumn("_any", F.max("_s").over(Window.partitionBy("user_pseudo_id", "sid")))
    missing = shard_sessions.groupBy("event_date").agg(F.count_if(~F.col("_any")).alias("missing_start_sessions"))
    out = per_shard.join(missing, "event_date", "left")
    return out.withColumn("missing_start_sessions", F.coalesce("missing_start_sessions", F.lit(0)).cast("long"))


def late_arrivals(raw: DataFrame, tz: str = STORE_TZ) -> DataFrame:
    """Distinct rows and sessions by days between the shard date and the local event date."""
    sid = int_param("ga_session_id")
    lag = F.datediff(export_date("event_date"), local_date("event_timestamp", tz)).cast("long")
    session = F.when(F.col("user_pseudo_id").isNotNull() & sid.isNotNull(), F.struct(F.col("user_pseudo_id"), sid))
    return rows_with_copies(raw, lag.alias("lag_days"), session.alias("session")).groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("session").alias("sessions")
    )


def param_profile(raw: DataFrame) -> DataFrame:
    """Per event name, parameter key and value type: entries and rows carrying such an entry."""
    pairs = F.transform("event_params", lambda p: F.struct(p["key"].alias("key"), value_type(p["value"]).alias("value_type")))
    df = raw.select("event_name", pairs.alias("_pairs"))
    counted = F.transform(
        F.array_distinct("_pairs"),
        lambda q: F.struct(q["key"].alias("key"), q["value_type"].alias("value_type"),
                           F.size(F.filter("_pairs", lambda x: x.eqNullSafe(q))).alias("n")),
    )
    ex = df.select("event_name", F.inline(counted))
    return ex.groupBy("event_name", "key", "value_type").agg(
        F.sum("n").cast("long").alias("entries"), F.count(F.lit(1)).alias("rows")
    )

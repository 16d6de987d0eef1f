"""Structured Streaming jobs over export shards arriving in a landing folder.

Each job reads the landing folder as a file stream with the declared export schema and keeps what it needs of every
micro-batch (see ``storelens.streaming.batches``). Its result is worked out from all batches so far when it is read, so
it is as fresh as the last batch. A micro-batch that is replayed after a restart from the checkpoint changes nothing.
Late rows need no watermark: the result is a function of the set of rows, not of their order.

* ``stream_event_ingest``: the flat event table (as the batch ingest) plus quarantine.
* ``stream_daily_funnel``: the funnel's step events.
* ``stream_active_users_hourly``: hour, browser and fingerprint of every event.
* ``stream_revenue_per_hour``: purchases; each transaction's earliest row decides its hour and revenue.
* ``stream_open_carts``: cart and purchase events, and when each browser was seen with which customer id.

A job works off the files that wait and returns, or keeps running when ``every`` names a
processing interval such as ``"1 minute"``; it then returns the running query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.localtime import local_date
from storelens.functions.ordering import ORDER, event_order
from storelens.operators.commerce import earliest_row_key, open_carts, valid_transaction
from storelens.operators.events import SESSION_KEYS, session_events
from storelens.operators.funnel import funnel_table
from storelens.operators.sessions import DEFAULT_STEPS, summarize_sessions
from storelens.sources.export import GA_EVENTS
from storelens.streaming.batches import FLAT_COLUMNS, ROW_ID, bad_events, good_events, read_batches, row_fingerprint, write_batch


def read_export_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw export rows (declared schema, shard folders searched recursively)."""
    reader = spark.readStream.schema(GA_EVENTS).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(landing)


def _keep(stream: DataFrame, root: str, tables: dict[str, Callable[[DataFrame], DataFrame]], checkpoint: str, every: str | None) -> StreamingQuery:
    """Store the rows of every table for each micro-batch under its number."""

    def sink(batch: DataFrame, number: int) -> None:
        for name, rows in tables.items():
            write_batch(batch, f"{root}/{name}", number, rows)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def utc_hour(ts):
    """Start of the UTC hour of an instant, independent of the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def stream_event_ingest(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Keep the landing folder's rows in ``<root>/events`` and ``<root>/quarantine``."""
    tables = {"events": good_events, "quarantine": bad_events}
    return _keep(read_export_stream(spark, landing, max_files), root, tables, checkpoint, every)


def ingested_events(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/events", good_events).select(*FLAT_COLUMNS)


def step_events(raw: DataFrame) -> DataFrame:
    columns = ["event_timestamp", "event_name", "batch_event_index"]
    events = session_events(raw, window=None, distinct=False, names=list(DEFAULT_STEPS), columns=columns)
    return events.select(*SESSION_KEYS, *columns)


def stream_daily_funnel(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Keep the events of the funnel's steps in ``<root>/steps`` as rows arrive."""
    return _keep(read_export_stream(spark, landing, max_files), root, {"steps": step_events}, checkpoint, every)


def daily_funnel_result(spark: SparkSession, root: str) -> DataFrame:
    """The closed funnel per local day of a session's first start, over the batches so far."""
    events = read_batches(spark, f"{root}/steps", step_events).withColumn(ORDER, event_order())
    progress = summarize_sessions(events, steps=DEFAULT_STEPS, first_attrs=(), landing=False).where(F.col("reached_1"))
    progress = progress.withColumn("local_date", local_date(F.col("_reach_1.ts")))
    return funnel_table(progress, DEFAULT_STEPS, by=["local_date"]).select("local_date", "step_index", "step", "sessions")


def visits(raw: DataFrame) -> DataFrame:
    return row_fingerprint(raw).where(F.col("user_pseudo_id").isNotNull()).select(
        utc_hour(F.col("event_timestamp")).alias("hour_start"), "user_pseudo_id", ROW_ID, (F.col("event_name") == F.lit("session_start")).alias("is_start")
    )


def stream_active_users_hourly(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Keep hour and browser of every event in ``<root>/visits``."""
    return _keep(read_export_stream(spark, landing, max_files), root, {"visits": visits}, checkpoint, every)


def active_users_result(spark: SparkSession, root: str) -> DataFrame:
    """The hourly counts over the batches so far."""
    return read_batches(spark, f"{root}/visits", visits).groupBy("hour_start").agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("is_start").alias("session_starts"),
    )


def purchases(raw: DataFrame) -> DataFrame:
    return row_fingerprint(raw.where(F.col("event_name") == F.lit("purchase"))).select(
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        "event_timestamp",
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"),
        ROW_ID,
    ).where(valid_transaction())


def stream_revenue_per_hour(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Keep the purchases with a transaction id in ``<root>/purchases``."""
    return _keep(read_export_stream(spark, landing, max_files), root, {"purchases": purchases}, checkpoint, every)


def revenue_per_hour_result(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and revenue per hour over the batches so far."""
    transactions = read_batches(spark, f"{root}/purchases", purchases).groupBy("transaction_id").agg(
        F.min(F.struct(*earliest_row_key(), F.col("revenue_usd").alias("rev"))).alias("_f"), F.count(F.lit(1)).alias("purchase_rows")
    )
    return transactions.groupBy(utc_hour(F.col("_f._ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("_f.rev").alias("revenue_usd"),
        F.sum("purchase_rows").cast("long").alias("purchase_rows"),
    )


def shopping(raw: DataFrame) -> DataFrame:
    rows = row_fingerprint(raw.where(F.col("user_pseudo_id").isNotNull() & F.col("event_name").isin("add_to_cart", "purchase")))
    return rows.select("user_pseudo_id", "event_name", event_order().alias(ORDER), "ecommerce.transaction_id", "items", ROW_ID)


def customers(raw: DataFrame) -> DataFrame:
    """When a browser was last seen with a customer id. The smallest ``seen`` is the latest, and the smallest id among equal times."""
    seen = F.struct((-F.unix_micros("event_timestamp")).alias("back"), F.col("user_id"))
    known = raw.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull())
    return known.groupBy("user_pseudo_id").agg(F.min(seen).alias("seen"))


def stream_open_carts(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Keep what the list of open carts needs.

    Rows before a purchase stay stored, because an earlier copy of that purchase may still arrive and reopen the cart.
    """
    tables = {"shopping": shopping, "customers": customers}
    return _keep(read_export_stream(spark, landing, max_files), root, tables, checkpoint, every)


def open_carts_result(spark: SparkSession, root: str) -> DataFrame:
    """What each browser has put in the cart and not bought since, after the batches so far."""
    known = read_batches(spark, f"{root}/customers", customers).groupBy("user_pseudo_id").agg(F.min("seen").alias("seen"))
    known = known.select("user_pseudo_id", F.col("seen.user_id").alias("user_id"))
    return open_carts(read_batches(spark, f"{root}/shopping", shopping), ROW_ID).join(known, "user_pseudo_id", "left")

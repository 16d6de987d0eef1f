"""Loading the daily export into a flat event table partitioned by local date.

``ingest_daily_export`` is the batch load: declared schema checked against the files,
exact repeated rows removed, rows lacking an id set aside with a reason, and the flat
events written partitioned by their local date (a late shard's rows land in the
partition of their own day). ``refresh_daily_export`` keeps the same table current as
shards arrive: it stores each shard's rows, then replaces only the local-date partitions that new rows
touch by the distinct rows of all shards.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import fs
from storelens.functions.localtime import ANALYSIS_END, ANALYSIS_START, STORE_TZ, local_date
from storelens.functions.params import int_param
from storelens.operators.running import event_sequence
from storelens.plans import common
from storelens.plans.audits import event_quality_audit
from storelens.sources.daily_tables import read_daily_tables
from storelens.sources.export import check_files, read_path, table_path
from storelens.streaming.batches import FLAT_COLUMNS, ROW_ID, bad_events, good_events, read_batches, split_export, write_batch


def ingest_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat events: one row per distinct raw row that has both ids, with its local date."""
    check_files(spark, [table_path(data_dir, "ga_events")], "ga_events")
    return good_events(common.ga_events(spark, data_dir)).dropDuplicates().select(*FLAT_COLUMNS)


def write_daily_export(spark: SparkSession, data_dir: str, output: str) -> dict:
    """Job: load the export at ``data_dir`` into ``output``.

    Writes ``<output>/events`` partitioned by local_date, ``<output>/_quarantine`` with the
    raw rows lacking an id and their reason, and the quality audit beside the events.
    Overwrites, so a rerun over the same input leaves the same tables.
    """
    check_files(spark, [table_path(data_dir, "ga_events")], "ga_events")
    good, bad = (rows.dropDuplicates() for rows in split_export(common.ga_events(spark, data_dir)))
    good.select(*FLAT_COLUMNS).write.mode("overwrite").partitionBy("local_date").parquet(f"{output}/events")
    bad.drop(ROW_ID).write.mode("overwrite").parquet(f"{output}/_quarantine")
    event_quality_audit(spark, data_dir).coalesce(1).write.mode("overwrite").parquet(f"{output}/_audit/event_quality")
    return {"events": f"{output}/events", "quarantine": f"{output}/_quarantine"}


def _processed(spark: SparkSession, root: str) -> set[str]:
    """Names of the shards that earlier runs have finished."""
    if not fs.exists(spark, f"{root}/processed"):
        return set()
    return {r["shard"] for r in spark.read.schema("shard string").parquet(f"{root}/processed").distinct().collect()}


def refresh_daily_export(spark: SparkSession, landing: str, root: str) -> list[str]:
    """Process the shards under ``landing`` that no earlier run has finished; returns their names.

    Every entry directly under ``landing`` is one delivered shard. Its rows are kept in ``<root>/arrived``. The flat events
    lie in ``<root>/events`` by ``local_date`` and the rows lacking an id in ``<root>/quarantine`` by ``shard_date``; only
    partitions that the new shards touch are written. Shards are recorded last, so a run stopped at any moment is repeated
    in full, which writes the same rows again.
    """
    done = _processed(spark, root)
    shards = [s for s in fs.list_names(spark, landing) if not s.startswith((".", "_")) and s not in done]
    if not shards:
        return []
    paths = [f"{landing}/{s}" for s in shards]
    check_files(spark, paths, "ga_events")
    raw, batch = read_path(spark, paths, "ga_events", validate=False), shards[0]
    for table, rows, day in (("events", good_events, "local_date"), ("quarantine", bad_events, "shard_date")):
        arrived = f"{root}/arrived/{table}"
        write_batch(raw, arrived, batch, rows, by=day)
        touched = [name.split("=", 1)[1] for name in fs.list_names(spark, f"{arrived}/batch={batch}") if name.startswith(f"{day}=")]
        current = read_batches(spark, arrived, rows, F.col(day).isin([date.fromisoformat(d) for d in touched]), by=day)
        current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(f"{root}/{table}")
    spark.createDataFrame([(s,) for s in shards], "shard string").coalesce(1).write.mode("append").parquet(f"{root}/processed")
    return shards


def _current(spark: SparkSession, root: str, table: str, rows) -> DataFrame:
    return spark.read.schema(rows(common.empty_events(spark)).schema).parquet(f"{root}/{table}")


def refreshed_events(spark: SparkSession, root: str) -> DataFrame:
    """The current flat event table of a refreshed root, in the ingest columns."""
    return _current(spark, root, "events", good_events).select(*FLAT_COLUMNS)


def refreshed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root, "quarantine", bad_events).drop(ROW_ID)


def period_events(spark: SparkSession, folder: str, first=ANALYSIS_START, last=ANALYSIS_END, tz: str = STORE_TZ) -> DataFrame:
    """The events of a range of local days from the family of daily tables in ``folder``, as one log.

    Repeated rows and rows without ids stay; ``ga_session_id`` is NULL where the event has none.
    """
    return read_daily_tables(spark, folder, first, last, tz).select(
        "event_date", local_date("event_timestamp", tz).alias("local_date"), "event_timestamp", "event_name", "user_pseudo_id",
        int_param("ga_session_id").alias("ga_session_id"), "batch_page_id", "batch_event_index",
    )


def event_order_without_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every browser's distinct events numbered from 1, in an order that needs no sequence column."""
    return event_sequence(common.ga_events(spark, data_dir))

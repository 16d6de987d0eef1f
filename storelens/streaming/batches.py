"""What streams and refreshes store of each delivery, and how it is read back.

Every batch is plain Parquet in a folder of its own, named by the batch and written in overwrite mode. A batch that
runs again after a stop replaces its own folder and nothing else, and no batch writes more than its own rows. Rows
that arrive twice, however far apart, are dropped on reading by a fingerprint of the raw row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.localtime import export_date
from storelens.functions.params import int_param
from storelens.operators.events import ROW_ID, flat_columns, row_fingerprint
from storelens.sources.export import GA_EVENTS

FLAT_COLUMNS = (
    "user_pseudo_id", "ga_session_id", "ga_session_number", "event_timestamp", "local_date", "event_name",
    "page_location", "source", "medium", "device_category", "operating_system", "batch_event_index",
    "transaction_id", "revenue_usd",
)


def split_export(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flat event rows (with ``_row_id``) and quarantined raw rows (with ``reason``)."""
    r = row_fingerprint(raw)
    sid = int_param("ga_session_id")
    reason = (
        F.when(F.col("user_pseudo_id").isNull() & sid.isNull(), F.lit("missing user_pseudo_id and ga_session_id"))
        .when(F.col("user_pseudo_id").isNull(), F.lit("missing user_pseudo_id"))
        .when(sid.isNull(), F.lit("missing ga_session_id"))
    )
    tagged = r.withColumn("_reason", reason)
    cols = flat_columns()
    good = tagged.where(F.col("_reason").isNull()).select(*[cols[c].alias(c) for c in FLAT_COLUMNS], ROW_ID)
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").withColumn(
        "shard_date", export_date("event_date")
    )
    return good, bad


def good_events(raw: DataFrame) -> DataFrame:
    return split_export(raw)[0]


def bad_events(raw: DataFrame) -> DataFrame:
    return split_export(raw)[1]


def write_batch(raw: DataFrame, table: str, batch: int | str, rows: Callable[[DataFrame], DataFrame], by: str | None = None) -> None:
    """Store the ``rows`` of one batch of raw export events, in a folder for each value of ``by`` if that is given."""
    if by is None:
        rows(raw).write.mode("overwrite").parquet(f"{table}/batch={batch}")
    else:
        rows(raw).write.mode("overwrite").partitionBy(by).parquet(f"{table}/batch={batch}")


#: Over how many tasks the rows of one value are spread when batches are read for a table that is stored by it.
SHARES = 16


def read_batches(
    spark: SparkSession, table: str, rows: Callable[[DataFrame], DataFrame], where: Column | None = None, by: str | None = None
) -> DataFrame:
    """The distinct ``rows`` of all batches so far, or those of them that meet ``where``.

    Nearly all rows differ, so they are compared only once they are shuffled, not within each task that reads files as well.
    With ``by``, rows that are equal in it lie in few partitions, ready to be stored in a folder for each value.
    """
    schema = rows(spark.createDataFrame([], GA_EVENTS)).schema
    found = spark.read.schema(schema.add("batch", "string")).parquet(table).drop("batch")
    if where is not None:
        found = found.where(where)
    if by is not None:
        shared = found.withColumn("_share", F.pmod(F.xxhash64(ROW_ID), F.lit(SHARES)))
        return shared.repartition(by, "_share").dropDuplicates([by, "_share", ROW_ID]).drop("_share")
    if ROW_ID in found.columns:
        return found.repartition(ROW_ID).dropDuplicates([ROW_ID])
    return found.dropDuplicates()

"""What the text operators share: reading a table, ASCII case folding and Arrow batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.storage import RoundTables

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; NULL becomes empty.

    ``lower`` would also change letters outside ASCII, so it serves only texts without any.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def row_key(row_id: Column, text: Column) -> Column:
    """128 bits of a row's id and text, for telling rows apart whose id repeats or is NULL."""
    return F.md5(F.concat(F.coalesce(row_id.cast("string"), F.lit("\1")), F.lit("\0"), F.coalesce(text, F.lit(""))))


def keyed_rows(docs: DataFrame, id_col: str, text_col: str, last: str = "largest") -> DataFrame:
    """``row, text``: rows named by id and ``row_key``. In the order of ``row``, a NULL id is the ``last`` choice for the smallest or largest."""
    row_id, text = F.col(id_col), F.col(text_col)
    known = row_id.isNull() if last == "largest" else row_id.isNotNull()
    return docs.select(F.struct(known.alias("order"), row_id.alias("id"), row_key(row_id, text).alias("key")).alias("row"), text.alias("text"))


def pick_rows(docs: DataFrame, picked: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One of the rows of ``docs``, with all its columns, for each ``row`` of ``picked``, which may repeat."""
    counts = picked.groupBy(F.col("row.key").alias("_picked")).agg(F.count(F.lit(1)).alias("_times"))
    counts = RoundTables(docs.sparkSession, "picked-rows").keep_fixed(counts, "rows")
    key = row_key(docs[id_col], docs[text_col])
    once, often = counts.where("_times = 1"), counts.where("_times > 1")
    found = docs.join(once, key == once["_picked"], "left_semi")
    if often.isEmpty():
        return found
    copies = docs.join(often, key == often["_picked"], "left_semi").withColumn("_copy", F.row_number().over(Window.partitionBy(key).orderBy(key)))
    return found.unionByName(copies.where("_copy = 1").drop("_copy"))


def sample_by_hash(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of their id: the same ones whatever the partitioning."""
    return rows.orderBy(F.xxhash64(F.col(id_col).cast("string")), F.col(id_col)).limit(limit)


def bucket_of(id_col: str, buckets: int) -> Column:
    """A stable bucket from 0 to ``buckets - 1`` of an id, to keep rows for held-out measurement."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % buckets


def slices(lengths: list[int], most: int) -> list[tuple[int, int]]:
    """Cut a run of texts into consecutive pieces of at most ``most`` characters, or of one longer text."""
    out, start, total = [], 0, 0
    for i, n in enumerate(lengths):
        if total + n > most and i > start:
            out.append((start, i))
            start, total = i, 0
        total += n
    return [*out, (start, len(lengths))] if len(lengths) > start else out

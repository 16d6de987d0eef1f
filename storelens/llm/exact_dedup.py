"""Exact duplicates: group by a 128-bit content hash, compare the bytes inside each group, keep one row.

One aggregation groups rows by hash and text together, so two texts share a group only if
their bytes are equal. It combines copies before the shuffle: a text that a third of all
rows hold crosses the network once per input partition. Every row then finds its group
through the 16-byte hash alone. Hashes that two different texts share are detected, and
only their rows are matched by text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text import ascii_lower, keyed_rows, pick_rows, table
from storelens.storage import RoundTables


def content_hash(body: Column) -> Column:
    """128 bits of a text."""
    return F.unhex(F.md5(body))


def copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty. ``keep``
    names which id of a group stays, ``smallest`` or ``largest``. Repeated rows count in
    ``group_size`` and share the verdict of their id. A NULL id is kept only in a group
    without any other id. Other columns are ignored; an empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    pick = F.min if keep == "smallest" else F.max
    rows = docs.select(F.col(id_col).alias("doc_id"), ascii_lower(F.col(text_col)).alias("body")).withColumn(
        "hash", hashed(F.col("body"))
    )
    verdict = [pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    texts = rows.groupBy("hash", "body").agg(*verdict).withColumn("text_sha256", F.sha2("body", 256))
    by_hash = texts.groupBy("hash").agg(
        F.count(F.lit(1)).alias("texts"), *(F.first(c).alias(c) for c in ("keep_id", "group_size", "text_sha256"))
    )
    by_hash = RoundTables(docs.sparkSession, "copy-groups").keep(by_hash)
    found = rows.select("doc_id", "hash").join(by_hash.where("texts = 1"), "hash")
    out = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    result = found.select(*out)
    shared = by_hash.where("texts > 1").select("hash")
    if not shared.isEmpty():
        apart = rows.join(shared, "hash", "left_semi")
        groups = apart.groupBy("hash", "body").agg(*verdict).withColumn("text_sha256", F.sha2("body", 256))
        result = result.unionByName(apart.join(groups, ["hash", "body"]).select(*out))
    return result


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row of ``docs`` for each text, that with the ``keep`` id, with all its columns.

    Every row is judged by itself, also where ids repeat; a row with a NULL id stays only if no other has its text.
    """
    rows = keyed_rows(docs, id_col, text_col, "largest" if keep == "smallest" else "smallest")
    return pick_rows(docs, copy_groups(rows, "row", "text", keep).where("kept").select(F.col("doc_id").alias("row")), id_col, text_col)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of one another; the largest id of a group stays."""
    return copy_groups(table(spark, data_dir, "documents"), keep="largest")

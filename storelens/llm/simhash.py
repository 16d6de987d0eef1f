"""Near-duplicates by SimHash: fingerprints that differ in at most two bits are linked.

Finding close fingerprints takes three steps, each over distinct fingerprints only:

1. *Embedding.* A fingerprint is cut into 32 segments of two bits and mapped to its bit count per
   segment. The Manhattan distance of two such vectors never exceeds the number of differing bits.
2. *Grid range join.* The 32 segments form four blocks. Vectors within distance two differ in at most
   two blocks, so they share a grid cell, the counts of the other two, in one of six grids. Members of
   a cell whose vectors are further apart than two are dropped.
3. *Verification* on the fingerprints themselves.

A cell with many members (thousands of slightly different copies) would give a number of pairs that
grows with its square. Its fingerprints are instead grouped by the values one bit flip away from them:
two fingerprints differ in at most two bits exactly when they share such a value. That is linear and
gives the same links up to transitivity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text import keyed_rows, pick_rows, table
from storelens.operators.graphs import star_components
from storelens.storage import RoundTables

SEED = 42
MAX_BITS = 2
EVEN_BITS = 0x5555555555555555
BLOCK_PAIRS = [(a, b) for a in range(4) for b in range(a + 1, 4)]
COUNT_CHUNK = 1 << 16


def fingerprint(text: bytes, width: int = 3) -> int:
    """The SimHash of a UTF-8 text's word shingles, repeats included, as an unsigned 64-bit number.

    A-Z count as lower case; words are runs of anything but ASCII white space. A text of fewer
    than ``width`` words is one shingle; without words the fingerprint is zero. A bit is set if
    it is set in over half of the shingles' hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = min(width, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip((ends - lengths)[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - last)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNT_CHUNK):
        part = hashes[at : at + COUNT_CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(counts * 2 > len(hashes)))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a (signed) long; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = np.fromiter((fingerprint(t.as_py() or b"", width) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segment_counts(value: Column) -> Column:
    """Bits set in each two-bit segment, coded as 00, 01 or 11, so that differing bits add up to the Manhattan distance."""
    shifted = F.shiftrightunsigned(value, 1)
    some = value.bitwiseOR(shifted).bitwiseAND(F.lit(EVEN_BITS))
    both = value.bitwiseAND(shifted).bitwiseAND(F.lit(EVEN_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def close_fingerprints(values: DataFrame, dense: int = 32) -> DataFrame:
    """Links ``hi, lo`` between the distinct longs in column ``fingerprint`` that join everything within two bits.

    Cells of up to ``dense`` members are joined pair by pair; larger ones go through shared
    one-flip neighbours. Every link is between fingerprints at most two bits apart, and any
    two such fingerprints are linked directly or through others.
    """
    tables = RoundTables(values.sparkSession, "close-fingerprints")
    block = 0xFFFF
    cells = [
        F.struct(F.lit(k).alias("grid"), F.col("counts").bitwiseAND(F.lit(_signed(block << 16 * a | block << 16 * b))).alias("cell"))
        for k, (a, b) in enumerate(BLOCK_PAIRS)
    ]
    placed = (
        values.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
        .select("fingerprint", "counts", F.explode(F.array(*cells)).alias("at"))
        .select("fingerprint", "counts", "at.grid", "at.cell")
    )
    sizes = placed.groupBy("grid", "cell").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = tables.keep_fixed(placed.join(sizes, ["grid", "cell"]), "members")
    sparse = members.where(F.col("size") <= dense)
    other = sparse.select("grid", "cell", F.col("fingerprint").alias("lo"), F.col("counts").alias("lo_counts"))
    pairs = (
        sparse.join(other, ["grid", "cell"])
        .where(F.col("fingerprint") > F.col("lo"))
        .where(F.bit_count(F.col("counts").bitwiseXOR(F.col("lo_counts"))) <= MAX_BITS)
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("lo"))) <= MAX_BITS)
        .select(F.col("fingerprint").alias("hi"), "lo")
    )
    flips = [F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64))]
    near = (
        members.where(F.col("size") > dense)
        .select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(F.array(*flips)).alias("centre"))
    )
    lowest = near.groupBy("centre").agg(F.min("fingerprint").alias("lo"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = near.join(lowest, "centre").where(F.col("fingerprint") > F.col("lo")).select(F.col("fingerprint").alias("hi"), "lo")
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, dense: int = 32) -> DataFrame:
    """One row per input row: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id that links of at most two differing bits reach, the
    row itself included. Empty and NULL texts share fingerprint zero and are linked like any
    others. Repeated rows stay repeated; other columns are ignored.
    """
    tables = RoundTables(docs.sparkSession, "near-duplicates")
    printed = tables.keep_fixed(fingerprints(docs, id_col, text_col, width), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = star_components(close_fingerprints(distinct, dense), "near-duplicate-components")
    labelled = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
    )
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return printed.join(labelled.join(smallest, "label").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, that with the smallest id, with all its columns.

    Every row is judged by itself, also where ids repeat; a row with a NULL id stays only if its group has no other id.
    """
    found = near_duplicates(keyed_rows(docs, id_col, text_col), "row", "text", width)
    return pick_rows(docs, found.where("doc_id = component_id").select(F.col("doc_id").alias("row")), id_col, text_col)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints are linked, fingerprints in hexadecimal."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

"""Passages that repeat across documents, found with a compressed full-text index per shard.

A passage is removed from every document but the one with the smallest id: a window of ``least`` consecutive
words goes if the same words also stand in a document with a smaller id.

Holding every document against every shard would grow with the square of the corpus. Instead, equal windows
are sent to the same shard: a window's *anchor* is the smallest hash among its short word sequences, which
depends on the window's words alone. Neighbouring windows mostly share their anchor, so what travels are
segments of text with one anchor, and only if

* another document has the anchor too, and
* the segment is the first of its kind: equal segments are stored and searched once.

A shard indexes its segments (see :mod:`storelens.llm.fm_index`) and streams them through the index. Each
window's matches give the smallest document that holds it. An anchor whose segments would outgrow a shard
(a passage that is everywhere, each time in other surroundings) is worked off by grouping its windows
themselves, which Spark spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.fm_index import FMIndex
from storelens.llm.text import slices, table
from storelens.storage import RoundTables

LEAST_WORDS = 50
ANCHOR_WORDS = 8
SHARD_WORDS = 1_500_000
BATCH_CHARS = 4_000_000
#: Odd multipliers: of a word by its place in a sequence, and to order anchors at random.
PLACE, OTHER_PLACE, MIX = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95, np.uint64(0xBF58476D1CE4E5B9)


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code per word, never 0. Two different words share one with a chance of 1 in 2^64."""
    return np.maximum(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), np.uint64(1))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def sequence_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = PLACE) -> np.ndarray:
    """Hashes of the word sequences from ``starts`` to ``ends``; equal sequences have equal hashes wherever they stand."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(base, len(codes)))])
    return (sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), len(codes) + 1)[starts]


def anchored_runs(codes: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: text number, anchor, sequence hash, first and last window.

    ``codes`` holds the texts' words one after the other; window numbers count from the text's start.
    """
    short = min(ANCHOR_WORDS, least)
    begins = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(codes)) - begins[text]
    windows = np.flatnonzero(place <= sizes[text] - least)
    if not len(windows):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    count = len(codes) - short + 1
    low = np.zeros(count, np.uint64)
    for j in range(short):
        low = (low + codes[j : count + j]) * MIX
        low ^= low >> np.uint64(32)
    width, wanted = 1, least - short + 1
    while width < wanted:
        step = min(width, wanted - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    anchor = low[windows]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1))
    first = np.flatnonzero(new)
    start, stop = windows[first], windows[np.append(first[1:], len(windows)) - 1]
    owner = text[start]
    return owner, anchor[first].view(np.int64), sequence_hashes(codes, start, stop + least).view(np.int64), start - begins[owner], stop - begins[owner]


def smallest_owner(segments: list[np.ndarray], owners: np.ndarray, least: int) -> list[tuple[list[int], list[int]]]:
    """For each segment the smallest owner of its windows, as changes: window numbers and the owner from there on."""
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    codes = np.concatenate([part for segment in segments for part in (segment, np.zeros(1, np.uint64))])
    starts = np.cumsum(sizes + 1) - sizes - 1
    index = FMIndex(codes, least)
    lowest = np.minimum.reduceat(np.repeat(owners, sizes + 1)[index.order], index.class_starts)
    found = index.matches(codes, starts, sizes)
    out = []
    for start, size in zip(starts.tolist(), sizes.tolist()):
        owner = lowest[found[start : start + size - least + 1]]
        changes = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        out.append((changes.tolist(), owner[changes].tolist()))
    return out


OWNERS = pa.schema([("anchor", pa.int64()), ("segment", pa.int64()), ("starts", pa.list_(pa.int32())), ("owners", pa.list_(pa.int64()))])
OWNERS_SQL = "anchor long, segment long, starts array<int>, owners array<long>"


def _search_shards(segments: DataFrame, least: int, shard_words: int) -> DataFrame:
    """Index and search the segments of whole anchors together, as many as fit a shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, np.ndarray]] = []
        size = 0

        def search() -> pa.RecordBatch:
            found = smallest_owner([h[3] for h in held], np.array([h[2] for h in held]), least)
            columns = [[h[0] for h in held], [h[1] for h in held], [f[0] for f in found], [f[1] for f in found]]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, OWNERS.types)], schema=OWNERS)

        for batch in batches:
            for anchor, segment, owner, words in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= shard_words and anchor != held[-1][0]:
                    yield search()
                    held, size = [], 0
                held.append((anchor, segment, owner, np.frombuffer(words, np.uint64)))
                size += len(held[-1][3])
        if held:
            yield search()

    return segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, OWNERS_SQL)


def _group_windows(segments: DataFrame, least: int) -> DataFrame:
    """The same result for segments too many to index together: equal windows meet by a 128-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, segment, owner, words in zip(*(column.to_pylist() for column in batch.columns)):
                codes = np.frombuffer(words, np.uint64)
                at = np.arange(len(codes) - least + 1)
                hashes = [sequence_hashes(codes, at, at + least, base).view(np.int64) for base in (PLACE, OTHER_PLACE)]
                same = [np.full(len(at), x, np.int64) for x in (anchor, segment, owner)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*same, *hashes, at.astype(np.int32))], ["anchor", "segment", "owner", "a", "b", "at"])

    windows = segments.mapInArrow(run, "anchor long, segment long, owner long, a long, b long, at int")
    lowest = windows.groupBy("a", "b").agg(F.min("owner").alias("lowest"))
    listed = F.array_sort(F.collect_list(F.struct("at", "lowest"))).alias("found")
    return (
        windows.join(lowest, ["a", "b"])
        .groupBy("anchor", "segment")
        .agg(listed)
        .select("anchor", "segment", F.col("found.at").alias("starts"), F.col("found.lowest").alias("owners"))
    )


def _packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, a key of the row's content and its compressed UTF-8 text, for shuffles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = pa.array([packer.compress(t.as_py() or b"") for t in batch.column(2).cast(pa.binary())], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["doc_id", "row", "packed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, row long, packed binary")


def _runs(docs: DataFrame, id_col: str, text_col: str, least: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            for a, b in slices([len(t) for t in texts], BATCH_CHARS):
                split = [t.split() for t in texts[a:b]]
                sizes = np.fromiter(map(len, split), np.int64, len(split))
                text, anchor, segment, first, last = anchored_runs(word_codes([w for words in split for w in words]), sizes, least)
                at = pa.array(text + a)
                columns = [batch.column(0).take(at), batch.column(1).take(at), *map(pa.array, (anchor, segment, first.astype(np.int32), last.astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "anchor", "segment", "first", "last"])

    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text")
    )
    return rows.mapInArrow(run, "doc_id long, row long, anchor long, segment long, first int, last int")


def _cut(texts: DataFrame, least: int) -> DataFrame:
    """Word codes of the wanted segments: rows of ``packed`` texts with their list of ``wanted`` runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        names = ["anchor", "segment", "owner", "words"]
        for batch in batches:
            for doc_id, packed, wanted in zip(*(column.to_pylist() for column in batch.columns)):
                codes = word_codes(unpacker.decompress(packed).split())
                words = [codes[w["first"] : w["last"] + least].tobytes() for w in wanted]
                columns = [pa.array([w["anchor"] for w in wanted]), pa.array([w["segment"] for w in wanted]), pa.array([doc_id] * len(wanted), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.binary())], names)

    return texts.select("doc_id", "packed", "wanted").mapInArrow(run, "anchor long, segment long, owner long, words binary")


def repeated_windows(docs: DataFrame, id_col: str, text_col: str, least: int, shard_words: int) -> DataFrame:
    """``row`` and its ``found`` runs of windows, with the smallest document that holds each window, for rows with any to remove."""
    tables = RoundTables(docs.sparkSession, "repeated-passages")
    runs = tables.keep_fixed(_runs(docs, id_col, text_col, least), "runs")
    segments = runs.groupBy("anchor", "segment").agg(F.min(F.struct("doc_id", "row", "first", "last")).alias("source"), F.max("doc_id").alias("top"))
    words = F.sum(F.col("source.last") - F.col("source.first") + least)
    anchors = segments.groupBy("anchor").agg(F.min("source.doc_id").alias("low"), F.max("top").alias("high"), words.alias("size"))
    wanted = segments.join(anchors.where("low < high"), "anchor").select("anchor", "segment", "source.*", (F.col("size") > shard_words).alias("large"))
    wanted = tables.keep_fixed(wanted, "wanted")
    owners = None
    for large, search in ((False, lambda s: _search_shards(s, least, shard_words)), (True, lambda s: _group_windows(s, least))):
        part = wanted.where(F.col("large") == large)
        if large and part.isEmpty():
            continue
        lists = part.groupBy("row").agg(F.collect_list(F.struct("anchor", "segment", "first", "last")).alias("wanted"))
        texts = _packed(docs, id_col, text_col).dropDuplicates(["row"]) if large else _packed(docs, id_col, text_col)
        cut = _cut(texts.join(lists, "row"), least).dropDuplicates(["anchor", "segment"]) if large else _cut(texts.join(lists, "row"), least)
        found = search(cut)
        owners = found if owners is None else owners.unionByName(found)
    owners = tables.keep_fixed(owners.withColumn("lowest", F.array_min("owners")), "owners")
    return (
        runs.join(owners, ["anchor", "segment"])
        .where(F.col("lowest") < F.col("doc_id"))
        .groupBy("row")
        .agg(F.collect_set(F.struct("first", "last", "starts", "owners")).alias("found"))
    )


def covered(count: int, doc_id: int, found: list[dict], least: int) -> np.ndarray:
    """Which of a document's ``count`` words lie in a window that a smaller document holds."""
    change = np.zeros(count + 1, np.int64)
    for run in found:
        ends = [*run["starts"][1:], run["last"] - run["first"] + 1]
        for start, end, owner in zip(run["starts"], ends, run["owners"]):
            if owner < doc_id:
                change[run["first"] + start] += 1
                change[run["first"] + end - 1 + least] -= 1
    return np.cumsum(change[:-1]) > 0


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` per row, the text being the words that stay, one space apart.

    Words are runs of anything but ASCII white space; all windows are judged on the input. NULL and
    empty texts have no words. Ids must be 64-bit integers; a row without one keeps its whole text and
    takes none from others. Rows that repeat an id are never held against each other.
    """
    found = repeated_windows(docs, id_col, text_col, least, shard_words)
    rows = _packed(docs, id_col, text_col).join(found, "row", "left").select("doc_id", "packed", "found")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            counts, removed, texts = [], [], []
            for doc_id, packed, own in zip(*(column.to_pylist() for column in batch.columns)):
                words = unpacker.decompress(packed).split()
                gone = covered(len(words), doc_id, own, least) if own else np.zeros(0, bool)
                counts.append(len(words))
                removed.append(int(gone.sum()))
                texts.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if own else words))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    return rows.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of 50 words or more, and a digest of what stays."""
    found = remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

"""Benchmark passages in training text, found with a bounded number of edits by q-gram filtering.

Texts and passages are compared as lower-case words separated by one space. A passage of ``m`` characters
that occurs with at most ``k`` edits shares at least ``m + 1 - (k + 1) * q`` of its q-grams with the text,
and those lie on at most ``k + 1`` neighbouring diagonals (text position minus passage position). So shared
q-grams are counted per passage in overlapping bands of diagonals; a band that reaches the bound is verified
by an alignment confined to it. No occurrence within the edit budget is missed.

The passages are a query set of known size. They are indexed in blocks of bounded size, and every block is
held against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text import row_key, slices, table

WORD = re.compile(r"[^\W_]+")
Q = 12
LEAST_BAND = 32
BLOCK_CHARS = 4_000_000
BATCH_CHARS = 4_000_000
FILTER_BITS = 22
#: An odd multiplier that spreads a number over its high bits.
MIX = np.uint64(0x9E3779B97F4A7C15)


def plain(text: str | None) -> str:
    """Lower-case words and numbers, one space apart."""
    return " ".join(WORD.findall((text or "").lower()))


def grams(codes: bytes) -> np.ndarray:
    """A 64-bit number for every q-gram of a one-byte-per-character text, mixed from its first and last eight bytes."""
    count = len(codes) - Q + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    eight = np.empty(len(codes) - 7, np.uint64)
    for shift in range(min(8, len(eight))):
        part = eight[shift::8]
        part[:] = np.frombuffer(codes, "<u8", len(part), shift)
    return eight[:count] * MIX ^ eight[Q - 8 :]


def _bytes(text: str) -> bytes:
    """One byte per character, those beyond Latin-1 hashed. Different characters with the same byte can only add candidates."""
    try:
        return text.encode("latin-1")
    except UnicodeEncodeError:
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        return np.where(codes < 256, codes, codes * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes()


@dataclass
class Index:
    """Passages with their edit budgets, and where each q-gram stands in them."""

    ids: list
    texts: list[str]
    edits: np.ndarray
    least: np.ndarray
    band: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    present: np.ndarray


def build_index(items: list[tuple[object, str]], edit_rate: float) -> Index:
    """``items`` are (id, plain text) of at least ``Q`` characters. Short ones get as many edits as the filter can bear."""
    sizes = np.array([len(text) for _, text in items], np.int64)
    edits = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - Q) // Q)
    found = [grams(_bytes(text)) for _, text in items]
    every = np.concatenate([*found, np.zeros(0, np.uint64)])
    item = np.repeat(np.arange(len(items)), [len(g) for g in found])
    place = np.concatenate([*(np.arange(len(g)) for g in found), np.zeros(0, np.int64)]).astype(np.int64)
    order = np.argsort(every, kind="stable")
    keys, first = np.unique(every[order], return_index=True)
    present = np.zeros(1 << FILTER_BITS, bool)
    present[(keys * MIX) >> np.uint64(64 - FILTER_BITS)] = True
    band = np.maximum(edits + 1, LEAST_BAND)
    return Index(
        [i for i, _ in items], [t for _, t in items], edits, sizes + 1 - (edits + 1) * Q, band, keys, np.append(first, len(every)), item[order], place[order], present
    )


def banded_distance(passage: str, text: str, low: int, high: int) -> int:
    """Fewest edits that turn ``passage`` into some stretch of ``text``, on the diagonals from ``low`` to ``high``."""
    a = np.frombuffer(passage.encode("utf-32-le", "replace"), np.uint32)
    b = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    width, never = high - low + 1, len(a) + 1
    padded = np.zeros(len(a) + width + 1, np.uint32)
    from_, to = max(0, low), min(len(b), low + len(padded))
    if to > from_:
        padded[from_ - low : to - low] = b[from_:to]
    steps = np.arange(width)
    inside = lambda row: (steps + low + row >= 0) & (steps + low + row <= len(b))
    cost = np.where(inside(0), 0, never)
    for row in range(len(a)):
        down = np.append(cost[1:], never) + 1
        cost = np.minimum(cost + (padded[row : row + width] != a[row]), down)
        cost = np.where(inside(row + 1), cost, never)
        cost = np.minimum.accumulate(cost - steps) + steps
    return int(np.where(inside(len(a)), cost, never).min())


def find(texts: list[str], index: Index) -> list[tuple[int, int, int]]:
    """(text number, passage number, edits) of every passage within its budget in plain ``texts``."""
    gap = b"\0" * Q
    joined = gap.join(map(_bytes, texts)) + gap
    starts = np.cumsum([0, *(len(t) + Q for t in texts)])[:-1]
    keys = grams(joined)
    at = np.flatnonzero(index.present[(keys * MIX) >> np.uint64(64 - FILTER_BITS)])
    if not len(at) or not len(index.keys):
        return []
    slot = np.minimum(np.searchsorted(index.keys, keys[at]), len(index.keys) - 1)
    same = index.keys[slot] == keys[at]
    at, slot = at[same], slot[same]
    times = index.first[slot + 1] - index.first[slot]
    entry = np.arange(int(times.sum())) + np.repeat(index.first[slot] - np.cumsum(times) + times, times)
    item = index.item[entry]
    diagonal = np.repeat(at, times) - index.place[entry] + (reach := max(map(len, index.texts)))
    band, over = np.divmod(diagonal, index.band[item])
    shared = over <= index.edits[item]
    most = int(diagonal.max(initial=0)) + 2
    bands, counts = np.unique(np.concatenate([item * most + band + 1, (item * most + band)[shared]]), return_counts=True)
    item, band = np.divmod(bands, most)
    kept = counts >= index.least[item]
    best: dict[tuple[int, int], int] = {}
    for i, b in zip(item[kept].tolist(), (band[kept] - 1).tolist()):
        low = b * int(index.band[i]) - reach
        high = low + int(index.band[i]) + int(index.edits[i])
        passage = index.texts[i]
        for n in range(max(0, int(np.searchsorted(starts, low, "right")) - 1), int(np.searchsorted(starts, high + len(passage), "right"))):
            if best.get((n, i)) != 0 and len(texts[n]) + index.edits[i] >= len(passage):
                edits = banded_distance(passage, texts[n], low - int(starts[n]), high - int(starts[n]))
                if edits <= index.edits[i]:
                    best[n, i] = min(edits, best.get((n, i), edits))
    return [(n, i, edits) for (n, i), edits in sorted(best.items())]


def find_passages(
    docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", edit_rate: float = 0.06
) -> DataFrame:
    """``doc_id, item_id, edits``: which documents hold which passages within ``edit_rate`` edits per character.

    Whole texts are searched, in any script. NULL or empty texts hold nothing; passages of fewer than twelve plain
    characters are too short to be evidence and are left out. So that shared q-grams can prove a match, each edit
    needs twelve characters more: passages under 24 characters are found without edits, those under 36 with one at most.
    Repeated documents repeat their rows.
    """
    items = passages.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    size = items.agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_CHARS
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kinds = dict(rows.dtypes)["doc_id"], dict(items.dtypes)["item_id"]
    found = None
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        usable = sorted({(r["item_id"], text) for r in held if len(text := plain(r["text"])) >= Q}, key=lambda x: (str(x[0]), x[1]))
        part = _search(rows, build_index(usable, edit_rate), *kinds)
        found = part if found is None else found.unionByName(part)
    return found


def _search(rows: DataFrame, index: Index, doc_kind: str, item_kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pa.array(index.ids)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices([len(t or "") for t in texts], BATCH_CHARS):
                if index.ids and (hits := find([plain(t) for t in texts[a:b]], index)):
                    doc, item, edits = (list(x) for x in zip(*hits))
                    columns = [batch.column(0).take(pa.array([a + n for n in doc])), ids.take(pa.array(item)), pa.array(edits, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits"])

    return rows.mapInArrow(run, f"doc_id {doc_kind}, item_id {item_kind}, edits int")


def drop_contaminated(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold none of the passages, with all their columns. Every row is judged by itself, also where ids repeat."""
    rows = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("row"), F.col(text_col).alias("text"))
    gone = find_passages(rows, passages, "row", "text", **options).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, row_key(docs[id_col], docs[text_col]) == gone["_gone"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark passages."""
    return find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))

"""Alignment of two tokenizers over the same texts.

Both token sequences of a text cover the same bytes. Where tokens of both end together, the text falls
into groups, the smallest pieces that either tokenizer spells with whole tokens.

*Groups* come from pointer jumping: every token points to the farthest-right token that it overlaps.
Following all pointers at once, and doubling the distance in every round, leads each token to the last
token of its group, which is the group's label. All texts of a batch are labelled in the same few array operations.

*Links* are overlapping tokens, one from each side. How many texts hold a linked pair of token ids says which
tokens stand for each other. Pairs are counted once per batch of texts before they are shuffled, and each
batch asks for its own pairs only, so no task or broadcast holds the pairs of the whole corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.text import slices, table
from storelens.storage import RoundTables

SPACE = "▁"
BATCH_CHARS = 4_000_000
# How byte-level BPE splits a text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary: itself, or else the next one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Tokens:
    """The bytes of each token id of one vocabulary, and its id in decimal before each separator."""

    def __init__(self, spelled: list[bytes], inner: bytes, last: bytes) -> None:
        self.spelled = spelled
        self.lengths = np.array([len(s) for s in spelled], np.int64)
        self.names = np.array([b"%d%s" % (i, end) for end in (inner, last) for i in range(len(spelled))], object)

    def named(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self.names[ids + last * len(self.spelled)]


class TokenizerPair:
    """A byte-level BPE (``tokenizers`` file) and a SentencePiece model with byte fallback, from the files' content."""

    def __init__(self, byte_file: bytes, piece_file: bytes) -> None:
        found = json.loads(byte_file)
        letters = byte_letters()
        special = {t["id"] for t in found["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in found["model"]["vocab"].items() if i not in special}
        merged = [ranks[bytes(map(letters.__getitem__, "".join(m)))] for m in found["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids are not in the order of the merges")
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        spelled = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            spelled[i] = token
        self.a = Tokens(spelled, b",", b"|")
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.b = Tokens([bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)], b",", b";")

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of both sides for a space and each text; none where the tokens do not spell it."""
        left, right = [self.bytes.encode_ordinary(f" {t}") if t else [] for t in texts], self.pieces.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = f" {text}".encode()
            if not text or self.bytes.decode_bytes(left[i]) != whole or b"".join(map(self.b.spelled.__getitem__, right[i])) != whole:
                left[i] = right[i] = []
        return left, right


@lru_cache(maxsize=2)
def tokenizer_pair(byte_file: bytes, piece_file: bytes) -> TokenizerPair:
    return TokenizerPair(byte_file, piece_file)


def partners(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For tokens ending at ``ends`` the farthest-right token of the other side that each overlaps."""
    return np.searchsorted(others, ends)


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token, counted on side B, of the group of every token of A and of B, by pointer jumping."""
    to_b, to_a = partners(ends_a, ends_b), partners(ends_b, ends_a)
    size = len(ends_a)
    here = np.arange(len(ends_b))
    # A token of B that ends together with one of A overlaps nothing further right: it points to itself.
    pointer = np.concatenate([size + to_b, np.where(ends_a[to_a] == ends_b, size + here, to_a)]) if size else here
    while True:
        onward = pointer[pointer]
        if np.array_equal(onward, pointer):
            return pointer[:size] - size, pointer[size:] - size
        pointer = onward


def align_texts(texts: list[str], pair: TokenizerPair) -> dict[str, pa.Array]:
    """Columns of ``align_tokens`` for one batch of texts, with its distinct links in ``pairs`` and ``holders`` of the first row."""
    left, right = pair.encode(texts)
    n_a, n_b = (np.array(list(map(len, side)), np.int64) for side in (left, right))
    a, b = (np.fromiter((i for ids in side for i in ids), np.int64, int(n.sum())) for side, n in ((left, n_a), (right, n_b)))
    ends_a, ends_b = np.cumsum(pair.a.lengths[a]), np.cumsum(pair.b.lengths[b])
    group_a, group_b = group_ends(ends_a, ends_b)
    row_a, row_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
    n_groups = np.bincount(row_b[group_b == np.arange(len(b))], minlength=len(texts))

    last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
    order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
    names = np.concatenate([pair.a.named(a, last_a), pair.b.named(b, last_b)])[order].tolist()
    bounds = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
    groups = [b"".join(names[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]

    # Every end of a token closes one link: with the token of the other side that reaches or passes it.
    to_a = partners(ends_b, ends_a)
    inner = np.flatnonzero(ends_a[to_a] != ends_b) if len(a) else np.zeros(0, np.int64)
    codes = np.concatenate([a << 32 | b[partners(ends_a, ends_b)], a[to_a[inner]] << 32 | b[inner]]) if len(a) else np.zeros(0, np.int64)
    rows = np.concatenate([row_a, row_b[inner]])
    pairs, place = np.unique(codes, return_inverse=True)
    held, uses = np.unique(rows * max(1, len(pairs)) + place, return_counts=True)
    row, link = np.divmod(held, max(1, len(pairs)))
    offsets = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
    once = pa.array(np.minimum(np.arange(len(texts) + 1), 1) * len(pairs), pa.int32())
    lists = lambda at, values, kind: pa.ListArray.from_arrays(at, pa.array(values, kind))
    return {
        "n_a": pa.array(n_a),
        "n_b": pa.array(n_b),
        "n_groups": pa.array(n_groups, pa.int64()),
        "n_links": pa.array(np.bincount(rows, minlength=len(texts)), pa.int64()),
        "groups": pa.array(groups, pa.binary()).cast(pa.string()),
        "links": lists(offsets, link, pa.int32()),
        "uses": lists(offsets, uses, pa.int32()),
        "pairs": lists(once, pairs, pa.int64()),
        "holders": lists(once, np.bincount(link, minlength=len(pairs)), pa.int32()),
    }


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token groups of every whole text: ``doc_id, n_a, n_b, n_groups, n_links, groups`` and what ``count_links`` needs.

    ``groups`` lists the ids of both sides in order, as in ``a1,a2|b1;a3|b2,b3``. Side A is the byte-level BPE in
    ``byte_file``, side B the SentencePiece model in ``piece_file``; both read the text with a space before it, and special
    tokens in it as plain text. NULL and empty texts, and texts that either side does not spell exactly, have no tokens.
    """
    with open(byte_file, "rb") as f, open(piece_file, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*files.value)
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices([len(t) for t in texts], BATCH_CHARS):
                found = align_texts(texts[a:b], pair)
                block = pa.array(np.full(b - a, next(numbers)))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(a, b - a), **found, "block": block})

    return rows.mapInArrow(
        run,
        f"doc_id {dict(rows.dtypes)['doc_id']}, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "links array<int>, uses array<int>, pairs array<long>, holders array<int>, block long",
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its internal columns.

    A pair's count is the number of texts that hold it linked. ``count_sum`` adds it up over the links of a text;
    ``n_best`` is the number of links whose count is the highest of their A token, ties included.
    """
    internal = ["links", "uses", "pairs", "holders", "block"]
    aligned = RoundTables(aligned.sparkSession, "token-alignment").keep_fixed(aligned, "aligned")
    listed = aligned.where(F.size("pairs") > 0).select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "at"))
    listed = listed.select(F.col("block").alias("asked_by"), "place", F.col("at.pairs").alias("pair"), F.col("at.holders").alias("holders"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = listed.groupBy("pair").agg(F.sum("holders").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(same_a))
    answers = listed.select("asked_by", "place", "pair").join(counts, "pair").select("asked_by", "place", "count", "best")
    docs = aligned.drop("pairs", "holders")
    kept = docs.drop(*internal)
    names = kept.columns

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        place = found["place"].to_numpy()
        count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        count[place], best[place] = found["count"].to_numpy(), found["best"].to_numpy()
        links, uses = (texts[name].combine_chunks() for name in ("links", "uses"))
        link, used = links.flatten().to_numpy(), uses.flatten().to_numpy().astype(np.int64)
        bounds = links.offsets.to_numpy() - links.offsets[0].as_py()
        out = texts.select(names)
        for name, value in (("n_best", best), ("count_sum", count)):
            total = np.concatenate([[0], np.cumsum(used * value[link])])
            out = out.append_column(name, pa.array(np.diff(total[bounds])))
        return out

    fields = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return docs.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(run, f"{fields}, n_best long, count_sum long")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary divide every document, with a SHA-256 of the token groups."""
    aligned = align_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return count_links(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"))

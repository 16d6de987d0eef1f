"""Exact copies, near-duplicates and repeated passages against brute-force versions on small made-up texts."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storelens.llm import exact_dedup, repeated_passages, simhash
from storelens.llm.fm_index import FMIndex

ODD_TEXTS = [None, "", " \n\t ", "A", "a", "É a", "é a", "x" * 50_000, "one two", "One  two", "one two three four"]


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "h", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, n int")


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep, pick", [("largest", max), ("smallest", min)])
@pytest.mark.parametrize("hashed", [exact_dedup.content_hash, lambda body: F.substring(F.md5(body), 1, 1)], ids=["128 bits", "colliding"])
def test_copy_groups(spark, keep, pick, hashed):
    texts = ODD_TEXTS + ["same"] * 20 + ["SAME"]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[_lower(t)].append(i)
    want = {
        i: (pick(ids), len(ids), i == pick(ids), hashlib.sha256(body.encode()).hexdigest()) for body, ids in groups.items() for i in ids
    }
    found = exact_dedup.copy_groups(_docs(spark, texts), keep=keep, hashed=hashed).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == want and len(found) == len(texts)


def test_copies_dropped_with_all_columns_kept(spark):
    docs = _docs(spark, ["a", "A", "b"])
    assert sorted(exact_dedup.drop_copies(docs).collect()) == [(0, "a", "h", 7), (2, "b", "h", 7)]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def _fingerprint(text):
    words = _lower(text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def _components(values):
    """Smallest member reachable through values at most two bits apart."""
    label = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j in range(i):
                if (a ^ values[j]).bit_count() <= 2:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_duplicates(spark):
    rng = random.Random(5)
    long = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = ODD_TEXTS + [" ".join(long[:i] + ["new"] + long[i:]) for i in range(0, 300, 20)]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    prints = [_fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == _components(prints)


@pytest.mark.parametrize("dense", [2, 10_000])
def test_close_fingerprints_join_all_within_two_bits(spark, dense):
    """Chains and crowds of made-up fingerprints; a low ``dense`` sends them through shared neighbours."""
    rng = random.Random(8)
    values = {rng.getrandbits(64) for _ in range(40)}
    for start in list(values)[:6]:
        for _ in range(12):
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(start)
    values = sorted(v - 2**64 if v >> 63 else v for v in values)
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), dense).collect()
    assert all(((r["hi"] ^ r["lo"]) % 2**64).bit_count() <= 2 for r in links)
    label = {v: v for v in values}
    for _ in values:
        for r in links:
            label[r["hi"]] = label[r["lo"]] = min(label[r["hi"]], label[r["lo"]])
    assert [label[v] for v in values] == [values[i] for i in _components([v % 2**64 for v in values])]


@pytest.mark.parametrize("depth", [1, 2, 5, 8])
def test_index_finds_every_window(depth):
    rng = np.random.default_rng(depth)
    stored = [rng.integers(1, 4, rng.integers(1, 40)).astype(np.uint64) for _ in range(20)]
    codes = np.concatenate([np.append(s, np.uint64(0)) for s in stored])
    index = FMIndex(codes, depth)
    asked = stored[:5] + [rng.integers(1, 6, rng.integers(1, 40)).astype(np.uint64) for _ in range(20)]
    lengths = np.array([len(a) for a in asked])
    starts = np.cumsum(lengths) - lengths
    found = index.matches(np.concatenate(asked), starts, lengths)
    ends = np.append(index.class_starts, len(index.order))
    for start, text in zip(starts, asked):
        for i in range(len(text)):
            window = tuple(text[i : i + depth])
            want = {p for p in range(len(codes) - depth + 1) if len(window) == depth and tuple(codes[p : p + depth]) == window}
            match = found[start + i]
            assert (set(index.order[ends[match] : ends[match + 1]].tolist()) if match >= 0 else set()) == want


@pytest.mark.parametrize("shard_words", [1_000_000, 200, 10])
def test_repeated_passages(spark, shard_words):
    """A small ``shard_words`` also sends common passages through the grouping of single windows."""
    rng, least = random.Random(3), 10
    vocabulary = [f"w{i}" for i in range(30)]
    passages = [[rng.choice(vocabulary) for _ in range(25)] for _ in range(3)]
    part = lambda: rng.choice(passages)[rng.randrange(5) :] if rng.random() < 0.4 else [rng.choice(vocabulary) for _ in range(rng.randrange(12))]
    texts = ODD_TEXTS + [" ".join(w for _ in range(5) for w in part()) for _ in range(80)]
    first, want = {}, {}
    split = [(t or "").encode().split() for t in texts]
    for i, words in enumerate(split):
        for at in range(len(words) - least + 1):
            first.setdefault(tuple(words[at : at + least]), i)
    for i, words in enumerate(split):
        gone = [any(first[tuple(words[a : a + least])] < i for a in range(max(0, w - least + 1), min(w, len(words) - least) + 1)) for w in range(len(words))]
        want[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    found = repeated_passages.remove_repeats(_docs(spark, texts), least=least, shard_words=shard_words).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == want


REPEATED = [(1, "a"), (2, "a"), (2, "only here"), (3, "twice"), (3, "twice"), (None, "a"), (None, "b b b"), (4, "A")]


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, simhash.drop_near_duplicates])
def test_rows_with_repeated_or_missing_ids(spark, drop):
    """Each text stays once, whatever other rows share its id."""
    docs = spark.createDataFrame([(i, t, 1) for i, t in REPEATED], "doc_id long, text string, row int")
    assert sorted(drop(docs).collect(), key=repr) == [(1, "a", 1), (2, "only here", 1), (3, "twice", 1), (None, "b b b", 1)]
    assert drop(docs.limit(0)).count() == 0

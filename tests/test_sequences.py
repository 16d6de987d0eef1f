"""Shared page sequences and the context tree against enumeration on made-up sessions."""

import math
import random
from collections import Counter, defaultdict

import pytest

from storelens.operators.sequences import TYPES, context_tree, frequent_sequences, shorten

KEYS = ["user_pseudo_id", "ga_session_id"]


def _pages(spark, paths):
    rows = [(f"u{i}", 1, n, kind) for i, path in enumerate(paths) for n, kind in enumerate(path, 1)]
    return spark.createDataFrame(rows, "user_pseudo_id string, ga_session_id long, position long, page_type string")


def _contains(path, wanted):
    rest = iter(path)
    return all(kind in rest for kind in wanted)


def _random_paths(seed, sessions=120):
    rng = random.Random(seed)
    return [rng.choices(TYPES[:4], [5, 3, 2, 1], k=rng.randint(1, 9)) for _ in range(sessions)]


def _shared(paths, least):
    found, level = {}, [()]
    while level:
        level = [p + (kind,) for p in level for kind in TYPES]
        level = [p for p in level if sum(_contains(path, p) for path in paths) >= least]
        found |= {" > ".join(p): (len(p), sum(_contains(path, p) for path in paths)) for p in level if len(p) > 1}
    return found


@pytest.mark.parametrize("size", [2, 1000])
def test_sequences_equal_enumeration(spark, size):
    """Also with one very long session, cut into stretches of two pages."""
    paths = _random_paths(1) + [random.Random(2).choices(TYPES, k=700)]
    found = frequent_sequences(_pages(spark, paths), share=0.1, size=size).collect()
    assert {r["path"]: (r["length"], r["sessions"]) for r in found} == _shared(paths, math.ceil(len(paths) / 10))
    assert all(r["share"] == r["sessions"] / len(paths) for r in found)


def test_share_is_inclusive(spark):
    """Seven of 700 sessions are exactly one in a hundred."""
    paths = [["HOME", "PRODUCT"]] * 7 + [["CATEGORY", "PRODUCT"]] * 6 + [["HOME"]] * 687
    assert [tuple(r) for r in frequent_sequences(_pages(spark, paths)).collect()] == [("HOME > PRODUCT", 2, 7, 0.01)]


def test_shortened_paths_hold_the_same_sequences():
    rng = random.Random(3)
    for _ in range(200):
        path, longest = "".join(rng.choices("ABC", [6, 2, 1], k=40)), rng.randint(1, 4)
        short, level = shorten(path, longest), [""]
        for _ in range(longest):
            level = [w + c for w in level for c in "ABC"]
            assert all(_contains(path, w) == _contains(short, w) for w in level)
    assert len(shorten("AB" * 100_000, 5)) <= 10


def _contexts(paths, weight=3.0):
    moves = defaultdict(Counter)
    for path in paths:
        for i, onward in enumerate([*path[1:], "(exit)"]):
            for start in range(i + 2):
                moves[tuple(path[start : i + 1])][onward] += 1
    share = lambda c, x: moves[c][x] / moves[c].total()
    gain = {c: sum(n * math.log(share(c, x) / share(c[1:], x)) for x, n in moves[c].items()) for c in moves if c}
    kept = {c[i:] for c, g in gain.items() if g > weight * math.log(moves[()].total()) for i in range(len(c))}
    return {(" > ".join(c), x): (len(c), n, share(c, x), share(c[1:], x), gain[c]) for c in kept for x, n in moves[c].items()}


def _found(spark, paths, **options):
    return {(r[0], r[2]): (r[1], *r[3:]) for r in map(tuple, context_tree(_pages(spark, paths), **options).collect())}


@pytest.mark.parametrize("size, reach", [(1000, 32), (5, 2)])
def test_contexts_equal_counting(spark, size, reach):
    paths = _random_paths(4, 400) + [["HOME"] * 12] * 40 + [random.Random(5).choices(TYPES[:3], k=300)]
    want = _contexts(paths)
    found = _found(spark, paths, size=size, reach=reach)
    assert found.keys() == want.keys() and len(want) > 3
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_planted_memory(spark):
    """After SEARCH, the page before it decides what follows; in shuffled sessions nothing does."""
    rng = random.Random(6)
    paths = []
    for _ in range(400):
        first = rng.choice(["HOME", "CATEGORY"])
        onward = "PRODUCT" if (first == "HOME") == (rng.random() < 0.9) else "CHECKOUT"
        paths.append([first, "SEARCH", onward])
    assert {"HOME > SEARCH", "CATEGORY > SEARCH"} <= {context for context, _ in _found(spark, paths)}
    kinds = rng.choices(TYPES, k=3000)
    assert not any(" > " in context for context, _ in _found(spark, [kinds[i : i + 10] for i in range(0, 3000, 10)]))


def test_no_pages(spark):
    assert frequent_sequences(_pages(spark, [])).count() == 0
    assert context_tree(_pages(spark, [])).count() == 0

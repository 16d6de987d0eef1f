"""Exact nearest vectors against sorting all inner products of small made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from storelens.llm import vector_search

SCHEMA = "id long, vector array<float>, score string, shard int"


def _brute_force(rows, k, scale=64):
    """Plain Python integers; of rows with one id the smallest vector counts, shorter vectors end in zeros."""
    kept = {}
    for i, v, *_ in rows:
        if i is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        whole = [max(-vector_search.LARGEST, min(vector_search.LARGEST, math.floor(x * scale))) for x in v]
        kept[i] = min(kept.get(i, whole), whole)
    out = []
    for q in kept:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def _rows(vectors):
    return [(i, v, "x", 3) for i, v in enumerate(vectors)]


def _found(spark, rows, **options):
    found = vector_search.exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0, **options)
    assert found.columns == ["query_id", "rank", "id", "score"]
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("tile", [7, 60, 16_384])
def test_equals_sorting_all_products(spark, tile):
    """Few different values, so that many scores tie; a third of the rows are the same vector."""
    rng = random.Random(tile)
    vectors = [[rng.choice([-0.5, 0.0, 0.25]) for _ in range(6)] for _ in range(200)] + [[0.25] * 6] * 100
    rng.shuffle(vectors)
    assert _found(spark, _rows(vectors), k=8, tile=tile) == _brute_force(_rows(vectors), 8)


def test_odd_vectors(spark):
    """Missing, non-finite, empty, short and very large vectors, and repeated ids."""
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0], None, [None, 1.0], [nan, 1.0], [inf, 0.0], [], [3.0], [1e30, -1e30], [-1e30, 1e30], [4e4, 4e4], [0.1, -0.1]]
    rows = [*_rows(vectors), (0, [0.5, 9.0], "y", 1), (0, [1.0, 2.0], "y", 1), (None, [1.0, 1.0], "y", 1)]
    assert _found(spark, rows, k=4) == _brute_force(rows, 4)


def test_fewer_rows_than_asked_for(spark):
    assert _found(spark, []) == []
    assert _found(spark, _rows([[1.0]])) == []
    assert _found(spark, [(1, [1.0], "x", 1), (2, [1.0], "x", 1)]) == []
    assert _found(spark, _rows([[1.0], [2.0]])) == [(0, 1, 1, 64 * 128)]

"""Spelling variants against a comparison of all pairs of small made-up vocabularies."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.llm import spelling


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _brute_force(counts, ratio):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return sorted(rows)


def _vocabulary(seed):
    """Words of few letters and syllables, so that many are close and many grams common; counts spread over seven powers of ten."""
    rng = random.Random(seed)
    words = {"".join(rng.choice(["er", "en", "a", "b", "ß", "th", "日"]) for _ in range(rng.randint(1, 6))) for _ in range(250)}
    for w in list(words)[:60]:
        at = rng.randrange(len(w))
        words |= {w[:at] + w[at + 1 :], w[:at] + "x" + w[at:], w[:at] + "y" + w[at + 1 :]}
    return {w: rng.randint(1, 9) * 10 ** rng.randint(0, 7) for w in words if w}


@pytest.mark.parametrize("seed, ratio", [(1, 10), (2, 10), (3, 2)])
def test_equals_comparing_all_pairs(spark, seed, ratio):
    counts = _vocabulary(seed)
    rows = [(w, n, "k", 1) for w, n in counts.items()] + [(None, 5, "k", 1), ("", 5, "k", 1)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, key string, near int"), ratio)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == _brute_force(counts, ratio)


def test_long_chain_and_long_word(spark):
    """Each word is ten times as frequent as the one before it and one letter longer."""
    counts = {"abcdefg" + "h" * i: 10**i for i in range(12)} | {"z" * 3000: 1, "z" * 2999: 20}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect())) == _brute_force(counts, 10)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_runs(spark):
    texts = [None, "", "abc Abcdefg, ABCDEFGÉ/abcdefg", "é" * 50_000, "1234567"]
    found = spelling.word_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter({(2, "abcdefg"): 2, (2, "abcdefgÉ"): 1, (3, "é" * 50_000): 1})


def test_common_grams_are_bounded(spark):
    words = spark.range(2000).select(F.concat(F.lit("the"), F.col("id").cast("string")).alias("word"))
    common = spelling.common_grams(words, share=0.05)
    assert {"t", "h", "e", "th"} <= common and len(common) <= 2 * 20

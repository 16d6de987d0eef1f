"""Guess costs against all segmentations, the columns of the secret scan, and languages within a text. All credentials are made up."""

import hashlib
import itertools
import math
import random

import numpy as np
import pytest

from storelens.llm import language, secrets

WORDS = {"ab": 1.0, "abc": 2.0, "bca": 3.5, "cab": 2.5}


def _piece_bits(piece):
    """The cheapest cost of one segment by its definition; words and repeats are the only kinds that these letters can form."""
    found = [math.log2(26)] if len(piece) == 1 else []
    if piece in WORDS and len(piece) >= 3:
        found.append(WORDS[piece] + secrets.SEGMENT_BITS)
    for period in range(1, secrets.LONGEST_PERIOD + 1):
        times = len(piece) // period
        if times > 1 and len(piece) >= 3 and piece == piece[:period] * times:
            found.append(period * math.log2(26) + math.log2(times) + secrets.SEGMENT_BITS)
    return min(found, default=math.inf)


def test_the_cheapest_of_all_segmentations_is_found():
    rng = random.Random(3)
    for _ in range(150):
        value = "".join(rng.choice("abc") for _ in range(rng.randint(1, 9)))
        best = math.inf
        for count in range(len(value)):
            for cuts in itertools.combinations(range(1, len(value)), count):
                best = min(best, sum(_piece_bits(value[a:b]) for a, b in zip((0, *cuts), (*cuts, len(value)))))
        assert secrets.guess_bits(value, WORDS) <= best + 1e-9
        if not any(value[i : i + p * 2] == value[i : i + p] * 2 for p in range(1, 5) for i in range(len(value))):
            assert abs(secrets.guess_bits(value, WORDS) - best) < 1e-9


def test_plain_language_is_no_password(spark, tmp_path):
    prose = "understanding people needs authentication of their feelings"
    texts = [prose] * 20 + ["the secret is understanding", "passphrase: xqzvkjwpyh", *["passphrase: xqzvkjwpyh"] * 30, None, ""]
    texts.append("password=tR7kQz2mWv AKIA" + "ABCDEFGH12345678 pwd: aaaaaaaa")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts) and rows[20]["spans"] == "" and rows[21]["spans"] == "password:12:22"
    last = rows[len(texts) - 1]
    base = "assign:0:19,access:20:40"
    assert (last["n_assign"], last["n_access"], last["n_hex"]) == (1, 1, 0)
    assert last["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    assert last["spans"] == "assign:0:19,password:9:19,access:20:40"
    assert {rows[i]["base_sha256"] for i in (0, 52, 53)} == {hashlib.sha256(b"").hexdigest()}


def test_no_documents_have_no_secrets(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.find_secrets(docs, words=secrets.word_costs(docs)).count() == 0


def test_pairs_of_neighbours_against_all_labellings():
    rng = np.random.default_rng(4)
    scores, switch = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    lengths, pairs, want = np.array([4, 1]), np.zeros((3, 3)), np.zeros((3, 3))
    language.posteriors(scores, np.array([0, 4]), lengths, switch, pairs)
    total = 0.0
    for path in itertools.product(range(3), repeat=4):
        weight = math.exp(sum(scores[i, k] for i, k in enumerate(path)) + sum(switch[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for a, b in zip(path, path[1:]):
            want[a, b] += weight
    assert np.allclose(pairs, want / total, atol=1e-4)


def test_switches_within_a_text_are_found(spark):
    english, german = "the cat and the dog went home with the bird", "der hund und die katze gehen mit dem vogel nach hause"
    model = language.train([english, german] * 20, ["en", "de"] * 20, sequences=400, rounds=40)
    docs = spark.createDataFrame([(1, f"{english}. {german}!"), (2, german), (3, None), (4, "½ 12")], "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], [tuple(x) for x in r["runs"]]) for r in language.label_words(docs, model).collect()}
    assert found == {1: ("de", [("en", 0, 10), ("de", 10, 11)]), 2: ("de", [("de", 0, 11)]), 3: ("und", []), 4: ("und", [])}

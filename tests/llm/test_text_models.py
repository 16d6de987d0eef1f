"""Secrets, benchmark passages, languages, quality and sampled pieces on made-up texts."""

import itertools
import math
import random
from collections import Counter

import numpy as np

from storelens.llm import decontaminate, language, quality, sample_pieces, secrets

KEY = "AKIA" + "ABCDEFGH12345678"  # made up for the test


def test_secret_formats(spark):
    """All credentials here are made up."""
    texts = [
        f'é password = "hunter22x" {KEY}',
        "Token:abcde API_KEY='Zx9Zx9' " + "0af" * 8,
        "password=token:abcdefgh",
        "ſecret = abcdefgh",
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] != "password"] for r in secrets.find_secrets(docs).collect()}
    assert found == {
        0: [("assign", 2, 23), ("access", 25, 45)],
        1: [("assign", 12, 27), ("hex", 29, 53)],
        2: [],
        3: [],
        4: [],
        5: [],
    }


def test_guessable_values_cost_less():
    cheap = ["password", "P4ssword1", "qwertyuiop", "aaaaaaaaaaaaaaaa", "summer2020", "2020-12-31", "abababababab"]
    assert max(map(secrets.guess_bits, cheap)) < 30 < 60 < secrets.guess_bits("gT7#kPq9!vLw2xRz")
    assert secrets.guess_bits("") == 0
    value = "monkey99"
    by_hand = min(secrets.WORD_BITS["monkey"] + secrets.SEGMENT_BITS + 2 * math.log2(10), 6 * math.log2(26) + 2 * math.log2(10))
    assert abs(secrets.guess_bits(value) - by_hand) < 1e-9


def test_passages_within_their_edit_budget():
    rng = random.Random(2)
    letters = "abcdefghij "
    texts = [decontaminate.plain("".join(rng.choice(letters) for _ in range(160))) for _ in range(6)]
    index = decontaminate.build_index(list(enumerate(texts)), 0.06)
    for trial in range(40):
        item = rng.randrange(len(texts))
        changed = list(texts[item])
        for _ in range(rng.randrange(14)):
            at = rng.randrange(len(changed))
            changed[at : at + rng.randrange(2)] = rng.choice(["", "x", "yz"])
        text = decontaminate.plain("left side words " + "".join(changed) + " right side")
        row = [0] * (len(text) + 1)
        for i, c in enumerate(texts[item], 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        best = min(row)
        found = {i: edits for n, i, edits in decontaminate.find(["other", text, ""], index) if n == 1}
        assert found.get(item) == (best if best <= index.edits[item] else None)


def test_contaminated_documents_go(spark):
    passage = "The quick brown fox jumps over the lazy dog, again and again."
    docs = spark.createDataFrame([(1, "Intro. " + passage.upper() + " Outro.", 3), (2, "clean", 3), (3, None, 3)], "doc_id long, text string, edits int")
    items = spark.createDataFrame([(9, passage), (10, None), (11, "short")], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.find_passages(docs, items).collect()] == [(1, 9, 0)]
    assert sorted(r["doc_id"] for r in decontaminate.drop_contaminated(docs, items).collect()) == [2, 3]
    assert decontaminate.find_passages(docs, items.limit(0)).count() == 0


def test_posteriors_equal_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 4])
    scores, switch = rng.normal(size=(8, 3)), rng.normal(size=(3, 3))
    found = language.posteriors(scores, np.array([0, 3, 4]), lengths, switch)
    for start, size in zip([0, 3, 4], lengths):
        total = np.zeros((size, 3))
        for labels in itertools.product(range(3), repeat=size):
            score = sum(scores[start + i, k] for i, k in enumerate(labels)) + sum(switch[a, b] for a, b in zip(labels, labels[1:]))
            for i, k in enumerate(labels):
                total[i, k] += math.exp(score)
        assert np.allclose(found[start : start + size], total / total.sum(axis=1, keepdims=True), atol=1e-4)


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(1, None), (2, "12 + 3"), (3, "")], "doc_id long, text string")
    model = language.train(["the cat and the dog", "der hund und die katze"] * 3, ["en", "de"] * 3, sequences=50, rounds=10)
    assert {tuple(r)[1:] for r in language.identify(odd, model).collect()} == {("und", 0.0)}


def test_rare_languages_are_learned(spark):
    """One language has few rows among many, another only long texts."""
    rows = [(i, f"the cat and the dog {i}", "en") for i in range(4000)] + [(5000 + i, "der hund und die katze", "de") for i in range(2)]
    docs = spark.createDataFrame([*rows, (6000, "le chat et le chien " * 2000, "fr"), (6001, "12", "xx")], "doc_id long, text string, lang string")
    assert language.fit(docs).languages == ["de", "en", "fr"]


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    found = quality.document_quality(spark, sf001)
    assert found.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    held = found.where("held_out").join(labels, "doc_id").collect()
    good, bad = [r["score"] for r in held if r["quality"] == 1], [r["score"] for r in held if r["quality"] == 0]
    assert np.mean([g > b for g in good for b in bad]) >= 0.95


def test_sampled_pieces_follow_their_distribution():
    vocabulary = sample_pieces.load_vocabulary(sample_pieces.default_model())
    flat = {piece: 1.0 for piece in vocabulary.weights}
    vocabulary.weights.update(flat)
    vocabulary.prefix_weights[vocabulary.prefix_ids >= 0] = 1.0
    word = sample_pieces.SPACE + "then"
    segmentations = [
        tuple(word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))) for n in range(len(word)) for cuts in itertools.combinations(range(1, len(word)), n)
    ]
    count = sum(all(part in flat for part in parts) for parts in segmentations)
    trials = 20_000
    found = sample_pieces.sample_texts(list(range(trials)), ["then"] * trials, sample_pieces.Lattices(vocabulary, 10_000), 3)
    for rank in range(3):
        seen = Counter(tuple(samples[rank][0].tolist()) for samples in found)
        assert len(seen) == count and max(abs(n / trials - 1 / count) for n in seen.values()) < 0.02
    assert all(len({tuple(ids.tolist()) for ids, *_ in samples}) == 3 for samples in found)
    assert abs(np.mean([sum(math.exp(p) / inclusion for _, p, inclusion in samples) for samples in found]) - 1) < 0.05


def test_pieces_decode_to_their_text(spark):
    texts = ["a\tb\n  c ☃日本  \U0001f600 ", "", None, " ", "x" * 3000 + "é", "plain words here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sample_pieces.encode_samples(docs, sample_pieces.default_model()).collect()
    assert all(r["restored"] for r in found) and {r["doc_id"] for r in found} == set(range(len(texts)))
    again = sample_pieces.encode_samples(docs.repartition(5), sample_pieces.default_model()).collect()
    key = lambda r: (r["doc_id"], r["sample"], r["pieces"])
    assert sorted(map(key, found)) == sorted(map(key, again))

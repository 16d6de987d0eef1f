"""The pipeline on rows with missing and repeated ids and texts. All texts are made up."""

import random

import corpus_pipeline
from storelens.llm import decontaminate

WORDS = {"en": "the cat sat on a warm mat while it was raining outside again today".split(), "de": "die katze lag auf einer warmen matte und es regnete draußen heute wieder".split()}


def _text(rng, lang, words=40):
    return " ".join(rng.choices(WORDS[lang], k=words))


def test_pipeline_on_odd_rows(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 30)]
    passage = _text(rng, "en", 30)
    one, near = rows[0][1], rows[1][1]
    odd = [
        (100, None, "en"), (101, "", None), (102, "1234 ½ !", None), (0, one, "en"), (0, _text(rng, "en"), None), (None, one.upper(), None), (None, _text(rng, "de"), None),
        (103, f"{_text(rng, 'de')} {passage} {_text(rng, 'de')}", None), (103, _text(rng, "de"), None), (104, near.replace(" ", "  "), None),
    ]
    spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, text string, lang string, sample int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b", passage), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    kept = {(r["doc_id"], r["n_pieces"]) for r in found.where("sample = 0").collect()}
    # The second rows of 0, 103 and NULL hold texts of their own; everything else in ``odd`` is empty, a copy or holds the passage.
    assert sorted(map(repr, (i for i, _ in kept))) == sorted(map(repr, [*range(60), 0, 103, None]))
    assert found.where("not restored").count() == 0


def test_passages_in_other_scripts(spark):
    """Random Chinese and Russian passages, one with an edit, in texts of the same script."""
    rng = random.Random(2)
    chinese = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(n)) for n in (200, 200, 20_000)]
    russian = [" ".join("".join(rng.choices("абвгдежзийклмнопрст", k=6)) for _ in range(n)) for n in (30, 3000)]
    passages = spark.createDataFrame([(0, chinese[0]), (1, chinese[1]), (2, russian[0])], "item_id long, text string")
    texts = [chinese[2], chinese[2] + chinese[0][:90] + "字" + chinese[0][90:], russian[1], f"{russian[1]} {russian[0]} {russian[1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, decontaminate.find_passages(docs, passages).collect())) == [(1, 0, 1), (3, 2, 0)]

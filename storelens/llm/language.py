"""Language identification with a linear-chain conditional random field over the words of a text.

Every word is labelled with a language; a text's language is the one with the largest mean posterior
over its words. Emission scores come from character n-grams (those that touch a word's edge are its
affixes) and from a lexicon that tells in which languages a word is among the common ones. Transition
scores say how likely the language changes between neighbouring words, so a short foreign word inside a
sentence is read in context while real switches are followed. Posteriors are exact: forward-backward
runs over the whole text, for all texts of a batch in step.

Labelled documents are in one language each. So that transitions are learned from text that switches,
training sequences are spliced from runs of words of different documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.text import bucket_of, slices, table

#: Number signs such as "½" match too; words without any letter are left out later.
WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
GRAM_SLOTS = 1 << 15
BATCH_CHARS = 2_000_000
MOST_WORDS = 500_000
UNDETERMINED = "und"


@dataclass
class Model:
    """A trained field: ``grams`` and ``lexical`` score languages per feature, ``switch`` per pair of neighbours."""

    languages: list[str]
    grams: np.ndarray
    lexical: np.ndarray
    lexicon: dict[str, int]
    switch: np.ndarray


def gram_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of all words in one array, and where each word's grams start.

    Words are framed by edge marks, so n-grams with a mark are prefixes and suffixes.
    """
    codes = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    mixed, slots = np.zeros(len(codes), np.uint64), np.zeros((len(codes), LONGEST_GRAM), np.int32)
    for n in range(LONGEST_GRAM):
        mixed[: len(codes) - n] = (mixed[: len(codes) - n] + codes[n:] + np.uint64(n + 1)) * np.uint64(0x9E3779B97F4A7C15)
        slots[:, n] = np.where(left > n, (mixed >> np.uint64(49)).astype(np.int32) + 1, 0)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    return slots, starts


def emissions(words: list[str], model: Model) -> np.ndarray:
    """Log scores of shape (words, languages); the mean over a word's n-grams plus its lexicon entry."""
    slots, starts = gram_slots(words)
    scores = np.add.reduceat(model.grams[slots].sum(axis=1), starts, axis=0)
    counts = np.add.reduceat((slots > 0).sum(axis=1), starts)
    entries = np.fromiter((model.lexicon.get(w, 0) for w in words), np.int64, len(words))
    return scores / counts[:, None] + model.lexical[entries]


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def posteriors(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, switch: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Word posteriors of many sequences lying one after the other in ``scores``; all lengths are at least 1.

    The posteriors of all pairs of neighbours are added to ``pairs`` if it is given.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    e = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32) + 1e-12
    moves = np.exp(switch - switch.max()).astype(np.float32)
    longest = int(lengths[0])
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(longest), side="right")
    forward = np.empty_like(e)
    state = _normal(e[starts])
    forward[starts] = state
    for t in range(1, longest):
        at = starts[: active[t]] + t
        state = _normal((state[: active[t]] @ moves) * e[at])
        forward[at] = state
    back = np.ones((len(lengths), e.shape[1]), np.float32)
    for t in range(longest - 1, 0, -1):
        n = active[t]
        at = starts[:n] + t
        ahead = back[:n] * e[at]
        if pairs is not None:
            joint = forward[at - 1][:, :, None] * moves * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        forward[at] *= back[:n]
        back[:n] = _normal(ahead @ moves.T)
    forward[starts] *= back
    return _normal(forward)


def _spliced(texts: list[list[str]], labels: np.ndarray, count: int, length: int, rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """``count`` sequences of ``length`` words, each made of runs from documents of random languages."""
    by_label = [np.flatnonzero(labels == k) for k in range(int(labels.max()) + 1)]
    words, gold = [], []
    while len(words) < count * length:
        label = int(rng.integers(len(by_label)))
        text = texts[int(rng.choice(by_label[label]))]
        size = int(rng.integers(4, length))
        start = int(rng.integers(max(1, len(text) - size)))
        run = text[start : start + size]
        words += run
        gold += [label] * len(run)
    return words[: count * length], np.array(gold[: count * length])


def train(texts: list[str], labels: list[str], sequences: int = 4000, length: int = 24, rounds: int = 60, common: int = 2000) -> Model:
    """Fit the field by gradient ascent on the likelihood of spliced sequences. Deterministic."""
    rng = np.random.default_rng(7)
    split = [(WORD.findall(t.lower()), label) for t, label in zip(texts, labels)]
    split = [(w, label) for w, label in split if w]
    languages = sorted({label for _, label in split})
    if not languages:
        return Model([], np.zeros((GRAM_SLOTS + 1, 1)), np.zeros((1, 1)), {}, np.zeros((1, 1)))
    k = len(languages)
    gold = np.array([languages.index(label) for _, label in split])
    sets: dict[str, int] = {}
    for i in range(k):
        counts = Counter(w for (words, _), g in zip(split, gold) if g == i for w in words)
        for w, _ in counts.most_common(common):
            sets[w] = sets.get(w, 0) | 1 << i
    kinds = {s: n + 1 for n, s in enumerate(sorted(set(sets.values())))}
    lexicon = {w: kinds[s] for w, s in sets.items()}
    model = Model(languages, np.zeros((GRAM_SLOTS + 1, k)), np.zeros((len(kinds) + 1, k)), lexicon, np.zeros((k, k)))
    words, truth = _spliced([w for w, _ in split], gold, sequences, length, rng)
    unique = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter((unique[w] for w in words), np.int64, len(words))
    slots, starts = gram_slots(list(unique))
    per_word = np.add.reduceat((slots > 0).sum(axis=1), starts)
    owner = np.repeat(np.arange(len(unique)), np.diff([*starts, len(slots)]))
    entries = np.fromiter((lexicon.get(w, 0) for w in unique), np.int64, len(unique))
    sums = [np.zeros_like(p) for p in (model.grams, model.lexical, model.switch)]
    first = np.arange(sequences) * length
    inner = np.delete(np.arange(sequences * length), first)
    wanted = np.zeros((k, k))
    np.add.at(wanted, (truth[inner - 1], truth[inner]), 1.0)
    for _ in range(rounds):
        per_unique = np.add.reduceat(model.grams[slots].sum(axis=1), starts, axis=0) / per_word[:, None] + model.lexical[entries]
        scores = per_unique[ids]
        expected = np.zeros((k, k))
        found = posteriors(scores, first, np.full(sequences, length), model.switch, expected)
        error = -found.astype(np.float64)
        error[np.arange(len(truth)), truth] += 1.0
        by_word = np.stack([np.bincount(ids, error[:, c], len(unique)) for c in range(k)], axis=1)
        spread = (by_word / per_word[:, None])[owner]
        flat = slots.ravel()
        grams = np.stack([np.bincount(flat, np.repeat(spread[:, c], LONGEST_GRAM), GRAM_SLOTS + 1) for c in range(k)], axis=1)
        lexical = np.stack([np.bincount(entries, by_word[:, c], len(kinds) + 1) for c in range(k)], axis=1)
        grams[0] = 0.0
        steps = (grams, lexical, wanted - expected)
        for weights, step, total, rate in zip((model.grams, model.lexical, model.switch), steps, sums, (2.0, 0.3, 0.3)):
            step = step / len(truth) - 1e-7 * weights
            total += step * step
            weights += rate * step / (np.sqrt(total) + 1e-9)
    model.grams = model.grams.astype(np.float32)
    return model


def fit(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most_rows: int = 750, most_chars: int = 20_000) -> Model:
    """Train on at most ``most_rows`` labelled texts of every language, chosen by a hash of their id.

    Each language has a share of its own, so that rare ones are learned however large the input is. Of longer
    texts the first ``most_chars`` characters are used. Both bound what the driver holds of a language.
    """
    labelled = rows.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("key"), F.col(id_col).cast("string").alias("id"), F.substring(text_col, 1, most_chars).alias("text")
    )
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id", "key")
    chosen = labelled.select("lang", "key", "id").withColumn("rank", F.row_number().over(draw)).where(F.col("rank") <= most_rows).select("lang", "key").distinct()
    sample = sorted(labelled.join(F.broadcast(chosen), ["lang", "key"]).select("lang", "text").distinct().collect())
    return train([r["text"] for r in sample], [r["lang"] for r in sample])


class Labels(NamedTuple):
    """The language of a text, its mean posterior, and runs of words as (language, first word, number of words)."""

    language: str = UNDETERMINED
    score: float = 0.0
    runs: Sequence[tuple[str, int, int]] = ()


class Labeller:
    """Labels whole texts with a trained model; scores of words seen before are kept up to a bounded number."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.words: dict[str, int] = {}
        self.scores = np.zeros((0, max(1, len(model.languages))), np.float32)

    def __call__(self, texts: list[str | None]) -> list[Labels]:
        return [x for a, b in slices([len(t or "") for t in texts], BATCH_CHARS) for x in self._label(texts[a:b])]

    def _label(self, texts: list[str | None]) -> list[Labels]:
        split = [[w for w in WORD.findall((t or "").lower()) if w.isalpha() or any(map(str.isalpha, w))] for t in texts]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        out = [Labels()] * len(texts)
        some = np.flatnonzero(lengths)
        if not len(some) or not self.model.languages:
            return out
        if len(self.words) > MOST_WORDS:
            self.words, self.scores = {}, self.scores[:0]
        known = self.words
        if fresh := [w for w in dict.fromkeys(w for words in split for w in words) if w not in known]:
            known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
            self.scores = np.concatenate([self.scores, emissions(fresh, self.model).astype(np.float32)])
        ids = np.fromiter((known[w] for words in split for w in words), np.int64, int(lengths.sum()))
        starts = np.concatenate([[0], np.cumsum(lengths[some])[:-1]])
        found = posteriors(self.scores[ids], starts, lengths[some], self.model.switch)
        labels = found.argmax(axis=1)
        changes = np.union1d(starts, np.flatnonzero(np.diff(labels)) + 1)
        sizes = np.diff(changes, append=len(labels))
        owners = np.searchsorted(starts, changes, side="right") - 1
        names = self.model.languages
        runs: list[list[tuple[str, int, int]]] = [[] for _ in some]
        for owner, label, first, size in zip(owners.tolist(), labels[changes].tolist(), (changes - starts[owners]).tolist(), sizes.tolist()):
            runs[owner].append((names[label], first, size))
        means = np.add.reduceat(found, starts, axis=0)
        means = means / means.sum(axis=1, keepdims=True)
        for i, best, row, parts in zip(some, means.argmax(axis=1), means, runs):
            out[i] = Labels(names[best], float(row[best]), parts)
        return out


RUNS = "array<struct<lang: string, start: long, words: long>>"
RUN_TYPE = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("words", pa.int64())]))


def label_words(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, runs`` for the whole text of every row.

    ``runs`` lists the languages that the text switches between: ``words`` words from word number ``start`` (from 0) are most likely
    ``lang``. Words are sequences of letters. ``score`` is the mean posterior of the text's main language, ``lang_pred``, over all words.
    A NULL text or one without a letter is ``und`` with score 0 and no runs; ties go to the first language in alphabetical order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = Labeller(model)
        for batch in batches:
            found = label(batch.column(1).to_pylist())
            runs = [[dict(zip(("lang", "start", "words"), part)) for part in x.runs] for x in found]
            columns = [pa.array([x.language for x in found], pa.string()), pa.array([x.score for x in found], pa.float64()), pa.array(runs, RUN_TYPE)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "runs"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double, runs {RUNS}")


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score``: the main language of every row, as ``label_words`` finds it."""
    return label_words(docs, model, id_col, text_col).drop("runs")


def keep_identified(docs: DataFrame, model: Model, text_col: str = "text", least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language, with all their columns.

    A text goes if it has no letter, or if no language reaches a mean posterior of ``least_score`` over its words: with four
    languages, 0.3 is hardly more than a guess.
    """
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = Labeller(model)
        for batch in batches:
            found = label(batch.column(at).to_pylist())
            yield batch.filter(pa.array([language != UNDETERMINED and score >= least_score for language, score, _ in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is held out from training."""
    docs = table(spark, data_dir, "documents")
    model = fit(docs.where(bucket_of("doc_id", 5) != 0))
    return identify(docs, model).select("doc_id", (bucket_of("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")

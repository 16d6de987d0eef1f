"""Text quality from word vectors: random indexing, pooling per document and a small calibrated network.

Random indexing gives every token a sparse random vector and adds up those of its neighbours over the
training texts, so that tokens used alike get similar vectors without any factorization. A document is
the mean of its tokens' vectors. A two-layer network, trained in numpy, turns that into a logit, and a
temperature fitted on rows apart from its training rows makes the probabilities honest.

Tokens keep their case; those too rare for a vector of their own are represented by their shape (case
and length class), so unseen words still say how a text looks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text import bucket_of, sample_by_hash, slices, table

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]{1,3}|_+|\n")
BATCH_CHARS = 4_000_000
GOOD_FROM = 0.7
#: Tokens of no text: for what has no vector, and for a repeat of the token before.
NONE, AGAIN = "<none>", "<again>"


def shape(token: str) -> str:
    """What is left of a token that has no vector of its own."""
    kind = "9" if token[0].isdigit() else "?" if not token[0].isalpha() else "A" if token.isupper() else "a" if token.islower() else "Aa"
    return f"<{kind}{min(len(token), 16).bit_length()}>"


@dataclass
class Model:
    """Token vectors and the network over their mean; ``temperature`` divides its logit."""

    tokens: dict[str, int]
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def ids(self, text: str, seen: dict[str, int]) -> list[int]:
        found = TOKEN.findall(text)
        for token in set(found).difference(seen):
            seen[token] = self.tokens.get(token, self.tokens.get(shape(token), 0))
        return [seen[token] for token in found] + [self.tokens[AGAIN]] * sum(map(eq, found, found[1:]))

    def pooled(self, texts: list[str | None], seen: dict[str, int]) -> np.ndarray:
        """Mean token vector per text; zero for a text without tokens."""
        rows = np.zeros((len(texts), self.vectors.shape[1]), np.float32)
        for i, text in enumerate(texts):
            if ids := self.ids(text or "", seen):
                counts = np.bincount(ids)
                used = np.flatnonzero(counts)
                rows[i] = counts[used] @ self.vectors[used] / len(ids)
        return rows

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh((pooled - self.centre) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(pooled) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -50, 50)))


def index_vectors(tokens: list[str], size: int, spikes: int = 6) -> np.ndarray:
    """A fixed sparse vector of +1 and -1 per token, drawn from its hash."""
    out = np.zeros((len(tokens), size), np.float32)
    for i, token in enumerate(tokens):
        rng = np.random.Generator(np.random.PCG64(xxhash.xxh64_intdigest(token.encode("utf-8", "replace"))))
        at = rng.choice(size, spikes, replace=False)
        out[i, at] = rng.choice((-1.0, 1.0), spikes)
    return out


def word_vectors(texts: list[str], size: int, vocabulary: int, reach: int = 2) -> tuple[dict[str, int], np.ndarray]:
    """Token ids and their vectors: own index vector plus the mean of the neighbours' within ``reach``."""
    split = [TOKEN.findall(t) for t in texts]
    counts = Counter(t for tokens in split for t in tokens)
    frequent = [t for t, n in counts.most_common(vocabulary) if n >= 5]
    shapes = sorted({shape(t) for t in counts})
    tokens = {t: i for i, t in enumerate([NONE, AGAIN, *shapes, *frequent])}
    of = {t: tokens[t] if t in tokens else tokens[shape(t)] for t in counts}
    gap = [0] * reach
    ids = np.array([i for words in split for i in [*(of[t] for t in words), *gap]], np.int64)
    own = index_vectors(list(tokens), size)
    own[0] = 0.0
    vectors = np.empty_like(own)
    total = np.maximum(np.bincount(ids, minlength=len(tokens)), 1) * 2.0 * reach
    for d in range(size):
        value = own[ids, d]
        around = np.zeros_like(value)
        for step in range(1, reach + 1):
            around[step:] += value[:-step]
            around[:-step] += value[step:]
        vectors[:, d] = own[:, d] + np.bincount(ids, around, len(tokens)) / total
    vectors[0] = 0.0
    return tokens, vectors


def train(texts: list[str], labels: list[int], size: int = 64, vocabulary: int = 8000, width: int = 24, rounds: int = 400) -> Model:
    """Fit vectors, network and temperature; one row in five serves the temperature only. Deterministic."""
    rng = np.random.default_rng(11)
    tokens, vectors = word_vectors(texts, size, vocabulary)
    model = Model(
        tokens, vectors, np.zeros(size), np.ones(size), rng.normal(0, size**-0.5, (size, width)), np.zeros(width), np.zeros(width), 0.0, 1.0
    )
    y = np.array(labels, np.float64)
    if len(set(labels)) < 2:
        model.out_bias = 3.0 * (2 * y.mean() - 1) if len(y) else 0.0
        return model
    x = model.pooled(texts, {})
    apart = np.arange(len(y)) % 5 == 4
    model.centre, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-4
    inputs, goal = ((x - model.centre) / model.scale)[~apart], y[~apart]
    weights = [model.hidden, model.hidden_bias, model.out, np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        layer = np.tanh(inputs @ weights[0] + weights[1])
        error = (_sigmoid(layer @ weights[2] + weights[3]) - goal) / len(goal)
        inner = error[:, None] * weights[2] * (1 - layer**2)
        for i, grad in enumerate((inputs.T @ inner + 1e-3 * weights[0], inner.sum(axis=0), layer.T @ error + 1e-3 * weights[2], error.sum(keepdims=True))):
            first[i] = 0.9 * first[i] + 0.1 * grad
            second[i] = 0.999 * second[i] + 0.001 * grad**2
            weights[i] = weights[i] - 0.02 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    model.hidden, model.hidden_bias, model.out, model.out_bias = *weights[:3], float(weights[3][0])
    if apart.any():
        logits, truth = model.logits(x[apart]), y[apart]
        heats = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / heat).mean() for heat in heats]
        model.temperature = float(heats[int(np.argmin(loss))])
    return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_rows: int = 6000, most_chars: int = 20_000) -> Model:
    """Train on at most ``most_rows`` labelled documents of at most ``most_chars`` characters, which bounds what the driver holds."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label_col).cast("int").alias("label"))
    chosen = sample_by_hash(known, "doc_id", most_rows)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.where(F.col("text").isNotNull() & (F.char_length("text") <= most_chars))
    sample = sorted(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").distinct().limit(2 * most_rows).collect())
    return train([r["text"] for r in sample], [r["label"] for r in sample])


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: the calibrated probability that a text is good, for the whole text of every row.

    NULL and empty texts get the score of an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, int] = {}
        for batch in batches:
            texts = batch.column(1).to_pylist()
            scores = []
            for a, b in slices([len(t or "") for t in texts], BATCH_CHARS):
                if len(seen) > 500_000:
                    seen = {}
                scores.append(model.scores(model.pooled(texts[a:b], seen)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*scores, []]))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a quarter of the documents is held out from training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit(docs, labels.where(bucket_of("doc_id", 4) != 2))
    return score_quality(docs, model).select(
        "doc_id", (bucket_of("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )

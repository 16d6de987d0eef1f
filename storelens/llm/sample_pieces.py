"""SentencePiece encoding by sampled segmentations without replacement, and decoding.

A text has many segmentations into vocabulary pieces. Their lattice gives each a probability; this operator
draws several *different* ones per text with the Gumbel top-k trick: if every segmentation's log probability
is perturbed by Gumbel noise, the ``k`` largest values are a sample without replacement. The values are not
enumerated but searched best-first, as A* does. The bound of a partial segmentation is the largest perturbed
value of all its completions, which can be drawn directly:

* the best completion of a lattice node inherits the node's bound, so following it costs no search;
* the bound of the alternatives left aside at a node is a Gumbel variable truncated at that node's bound.

The next sample therefore branches off where the bound of the alternatives is largest. The largest bound
still open after the last sample turns log probabilities into inclusion probabilities.

Pieces do not cross words, so the lattice of a text is a chain of word lattices. The distinct words of a
batch are compiled together, and all its words are sampled in step. Random numbers are a hash of the row's key and
the position in its text: a row gets the same samples wherever and however often it is computed.
"""

from __future__ import annotations

import gc
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from storelens.llm.text import slices, table

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BATCH_CHARS = 250_000
#: States of compiled words that are kept between batches.
ROOM = 2_000_000
FILTER_BITS = 20
#: Odd multipliers that spread a number over its high bits.
MIX, MIX_AGAIN = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
START = np.uint64(0x9E3779B97F4A7C15)
#: What a text's random numbers are drawn for; added to the number of the draw.
ASIDE, TOP, TURN, REST, ONWARD = (n << 40 for n in range(1, 6))
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


@dataclass
class Vocabulary:
    """Pieces with their weights. ``byte_ids`` spell characters that no piece covers.

    ``prefixes`` are the sorted hashes of everything that a piece begins with; ``prefix_ids`` and
    ``prefix_weights`` belong to those that are pieces themselves, and are -1 and 0 for the others.
    ``nearest`` has the place of the first hash with given leading bits, or -1, and at most ``crowd`` share them.
    """

    ids: dict[str, int]
    weights: dict[str, float]
    byte_ids: np.ndarray
    texts: pa.BinaryArray
    longest: int
    prefixes: np.ndarray
    prefix_ids: np.ndarray
    prefix_weights: np.ndarray
    nearest: np.ndarray
    crowd: int


def _extend(key: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The hash of a string from that of all but its last character."""
    key = (key ^ codes) * MIX
    return key ^ (key >> np.uint64(29))


@lru_cache(maxsize=1)
def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model's pieces. Unigram models bring log probabilities; merge ranks of BPE models are weighted by 1 / rank."""
    model = SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    names = [model.id_to_piece(i) for i in range(size)]
    usual = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if any(SPACE in names[i].lstrip(SPACE) for i in usual):
        raise ValueError(f"{model_file} has pieces that cross words")
    scores = {i: model.get_score(i) for i in usual}
    ranked = all(score == int(score) for score in scores.values())
    weights = {names[i]: 1.0 / (20.0 - score) if ranked else math.exp(score) for i, score in scores.items()}
    bytes_ = {int(m[1], 16): i for i, name in enumerate(names) if model.is_byte(i) and (m := BYTE_PIECE.fullmatch(name))}
    if len(bytes_) != 256:
        raise ValueError(f"{model_file} has no byte pieces to spell unknown characters")
    texts = [b"" if i not in scores else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
    for value, i in bytes_.items():
        texts[i] = bytes([value])
    ids = {names[i]: i for i in usual}
    pieces, own = np.array(list(ids)), np.array(list(ids.values()), np.int32)
    lengths = np.char.str_len(pieces)
    codes = pieces.view(np.uint32).reshape(len(pieces), -1).astype(np.uint64)
    key, whole, parts = np.zeros(len(pieces), np.uint64), np.zeros(len(pieces), np.uint64), []
    for n in range(codes.shape[1]):
        key = _extend(key, codes[:, n])
        whole = np.where(lengths == n + 1, key, whole)
        parts.append(key[lengths > n])
    prefixes = np.unique(np.concatenate(parts))
    at = np.searchsorted(prefixes, whole)
    prefix_ids, prefix_weights = np.full(len(prefixes), -1, np.int32), np.zeros(len(prefixes))
    prefix_ids[at], prefix_weights[at] = own, [weights[name] for name in ids]
    heads, first, counts = np.unique(prefixes >> np.uint64(64 - FILTER_BITS), return_index=True, return_counts=True)
    nearest = np.full(1 << FILTER_BITS, -1, np.int32)
    nearest[heads] = first
    return Vocabulary(
        ids,
        weights,
        np.array([bytes_[b] for b in range(256)], np.int32),
        pa.array(texts, pa.binary()),
        codes.shape[1],
        prefixes,
        prefix_ids,
        prefix_weights,
        nearest,
        int(counts.max()),
    )


class Lattices:
    """Compiled words. A state is a position in a word; each word has one more, its end, and starts at ``words[word]``.

    Row ``s`` of ``chance`` has the probability of going on from state ``s`` with a piece of 1, 2, ...
    characters, and ``piece`` its id, or -1 - code point for a character that has to be spelled in bytes.
    ``likely`` is the most probable column of each row and ``others`` the probability of all other columns.
    """

    def __init__(self, vocabulary: Vocabulary, room: int) -> None:
        width = vocabulary.longest
        self.vocabulary, self.words, self.size = vocabulary, {}, 0
        self.ends, self.likely, self.others = np.zeros(room, bool), np.zeros(room, np.int64), np.zeros(room)
        self.chance, self.piece = np.zeros((room, width), np.float32), np.zeros((room, width), np.int32)

    def fits(self, words: list[str]) -> bool:
        return self.size + states_of(words) <= len(self.ends)

    def add(self, words: list[str]) -> None:
        if words:
            starts, *columns = compile_words(words, self.vocabulary)
            now = slice(self.size, self.size + len(columns[0]))
            for own, new in zip((self.ends, self.chance, self.piece, self.likely, self.others), columns):
                own[now] = new
            self.words.update(zip(words, (starts + self.size).tolist()))
            self.size = now.stop


@lru_cache(maxsize=1)
def known_lattices(model_file: str) -> Lattices:
    """The compiled words of this Python process, which its later tasks find again."""
    return Lattices(load_vocabulary(model_file), ROOM)


def states_of(words: list[str]) -> int:
    return sum(map(len, words)) + len(words) + 1


def compile_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Find all pieces at all positions, then weight positions from the words' ends: the sum over pieces of own weight times what follows.

    Returns where the words start, and ``ends``, ``chance``, ``piece``, ``likely`` and ``others`` of :class:`Lattices`.
    """
    width = vocabulary.longest
    codes = np.frombuffer(("\0".join(words) + "\0" * (width + 1)).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    stops = np.cumsum(sizes + 1) - 1
    states = len(codes) - width
    ends = np.zeros(states, bool)
    ends[stops] = True
    # States at the same distance from their word's end lie side by side, those of longer words first.
    order = np.argsort(-sizes, kind="stable")
    longer = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(int(sizes.max(initial=0)) + 1))
    block = np.cumsum(longer) - longer
    row = np.empty(states, np.int64)
    for back, count in enumerate(longer.tolist()):
        row[stops[order[:count]] - back] = np.arange(block[back], block[back] + count)
    columns, piece = np.zeros((width, states)), np.full((states, width), -1, np.int32)
    at = np.flatnonzero(~ends)
    key = np.zeros(len(at), np.uint64)
    for n in range(width):
        key = _extend(key, codes[at + n])
        slot = vocabulary.nearest[key >> np.uint64(64 - FILTER_BITS)]
        some = np.flatnonzero((slot >= 0) & ~ends[np.minimum(at + n, states - 1)])
        at, key, slot = at[some], key[some], slot[some]
        for _ in range(vocabulary.crowd - 1):
            slot = np.minimum(slot + (vocabulary.prefixes[slot] < key), len(vocabulary.prefixes) - 1)
        same = np.flatnonzero(vocabulary.prefixes[slot] == key)
        at, key, slot = at[same], key[same], slot[same]
        columns[n, row[at]] = vocabulary.prefix_weights[slot]
        piece[at, n] = vocabulary.prefix_ids[slot]
    spelled = np.flatnonzero((columns[0, row] == 0) & ~ends)
    columns[0, row[spelled]] = 1e-6
    piece[spelled, 0] = -1 - codes[spelled].astype(np.int64)
    ahead = np.ones(states)
    steps, span = np.arange(1, width + 1), np.arange(len(words))
    for back, count in enumerate(longer[1:].tolist(), 1):
        now = slice(block[back], block[back] + count)
        reach = steps[: min(width, back)]
        flow = columns[: len(reach), now] * ahead[block[back - reach][:, None] + span[:count]]
        total = flow.sum(axis=0)
        columns[: len(reach), now] = flow / total
        ahead[now] = total
        if total.min() < 1e-100:
            low = np.flatnonzero(total < 1e-100)
            ahead[block[back - np.append(0, reach)][:, None] + low] *= 1e100
    weights = columns.T.astype(np.float32, order="C")[row]
    likely = weights.argmax(axis=1)
    rest = weights.copy()
    rest[np.arange(states), likely] = 0.0
    return stops - sizes, ends, weights, piece, likely, rest.sum(axis=1)


def _mix(seed: np.ndarray | np.uint64, key: np.ndarray | int) -> np.ndarray:
    """A new seed from a seed and integer keys (the finalizer of SplitMix64)."""
    x = (seed ^ np.atleast_1d(np.asarray(key)).astype(np.uint64)) * MIX
    x = (x ^ (x >> np.uint64(27))) * MIX_AGAIN
    return x ^ (x >> np.uint64(31))


def _uniform(seed: np.ndarray, key: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) from seeds and keys."""
    return ((_mix(seed, key) >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


def _truncated(place: np.ndarray, top: np.ndarray | float, uniform: np.ndarray) -> np.ndarray:
    """Gumbel variables around ``place`` (a log mass), given that they do not exceed ``top``."""
    with np.errstate(divide="ignore", over="ignore"):
        return place - np.log(np.exp(np.minimum(place - top, 700.0)) - np.log(uniform))


def choose(chance: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """The column picked by each row's uniform number."""
    sums = np.cumsum(chance, axis=1)
    return np.minimum((sums <= (uniform * sums[:, -1])[:, None]).sum(axis=1), chance.shape[1] - 1)


def walk(lattices: Lattices, states: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample a path through the lattice of every word, by its seed: all edges in order, and the number of edges of each word.

    An edge is numbered by its cell in ``Lattices.chance``.
    """
    width = lattices.chance.shape[1]
    active, current, found = np.arange(len(states)), states, []
    while len(active):
        uniform = _uniform(seeds, len(found))
        pick, others = lattices.likely[current], lattices.others[current]
        rare = np.flatnonzero(uniform < others)
        if len(rare):
            left = lattices.chance[current[rare]]
            left[np.arange(len(rare)), pick[rare]] = 0.0
            pick[rare] = choose(left, uniform[rare] / others[rare])
        found.append((active, current * width + pick))
        current = current + pick + 1
        going = ~lattices.ends[current]
        active, current, seeds = active[going], current[going], seeds[going]
    lengths = np.zeros(len(states), np.int64)
    for words, _ in found:
        lengths[words] += 1
    starts = np.cumsum(lengths) - lengths
    edges = np.empty(int(lengths.sum()), np.int64)
    for step, (words, edge) in enumerate(found):
        edges[starts[words] + step] = edge
    return edges, lengths


@dataclass
class Path:
    """A segmentation: its edges, where its words end among them, their log probabilities, and the bounds of what branches off."""

    edges: np.ndarray
    word_ends: np.ndarray
    logs: np.ndarray
    bounds: np.ndarray
    used: dict[int, set[int]]


def branch_bounds(
    lattices: Lattices, edges: np.ndarray, sizes: np.ndarray, seeds: np.ndarray, tops: np.ndarray, passed: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of every edge, and the largest perturbed value of all that turns aside there.

    Several texts' paths may lie one after the other: ``sizes`` are their numbers of edges, ``seeds``
    and ``tops`` their random seeds and their own perturbed values. ``passed`` is the log probability of what comes before.
    """
    width = lattices.chance.shape[1]
    state, taken = np.divmod(edges, width)
    others, usual = lattices.others[state], taken == lattices.likely[state]
    chance = np.where(usual, 1.0 - others, lattices.chance.ravel()[edges])
    logs = np.log(chance)
    starts = np.cumsum(sizes) - sizes
    before = np.concatenate([np.zeros(1), np.cumsum(logs)])
    aside = np.where(usual, others, 1.0 - chance)
    open_ = np.flatnonzero(aside > 0.0)
    text = np.repeat(np.arange(len(sizes)), sizes)[open_]
    start = starts[text]
    place = passed + before[open_] - before[start] + np.log(aside[open_])
    bounds = np.full(len(edges), -np.inf)
    bounds[open_] = _truncated(place, tops[text], _uniform(seeds[text], open_ - start))
    return logs, bounds


def top_values(seeds: np.ndarray) -> np.ndarray:
    """The largest perturbed value over all segmentations of each text, a standard Gumbel variable."""
    return -np.log(-np.log(_uniform(seeds, TOP)))


def sample_text(lattices: Lattices, first: Path, draws: list[tuple[np.ndarray, np.ndarray]], seed: np.ndarray) -> tuple[list[Path], float]:
    """Up to ``len(draws)`` different segmentations of one text, best perturbed value first, and the largest open bound.

    ``draws`` are independent samples of the whole text as (edges, edges per word), the first of them in
    ``first``; a new path takes over the next one behind the word in which it branches off.
    """
    width = lattices.chance.shape[1]
    paths = [first]
    for draw in range(1, len(draws) + 1):
        tops = [float(p.bounds.max(initial=-np.inf)) for p in paths]
        best = int(np.argmax(tops))
        top, path = tops[best], paths[best]
        if draw == len(draws) or top == -np.inf:
            return paths, top
        at = int(np.argmax(path.bounds))
        state, taken = divmod(int(path.edges[at]), width)
        used = path.used.setdefault(at, {taken})
        left = lattices.chance[state].copy()
        left[list(used)] = 0.0
        pick = int(choose(left[None], _uniform(_mix(seed, TURN + draw), at))[0])
        used.add(pick)
        left[pick] = 0.0
        rest = left.sum()
        before = float(path.logs[:at].sum())
        path.bounds[at] = _truncated(np.array(before + math.log(rest)), top, _uniform(_mix(seed, REST + draw), at))[0] if rest > 0 else -np.inf
        middle, state, onward = [state * width + pick], state + pick + 1, _mix(_mix(seed, ONWARD + draw), at)
        while not lattices.ends[state]:
            pick = int(choose(lattices.chance[state][None], _uniform(onward, len(middle)))[0])
            middle.append(state * width + pick)
            state += pick + 1
        word = int(np.searchsorted(path.word_ends, at, "right"))
        start = int(path.word_ends[word - 1]) if word else 0
        fresh, lengths = draws[draw]
        counts = np.concatenate([np.diff(path.word_ends[:word], prepend=0), [at - start + len(middle)], lengths[word + 1 :]])
        # Up to the branch the edges are those of the other path, which keeps their bounds.
        tail = np.concatenate([middle, fresh[int(lengths[: word + 1].sum()) :]])
        first = int(tail[0])
        usual = first % width == lattices.likely[first // width]
        turn = np.log(np.array([1.0 - lattices.others[first // width] if usual else float(lattices.chance[first // width, first % width])]))
        logs, bounds = branch_bounds(
            lattices, tail[1:], np.array([len(tail) - 1]), _mix(seed, ASIDE + draw), np.array([top]), before + float(turn[0])
        )
        paths.append(
            Path(
                np.concatenate([path.edges[:at], tail]),
                np.cumsum(counts),
                np.concatenate([path.logs[:at], turn, logs]),
                np.concatenate([np.full(at + 1, -np.inf), bounds]),
                {},
            )
        )
    return paths, -np.inf


def _draw(lattices: Lattices, states: np.ndarray, seeds: np.ndarray, draw: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Independent paths through some of the words: their edges, the number of edges of every word, and where those of each word start."""
    edges, found = walk(lattices, states[words], _mix(seeds[words], draw))
    lengths = np.zeros(len(states), np.int64)
    lengths[words] = found
    return edges, lengths, np.concatenate([[0], np.cumsum(lengths)])


def sample_texts(keys: list[int], texts: list[str], lattices: Lattices, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """Per text its samples as (piece ids, log probability, inclusion probability). New words are added to ``lattices``."""
    words, counts = [], []
    for text in texts:
        found = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        words += found
        counts.append(len(found))
    fresh = list(set(words).difference(lattices.words))
    if not lattices.fits(fresh):
        fresh = list(set(words))
        lattices.__init__(lattices.vocabulary, max(ROOM, states_of(fresh)))
    lattices.add(fresh)
    vocabulary = lattices.vocabulary
    states = np.array(list(map(lattices.words.__getitem__, words)), np.int64)
    sizes = np.array(counts, np.int64)
    ends = np.cumsum(sizes)
    seeds = _mix(START, np.array(keys, np.int64))
    places = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
    word_seeds = _mix(np.repeat(seeds, sizes), places)
    edges, lengths = walk(lattices, states, _mix(word_seeds, 0))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    drawn = [(edges, lengths, offsets)]
    bounds_at = offsets[np.append(0, ends)]
    logs, bounds = branch_bounds(lattices, edges, np.diff(bounds_at), _mix(seeds, ASIDE), top_values(seeds))
    if samples > 1:
        # The second path branches off where the bound is largest, and takes over the words behind that place only.
        turns = [a + int(bounds[a:b].argmax()) if b > a else a for a, b in zip(bounds_at.tolist(), bounds_at[1:].tolist())]
        needed = np.flatnonzero(np.arange(len(words)) >= np.repeat(np.searchsorted(offsets, turns, "right"), sizes))
        drawn.append(_draw(lattices, states, word_seeds, 1, needed))
    drawn += [_draw(lattices, states, word_seeds, draw, np.arange(len(words))) for draw in range(2, samples)]
    out, pieces = [], lattices.piece.ravel()
    for i, (end, size) in enumerate(zip(ends.tolist(), counts)):
        own = slice(bounds_at[i], bounds_at[i + 1])
        first = Path(edges[own], np.cumsum(lengths[end - size : end]), logs[own], bounds[own], {})
        draws = [(e[o[end - size] : o[end]], n[end - size : end]) for e, n, o in drawn]
        paths, bound = sample_text(lattices, first, draws, seeds[i : i + 1])
        scores = [float(p.logs.sum()) for p in paths]
        out.append(
            [(_spell(pieces[p.edges], vocabulary), x, float(-np.expm1(-np.exp(min(x - bound, 700.0))))) for p, x in zip(paths, scores)]
        )
    return out


def _spell(pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Replace characters without a piece by their bytes."""
    if (pieces >= -128).all():
        return np.where(pieces < 0, vocabulary.byte_ids[np.maximum(-1 - pieces, 0)], pieces)
    parts = [[p] if p >= 0 else vocabulary.byte_ids[list(chr(-1 - p).encode("utf-8", "replace"))] for p in pieces.tolist()]
    return np.concatenate(parts).astype(np.int32)


def decode(ids: list[int] | np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a segmentation. A literal U+2581 reads back as a space, as it does in every SentencePiece model."""
    parts = vocabulary.texts.take(pa.array(ids, pa.int32()))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(parts)], pa.int32()), parts), b"")
    return joined[0].as_py().decode("utf-8", "replace")[1:]


def encode_samples(docs: DataFrame, model_file: str, samples: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, sample, pieces, n_pieces, log_prob, inclusion, restored`` for every sampled segmentation of whole texts.

    ``sample`` counts from 0 by falling perturbed value. ``inclusion`` is the probability that a
    segmentation is drawn given the threshold of this draw, and ``restored`` says whether decoding gives
    the text back. A text with fewer segmentations than ``samples`` returns all of them; NULL and empty
    texts have a single one, without pieces. Rows with the same id and text get the same samples.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col).cast("string")).alias("key"), F.col(text_col).alias("text"))
    names = ["doc_id", "sample", "pieces", "n_pieces", "log_prob", "inclusion", "restored"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = known_lattices(model_file)
        vocabulary = lattices.vocabulary
        # Nothing here refers to itself, and looking for that among millions of words takes a tenth of the time.
        gc.disable()
        for batch in batches:
            keys = batch.column(1).to_pylist()
            texts = [t or "" for t in batch.column(2).to_pylist()]
            for a, b in slices([len(t) for t in texts], BATCH_CHARS):
                found = sample_texts(keys[a:b], texts[a:b], lattices, samples)
                flat = [(a + i, n, *sample) for i, own in enumerate(found) for n, sample in enumerate(own)]
                row, number, ids, log_prob, inclusion = zip(*flat)
                sizes = np.array([len(x) for x in ids], np.int32)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                restored = [decode(x, vocabulary) == texts[i].replace(SPACE, " ") for i, x in zip(row, ids)]
                columns = [
                    batch.column(0).take(pa.array(row)),
                    pa.array(number, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32))),
                    pa.array(sizes),
                    pa.array(log_prob, pa.float64()),
                    pa.array(inclusion, pa.float64()),
                    pa.array(restored, pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(
        run, f"doc_id {kind}, sample int, pieces array<int>, n_pieces int, log_prob double, inclusion double, restored boolean"
    )


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different sampled segmentations of every document."""
    return encode_samples(table(spark, data_dir, "documents"), default_model())

"""Spelling variants: words one edit apart, found through an index of variable-length grams.

1. *Gram dictionary.* Letters and short letter runs are counted over the vocabulary. A run that holds
   too large a share of all letters does not tell words apart, so the dictionary has longer grams in its place.
2. *Decomposition.* Every word is cut into dictionary grams twice, from its start and from its end. A
   cut depends only on the letters before it (after it), so an edit leaves the other cuts where they are.
3. *List merging.* One edit affects at most one gram of each decomposition. A near word is therefore in
   the lists of all the other grams, at the same places. For every choice of affected grams the lists of
   the rest are merged at once: their grams together are one join key.
4. *Verification* by edit distance.

The number of keys grows with the letters of the vocabulary, not with pairs of words that share a gram.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import ascii_lower
from storelens.storage import RoundTables

LONGEST = 3
COMMON_SHARE = 0.02
CHUNK = 20_000


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 7) -> DataFrame:
    """``doc_id, word``: every maximal run of at least ``min_length`` Latin letters in whole texts, A-Z lower-cased.

    Repeated words stay repeated. A NULL text has no words.
    """
    runs = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))


def common_grams(words: DataFrame, longest: int = LONGEST, share: float = COMMON_SHARE) -> set[str]:
    """Grams shorter than ``longest`` that start at more than a ``share`` of all letters: at most ``1 / share`` of each length."""
    letters = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    lengths = ", ".join(str(q) for q in range(1, longest))
    if not letters or not lengths:
        return set()
    cut = f"explode(flatten(transform(array({lengths}), q -> transform(sequence(1, length(word)), i -> substring(word, i, q)))))"
    counts = words.select(F.expr(cut).alias("gram"), F.char_length("word").alias("room")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    return {r["gram"] for r in counts.where(F.col("n") > letters * share).collect()}


def gram_ends(word: str, common: set[str], longest: int = LONGEST) -> list[int]:
    """Where the grams of ``word`` end, cut from its start; 0 comes first. A last gram that is still too common has no end."""
    ends, start, end = [0], 0, 1
    while end <= len(word):
        if end - start < longest and word[start:end] in common:
            end += 1
        else:
            ends.append(end)
            start, end = end, end + 1
    return ends


def merged_keys(word: str, common: set[str], mirrored: set[str], longest: int = LONGEST) -> set[tuple[str, bool]]:
    """The unaffected grams for every place of an edit, as (key, whether a letter is added there).

    Two words that differ by a replaced letter share a key for one replaced in each; if a letter is
    added to the shorter one, they share its key for that with the longer one's for a letter taken away.
    """
    size = len(word)
    ends = gram_ends(word, common, longest)
    starts = [size - e for e in gram_ends(word[::-1], mirrored, longest)][::-1]
    keys = set()
    for at in range(size + 1):
        left = word[: ends[bisect_right(ends, at) - 1]]
        keys.add((f"{size + 1} {left} {word[starts[bisect_left(starts, at)] :]}", True))
        if at < size:
            keys.add((f"{size} {left} {word[starts[bisect_left(starts, at + 1)] :]}", False))
    return keys


def near_words(words: DataFrame, longest: int = LONGEST, share: float = COMMON_SHARE) -> DataFrame:
    """All pairs ``word, n, near, near_n`` exactly one edit apart, in both directions, from distinct ``word, n``."""
    common = common_grams(words, longest, share)
    mirrored = {g[::-1] for g in common}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, CHUNK) for at in range(0, batch.num_rows, CHUNK)):
                found = [merged_keys(w, common, mirrored, longest) for w in part.column(0).to_pylist()]
                own = pa.array([i for i, keys in enumerate(found) for _ in keys], pa.int32())
                keys, added = zip(*(pair for keys in found for pair in keys))
                columns = [pa.array(keys, pa.string()), pa.array(added, pa.bool_()), part.column(0).take(own), part.column(1).take(own)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "added", "word", "n"])

    index = words.select("word", F.col("n").cast("long")).mapInArrow(run, "key string, added boolean, word string, n long")
    index = index.select(F.xxhash64("key").alias("key"), "added", "word", "n")
    other = index.select("key", F.col("added").alias("near_added"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = (
        index.join(other, "key")
        .where((F.col("word") < F.col("near")) & ~(F.col("added") & F.col("near_added")))
        .where(F.levenshtein("word", "near", 1) == 1)
        .select("word", "n", "near", "near_n")
        .distinct()
    )
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), back)))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of every word: ``word, form, root, n, n_near, form_n``.

    ``words`` has one row per distinct ``word`` and its number of occurrences ``n``. ``form`` is the most frequent word one edit away
    (ties: first in code-point order) if it is at least ``ratio`` times as frequent, else NULL. ``root`` is reached
    by following forms to the last one, the word itself if it has none; ``n_near`` counts the words one edit away.
    Rows whose word is NULL or empty are left out; other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants: ratio is at least 2")
    tables = RoundTables(words.sparkSession, "spelling-variants")
    words = tables.keep_fixed(words.where("word != ''").select("word", F.col("n").cast("long")), "words")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct(-F.col("near_n"), F.col("near"), F.col("near_n"))))
    alone = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    found = near_words(words).unionByName(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
    usual = F.col("best.near_n") >= ratio * F.col("n")
    found = found.select("word", "n", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, F.col("best.near_n")).alias("form_n"))
    found = tables.keep_fixed(found, "forms")
    return found.join(roots(found, ratio, tables), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def roots(forms: DataFrame, ratio: int, tables: RoundTables) -> DataFrame:
    """``word, root`` of all words with a form. Each round doubles how far a word sees along its chain.

    A chain's counts grow by ``ratio`` at every step, which bounds its length.
    """
    found = forms.where("form is not null").select("word", F.col("form").alias("root"))
    low, high = forms.agg(F.min("n"), F.max("form_n")).first()
    steps = int(math.log(high / low, ratio) + 1e-9) if high else 0
    for _ in range(max(0, steps - 1).bit_length()):
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = tables.keep(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found

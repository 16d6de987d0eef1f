"""Secrets in text: known credential formats, and passwords judged by how many guesses they would take.

Three fixed patterns find assignments, access keys and long hexadecimal strings. Beyond them, whatever
stands where a credential is expected (``passphrase: ...``, ``pwd=...``, ``user:...@host``) is reported
if it is costly to guess, so that ``changeme`` or ``qwerty2020`` in a manual is left alone.

The cost is the cheapest way to write the value as a sequence of common words, dates, repeats, keyboard
walks and brute-force characters, found by dynamic programming over its positions. Costs are in bits
(log2 of the number of guesses) and add up along the sequence. How common a word is follows from the documents
themselves, so that plain language after "the secret is" is left alone in every language they are written in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from math import inf, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text import table
from storelens.storage import RoundTables

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?|auth)["']?\x20{0,4}(?:[:=]|\x20is\x20)\x20{0,4}["']?"""
    r"""([^\s"'<>,;]{6,})|://[^\s:/@]+:([^\s:/@]{6,})@""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED = 6
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "password")

#: Words that guessing tools try first, most common first.
COMMON_WORDS = (
    "password pass admin welcome letmein login master secret dragon monkey shadow sunshine princess football baseball "
    "superman batman trustno hello freedom whatever michael jordan ashley daniel charlie thomas summer winter spring "
    "autumn love money test guest user root default change changeme me example sample demo temp token key private "
    "public server system computer internet access account service database backup company office home house family "
    "flower cookie cheese chocolate coffee orange banana purple silver golden diamond star starwars pokemon ninja "
    "hunter killer soccer hockey tiger eagle falcon ranger mustang ferrari porsche harley cowboy maverick phoenix "
    "january february march april june july august september october november december monday friday sunday"
).split()
WORD_BITS = {word: log2(rank + 2) for rank, word in enumerate(COMMON_WORDS)}
#: Letters that a word of the documents may have to count as a part of passwords.
LONGEST_WORD = 24
#: Characters often written for letters.
LOOKALIKES = str.maketrans("013457@$", "oieastas")
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
NEXT_KEYS = {a + b for row in KEY_ROWS for a, b in zip(row, row[1:])} | {b + a for row in KEY_ROWS for a, b in zip(row, row[1:])}
DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
DATE_BITS, YEAR_BITS = log2(200 * 365), log2(200)
LONGEST_PERIOD = 4
SEGMENT_BITS = 1.0


def _char_bits(c: str) -> float:
    if c.isdigit():
        return log2(10)
    if c.isascii():
        return log2(26) if c.islower() else log2(52) if c.isupper() else log2(95)
    return log2(1000)


def word_costs(docs: DataFrame, text_col: str = "text", most_bits: int = 17) -> dict[str, float]:
    """The bits that guessing a word costs: log2 of how many words of all texts there are for each time it stands there.

    Only words of ``most_bits`` or fewer are returned, which can be no more than 2 to that power, however large the input is. Values in
    credential contexts aren't counted, so that a password in many copies of a text does not pass for a word. Words that guessing
    tools try first cost no more than their rank there.
    """
    text = F.lower(F.regexp_replace(F.col(text_col), f"(?i){CONTEXT.pattern}", " "))
    word = F.regexp_extract_all(text, F.lit(rf"(?<![\p{{L}}\p{{N}}_])\p{{L}}{{3,{LONGEST_WORD}}}(?![\p{{L}}\p{{N}}_])"), F.lit(0))
    counts = docs.select(F.explode(word).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = RoundTables(docs.sparkSession, "word-costs").keep_fixed(counts, "counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") * F.lit(float(2**most_bits)) >= total).collect()
    costs = {r["word"]: log2(total / r["n"]) for r in common}
    return costs | {w: min(bits, costs.get(w, bits)) for w, bits in WORD_BITS.items()}


def guess_bits(value: str, words: Mapping[str, float] = WORD_BITS) -> float:
    """log2 of the guesses needed for ``value`` by its cheapest segmentation; 0 for an empty one. ``words`` holds the bits of each word.

    Time is linear in the length, so very long values are costed whole.
    """
    n = len(value)
    low = value.lower()
    plain = low.translate(LOOKALIKES) if len(low) == n else value
    low = low if len(low) == n else value
    brute = [_char_bits(c) for c in value]
    best = [0.0] + [inf] * n
    runs = [[0] * (n + 1) for _ in range(LONGEST_PERIOD + 1)]
    for period in range(1, LONGEST_PERIOD + 1):
        run = runs[period]
        for i in range(n - period - 1, -1, -1):
            run[i] = run[i + 1] + 1 if value[i] == value[i + period] else 0
    walks = [1] * (n + 1)
    for i in range(n - 2, -1, -1):
        walks[i] = walks[i + 1] + 1 if low[i : i + 2] in NEXT_KEYS else 1

    def reach(end: int, bits: float) -> None:
        if bits < best[end]:
            best[end] = bits

    for i in range(n):
        at = best[i]
        reach(i + 1, at + brute[i])
        at += SEGMENT_BITS
        for end in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            for form, extra in ((low[i:end], 0.0), (plain[i:end], 1.0)):
                if form in words:
                    reach(end, at + words[form] + extra + (value[i:end] != low[i:end]))
        if value[i].isdigit() and (found := DATE.match(value, i)):
            reach(found.end(), at + (YEAR_BITS if found.end() - i == 4 else DATE_BITS))
        if walks[i] >= 3:
            reach(i + walks[i], at + log2(37) + log2(walks[i]))
        for period in range(1, LONGEST_PERIOD + 1):
            times = runs[period][i] // period + 1
            if times * period >= 3 and times > 1:
                reach(i + times * period, at + sum(brute[i : i + period]) + log2(times))
    return best[n]


def find_spans(text: str, min_bits: float, words: Mapping[str, float] = WORD_BITS) -> list[tuple[str, int, int, float | None]]:
    """All spans as (kind, start, end, guess bits), by start and then in the order of ``KINDS``."""
    spans = [("hex", *m.span(), None) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    if ":" in text or "=" in text or " is " in text:
        spans += [("assign", *m.span(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
        for m in CONTEXT.finditer(text):
            if (bits := guess_bits(m[m.lastindex], words)) >= min_bits:
                spans.append(("password", *m.span(m.lastindex), bits))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPANS = "array<struct<kind: string, start: long, end: long, guess_bits: double>>"
SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guess_bits", pa.float64())])
)


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bits: float = 40.0, words: Mapping[str, float] = WORD_BITS
) -> DataFrame:
    """``doc_id`` and the ``spans`` of secrets in its whole text, one row per input row.

    Offsets count code points, the end exclusive. ``password`` spans cover the value alone and
    carry its guess cost, at least ``min_bits``; they may overlap spans of the other kinds. A
    NULL or empty text has no spans. ``words`` are the costs of words, as ``word_costs`` gives them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found = [
                [dict(zip(("kind", "start", "end", "guess_bits"), span)) for span in find_spans(text.as_py() or "", min_bits, known)]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPAN_TYPE)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, spans {SPANS}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many secrets of each fixed format it holds, and where all secrets stand."""
    docs = table(spark, data_dir, "documents")
    found = find_secrets(docs, words=word_costs(docs))
    spans = F.col("spans")
    counts = [_count(spans, kind) for kind in BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"] != "password")
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))

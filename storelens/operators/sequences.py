"""Patterns in the order of page types: sequences that many sessions share, and how far back a visitor's choice depends on the past.

Both work on session paths written as text, one letter for each page type. A path is built from stretches of a bounded
number of pages, so that no task collects a whole session, and equal texts are counted together at once: most
sessions share their path with many others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.urls import EXIT, OTHER_TYPE, PAGE_RULES
from storelens.operators.events import SESSION_KEYS
from storelens.operators.paths import PATH_SEPARATOR
from storelens.storage import RoundTables

TYPES = (*(name for name, _ in PAGE_RULES), OTHER_TYPE)
STRETCH = 1000
FAN_IN = 16
END = "."


def letters(types: Sequence[str]) -> str:
    return "".join(chr(ord("A") + i) for i in range(len(types)))


def type_names(text: Column, types: Sequence[str]) -> Column:
    """The page types that the letters of ``text`` stand for, joined with `` > ``."""
    names = F.array(*map(F.lit, types))
    each = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.get(names, F.ascii(F.substring(text, i, F.lit(1))) - ord("A")))
    return F.array_join(each, PATH_SEPARATOR)


def path_stretches(pages: DataFrame, types: Sequence[str] = TYPES, keys: Sequence[str] = SESSION_KEYS, size: int = STRETCH) -> DataFrame:
    """``stretch`` (from 0) and ``path``: the letters of up to ``size`` successive pages of a session."""
    letter = F.substring(F.lit(letters(types)), F.array_position(F.array(*map(F.lit, types)), F.col("page_type")).cast("int"), F.lit(1))
    rows = pages.select(*keys, F.floor((F.col("position") - 1) / size).alias("stretch"), F.struct("position", letter.alias("letter")).alias("page"))
    rows = rows.groupBy(*keys, "stretch").agg(F.array_sort(F.collect_list("page")).alias("pages"))
    return rows.select(*keys, "stretch", F.array_join("pages.letter", "").alias("path"))


def shorten(path: str, longest: int) -> str:
    """``path`` without the letters that no sequence of up to ``longest`` letters needs.

    A sequence is found in a path by taking the next fitting letter each time. ``steps`` is the smallest number of
    letters with which this search can end on a letter; ``least`` has the smallest since each letter was last seen.
    """
    least: dict[str, int] = dict.fromkeys(path, 0)
    kept = []
    for letter in path:
        steps = least[letter] + 1
        for other, n in least.items():
            if steps < n:
                least[other] = steps
        least[letter] = steps
        if steps <= longest:
            kept.append(letter)
    return "".join(kept)


def frequent_sequences(pages: DataFrame, share: float = 0.01, types: Sequence[str] = TYPES, keys: Sequence[str] = SESSION_KEYS, size: int = STRETCH) -> DataFrame:
    """Sequences of two or more page types that at least a ``share`` of all sessions contain, with other pages between them or not.

    Columns: ``path, length, sessions, share``. Sequences grow by one type a round (prefix projection): a row of the working
    table is a sequence and the rest of a path behind its first occurrence, with the number of sessions that have both.
    """
    tables = RoundTables(pages.sparkSession, "frequent-sequences")
    paths = tables.keep_fixed(path_stretches(pages, types, keys, size), "paths")
    total, stretches = paths.agg(F.count_if(F.col("stretch") == 0), F.max("stretch") + 1).first()
    least = max(1, math.ceil(Fraction(str(share)) * total))
    depths = paths.groupBy(*keys).agg(F.sum(F.char_length("path")).alias("depth")).groupBy("depth").agg(F.count(F.lit(1)).alias("n"))
    deeper = Window.partitionBy(F.lit(0)).orderBy(F.desc("depth"))
    # No sequence is longer than the path of enough sessions.
    longest = depths.withColumn("n", F.sum("n").over(deeper)).where(F.col("n") >= least).agg(F.max("depth")).first()[0] or 0

    @F.pandas_udf("string")
    def shortened(paths: pd.Series) -> pd.Series:
        return paths.map(lambda path: shorten(path, longest))

    short = F.when(F.char_length("path") > longest, shortened("path")).otherwise(F.col("path"))
    while stretches and stretches > 1:
        joined = F.array_join(F.array_sort(F.collect_list(F.struct("stretch", "path")))["path"], "").alias("path")
        paths = paths.withColumn("path", short).withColumn("group", F.floor(F.col("stretch") / FAN_IN))
        paths = paths.groupBy(*keys, "group").agg(joined).withColumnRenamed("group", "stretch")
        stretches = -(-stretches // FAN_IN)
    state = paths.select(F.lit("").alias("found"), short.alias("rest")).groupBy("found", "rest").agg(F.count(F.lit(1)).alias("n"))
    rounds = []
    for length in range(1, longest + 1):
        onward = state.select("found", "rest", "n", F.explode(F.split(F.lit(letters(types)), "")).alias("letter"))
        onward = onward.withColumn("at", F.expr("locate(letter, rest)")).where("at > 0")
        grown = onward.groupBy(F.concat("found", "letter").alias("found"), F.expr("substring(rest, at + 1)").alias("rest")).agg(F.sum("n").alias("n"))
        grown = tables.keep(grown)
        frequent = tables.keep_fixed(grown.groupBy("found").agg(F.sum("n").alias("sessions")).where(F.col("sessions") >= least), f"length-{length}")
        if frequent.isEmpty():
            break
        rounds.append(frequent)
        state = grown.where("rest != ''").join(frequent, "found", "left_semi")
    found = reduce(DataFrame.unionByName, rounds[1:]) if rounds[1:] else paths.sparkSession.createDataFrame([], "found string, sessions long")
    return found.select(
        type_names(F.col("found"), types).alias("path"), F.char_length("found").cast("long").alias("length"), "sessions", (F.col("sessions") / F.lit(total)).alias("share")
    )


def counted_moves(paths: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    """``past, onward, n``: up to ``reach`` letters that end with the page moved from, and the letter moved to (``.`` at the end)."""
    order = Window.partitionBy(*keys).orderBy("stretch")
    before = F.right(F.coalesce(F.lag("path").over(order), F.lit("")), F.lit(reach))
    after = F.coalesce(F.substring(F.lead("path").over(order), 1, 1), F.lit(END))
    texts = paths.select(before.alias("before"), F.concat("path", after).alias("path")).groupBy("before", "path").agg(F.count(F.lit(1)).alias("n"))
    places = texts.select(F.concat("before", "path").alias("text"), "n", F.explode(F.sequence(F.char_length("before") + 1, F.char_length("before") + F.char_length("path") - 1)).alias("at"))
    first = F.greatest(F.col("at") - reach + 1, F.lit(1))
    past, onward = F.substring(F.col("text"), first, F.col("at") - first + 1), F.substring(F.col("text"), F.col("at") + 1, F.lit(1))
    return places.groupBy(past.alias("past"), onward.alias("onward")).agg(F.sum("n").alias("n"))


def context_tree(pages: DataFrame, weight: float = 3.0, types: Sequence[str] = TYPES, keys: Sequence[str] = SESSION_KEYS, size: int = STRETCH, reach: int = 32) -> DataFrame:
    """Runs of page types after which visitors go on differently than after the same run without its oldest page.

    Columns: ``context, length, next_type, moves, share, parent_share, gain``. ``gain`` is the log-likelihood that a context adds to its
    parent's forecast. A context is kept if that exceeds ``weight`` times the logarithm of all moves, or if a longer kept one ends with it.

    Contexts grow by one page a round. The gain of every longer context is at most 1/e of a context's moves, and zero if they
    all go to one page type, so contexts that cannot lead to a kept one are not followed. ``reach`` is doubled if it is too short.
    """
    tables = RoundTables(pages.sparkSession, "context-tree")
    moves = tables.keep_fixed(counted_moves(path_stretches(pages, types, keys, max(size, reach)), keys, reach), "moves")
    total = moves.agg(F.sum("n")).first()[0] or 0
    least = weight * math.log(total) if total else 0.0
    parents = moves.groupBy("onward").agg(F.sum("n").alias("n")).select(F.lit("").alias("parent"), "onward", (F.col("n") / F.lit(total or 1)).alias("parent_share"))
    followed, rounds = moves.select(F.lit("").alias("parent")).distinct(), []
    own = Window.partitionBy("context")
    for length in range(1, reach + 1):
        rows = moves.where(F.char_length("past") >= length).withColumn("parent", F.right("past", F.lit(length - 1))).join(followed, "parent", "left_semi")
        rows = rows.groupBy(F.right("past", F.lit(length)).alias("context"), "parent", "onward").agg(F.sum("n").alias("n"))
        rows = rows.join(parents, ["parent", "onward"]).withColumn("all", F.sum("n").over(own)).withColumn("share", F.col("n") / F.col("all"))
        rows = rows.withColumn("gain", F.sum(F.col("n") * F.log(F.col("share") / F.col("parent_share"))).over(own))
        rows = tables.keep_fixed(rows.drop("parent"), f"length-{length}")
        rounds.append(rows)
        parents = rows.select(F.col("context").alias("parent"), "onward", F.col("share").alias("parent_share"))
        followed = rows.where((F.col("all") > math.e * least) & (F.col("share") < 1)).select(F.col("context").alias("parent")).distinct()
        if followed.isEmpty():
            break
    else:
        return context_tree(pages, weight, types, keys, size, reach * 2)
    found = reduce(DataFrame.unionByName, rounds)
    kept = found.where(F.col("gain") > least).select("context").distinct()
    endings = F.transform(F.sequence(F.lit(1), F.char_length("context")), lambda n: F.right(F.col("context"), n))
    kept = kept.select(F.explode(endings).alias("context")).distinct()
    return found.join(kept, "context", "left_semi").select(
        type_names(F.col("context"), types).alias("context"),
        F.char_length("context").cast("long").alias("length"),
        F.when(F.col("onward") == END, EXIT).otherwise(type_names(F.col("onward"), types)).alias("next_type"),
        F.col("n").alias("moves"),
        "share",
        "parent_share",
        "gain",
    )

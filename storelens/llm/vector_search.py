"""Exact nearest vectors by integer inner product, in tiles.

Queries are dealt into bands and all vectors into shards of bounded size. Every band meets every shard in
one tile: a matrix product, of which only each query's best scores leave the task. The lists of a query
are then merged as a tree, so that no task sees more than a few of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text import table

TILE = 16_384
STRIP = 512
FAN_IN = 16
LARGEST = 1 << 25


def scaled_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, vector``: each component times ``scale``, rounded down, kept within ``LARGEST`` so that scores fit 64 bits.

    Rows without an id and vectors that are NULL or hold a NULL or non-finite component are left out. Of
    several rows with one id, that with the smallest vector (compared component by component) counts.
    """
    whole = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("raw"))
    rows = rows.where(F.col("id").isNotNull() & F.col("raw").isNotNull()).where(whole)
    kept = F.transform("raw", lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return rows.select("id", kept.alias("vector")).groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def exact_type(queries: np.ndarray, others: np.ndarray) -> type:
    """The fastest number type in which every inner product is exact."""
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(others).max(initial=0)) * queries.shape[1]
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def best_of_strip(scores: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest scores, best first, ties to the smaller column; column ``own`` never counts."""
    keep = np.ones(scores.shape, bool)
    has_own = np.flatnonzero(own >= 0)
    keep[has_own, own[has_own]] = False
    size = scores.shape[1]
    if size > k + 1:
        # One more than k, since the own column may be among them; all scores tied with the last stay for now.
        keep &= scores >= np.partition(scores, size - k - 1, axis=1)[:, size - k - 1, None]
    rows, columns = np.nonzero(keep)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    places = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[places < k], columns[places < k]


def best_of_tile(queries: pa.Table, others: pa.Table, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per strip of queries: the row of each hit's query, the row of the vector found and the score. ``others`` are sorted by id."""
    left, right = (t["vector"].combine_chunks() for t in (queries, others))
    width = max(pc.max(pc.list_value_length(v)).as_py() or 0 for v in (left, right))
    left, right = matrix(left, width), matrix(right, width)
    kind = exact_type(left, right)
    left, right = left.astype(kind), right.astype(kind)
    own = pc.fill_null(pc.index_in(queries["id"], others["id"].combine_chunks()), -1).to_numpy()
    for at in range(0, len(left), STRIP):
        scores = left[at : at + STRIP] @ right.T
        rows, columns = best_of_strip(scores, own[at : at + STRIP], k)
        yield rows + at, columns, scores[rows, columns].astype(np.int64)


def exact_top_k(rows: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "id", vector_col: str = "vector", tile: int = TILE) -> DataFrame:
    """``query_id, rank, id, score``: for every query the ``k`` other rows with the highest inner product (all, if fewer).

    Components are scaled and rounded down first, see ``scaled_vectors``, which also says which rows take part.
    ``is_query`` is a condition on the column ``id``. Ties go to the smaller id. A vector that is shorter than another counts as
    filled up with zeros. Without queries or other rows the result is empty; further columns are ignored.
    """
    sizes = rows.select(F.col(id_col).alias("id")).agg(F.count("id"), F.count_if(is_query)).first()
    shards, bands = (max(1, -(-n // tile)) for n in sizes)
    vectors = scaled_vectors(rows, id_col, vector_col, scale)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = vectors.where(is_query).select("id", "vector", dealt(bands).alias("band"), every(shards).alias("shard"))
    others = vectors.select(F.col("id").alias("other_id"), F.col("vector").alias("other"), dealt(shards).alias("shard"), every(bands).alias("band"))
    kind = dict(vectors.dtypes)["id"]

    def run(key, band: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.select(["other_id", "other"]).rename_columns(["id", "vector"]).sort_by("id")
        parts = list(best_of_tile(band, shard, k)) if len(band) and len(shard) else []
        found, columns, scores = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
        starts = np.flatnonzero(np.diff(found, prepend=-1))
        hits = pa.StructArray.from_arrays([pa.array(-scores), shard["id"].combine_chunks().take(pa.array(columns))], ["below", "id"])
        top = pa.ListArray.from_arrays(pa.array(np.append(starts, len(found)), pa.int32()), hits)
        return pa.table({"query_id": band["id"].take(pa.array(found[starts])), "part": pa.repeat(key[1], len(starts)), "top": top})

    lists = (
        queries.groupBy("band", "shard")
        .cogroup(others.groupBy("band", "shard"))
        .applyInArrow(run, f"query_id {kind}, part int, top array<struct<below: bigint, id: {kind}>>")
    )
    best = F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top")
    while shards > 1:
        lists = lists.groupBy("query_id", F.floor(F.col("part") / FAN_IN).cast("int").alias("part")).agg(best)
        shards = -(-shards // FAN_IN)
    ranked = lists.select("query_id", F.posexplode("top").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.below")).alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    found = exact_top_k(table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, k=20, id_col="vec_id", vector_col="embedding")
    return found.withColumnRenamed("id", "vec_id")

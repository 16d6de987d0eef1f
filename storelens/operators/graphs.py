"""Graph analyses: identity components, PageRank over page paths, absorption in the page-type chain.

Iterative algorithms run as repeated joins and aggregations over DataFrames. Each round's
result is cut from its lineage in the session's shared checkpoint folder (a reliable
``checkpoint()``, or a written Parquet table where a round joins its input with itself), so
plans stay one round long and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.storage import RoundTables, checkpoint_root


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of that node's neighbourhood."""
    both = _both_ways(e)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = e.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = e.join(low, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(low.select("hi", F.col("m").alias("lo"))).distinct()


def star_components(links: DataFrame, job: str = "components", max_rounds: int = 200) -> DataFrame:
    """Connected components of a graph: (``node``, ``label``), the label being the smallest node.

    ``links`` has (``hi``, ``lo``) with ``hi > lo``, of any orderable type; nodes without a
    link are not listed. Alternating large-star and small-star rounds over the edge list
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) settle in
    O(log^2 n) rounds even on long chains in any id order. The graph has settled when it is
    a set of stars: every leaf has one centre and no centre is a leaf. The per-node ``min``
    aggregations combine map-side, and joins keyed by a centre that holds a large share of
    all nodes are split by adaptive skew handling. A graph that has not settled after
    ``max_rounds`` rounds raises instead of returning unfinished components.
    """
    rounds = RoundTables(links.sparkSession, job)
    g = rounds.keep(links.distinct())
    for _ in range(max_rounds):
        leaves = g.groupBy("hi").agg(F.count(F.lit(1)).alias("centres"))
        unsettled = leaves.where(F.col("centres") > 1).limit(1).count()
        if unsettled == 0:
            unsettled = g.select(F.col("lo").alias("hi")).join(leaves, "hi", "left_semi").limit(1).count()
        if unsettled == 0:
            break
        g = rounds.keep(_large_star(g))
        g = rounds.keep(_small_star(g))
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    return g.select(F.col("hi").alias("node"), F.col("lo").alias("label")).unionByName(
        g.select(F.col("lo").alias("node"), F.col("lo").alias("label")).distinct()
    )


def connected_identities(edges: DataFrame, browsers: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Components of the browser/customer graph, labelled by their smallest browser id.

    ``edges`` has (``b`` browser, ``c`` customer); ``browsers`` lists every browser ``b``.
    Every browser of a customer is first linked to that customer's smallest browser, which
    gives a browser graph with the same components and no more edges than links (no pairs
    within a customer are formed). Sizes and customer counts are joined to each other as
    one row per component before the browsers meet them, in a single join whose large
    components adaptive skew handling can split.
    """
    spark = edges.sparkSession
    links = RoundTables(spark, "identity-links").keep_fixed(edges.distinct(), "links")
    first = links.groupBy("c").agg(F.min("b").alias("m"))
    to_first = links.join(first, "c").where(F.col("b") != F.col("m")).select(F.col("b").alias("hi"), F.col("m").alias("lo"))
    components = star_components(to_first, "identity-components", max_rounds)
    labels = (
        browsers.distinct()
        .join(components.withColumnRenamed("node", "b"), "b", "left")
        .select("b", F.coalesce("label", "b").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("browsers"))
    customers = first.join(labels, F.col("m") == F.col("b")).groupBy("label").agg(F.count(F.lit(1)).alias("customer_ids"))
    per_component = sizes.join(customers, "label", "left")
    return labels.join(per_component, "label").select(
        F.col("b").alias("user_pseudo_id"),
        F.col("label").alias("identity_id"),
        "browsers",
        F.coalesce("customer_ids", F.lit(0)).cast("long").alias("customer_ids"),
    )


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_rounds: int = 400) -> DataFrame:
    """PageRank of ``nodes`` (column ``node``) over weighted ``edges`` (``src``, ``dst``, ``w``).

    A node without out-edges spreads its rank evenly over all nodes. Rounds stop when the
    largest change of any rank, relative to that rank, is below ``tol``; since each round
    shrinks the error by ``damping``, what remains is about ``tol * damping / (1 -
    damping)``. A round is one join of the transition table with the ranks, one sum per
    target and one join back onto the ranks, checkpointed to the shared folder so the plan
    stays one round long (the ranks never meet themselves in a join, so the size estimate a
    checkpoint keeps grows by a fixed factor per round, not by squaring). The row keeps its previous rank, so the change and the rank held
    by dangling nodes come from one aggregation without a shuffle, collected as two numbers.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    nodes = nodes.distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_wsum"))
    p = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_wsum")).alias("p")).checkpoint()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = (
        nodes.join(has_out, "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"))
        .checkpoint()
    )
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).collect()[0][0]
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        contrib = p.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("p") * F.col("rank")).alias("s")
        )
        nxt = (
            ranks.join(contrib, "node", "left")
            .select(
                "node",
                "has_out",
                (F.lit(base) + F.lit(damping) * (F.coalesce("s", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
                F.col("rank").alias("_prev"),
            )
            .checkpoint()
        )
        stats = nxt.agg(
            F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank")).alias("d"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).collect()[0]
        ranks = nxt.drop("_prev")
        dangling = stats["dangling"]
        if stats["d"] is not None and stats["d"] < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks did not converge within {max_rounds} rounds")


ABSORB_SCHEMA = T.StructType(
    [
        T.StructField("page_type", T.StringType()),
        T.StructField("reach_product", T.DoubleType()),
        T.StructField("expected_pages", T.DoubleType()),
    ]
)


def _solve_absorption(pdf: pd.DataFrame, target: str, exit_state: str) -> pd.DataFrame:
    types = sorted(set(pdf["from_type"]) | (set(pdf["to_type"]) - {exit_state}))
    transient = [t for t in types if t != target]
    idx = {t: i for i, t in enumerate(transient)}
    k = len(transient)
    q = np.zeros((k, k))
    r = np.zeros(k)
    totals = pdf.groupby("from_type")["moves"].sum()
    for row in pdf.itertuples(index=False):
        if row.from_type == target:
            continue
        i = idx[row.from_type]
        prob = row.moves / totals[row.from_type]
        if row.to_type == target:
            r[i] += prob
        elif row.to_type != exit_state:
            q[i, idx[row.to_type]] += prob
    out = {target: (1.0, 0.0)} if target in types else {}
    if k:
        a = np.eye(k) - q
        try:
            h = np.linalg.solve(a, r)
            steps = np.linalg.solve(a, np.ones(k)) - 1.0
            solved = True
        except np.linalg.LinAlgError:
            solved = False
        for t, i in idx.items():
            out[t] = (float(h[i]), float(steps[i])) if solved else (None, None)
    return pd.DataFrame(
        [(t, v[0], v[1]) for t, v in sorted(out.items())], columns=["page_type", "reach_product", "expected_pages"]
    )


def absorption(transitions: DataFrame, target: str = "PRODUCT", exit_state: str = "(exit)") -> DataFrame:
    """Probability of reaching ``target`` before exit, and expected further pages, per page type.

    ``transitions`` has (``from_type``, ``to_type``, ``moves``) summed over all sessions; it
    has at most (types x (types + 1)) rows, a bound fixed by the page-type rules, so the
    small linear system is solved in one pandas task.
    """
    return transitions.groupBy(F.lit(0).alias("_g")).applyInPandas(
        lambda pdf: _solve_absorption(pdf, target, exit_state), ABSORB_SCHEMA
    )

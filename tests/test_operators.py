"""Operators against brute-force versions on rows the tests build."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from storelens.operators.experiment import compare_variants
from storelens.operators.graphs import absorption, connected_identities, pagerank
from storelens.operators.quantiles import kth_smallest
from storelens.operators.running import running_count


def test_variant_comparison(spark):
    units = [("recommended", i < 200) for i in range(1000)] + [("popular", i < 250) for i in range(1000)]
    df = spark.createDataFrame(units, "variant string, converted boolean")
    rows = {r["variant"]: r for r in compare_variants(df).collect()}
    p = rows["popular"]
    assert math.isclose(p["diff"], 0.05) and math.isclose(p["lift"], 0.25)
    assert round(p["z"], 3) == 2.677
    assert rows["recommended"]["z"] is None and rows["recommended"]["lift"] is None


def test_variant_comparison_without_views(spark):
    df = spark.createDataFrame([("recommended", False), ("popular", False)], "variant string, converted boolean")
    p = [r for r in compare_variants(df).collect() if r["variant"] == "popular"][0]
    assert p["lift"] is None and p["z"] is None


def test_kth_smallest_matches_sorting(spark):
    rng = random.Random(3)
    rows = [("hot", round(rng.random() * 5, 6)) for _ in range(3000)]       # one group with most rows
    rows += [("hot", 2.5)] * 500                                                # many ties
    rows += [(g, round(rng.expovariate(0.2), 6)) for g in ("a", "b") for _ in range(150)]
    rows += [("one", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    ranks = pdf.groupby("g").size().reset_index(name="n")
    ranks["k"] = (ranks["n"] + 1) // 2
    got = kth_smallest(df, ["g"], "v", spark.createDataFrame(ranks[["g", "k"]])).collect()
    want = {g: sorted(pdf[pdf.g == g].v)[int(k) - 1] for g, k in zip(ranks.g, ranks.k)}
    assert {r["g"]: r["v"] for r in got} == want


def test_running_count_matches_cumsum(spark):
    rng = random.Random(5)
    t0 = datetime(2020, 11, 1)
    rows = []
    for u in ("hot", "x", "y"):
        n = 2000 if u == "hot" else 50
        for i in range(n):
            ts = t0 + timedelta(seconds=rng.randrange(0, 3 * 86400))
            rows.append((u, ts, i, rng.random() < 0.2))
    df = spark.createDataFrame(rows, "u string, ts timestamp, i long, m boolean")
    out = running_count(df, "u", "ts", [F.col("ts"), F.col("i")], F.col("m"), "c", bucket_seconds=600).toPandas()
    pdf = pd.DataFrame(rows, columns=["u", "ts", "i", "m"]).sort_values(["u", "ts", "i"])
    pdf["c"] = pdf.groupby("u")["m"].cumsum()
    merged = out.merge(pdf, on=["u", "i"], suffixes=("", "_want"))
    assert len(merged) == len(rows)
    assert (merged["c"] == merged["c_want"]).all()


def test_pagerank_matches_linear_solve(spark):
    edges = [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "a", 2), ("c", "c", 1), ("d", "a", 1)]
    nodes = ["a", "b", "c", "d", "e"]  # e has no moves at all
    e = spark.createDataFrame(edges, "src string, dst string, w long")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r["node"]: r["rank"] for r in pagerank(e, n).collect()}
    idx = {x: i for i, x in enumerate(nodes)}
    m = np.zeros((5, 5))
    for s, d, w in edges:
        m[idx[s], idx[d]] += w
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / 5)
    a = np.eye(5) - 0.85 * p.T
    want = np.linalg.solve(a, np.full(5, 0.15 / 5))
    for x in nodes:
        assert math.isclose(got[x], want[idx[x]], rel_tol=1e-6)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_identities_match_union_find(spark):
    rng = random.Random(9)
    browsers = [f"b{i:03d}" for i in range(120)]
    edges = [(rng.choice(browsers), f"c{rng.randrange(40)}") for _ in range(90)]
    edges += [("b000", "c0"), ("b119", "c0")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b, c in edges:
        parent[find(b)] = find(c)
    comp = {}
    for b in browsers:
        comp.setdefault(find(b), []).append(b)
    want = {b: min(comp[find(b)]) for b in browsers}
    e = spark.createDataFrame(edges, "b string, c string")
    bs = spark.createDataFrame([(b,) for b in browsers], "b string")
    got = connected_identities(e, bs).collect()
    assert {r["user_pseudo_id"]: r["identity_id"] for r in got} == want
    for r in got:
        assert r["browsers"] == len(comp[find(r["user_pseudo_id"])])


def test_identities_follow_a_long_chain(spark):
    # One component shaped as a single path of 400 browsers joined through shared customer
    # ids, in shuffled name order: one hop per round would need hundreds of rounds.
    rng = random.Random(4)
    browsers = [f"b{i:03d}" for i in range(400)]
    order = browsers[:]
    rng.shuffle(order)
    edges = []
    for i in range(len(order) - 1):
        edges += [(order[i], f"c{i}"), (order[i + 1], f"c{i}")]
    e = spark.createDataFrame(edges, "b string, c string")
    bs = spark.createDataFrame([(b,) for b in browsers] + [("solo",)], "b string")
    got = {r["user_pseudo_id"]: (r["identity_id"], r["browsers"], r["customer_ids"]) for r in connected_identities(e, bs, max_rounds=30).collect()}
    assert got.pop("solo") == ("solo", 1, 0)
    assert set(got.values()) == {("b000", 400, 399)}


def test_absorption_matches_manual_solution(spark):
    moves = [("HOME", "HOME", 2), ("HOME", "CATEGORY", 1), ("HOME", "(exit)", 1), ("CATEGORY", "PRODUCT", 1),
             ("CATEGORY", "(exit)", 1), ("PRODUCT", "(exit)", 3)]
    df = spark.createDataFrame(moves, "from_type string, to_type string, moves long")
    got = {r["page_type"]: (r["reach_product"], r["expected_pages"]) for r in absorption(df).collect()}
    # h_C = 1/2; h_H = 1/2 h_H + 1/4 h_C  =>  h_H = 1/4.  e_C = 0; e_H = 1/2 (1 + e_H) + 1/4 (1 + e_C) => e_H = 3/2.
    assert math.isclose(got["CATEGORY"][0], 0.5) and math.isclose(got["HOME"][0], 0.25)
    assert math.isclose(got["CATEGORY"][1], 0.0, abs_tol=1e-12) and math.isclose(got["HOME"][1], 1.5)
    assert got["PRODUCT"] == (1.0, 0.0)


def test_path_page_rank_job_matches_exact_solution(spark, sf001):
    from storelens.plans.graphs import path_page_rank
    from storelens.plans.navigation import page_sequence

    pages = page_sequence(spark, sf001).toPandas()
    pages = pages.sort_values(["user_pseudo_id", "ga_session_id", "position"])
    nodes = sorted(pages["page_path"].unique())
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for _, g in pages.groupby(["user_pseudo_id", "ga_session_id"]):
        seq = list(g["page_path"])
        for a, b in zip(seq, seq[1:]):
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    got = {r["page_path"]: (r["rank"], r["in_moves"]) for r in path_page_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for x in nodes:
        assert math.isclose(got[x][0], want[idx[x]], rel_tol=1e-6), x
        assert got[x][1] == int(w[:, idx[x]].sum())

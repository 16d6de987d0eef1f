"""Model jobs: labels against a brute-force computation, held-out quality, save and reload, cluster totals."""

import math
import os
import tempfile
from datetime import timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from storelens.functions.ordering import ORDER
from storelens.plans import common
from storelens.plans.models import (
    propensity_features,
    purchase_propensity_model,
    return_visit_features,
    session_path_clusters,
)


@pytest.fixture(params=["sf001", "odd"])
def export(request):
    return request.getfixturevalue(request.param)


def test_return_visit_labels_match_brute_force(spark, export):
    first_number = (F.min, F.when(F.col("ga_session_number").isNotNull(), F.struct(F.col(ORDER), F.col("ga_session_number"))))
    s = common.sessions(spark, export, steps=("session_start",), first_attrs=(), extra={"_gsn": first_number})
    s = s.where(F.col("reached_1")).select(
        "user_pseudo_id", "ga_session_id", F.col("_reach_1.ts").alias("start"), F.col("_gsn.ga_session_number").alias("n")
    ).toPandas()
    want = {}
    for user, g in s.groupby("user_pseudo_id"):
        g = g.sort_values(["start", "ga_session_id"])
        first = g.iloc[0]
        if first["n"] != 1:
            continue
        nxt = g.iloc[1]["start"] if len(g) > 1 else None
        want[(user, first["ga_session_id"])] = nxt is not None and (nxt - first["start"]) <= timedelta(days=7)
    got = {(r["user_pseudo_id"], r["ga_session_id"]): r["label"] for r in return_visit_features(spark, export).collect()}
    assert got == want


def test_busy_browsers_are_cut_to_two_sessions_before_the_shuffle(spark, sf0001):
    plan = return_visit_features(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_propensity_scores_held_out_sessions(spark, sf001):
    model_dir = os.path.join(tempfile.mkdtemp(prefix="propensity-"), "model")
    scored = purchase_propensity_model(spark, sf001, model_dir=model_dir)
    rows = scored.collect()
    feats = propensity_features(spark, sf001).where("start_date >= DATE'2020-12-07'")
    assert len(rows) == feats.count() > 0
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    # The saved pipeline reloads and gives the same scores.
    again = PipelineModel.load(model_dir).transform(feats).select(
        "user_pseudo_id", "ga_session_id", vector_to_array("probability")[1].alias("score")
    )
    want = {(r["user_pseudo_id"], r["ga_session_id"]): r["score"] for r in again.collect()}
    assert all(math.isclose(want[(r["user_pseudo_id"], r["ga_session_id"])], r["score"], rel_tol=1e-9) for r in rows)
    if any(r["label"] for r in rows) and not all(r["label"] for r in rows):
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(
            scored.withColumn("y", F.col("label").cast("double"))
        )
        assert auc > 0.55
        assert sum(r["score"] for r in rows) == pytest.approx(sum(r["label"] for r in rows), rel=0.25)


def test_clusters_cover_every_session_with_pages(spark, sf001):
    out = session_path_clusters(spark, sf001).collect()
    sessions = common.pages(spark, sf001).select("user_pseudo_id", "ga_session_id").distinct().count()
    assert sum(r["sessions"] for r in out) == sessions
    assert math.isclose(sum(r["share"] for r in out), 1.0, rel_tol=1e-9)
    assert len({r["cluster"] for r in out}) == len(out) <= 6

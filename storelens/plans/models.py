"""Model jobs with Spark ML: purchase propensity at landing, return visits of first-time
browsers, and navigation archetypes by clustering page-type paths.

Features are built with DataFrame aggregations; encoding, training and scoring are Spark
ML pipeline stages, so both run distributed and the fitted pipeline can be saved and
reloaded. Scores come from held-out sessions later than the training period.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.localtime import local_date, local_ts
from storelens.functions.ordering import ORDER
from storelens.operators.paths import session_paths
from storelens.plans import common
from storelens.storage import scratch_location

TRAIN_END = date(2020, 12, 6)
SCORE_START = date(2020, 12, 7)
PROPENSITY_CATEGORIES = ("landing_type", "device_category", "operating_system", "source", "medium", "start_hour")


def _classifier(categories, numeric=()) -> Pipeline:
    """Logistic regression on hashed features: no vocabulary of channels is gathered, and new channels need no rule."""
    hashed = FeatureHasher(inputCols=[*categories, *numeric], outputCol="features", numFeatures=1 << 14)
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, maxIter=50)
    return Pipeline(stages=[hashed, lr])


def _feature_table(spark: SparkSession, features: DataFrame, job: str) -> DataFrame:
    """Write the features once under the shared folder and read them back.

    Fitting passes over its input once per optimizer iteration,
    and scoring passes again; reading a written table keeps those passes from rebuilding
    sessions from the raw export each time, and a lost executor re-reads one file split.
    """
    path = f"{scratch_location(spark, job)}/features"
    features.write.parquet(path)
    return spark.read.parquet(path)


def propensity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Started sessions with what is known at landing, the purchase label and the start date."""
    first_number = (F.min, F.when(F.col("ga_session_number").isNotNull(), F.struct(F.col(ORDER), F.col("ga_session_number"))))
    s = common.sessions(
        spark, data_dir, steps=("session_start",), typed_landing=True,
        first_attrs=("device_category", "operating_system", "source", "medium"),
        extra={"_gsn": first_number, "_purchase": (F.max, F.col("event_name") == F.lit("purchase"))},
    ).where(F.col("reached_1"))
    start = F.col("_reach_1.ts")
    out = s.select(
        "user_pseudo_id", "ga_session_id",
        *[F.coalesce(F.col(c), F.lit("(null)")).alias(c) for c in PROPENSITY_CATEGORIES[:-1]],
        F.hour(local_ts(start)).cast("string").alias("start_hour"),
        (F.col("_gsn.ga_session_number") == 1).cast("double").alias("is_new"),
        local_date(start).alias("start_date"),
        F.col("_purchase").alias("label"),
    )
    return out.fillna({"is_new": 0.0}).withColumn("y", F.col("label").cast("double"))


def purchase_propensity_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit on sessions starting up to 2020-12-06, save the pipeline, score 2020-12-07..2020-12-20."""
    feats = _feature_table(spark, propensity_features(spark, data_dir), "purchase_propensity_features")
    train = feats.where(F.col("start_date") <= F.lit(TRAIN_END))
    test = feats.where(F.col("start_date") >= F.lit(SCORE_START))
    model = _classifier(PROPENSITY_CATEGORIES, ("is_new",)).fit(train)
    target = model_dir or scratch_location(spark, "purchase_propensity_model")
    model.write().overwrite().save(target)
    scored = PipelineModel.load(target).transform(test)
    return scored.select(
        "user_pseudo_id", "ga_session_id", vector_to_array("probability")[1].alias("score"), F.col("label")
    )


def return_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time browsers' first started session: behaviour features and whether the browser
    starts another session within seven days of it."""
    first_number = (F.min, F.when(F.col("ga_session_number").isNotNull(), F.struct(F.col(ORDER), F.col("ga_session_number"))))
    s = common.sessions(
        spark, data_dir, steps=("session_start",), typed_landing=True, first_attrs=("device_category", "source", "medium"),
        extra={"_gsn": first_number, "_cart": (F.max, F.col("event_name") == F.lit("add_to_cart"))},
    ).where(F.col("reached_1"))
    # Only the first two started sessions of a browser matter. The rank limit is applied before
    # the shuffle too, so a browser with a large share of all sessions sends two rows per task.
    in_order = Window.partitionBy("user_pseudo_id").orderBy("start", "ga_session_id")
    s = s.withColumn("start", F.col("_reach_1.ts")).withColumn("_place", F.row_number().over(in_order)).where(F.col("_place") <= 2)
    s = s.withColumn("_next", F.lead("start").over(in_order))
    first = s.where((F.col("_place") == 1) & (F.col("_gsn.ga_session_number") == 1))
    within = (F.unix_micros("_next") - F.unix_micros("start")) <= F.lit(7 * 86_400 * 1_000_000)
    paths = session_paths(common.pages(spark, data_dir))
    joined = first.join(paths.select("user_pseudo_id", "ga_session_id", "depth", "reached_product"),
                        ["user_pseudo_id", "ga_session_id"], "left")
    dur = (F.unix_micros("session_end_ts") - F.unix_micros("session_start_ts")) / F.lit(1e6)
    return joined.select(
        "user_pseudo_id", "ga_session_id",
        *[F.coalesce(F.col(c), F.lit("(null)")).alias(c) for c in ("landing_type", "device_category", "source", "medium")],
        F.log1p(F.coalesce("depth", F.lit(0)).cast("double")).alias("log_depth"),
        F.coalesce(F.col("reached_product").cast("double"), F.lit(0.0)).alias("saw_product"),
        F.col("_cart").cast("double").alias("carted"),
        F.log1p(dur).alias("log_duration"),
        local_date("start").alias("start_date"),
        F.coalesce(within, F.lit(False)).alias("label"),
    ).withColumn("y", F.col("label").cast("double"))


def return_visit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score first-time browsers of 2020-12-01..2020-12-13 (seven days observable) after fitting on earlier ones.

    Training ends on 2020-11-23, so that its seven-day labels are known before the scored period begins.
    """
    feats = _feature_table(spark, return_visit_features(spark, data_dir), "return_visit_features")
    train = feats.where(F.col("start_date") <= F.lit(date(2020, 11, 23)))
    test = feats.where((F.col("start_date") >= F.lit(date(2020, 12, 1))) & (F.col("start_date") <= F.lit(date(2020, 12, 13))))
    cats = ("landing_type", "device_category", "source", "medium")
    model = _classifier(cats, ("log_depth", "saw_product", "carted", "log_duration")).fit(train)
    return model.transform(test).select(
        "user_pseudo_id", "ga_session_id", vector_to_array("probability")[1].alias("score"), "label"
    )


TYPES = ("HOME", "CATEGORY", "PRODUCT", "SEARCH", "CHECKOUT", "OTHER")


def session_path_clusters(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 11) -> DataFrame:
    """Navigation archetypes: k-means over each session's page-type mix, depth and repetition.

    One row per cluster: sessions, share, mean depth, page-type shares, repeat share,
    product reach and the most common opening path.
    """
    pages = common.pages(spark, data_dir)
    per = pages.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.max("depth").alias("depth"),
        F.first("opening_path", ignorenulls=True).alias("opening_path"),
        *[F.avg((F.col("page_type") == F.lit(t)).cast("double")).alias(f"share_{t.lower()}") for t in TYPES],
        F.avg(F.when(F.col("next_type") != F.lit("(exit)"), (F.col("page_type") == F.col("next_type")).cast("double"))).alias(
            "repeat_share"
        ),
    ).fillna({"repeat_share": 0.0})
    per = _feature_table(spark, per.withColumn("log_depth", F.log1p(F.col("depth").cast("double"))), "session_path_features")
    cols = ["log_depth", "repeat_share", *[f"share_{t.lower()}" for t in TYPES]]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    assigned = pipe.fit(per).transform(per)
    stats = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("depth").alias("mean_depth"),
        *[F.avg(f"share_{t.lower()}").alias(f"{t.lower()}_share") for t in TYPES],
        F.avg("repeat_share").alias("repeat_share"),
        F.avg((F.col("share_product") > 0).cast("double")).alias("product_reach"),
    )
    paths = assigned.groupBy("cluster", "opening_path").agg(F.count(F.lit(1)).alias("n"))
    top = paths.withColumn("_r", F.row_number().over(Window.partitionBy("cluster").orderBy(F.col("n").desc(), "opening_path")))
    top = top.where(F.col("_r") == 1).select("cluster", F.col("opening_path").alias("top_opening_path"))
    out = stats.join(top, "cluster", "left")
    return out.withColumn("share", F.col("sessions") / F.sum("sessions").over(Window.partitionBy(F.lit(0)))).withColumn(
        "cluster", F.col("cluster").cast("long")
    )

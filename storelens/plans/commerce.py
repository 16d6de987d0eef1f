"""Commerce jobs: transactions, revenue by channel, the product funnel, category rollup,
daily traffic KPIs and revenue per weekly acquisition cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.localtime import in_local_days, monday_of
from storelens.functions.rates import ratio
from storelens.operators import commerce as C
from storelens.operators.events import DEFAULT_WINDOW
from storelens.plans import common
from storelens.plans.retention import weekly_range_retention, session_starts
from storelens.sources.export import read_table


def purchase_transactions(spark: SparkSession, data_dir: str, window=DEFAULT_WINDOW) -> DataFrame:
    """One row per transaction id, from its earliest purchase row, kept when that row is in the period.

    Purchases are collapsed over the whole export first, so a reload inside the period of
    a purchase made before it does not count as a new transaction.
    """
    purchases = common.events(spark, data_dir, distinct=True, window=None, names=["purchase"])
    tx = C.purchase_transactions(purchases)
    return tx.where(in_local_days("first_purchase_ts", window[0], window[1]))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, revenue and purchasing users per first-touch source and medium."""
    return C.revenue_by_channel(purchase_transactions(spark, data_dir))


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: list impressions, detail views, cart adds, purchased quantity and revenue."""
    ev = common.events(spark, data_dir, distinct=True, names=list(C.ITEM_EVENTS))
    return C.item_funnel(C.item_entries(ev), read_table(spark, data_dir, "product_catalog"))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product funnel rolled up to catalog category ('(unknown)' when not in the catalog)."""
    return C.category_performance(item_funnel(spark, data_dir))


def daily_traffic_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day: users, sessions, started, product-view and purchasing sessions, transactions, revenue.

    Sessions are first reduced to one row per (day, session) with flags, so only the
    distinct-user count needs a distinct aggregation.
    """
    ev = common.events(spark, data_dir, distinct=False)
    name = F.col("event_name")
    per = ev.groupBy("local_date", "user_pseudo_id", "ga_session_id").agg(
        F.max(name == F.lit("session_start")).alias("s"),
        F.max(name == F.lit("view_item")).alias("v"),
        F.max(name == F.lit("purchase")).alias("p"),
    )
    days = per.groupBy("local_date").agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("s").alias("started_sessions"),
        F.count_if("v").alias("view_sessions"),
        F.count_if("p").alias("purchase_sessions"),
    )
    purchases = ev.where((name == F.lit("purchase")) & C.valid_transaction())
    firsts = purchases.groupBy("transaction_id").agg(
        F.min(F.struct(*C.earliest_row_key(), F.col("local_date"), F.col("revenue_usd"))).alias("_f")
    )
    tx = firsts.groupBy(F.col("_f.local_date").alias("local_date")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("_f.revenue_usd").alias("revenue_usd")
    )
    out = days.join(tx, "local_date", "left")
    return out.select(
        "local_date", "users", "sessions", "started_sessions", "view_sessions", "purchase_sessions",
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"),
    )


def weekly_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per weekly acquisition cohort and later week, with cumulative revenue per cohort user."""
    grid = weekly_range_retention(spark, data_dir).select("cohort", "period", "cohort_users")
    cohorts = session_starts(spark, data_dir).groupBy("user_pseudo_id").agg(
        F.min(monday_of(F.col("local_date"))).alias("cohort")
    )
    tx = purchase_transactions(spark, data_dir).select("user_pseudo_id", "local_date", "revenue_usd")
    tx = tx.join(cohorts, "user_pseudo_id").withColumn(
        "period", (F.datediff(monday_of(F.col("local_date")), F.col("cohort")) / 7).cast("long")
    )
    cells = tx.groupBy("cohort", "period").agg(
        F.count_distinct("user_pseudo_id").alias("purchasers"), F.sum("revenue_usd").alias("revenue_usd")
    )
    out = grid.join(cells, ["cohort", "period"], "left").select(
        "cohort", "period", "cohort_users",
        F.coalesce("purchasers", F.lit(0)).cast("long").alias("purchasers"),
        F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"),
    )
    w = Window.partitionBy("cohort").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("cumulative_revenue_per_user", ratio(F.sum("revenue_usd").over(w), F.col("cohort_users")))

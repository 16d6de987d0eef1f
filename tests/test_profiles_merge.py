"""The profile store gives the same tables whatever the order of batches, and when a batch repeats."""

from pyspark.sql import functions as F

from storelens.operators.profiles import latest_profiles, profile_history
from storelens.plans.profiles import store_snapshots, stored_history, stored_profiles
from storelens.sources.export import GA_USERS, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_order_and_repeats(spark, sf001, scratch):
    users = read_table(spark, sf001, "ga_users")
    dates = sorted(r[0] for r in users.select("last_updated_date").distinct().collect())
    groups = [dates[i::3] for i in range(3)]
    batches = [users.where(F.col("last_updated_date").isin(g)) for g in groups]
    want_latest = _rows(latest_profiles(users))
    want_history = _rows(profile_history(users))
    for k, order in enumerate(([0, 1, 2], [2, 0, 1, 2])):
        root = f"{scratch}/store{k}"
        for i in order:
            store_snapshots(batches[i], root, f"part-{i}")
        assert _rows(stored_profiles(spark, root)) == want_latest
        assert _rows(stored_history(spark, root)) == want_history


def test_known_values_win_ties(spark):
    """Two made-up snapshots that differ only in what they know of the place: NULL comes last."""
    rows = [{"user_pseudo_id": "u", "last_updated_date": "20201105", "geo": {"country": c, "city": t}, "audiences": []} for c, t in ((None, "A"), ("Chile", None), ("Chile", "B"))]
    found = latest_profiles(spark.createDataFrame(rows, GA_USERS)).first()
    assert (found["country"], found["city"], found["snapshots"]) == ("Chile", "B", 3)

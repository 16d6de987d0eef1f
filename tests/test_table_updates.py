"""Table updates that are stopped at any moment and run again lose and double nothing."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from storelens.operators.profiles import latest_profiles, profile_history
from storelens.plans.ingest import ingest_daily_export, refresh_daily_export, refreshed_events, refreshed_quarantine
from storelens.plans.profiles import store_snapshots, stored_history, stored_profiles
from storelens.sources.export import read_table
from storelens.streaming import jobs
from storelens.streaming.batches import good_events, read_batches, split_export, write_batch
from tests.rows import T0, event, frame


class Stopped(Exception):
    pass


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _stop_at(monkeypatch, write, after):
    """Make the given write of a table (counted from 1) raise, before or after it takes effect."""
    real, seen = DataFrameWriter.parquet, []

    def parquet(self, path, *args, **options):
        seen.append(path)
        if len(seen) == write and not after:
            raise Stopped
        real(self, path, *args, **options)
        if len(seen) == write:
            raise Stopped

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)


@pytest.mark.parametrize("write, after", [(1, False), (1, True), (2, False), (2, True), (4, False), (4, True), (5, False)])
def test_refresh_survives_a_stop(spark, sf0001, scratch, monkeypatch, write, after):
    raw = read_table(spark, sf0001, "ga_events")
    dates = sorted(r[0] for r in raw.select("event_date").distinct().collect())
    landing, root = f"{scratch}/landing", f"{scratch}/table"
    halves = (raw.where(F.col("event_date") < dates[len(dates) // 2]), raw.where(F.col("event_date") >= dates[len(dates) // 2]))
    halves[0].write.parquet(f"{landing}/first")
    refresh_daily_export(spark, landing, root)
    halves[1].write.parquet(f"{landing}/second")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        _stop_at(patch, write, after)
        refresh_daily_export(spark, landing, root)
    refresh_daily_export(spark, landing, root)
    assert refresh_daily_export(spark, landing, root) == []
    assert _rows(refreshed_events(spark, root)) == _rows(ingest_daily_export(spark, sf0001))
    bad = split_export(raw.dropDuplicates())[1].drop("_row_id")
    assert refreshed_quarantine(spark, root).count() == bad.count()


def test_refresh_writes_only_touched_dates(spark, scratch):
    """A made-up late event rewrites its own date; the file of another date stays."""
    landing, root = f"{scratch}/landing", f"{scratch}/table"
    frame(spark, [event("u", 1, "page_view", T0), event("u", 1, "page_view", T0 + timedelta(days=1))]).write.parquet(f"{landing}/a")
    refresh_daily_export(spark, landing, root)
    before = set(refreshed_events(spark, root).inputFiles())
    frame(spark, [event("v", 1, "page_view", T0), event("v", None, "page_view", T0)]).write.parquet(f"{landing}/b")
    refresh_daily_export(spark, landing, root)
    after = set(refreshed_events(spark, root).inputFiles())
    assert [f for f in before & after if "local_date=2020-11-03" in f] and not [f for f in before & after if "local_date=2020-11-02" in f]
    assert refreshed_events(spark, root).count() == 3 and refreshed_quarantine(spark, root).count() == 1


def test_profile_store_survives_a_stop(spark, sf0001, scratch, monkeypatch):
    users = read_table(spark, sf0001, "ga_users")
    middle = sorted(r[0] for r in users.select("last_updated_date").distinct().collect())[5]
    store_snapshots(users.where(F.col("last_updated_date") < middle), scratch, "first")
    rest = users.where(F.col("last_updated_date") >= middle)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        _stop_at(patch, 1, True)
        store_snapshots(rest, scratch, "second")
    store_snapshots(rest, scratch, "second")
    for stored, build in ((stored_profiles, latest_profiles), (stored_history, profile_history)):
        assert _rows(stored(spark, scratch)) == _rows(build(users))


def test_a_batch_writes_its_own_rows_only(spark, scratch):
    """A replayed batch replaces itself, and rows that another one brought before count once."""
    rows = [event(f"u{i}", i, "page_view", T0) for i in range(4)]
    for number, part in ((0, rows[:2]), (1, rows[1:]), (1, rows[1:]), (2, [])):
        write_batch(frame(spark, part), scratch, number, good_events)
        assert spark.read.parquet(f"{scratch}/batch={number}").count() == len(part)
    assert sorted(r["user_pseudo_id"] for r in read_batches(spark, scratch, good_events).collect()) == ["u0", "u1", "u2", "u3"]


def test_streams_accept_a_first_batch_without_their_events(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "ga_events")
    raw.where("event_name = 'page_view'").limit(50).write.parquet(f"{scratch}/landing/views")
    streams = (
        (jobs.stream_revenue_per_hour, jobs.revenue_per_hour_result),
        (jobs.stream_daily_funnel, jobs.daily_funnel_result),
    )
    for stream, result in streams:
        stream(spark, f"{scratch}/landing", f"{scratch}/{stream.__name__}", f"{scratch}/checkpoint-{stream.__name__}")
        assert result(spark, f"{scratch}/{stream.__name__}").count() == 0
    raw.write.parquet(f"{scratch}/landing/all")
    for stream, result in streams:
        stream(spark, f"{scratch}/landing", f"{scratch}/{stream.__name__}", f"{scratch}/checkpoint-{stream.__name__}")
        assert result(spark, f"{scratch}/{stream.__name__}").count() > 0


def test_hourly_users_are_ready_after_every_batch(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "ga_events")
    cut = raw.agg(F.percentile_approx(F.unix_micros("event_timestamp"), 0.5)).first()[0]
    seen = []
    for name, part in (("a", F.unix_micros("event_timestamp") < cut), ("b", F.unix_micros("event_timestamp") >= cut)):
        raw.where(part).write.parquet(f"{scratch}/landing/{name}")
        jobs.stream_active_users_hourly(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint")
        seen.append(jobs.active_users_result(spark, f"{scratch}/table").agg(F.sum("events")).first()[0])
    rows = raw.where("user_pseudo_id IS NOT NULL").dropDuplicates()
    assert 0 < seen[0] < seen[1] == rows.count()

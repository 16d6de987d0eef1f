"""The family of daily tables: only the tables of the range are opened, and every file of them is checked. Browsers and events are made up."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from storelens.operators.running import event_sequence
from storelens.plans.ingest import ingest_daily_export, period_events
from storelens.sources.daily_tables import read_daily_tables, tables_in_range
from storelens.sources.export import SchemaMismatch
from tests.rows import T0, event, frame

FIRST = date(2020, 11, 2)


@pytest.fixture
def folder(spark, tmp_path):
    """One table a day for ten days; each day's event arrives two days late."""
    for day in range(10):
        rows = [event(f"u{day}", day, "page_view", T0 + timedelta(days=day - 2))] * 2
        frame(spark, rows).coalesce(1).write.parquet(str(tmp_path / f"events_{FIRST + timedelta(days=day):%Y%m%d}"))
    (tmp_path / "events_intraday_20201103").mkdir()
    return tmp_path


def _names(spark, folder, *days):
    return [p.rsplit("/", 1)[1] for p in tables_in_range(spark, str(folder), *days)]


def test_tables_with_a_margin(spark, folder):
    assert _names(spark, folder, "2020-11-05", "2020-11-06") == [f"events_202011{d:02d}" for d in range(4, 10)]


def test_only_tables_of_the_range_are_opened(spark, folder):
    """A table outside the range may even be broken."""
    broken = folder / "events_20201101"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("not a table")
    found = read_daily_tables(spark, str(folder), "2020-11-05", "2020-11-06")
    assert {p.split("/events_")[1][:8] for p in found.inputFiles()} == {f"202011{d:02d}" for d in range(4, 10)}
    rows = period_events(spark, str(folder), "2020-11-05", "2020-11-06").collect()
    assert sorted((r["user_pseudo_id"], str(r["local_date"])) for r in rows) == [("u5", "2020-11-05")] * 2 + [("u6", "2020-11-06")] * 2
    with pytest.raises(FileNotFoundError):
        read_daily_tables(spark, str(folder), "2021-05-01", "2021-05-02")


@pytest.mark.parametrize("change, column", [
    (lambda df: df.drop("user_id"), "user_id"),
    (lambda df: df.withColumn("batch_page_id", F.col("batch_page_id").cast("string")), "batch_page_id"),
    (lambda df: df.withColumn("geo", F.struct("geo.city")), "geo"),
], ids=["missing", "other type", "other fields"])
def test_one_wrong_file_fails(spark, folder, change, column):
    """A second file of an otherwise right table is named, with its column."""
    change(frame(spark, [event("u", 1, "page_view", T0)])).write.mode("append").parquet(str(folder / "events_20201106"))
    with pytest.raises(SchemaMismatch, match=rf"events_20201106/.*{column}"):
        read_daily_tables(spark, str(folder), "2020-11-05", "2020-11-06")


def test_ingest_checks_every_file(spark, tmp_path):
    target = str(tmp_path / "ga_events.parquet")
    good = frame(spark, [event("u", 1, "page_view", T0)])
    good.write.parquet(target)
    good.drop("user_id").write.mode("append").parquet(target)
    with pytest.raises(SchemaMismatch, match="missing column user_id"):
        ingest_daily_export(spark, str(tmp_path))


@pytest.mark.parametrize("bucket_seconds", [1, 3600])
def test_events_of_one_instant(spark, bucket_seconds):
    """Funnel events first, then others by name, then by URL; the index of the event within its page plays no part."""
    names = ["page_view", "purchase", "add_to_cart", "scroll", "view_item", "session_start"]
    rows = [event("u", 1, n, T0, url="https://a", idx=i) for i, n in enumerate(names)]
    rows += [event("u", 1, "scroll", T0), event("u", 1, "scroll", T0, url="https://A"), event("u", None, "zoom", T0 - timedelta(seconds=1))]
    rows += [rows[0], event(None, 1, "scroll", T0)]
    found = event_sequence(frame(spark, rows), bucket_seconds=bucket_seconds).orderBy("event_seq").collect()
    assert [(r["event_seq"], r["event_name"], r["page_location"]) for r in found] == [
        (1, "zoom", None), (2, "session_start", "https://a"), (3, "view_item", "https://a"), (4, "add_to_cart", "https://a"), (5, "purchase", "https://a"),
        (6, "page_view", "https://a"), (7, "scroll", "https://A"), (8, "scroll", "https://a"), (9, "scroll", None),
    ]

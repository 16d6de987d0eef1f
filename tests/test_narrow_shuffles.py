"""Jobs that count equal rows once send only the columns they need, and a fingerprint of the row, between tasks."""

import re

import pytest

from storelens.plans import audits, ingest, traffic
from storelens.streaming.batches import good_events, read_batches, write_batch
from tests.rows import T0, event, frame


@pytest.mark.parametrize(
    "job",
    [
        ingest.event_order_without_index,
        traffic.session_keys_from_markers,
        audits.event_quality_audit,
        ingest.ingest_daily_export,
    ],
)
def test_raw_rows_are_not_shuffled(spark, sf001, capsys, job):
    job(spark, sf001).explain("formatted")
    sent = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sent and not [columns for columns in sent if re.search(r"\b(geo|items|event_params)#", columns)]


def test_rows_for_a_partitioned_table_are_shuffled_once(spark, scratch, capsys):
    for batch in (1, 2):
        write_batch(frame(spark, [event("u", 1, "page_view", T0)]), f"{scratch}/arrived", batch, good_events, by="local_date")
    found = read_batches(spark, f"{scratch}/arrived", good_events, by="local_date")
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1 and found.count() == 1


def test_stored_rows_are_not_sorted_before_the_shuffle(spark, scratch, capsys):
    """A task that reads files would have to hold all their rows to find the few that are equal."""
    for batch in (1, 2):
        write_batch(frame(spark, [event("u", 1, "page_view", T0)]), f"{scratch}/arrived", batch, good_events)
    found = read_batches(spark, f"{scratch}/arrived", good_events)
    found.explain()
    above, below = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" in above and "Aggregate" not in below and "Sort" not in below
    assert found.count() == 1

"""The order of events within a session.

Events are ordered by ``event_timestamp``, then ``batch_event_index`` with NULLs last, then
``event_name``. The order key is a struct so it can be compared with ``<``/``>`` and used in
``min``/``max`` aggregates and window frames without a Python round trip.

A slice is the hour of the event. Work that follows the order within a session is done per session and slice
and then put together, so that a session with a large share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER = "_ord"
SLICE = "_slice"
SLICE_SECONDS = 3600


def event_order(ts: str = "event_timestamp", idx: str = "batch_event_index", name: str = "event_name") -> Column:
    return F.struct(
        F.col(ts).alias("ts"),
        F.col(idx).isNull().alias("idx_null"),
        F.col(idx).alias("idx"),
        F.col(name).alias("name"),
    )


def order_columns(ts: str = "event_timestamp", idx: str = "batch_event_index", name: str = "event_name") -> list[Column]:
    """The same order as sort expressions, for window ``orderBy``."""
    return [F.col(ts).asc(), F.col(idx).asc_nulls_last(), F.col(name).asc()]


def time_slice(ts: str | Column = "event_timestamp", seconds: int = SLICE_SECONDS) -> Column:
    """The number of the slice that an instant falls in; -1, before all others, if it is NULL."""
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)), F.lit(-1))

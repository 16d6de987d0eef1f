"""From raw export rows to the flat, session-keyed events every analysis reads.

A session is a ``(user_pseudo_id, ga_session_id)`` pair; ``ga_session_id`` is the int
parameter of that key. Rows lacking either id cannot be placed in a session and are left
out (the ingest job quarantines them instead).

Exact repeated rows of the export count once. Removing them is a full-row distinct, which
needs every raw column and one shuffle of the raw rows, so callers choose it per job:
analyses whose every aggregate is unchanged by exact copies (existence, first/last in
order, min/max, distinct counts) pass ``distinct=False`` and shuffle only the projected
columns; analyses that count events or number pages pass ``distinct=True``. Both give the
same answer; the flag only decides what the plan pays for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.localtime import ANALYSIS_END, ANALYSIS_START, STORE_TZ, in_local_days, local_date
from storelens.functions.params import int_param, string_param
from storelens.functions.ordering import ORDER, SLICE, event_order, time_slice

SESSION_KEYS = ("user_pseudo_id", "ga_session_id")
_SID = "_ga_session_id"
ROW_ID = "_row_id"
DEFAULT_WINDOW = (ANALYSIS_START, ANALYSIS_END)


def flat_columns(tz: str = STORE_TZ) -> dict[str, Column]:
    """Flat view of one export row. Unused columns are pruned by the optimizer."""
    return {
        "user_pseudo_id": F.col("user_pseudo_id"),
        "ga_session_id": int_param("ga_session_id"),
        "ga_session_number": int_param("ga_session_number"),
        "event_timestamp": F.col("event_timestamp"),
        "local_date": local_date("event_timestamp", tz),
        "event_date": F.col("event_date"),
        "event_name": F.col("event_name"),
        "batch_event_index": F.col("batch_event_index"),
        "batch_page_id": F.col("batch_page_id"),
        "page_location": string_param("page_location"),
        "search_term": string_param("search_term"),
        "engagement_msec": int_param("engagement_time_msec"),
        "param_source": string_param("source"),
        "param_medium": string_param("medium"),
        "has_param_source": F.exists(F.col("event_params"), lambda p: p["key"] == F.lit("source")),
        "source": F.col("traffic_source.source"),
        "medium": F.col("traffic_source.medium"),
        "device_category": F.col("device.category"),
        "operating_system": F.col("device.operating_system"),
        "country": F.col("geo.country"),
        "user_id": F.col("user_id"),
        "transaction_id": F.col("ecommerce.transaction_id"),
        "revenue_usd": F.col("ecommerce.purchase_revenue_in_usd"),
        "item_quantity": F.col("ecommerce.total_item_quantity"),
        "items": F.col("items"),
        ORDER: event_order(),
        SLICE: time_slice(),
    }


def session_events(
    raw: DataFrame,
    *,
    window: tuple | None = DEFAULT_WINDOW,
    tz: str = STORE_TZ,
    distinct: bool = True,
    names: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Flat events that belong to a session.

    ``window`` is an inclusive pair of local dates (None keeps every row). ``names``
    optionally keeps only some event names; it is a plain column predicate, so it and the
    time bounds are pushed into the Parquet scan. Filters run before the distinct, which
    is equivalent because they are row predicates. With ``distinct`` the rows are hash
    partitioned by session and time slice, which the distinct and the windows per slice share.
    """
    df = raw
    if names is not None:
        df = df.where(F.col("event_name").isin(list(names)))
    if window is not None:
        df = df.where(in_local_days("event_timestamp", window[0], window[1], tz))
    df = df.withColumn(_SID, int_param("ga_session_id"))
    df = df.where(F.col("user_pseudo_id").isNotNull() & F.col(_SID).isNotNull())
    if distinct:
        # The session id and the slice are functions of the row, so adding them leaves the distinct exact. Hash
        # partitioning by them satisfies the distinct's clustering on all columns and, after the projection
        # renames them, the windows per session and slice downstream: the raw rows are shuffled once.
        df = df.withColumn(SLICE, time_slice()).repartition("user_pseudo_id", _SID, SLICE).dropDuplicates()
    cols = flat_columns(tz)
    cols["ga_session_id"] = F.col(_SID)
    if distinct:
        cols[SLICE] = F.col(SLICE)
    wanted = list(cols) if columns is None else list(dict.fromkeys([*SESSION_KEYS, *columns, ORDER, SLICE]))
    return df.select(*[cols[c].alias(c) for c in wanted])


def row_fingerprint(df: DataFrame) -> DataFrame:
    """Add ``_row_id``: SHA-256 of the whole raw row, so copies delivered far apart are recognised.

    Timestamps are encoded as epoch microseconds so that sub-millisecond differences count.
    """
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "timestamp" else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.withColumn(ROW_ID, F.sha2(F.to_json(F.struct(*cols)), 256))

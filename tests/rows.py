"""Builders of small export rows for tests (made-up browsers, sessions and URLs)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from storelens.sources.export import GA_EVENTS

T0 = datetime(2020, 11, 2, 20, 0, tzinfo=timezone.utc)


def param(key, s=None, i=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "float_value": None, "double_value": None}}


def event(user, sid, name, ts, url=None, idx=None, source="src", medium="med", device="desktop", number=None,
          tid=None, revenue=None, items=None, extra=()):
    params = [] if sid is None else [param("ga_session_id", i=sid)]
    if number is not None:
        params.append(param("ga_session_number", i=number))
    if url is not None:
        params.append(param("page_location", s=url))
    params.extend(extra)
    local = ts.astimezone(timezone(timedelta(hours=-8)))
    return {
        "event_date": local.strftime("%Y%m%d"),
        "event_timestamp": ts,
        "event_name": name,
        "event_params": params,
        "batch_page_id": None,
        "batch_event_index": idx,
        "user_id": None,
        "user_pseudo_id": user,
        "user_first_touch_timestamp": None,
        "device": {"category": device, "operating_system": "os", "operating_system_version": None, "browser": None,
                   "language": None},
        "geo": {"continent": None, "country": "C", "region": None, "city": None},
        "traffic_source": {"name": None, "medium": medium, "source": source},
        "stream_id": "1",
        "platform": "WEB",
        "ecommerce": None if tid is None else {"transaction_id": tid, "purchase_revenue_in_usd": revenue,
                                               "total_item_quantity": 1, "unique_items": 1},
        "items": items or [],
    }


def frame(spark: SparkSession, rows):
    return spark.createDataFrame(rows, GA_EVENTS)


CODES = {
    "S": ("session_start", None),
    "H": ("page_view", "https://shop.example.com/"),
    "C": ("page_view", "https://shop.example.com/category/1"),
    "V": ("view_item", "https://shop.example.com/product/1"),
    "A": ("add_to_cart", "https://shop.example.com/cart"),
    "P": ("purchase", "https://shop.example.com/checkout"),
}


def session(user, sid, day_offset, codes, start=T0):
    """Events of one session, one minute apart, from a string of codes such as 'S H C V'."""
    out = []
    base = start + timedelta(days=day_offset)
    for k, code in enumerate(codes.split()):
        name, url = CODES[code]
        out.append(event(user, sid, name, base + timedelta(minutes=k), url=url, idx=k))
    return out

"""Shared inputs of the jobs: the export tables and the session tables derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storelens.functions.localtime import STORE_TZ
from storelens.operators.events import DEFAULT_WINDOW, session_events
from storelens.operators.landing import with_landing_type
from storelens.operators.paths import page_sequence
from storelens.operators.sessions import DEFAULT_STEPS, FIRST_EVENT_ATTRS, summarize_sessions
from storelens.sources.export import GA_EVENTS, read_table


def ga_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ga_events")


def empty_events(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], GA_EVENTS)


def events(
    spark: SparkSession,
    data_dir: str,
    *,
    distinct: bool,
    window=DEFAULT_WINDOW,
    names: Sequence[str] | None = None,
    tz: str = STORE_TZ,
) -> DataFrame:
    return session_events(ga_events(spark, data_dir), window=window, tz=tz, distinct=distinct, names=names)


def sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: Sequence[str] | None = DEFAULT_STEPS,
    first_attrs: Sequence[str] = FIRST_EVENT_ATTRS,
    window=DEFAULT_WINDOW,
    landing: bool = False,
    typed_landing: bool = False,
    extra=None,
    tz: str = STORE_TZ,
) -> DataFrame:
    """Per-session progress; exact copies do not change any of its aggregates, so no distinct.

    When nothing but step progress is asked for, only events named as steps can matter,
    so that name filter goes into the Parquet scan and the rest never reaches the shuffle.
    """
    only_steps = bool(steps) and not first_attrs and not (landing or typed_landing) and not extra
    names = list(dict.fromkeys(steps)) if only_steps else None
    ev = events(spark, data_dir, distinct=False, window=window, tz=tz, names=names)
    out = summarize_sessions(
        ev, steps=steps, first_attrs=first_attrs, tz=tz, landing=landing or typed_landing, extra=extra
    )
    return with_landing_type(out) if typed_landing else out


def pages(spark: SparkSession, data_dir: str, *, window=DEFAULT_WINDOW, tz: str = STORE_TZ) -> DataFrame:
    """The page table (one row per page view); pages are numbered, so exact copies are removed."""
    ev = session_events(ga_events(spark, data_dir), window=window, tz=tz, distinct=True, names=["page_view"])
    return page_sequence(ev)

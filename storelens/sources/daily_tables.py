"""The event export as it is delivered: a family of tables, one per local day, named ``events_YYYYMMDD``.

A table's name says which day it was exported for, so a range of days opens only its own tables. Events
reach the export up to a few days late, and a browser's clock can run a little ahead; the tables next to the
range are therefore read too, and rows are kept by the local date of their event time.
"""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from storelens import fs
from storelens.functions.localtime import STORE_TZ, as_date, in_local_days
from storelens.sources.export import check_files, read_path

DAILY_TABLE = re.compile(r"events_(\d{4})(\d{2})(\d{2})(\.parquet)?")
EARLY_DAYS = 1
LATE_DAYS = 3


def tables_in_range(spark: SparkSession, folder: str, first, last, early: int = EARLY_DAYS, late: int = LATE_DAYS) -> list[str]:
    """Paths of the daily tables dated from ``early`` days before ``first`` to ``late`` days after ``last``."""
    low, high = as_date(first) - timedelta(days=early), as_date(last) + timedelta(days=late)
    found = {name: DAILY_TABLE.fullmatch(name) for name in fs.list_names(spark, folder)}
    return [f"{folder}/{name}" for name, m in found.items() if m and low <= date(*map(int, m.groups()[:3])) <= high]


def read_daily_tables(spark: SparkSession, folder: str, first, last, tz: str = STORE_TZ, early: int = EARLY_DAYS, late: int = LATE_DAYS) -> DataFrame:
    """All raw events of the local days ``first`` to ``last``, repeated rows included.

    Every file of the tables that are read must have the declared columns and types; else SchemaMismatch
    names the table and the column. Without any table in the range this is an error too.
    """
    paths = tables_in_range(spark, folder, first, last, early, late)
    if not paths:
        raise FileNotFoundError(f"{folder} has no daily tables from {first} to {last}")
    check_files(spark, paths, "ga_events")
    return read_path(spark, paths, "ga_events", validate=False).where(in_local_days("event_timestamp", first, last, tz))

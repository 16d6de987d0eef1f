"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``sql/<query>.sql`` body is prefixed with the shared CTEs of ``sql/session_events.sql``
and reads the export tables registered as views under their table names. The SQL takes a
different route from the Spark plans where it can (successive joins on event numbers
instead of window chains), so that agreement is evidence rather than repetition.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "session_events"


def _read(name: str) -> str:
    return resources.files("storelens.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("storelens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] != PREFIX)


def reference_sql(name: str) -> str:
    body = _read(name).strip()
    if body.upper().startswith("STANDALONE"):
        return body.split("\n", 1)[1]
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return "WITH " + _read(PREFIX).strip() + joiner + body

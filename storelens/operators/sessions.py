"""Sessions: one row per (user_pseudo_id, ga_session_id) with times, flags and first-event attributes.

Ordered funnel progress needs the order of events. It is worked out per session and time slice: a table says,
for each number of steps that a session may have reached before the slice, which further steps it reaches in
it and when. The tables of a session are then applied one after the other. Events are shuffled once, by session
and slice, and one row per slice after that, so a session with a large share of all events is never one task.
All other columns are minima, maxima and counts, which Spark sums up before each shuffle. Attributes "of the
first event" are ``min(struct(order, ...))``, which is deterministic even when two events tie on the order key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.localtime import STORE_TZ, local_date
from storelens.functions.ordering import ORDER, SLICE, time_slice
from storelens.operators.events import SESSION_KEYS

DEFAULT_STEPS = ("session_start", "view_item", "add_to_cart", "purchase")
FIRST_EVENT_ATTRS = ("source", "medium", "device_category", "operating_system", "country")


def _reached(start: int, step: int) -> str:
    """Column of the order key at which ``step`` is reached in a slice by a session that comes with ``start`` steps."""
    return f"_from_{start}_to_{step}"


def _step_event(steps: Sequence[str], start: int, step: int) -> Column:
    """The order key of an event that reaches ``step``, NULL on all others: the step's own event, later than the step before it."""
    found = F.col("event_name") == F.lit(steps[step - 1])
    if step - start > 1:
        found = found & (F.col(ORDER) > F.col(_reached(start, step - 1)))
    return F.when(found, F.col(ORDER))


def _with_reached(events: DataFrame, steps: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Add the order keys of all steps but the last, which later steps are compared with. All windows share one sort."""
    w = Window.partitionBy(*keys, SLICE)
    for ahead in range(1, len(steps)):
        starts = range(len(steps) - ahead)
        events = events.withColumns({_reached(i, i + ahead): F.min(_step_event(steps, i, i + ahead)).over(w) for i in starts})
    return events


def _progress_table(steps: Sequence[str]) -> Column:
    """For every number of steps reached before a slice, the order keys of those reached in it."""
    n = len(steps)
    rows = [F.filter(F.array(*[F.col(_reached(i, k)) for k in range(i + 1, n + 1)]), lambda at: at.isNotNull()) for i in range(n)]
    return F.array(*rows, F.filter(rows[0], lambda at: F.lit(False)))


def summarize_sessions(
    events: DataFrame,
    *,
    steps: Sequence[str] | None = DEFAULT_STEPS,
    first_attrs: Sequence[str] = FIRST_EVENT_ATTRS,
    keys: Sequence[str] = SESSION_KEYS,
    tz: str = STORE_TZ,
    landing: bool = True,
    extra: dict[str, tuple[Callable, Column]] | None = None,
) -> DataFrame:
    """One row per session of ``events`` (flat events from ``session_events``).

    Columns: keys; ``has_start``; ``session_start_ts``/``session_end_ts`` (earliest and
    latest event time); ``local_date`` of the start; ``event_count``; ``page_views``;
    ``landing_page`` (page_location of the first event in order carrying one, '' counts);
    the first event's ``first_attrs``; and with ``steps``: ``reached_i`` flags plus
    ``_reach_i`` order keys (``_reach_i.ts`` is the time the step was reached).
    ``extra`` adds columns by name, each the ``F.min`` or ``F.max`` of an expression over the events.
    Unused columns are pruned from the plan by the optimizer.

    Step 1 is reached at the first event named ``steps[0]``; step k at the first event
    named ``steps[k-1]`` strictly later in order than the step k-1 event. So
    ``start, cart, view, cart`` reaches the cart step with its second cart event.
    """
    parts: dict[str, tuple[Callable, Column]] = {
        "has_start": (F.max, F.col("event_name") == F.lit("session_start")),
        "session_start_ts": (F.min, F.col("event_timestamp")),
        "session_end_ts": (F.max, F.col("event_timestamp")),
        "event_count": (F.sum, F.lit(1)),
        "page_views": (F.sum, (F.col("event_name") == F.lit("page_view")).cast("int")),
    }
    if landing:
        parts["_landing"] = (F.min, F.when(F.col("page_location").isNotNull(), F.struct(F.col(ORDER), F.col("page_location"))))
    if first_attrs:
        parts["_first"] = (F.min, F.struct(F.col(ORDER), *[F.col(a) for a in first_attrs]))
    extra = extra or {}
    parts |= extra
    n = len(steps) if steps else 0
    if n == 1:
        parts["_reach_1"] = (F.min, _step_event(steps, 0, 1))
    if n > 1:
        if SLICE not in events.columns:
            events = events.withColumn(SLICE, time_slice())
        last = [F.min(_step_event(steps, i, n)).alias(_reached(i, n)) for i in range(n)]
        known = [F.first(_reached(i, k)).alias(_reached(i, k)) for i in range(n) for k in range(i + 1, n)]
        sliced = _with_reached(events, steps, keys).groupBy(*keys, SLICE).agg(*[f(x).alias(name) for name, (f, x) in parts.items()], *known, *last)
        tables = F.array_sort(F.collect_list(F.struct(F.col(SLICE), _progress_table(steps).alias("table")))).alias("_tables")
        out = sliced.groupBy(*keys).agg(*[f(name).alias(name) for name, (f, _) in parts.items()], tables)
        none = F.filter(F.get(F.get("_tables", F.lit(0))["table"], F.lit(0)), lambda at: F.lit(False))
        reached = F.aggregate("_tables", none, lambda done, part: F.concat(done, F.get(part["table"], F.size(done))))
        out = out.withColumn("_reached", reached).withColumns({f"_reach_{i}": F.get("_reached", F.lit(i - 1)) for i in range(1, n + 1)})
    else:
        out = events.groupBy(*keys).agg(*[f(x).alias(name) for name, (f, x) in parts.items()])
    cols: list[Column] = [F.col(k) for k in keys] + [
        F.col("has_start"),
        F.col("session_start_ts"),
        F.col("session_end_ts"),
        local_date("session_start_ts", tz).alias("local_date"),
        F.col("event_count"),
        F.col("page_views"),
    ]
    if landing:
        cols.append(F.col("_landing.page_location").alias("landing_page"))
    cols += [F.col(f"_first.{a}").alias(a) for a in first_attrs]
    for i in range(1, n + 1):
        cols += [F.col(f"_reach_{i}"), F.col(f"_reach_{i}").isNotNull().alias(f"reached_{i}")]
    cols += [F.col(name) for name in extra]
    return out.select(*cols)


def step_presence(events: DataFrame, steps: Sequence[str], keys: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """Unordered progress: ``reached_k`` is true when the session has every step 1..k, in any order."""
    anys = [F.max(F.col("event_name") == F.lit(s)).alias(f"_any_{i}") for i, s in enumerate(steps, 1)]
    out = events.groupBy(*keys).agg(*anys)
    flags = []
    acc = None
    for i in range(1, len(steps) + 1):
        acc = F.col(f"_any_{i}") if acc is None else acc & F.col(f"_any_{i}")
        flags.append(acc.alias(f"reached_{i}"))
    return out.select(*[F.col(k) for k in keys], *flags)


def first_visits(sessions: DataFrame, user: str = "user_pseudo_id", session: str = "ga_session_id") -> DataFrame:
    """Each user's first started session: earliest first session_start, ties to the smaller session id.

    The rank limit is applied before the shuffle too, so a browser with very many sessions is not a hot spot.
    """
    in_order = Window.partitionBy(user).orderBy(F.col("_reach_1.ts"), session)
    started = sessions.where(F.col("reached_1"))
    return started.withColumn("_place", F.row_number().over(in_order)).where(F.col("_place") == 1).drop("_place")

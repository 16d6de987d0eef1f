"""Revenue credit for every channel that brings a browser back before it buys.

A browser's sessions form journeys that end in a sale or in none. The moves between their
channels make a Markov chain; a channel's removal effect is the share of sales that would
be lost if every visit to it ended the journey instead:

    removal effect(c) = P(a journey reaches c) * P(sale from c) / P(sale)

Both probabilities come from the expected visits between channels, the sum of all powers
of the move matrix. It is summed by doubling (n steps become 2n in one join), so the
number of joins grows with the logarithm of the journeys' length. Moves that stay on a channel
change neither probability and are left out, which keeps a browser that returns daily by
the same channel from slowing the sum down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.storage import RoundTables

TOLERANCE = 1e-12


def channel_moves(sessions: DataFrame) -> DataFrame:
    """``src, dst, n``: how often a session without a sale is followed by one of channel ``dst``.

    ``sessions`` has ``user_pseudo_id, ga_session_id, started, channel, sale``. The order is followed
    within each day, and then from day to day over one row per browser and day, so a browser
    that holds a large share of all sessions is spread over its days.
    """
    day = F.floor(F.unix_micros("started") / F.lit(86_400_000_000))
    rows = sessions.withColumn("day", day)
    within = Window.partitionBy("user_pseudo_id", "day").orderBy("started", "ga_session_id")
    inside = rows.withColumn("dst", F.lead("channel").over(within)).where(F.col("dst").isNotNull() & ~F.col("sale"))
    place = F.struct("started", "ga_session_id", "channel", "sale")
    days = rows.groupBy("user_pseudo_id", "day").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    onward = Window.partitionBy("user_pseudo_id").orderBy("day")
    between = days.withColumn("dst", F.lead("first.channel").over(onward)).where(F.col("dst").isNotNull() & ~F.col("last.sale"))
    moves = inside.select(F.col("channel").alias("src"), "dst").unionByName(between.select(F.col("last.channel").alias("src"), "dst"))
    return moves.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def expected_visits(steps: DataFrame, channels: DataFrame, tables: RoundTables) -> DataFrame:
    """``src, dst, visits``: expected visits to ``dst`` from ``src`` on, from the moves ``src, dst, p`` of an absorbing chain."""
    itself = channels.select(F.col("channel").alias("src"), F.col("channel").alias("dst"), F.lit(0.0).alias("p"), F.lit(1.0).alias("visits"))
    now = tables.keep(steps.select("src", "dst", "p", F.lit(0.0).alias("visits")).unionByName(itself))
    while (now.agg(F.sum("p")).first()[0] or 0.0) > TOLERANCE:
        ahead = now.where(F.col("p") > 0).select("src", F.col("dst").alias("via"), F.col("p").alias("reach"))
        then = now.withColumnRenamed("src", "via")
        further = ahead.join(then, "via").select("src", "dst", (F.col("reach") * F.col("p")).alias("p"), (F.col("reach") * F.col("visits")).alias("visits"))
        both = further.unionByName(now.withColumn("p", F.lit(0.0)))
        now = tables.keep(both.groupBy("src", "dst").agg(F.sum("p").alias("p"), F.sum("visits").alias("visits")))
    return now.select("src", "dst", "visits")


def removal_effects(sessions: DataFrame, tables: RoundTables) -> DataFrame:
    """``channel, sessions, sale_sessions, removal_effect`` from the sessions that :func:`channel_moves` describes.

    The effect is 0 for a channel that no sale can follow, and NULL if there is no sale at all.
    """
    moves = tables.keep_fixed(channel_moves(sessions), "moves")
    into = moves.groupBy(F.col("dst").alias("channel")).agg(F.sum("n").alias("followed"))
    own = moves.where(F.col("src") == F.col("dst")).select(F.col("src").alias("channel"), F.col("n").alias("stays"))
    totals = sessions.groupBy("channel").agg(F.count(F.lit(1)).alias("sessions"), F.count_if("sale").alias("sale_sessions"))
    totals = totals.join(into, "channel", "left").join(own, "channel", "left").select(
        "channel",
        "sessions",
        "sale_sessions",
        (F.col("sessions") - F.coalesce("followed", F.lit(0))).alias("starts"),
        (F.col("sessions") - F.coalesce("stays", F.lit(0))).alias("leaves"),
    )
    totals = tables.keep_fixed(totals, "channels")
    leaves = totals.select(F.col("channel").alias("src"), "leaves")
    steps = moves.where(F.col("src") != F.col("dst")).join(leaves, "src").select("src", "dst", (F.col("n") / F.col("leaves")).alias("p"))
    visits = expected_visits(steps, totals, tables)
    begin = totals.select(F.col("channel").alias("src"), "starts")
    reach = visits.join(begin, "src").groupBy(F.col("dst").alias("channel")).agg(
        (F.sum(F.col("starts") * F.col("visits")) / F.max(F.when(F.col("src") == F.col("dst"), F.col("visits")))).alias("reached")
    )
    sold = totals.select(F.col("channel").alias("dst"), (F.col("sale_sessions") / F.col("leaves")).alias("sells"))
    value = visits.join(sold, "dst").groupBy(F.col("src").alias("channel")).agg(F.sum(F.col("visits") * F.col("sells")).alias("sale"))
    sales = float(totals.agg(F.sum("sale_sessions")).first()[0] or 0)
    effect = F.try_divide(F.col("reached") * F.col("sale"), F.lit(sales))
    return totals.join(reach, "channel").join(value, "channel").select("channel", "sessions", "sale_sessions", effect.alias("removal_effect"))

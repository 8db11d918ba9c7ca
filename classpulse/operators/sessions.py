"""Usage sessions from event logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _numbered(rows: DataFrame, within: Window, first: str, last: Column, gap: Column) -> DataFrame:
    """Number the sessions of ordered rows: a new one begins where ``first`` is more than ``gap`` after all before it."""
    new = F.coalesce(F.col(first) > F.lag(last).over(within) + gap, F.lit(False))
    return rows.withColumn("new", new.cast("int")).withColumn("session", F.sum("new").over(within)).drop("new")


def usage_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user over all apps: ``userid, session_start, session_end, seconds, events, apps``.

    ``events`` has ``userid, appkey, op, event_time``. An event more than
    ``gap_minutes`` after the one before it starts a new session. ``events``
    counts the distinct events of a session and ``apps`` its distinct app keys,
    so repeated rows change nothing. Rows without ``userid`` or ``event_time``
    are left out.

    The events of an hour are joined first, then the pieces of all hours. An
    hour gives few pieces, however many events it has, so a user with very many
    events is spread over as many groups as there are hours.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    known = events.where("userid IS NOT NULL AND event_time IS NOT NULL").select(
        "userid", F.to_date("event_time").alias("day"), F.hour("event_time").alias("hour"), "appkey", "op", "event_time"
    )
    # Sent to the hour's task once; the steps up to the pieces need no other shuffle.
    once = known.repartition("userid", "day", "hour").distinct()
    hour = Window.partitionBy("userid", "day", "hour").orderBy("event_time")
    pieces = (
        _numbered(once, hour, "event_time", F.col("event_time"), gap)
        .groupBy("userid", "day", "hour", "session")
        .agg(
            F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("events"),
            F.collect_set("appkey").alias("apps"),
        )
        .drop("day", "hour", "session")
    )
    return (
        _numbered(pieces, Window.partitionBy("userid").orderBy("first"), "first", F.col("last"), gap)
        .groupBy("userid", "session")
        .agg(
            F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"),
            F.size(F.array_distinct(F.flatten(F.collect_list("apps")))).cast("bigint").alias("apps"),
        )
        .select(
            "userid", "session_start", "session_end",
            (F.expr("timestampdiff(MICROSECOND, session_start, session_end)") / 1e6).alias("seconds"), "events", "apps",
        )
    )

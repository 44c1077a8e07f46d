"""Session activity over the clickstream read as a stream.

The feed lands one arrival day at a time, as a folder ``dt=<day>`` that is moved into
place whole. A micro-batch takes every day that has landed since the last one, so a
backlog of a year is one batch and not hundreds. Within a batch the days are still judged
in order: a row is late if it lies more than ``LATENESS`` before the largest event time of
the days before its own.

A window is written once, when no later row can fall into it. Rows of open windows and the
largest event time are saved with each batch under the batch's number, next to the windows
that it closed. A batch that is repeated after a failure replaces its own version, and a
restarted stream goes on from the version before.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.clickstream import clean_events, session_activity
from ..session import ensure_utc
from ..sources.tables import schema_of

WIDTH = _dt.timedelta(minutes=30)
LATENESS = _dt.timedelta(minutes=30)
EVENT_COLUMNS = ["behavior_id", "user_id", "session_id", "behavior_type", "event_time"]


def late_limits(peaks: Iterable[tuple[str, int | None]], seen: int | None, lateness: int) -> tuple[dict[str, int], int | None]:
    """Earliest event time that is in time for each arrival day, and the largest event time after all days.

    ``peaks`` has the largest event time of each day and ``seen`` that of all days before.
    Times are in microseconds. Days without a limit take every row.
    """
    limits = {}
    for day, peak in sorted(peaks):
        if seen is not None:
            limits[day] = seen - lateness
        seen = max((t for t in (seen, peak) if t is not None), default=None)
    return limits, seen


def _micros(span: _dt.timedelta) -> int:
    return span // _dt.timedelta(microseconds=1)


def _window_end(width: _dt.timedelta) -> Column:
    step = _micros(width)
    return (F.floor(F.unix_micros("event_time") / step) + 1) * step


class SessionWriter:
    """Closes the session windows of each micro-batch and keeps the rows of open ones."""

    def __init__(self, target: str, width: _dt.timedelta = WIDTH, lateness: _dt.timedelta = LATENESS):
        self.target, self.width, self.lateness = target, width, lateness

    def _progress(self, number: int) -> tuple[str, str]:
        return f"{self.target}/progress/version={number}/open", f"{self.target}/progress/version={number}/seen"

    def __call__(self, batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        timed = clean_events(batch).where(F.col("event_time").isNotNull())
        before = None
        if number:
            rows, seen = self._progress(number - 1)
            before, seen = spark.read.parquet(rows), spark.read.parquet(seen).first()["seen"]
        else:
            seen = None
        # one row for each arrival day
        peaks = [tuple(r) for r in timed.groupBy("dt").agg(F.max(F.unix_micros("event_time"))).collect()]
        limits, seen = late_limits(peaks, seen, _micros(self.lateness))
        closed = (seen or 0) - _micros(self.lateness)

        limit = spark.createDataFrame(list(limits.items()), "dt string, earliest long")
        in_time = timed.join(F.broadcast(limit), "dt", "left").where(
            F.col("earliest").isNull() | (F.unix_micros("event_time") >= F.col("earliest")))
        end = _window_end(self.width)

        def rows_of(kept: DataFrame, which: Column) -> DataFrame:
            kept = kept.select(*EVENT_COLUMNS)
            return (kept if before is None else kept.unionByName(before)).where(which)

        minutes = f"{_micros(self.width)} microseconds"
        (session_activity(rows_of(in_time, end <= closed), minutes)
         .write.mode("overwrite").parquet(f"{self.target}/windows/version={number}"))
        # only days that reach into an open window are read again
        recent = [day for day, peak in peaks if peak + _micros(self.width) > closed]
        rows, last = self._progress(number)
        rows_of(in_time.where(F.col("dt").isin(recent)), end > closed).write.mode("overwrite").parquet(rows)
        spark.createDataFrame([(seen,)], "seen long").write.mode("overwrite").parquet(last)


def start_session_activity_stream(spark: SparkSession, source_dir: str, target: str, checkpoint_dir: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Follow the arrival days that land under ``source_dir`` and write closed session windows under ``target``.

    With ``available_now`` the query ends when everything that has landed is read;
    otherwise it looks for new days every minute.
    """
    ensure_utc(spark)
    events = spark.readStream.schema(schema_of("user_behavior")).parquet(source_dir)
    writer = events.writeStream.foreachBatch(SessionWriter(target)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_session_activity(spark: SparkSession, target: str) -> DataFrame:
    """All session windows that the stream has closed so far."""
    return spark.read.parquet(f"{target}/windows").drop("version")

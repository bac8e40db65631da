"""Change log of results for started analyses, maintained by Spark's state store and corrected for late events.

On-time events go through a watermarked stateful operator and require no historical reads. That operator drops late
data, so every event is also appended to a journal partitioned by day. For a late event, the micro-batch reads only the
surrounding days and recomputes the exact results of the affected start events, before and after the batch. The
difference is logged in place of the operator's output for those start events. The stream's folder contains:

``journal/day=``   all events, with the ID of the micro-batch that ingested them
``changes/batch=`` result rows with a ``sign``: 1 for an insertion, -1 for a retraction
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from treering.generations import MarkerLog
from treering.monitoring.progress import ANALYSIS_KEY, STARTED, TIME_LIMIT_SECONDS
from treering.operators.bloom import semi_join
from treering.operators.joins import union_all
from treering.sources.published import empty_dataframe, read_if_exists
from treering.workspace import exists, materialize, move, scratch_scope

ALLOWED_LATENESS_SECONDS = 3600
MICROS_PER_SECOND = 1_000_000

_LIMIT = TIME_LIMIT_SECONDS * MICROS_PER_SECOND
_DAY = 86_400 * MICROS_PER_SECOND


class Monitor(NamedTuple):
    """Streaming and batch implementations of one query. The first output column is a start event's ``line_id``.

    ``live`` takes the watermarked stream and the watermark delay in seconds, and returns rows with a ``sign``.
    ``exact`` takes deduplicated events and the watermark plus that delay in microseconds, and returns the result rows
    as of that time.
    """

    live: Callable[[DataFrame, int], DataFrame]
    exact: Callable[[DataFrame, int], DataFrame]


class _BatchCommit(NamedTuple):
    """A batch's staging path and the maximum event time before and after the batch, in microseconds."""

    staged: str | None = None
    clock_before: int = -(2**62)
    clock: int = -(2**62)


class ChangeLog:
    """Runs a monitor on an event stream.

    ``lateness_seconds`` only determines which events trigger a recomputation, and must not change for a given folder.
    """

    def __init__(
        self,
        events: DataFrame,
        monitor: Monitor,
        folder: str,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    ):
        self._spark = events.sparkSession
        self._events = events
        self._monitor = monitor
        self._folder = folder
        # Add the time limit to the watermark delay so that all matches for an on-time event are still in state.
        self._delay_seconds = lateness_seconds + TIME_LIMIT_SECONDS
        self._markers = MarkerLog(self._spark, f"{folder}/_batches")
        self._schema = (
            monitor.exact(empty_dataframe(self._spark, events.schema), 0)
            .withColumn("sign", F.lit(1))
            .schema
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint, with the given trigger."""
        watermarked = self._events.withWatermark(
            "logged_at", f"{self._delay_seconds} seconds"
        )
        changes = self._monitor.live(watermarked, self._delay_seconds).select(
            *self._schema.names
        )
        streams = {"change": changes, "event": self._events}
        combined = union_all(
            df.select(F.struct("*").alias(name)) for name, df in streams.items()
        )
        writer = combined.writeStream.option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        return writer.foreachBatch(self._absorb).trigger(**trigger).start()

    def catch_up(self) -> ChangeLog:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def changes(self) -> DataFrame:
        """Return every emitted change exactly once, with its ``sign`` and ``batch``."""
        schema = (
            empty_dataframe(self._spark, self._schema)
            .withColumn("batch", F.lit(0).cast("long"))
            .schema
        )
        return read_if_exists(self._spark, f"{self._folder}/changes", schema)

    def results(self) -> DataFrame:
        """Return the current result rows, after applying retractions."""
        totals = (
            self.changes()
            .groupBy(*self._schema.names[:-1])
            .agg(F.sum("sign").alias("sign"))
        )
        return totals.filter("sign > 0").drop("sign")

    def clock(self) -> int:
        """Return the maximum event time seen so far, in microseconds."""
        return _BatchCommit(*self._markers.last()).clock

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. A batch committed before a restart is still recomputed, to update the state store."""
        with scratch_scope():
            materialized = materialize(batch_df)
            if self._markers.count() == batch_id:
                self._markers.add(
                    self._stage(
                        materialized, batch_id, _BatchCommit(*self._markers.last())
                    )
                )
        if not exists(
            self._spark, target := f"{self._folder}/changes/batch={batch_id}"
        ):
            move(
                self._spark,
                f"{self._folder}/{_BatchCommit(*self._markers.last()).staged}",
                target,
            )

    def _stage(
        self, batch_df: DataFrame, batch_id: int, last_commit: _BatchCommit
    ) -> _BatchCommit:
        events, changes = (
            batch_df.filter(F.isnotnull(column)).select(f"{column}.*")
            for column in ("event", "change")
        )
        as_of_times = [
            max(timestamp, self._delay_seconds * MICROS_PER_SECOND)
            for timestamp in (last_commit.clock_before, last_commit.clock)
        ]
        event_time = F.unix_micros("logged_at")
        is_late = (
            event_time
            <= as_of_times[1] - self._delay_seconds * MICROS_PER_SECOND + _LIMIT
        )
        days = [
            F.expr(f"(unix_micros(logged_at) + {offset}) DIV {_DAY}")
            for offset in (0, -_LIMIT, _LIMIT)
        ]
        max_event_time, *affected_days = events.select(
            F.max(event_time), *[F.collect_set(F.when(is_late, day)) for day in days]
        ).first()
        if max_event_time is not None:
            journal_rows = events.withColumns(
                {"batch": F.lit(batch_id).cast("long"), "day": days[0]}
            )
            journal_rows.hint("rebalance", "day").write.parquet(
                f"{self._folder}/journal", "append", "day"
            )
        if any(affected_days):
            changes = self._repaired(
                changes,
                events.filter(is_late),
                sorted(set().union(*affected_days)),
                batch_id,
                as_of_times,
            )
        staging_path = f"staged/{uuid4().hex}"
        changes.write.parquet(f"{self._folder}/{staging_path}")
        return _BatchCommit(
            staging_path,
            last_commit.clock,
            (
                last_commit.clock
                if max_event_time is None
                else max(last_commit.clock, max_event_time)
            ),
        )

    def _repaired(
        self,
        changes: DataFrame,
        late_events: DataFrame,
        days: Sequence[int],
        batch_id: int,
        as_of_times: Sequence[int],
    ) -> DataFrame:
        spark = late_events.sparkSession
        start_id_col = self._schema.names[0]
        folders = [
            folder
            for day in days
            if exists(spark, folder := f"{self._folder}/journal/day={day}")
        ]
        history = materialize(
            semi_join(spark.read.parquet(*folders), late_events, ANALYSIS_KEY)
        )
        candidates = history.filter(STARTED).join(
            late_events.selectExpr(*ANALYSIS_KEY, "unix_micros(logged_at) AS late"),
            ANALYSIS_KEY,
        )
        affected = candidates.filter(
            f"late - unix_micros(logged_at) BETWEEN 0 AND {_LIMIT}"
        ).selectExpr(f"line_id AS {start_id_col}")
        before, after = (
            self._monitor.exact(events.drop("batch").distinct(), as_of_time).withColumn(
                "sign", F.lit(sign)
            )
            for events, as_of_time, sign in zip(
                [history.filter(F.col("batch") < batch_id), history],
                as_of_times,
                [-1, 1],
            )
        )
        net_changes = (
            before.union(after)
            .groupBy(*self._schema.names[:-1])
            .agg(F.sum("sign").cast("int").alias("sign"))
        )
        return changes.join(affected, start_id_col, "left_anti").union(
            net_changes.filter("sign != 0").join(affected, start_id_col, "left_semi")
        )

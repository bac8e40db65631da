"""Stateful streaming monitors for completed and stalled analyses, using a stream-stream interval join and event-time timeouts."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from treering.functions.times import add_seconds, seconds_between
from treering.monitoring import progress
from treering.monitoring.progress import (
    ANALYSIS_KEY,
    COMPLETED,
    STARTED,
    TIME_LIMIT_SECONDS,
)
from treering.shipping import ship_package
from treering.sources.progress_log import ROW_COUNTS
from treering.streaming.change_log import MICROS_PER_SECOND, Monitor

# A Python UDF call costs far more than processing one analysis's few events, so analyses are hashed into shared state groups.
# Changing this value breaks compatibility with existing checkpoints.
NUM_TIMER_GROUPS = 4096

_ALERT_COLUMNS = ["line_id", "execution_id", "repo", "commit_hash", "commit_index"]


def _join_completions(events: DataFrame, _delay_seconds: int) -> DataFrame:
    starts, completions = (
        events.where(event_filter).dropDuplicates(["line_id", "logged_at"])
        for event_filter in (STARTED, COMPLETED)
    )
    within_time_limit = f"completed_at >= started_at AND completed_at <= started_at + INTERVAL {TIME_LIMIT_SECONDS} SECONDS"
    left = starts.selectExpr(
        *ANALYSIS_KEY, "line_id AS started_line_id", "logged_at AS started_at"
    )
    right = completions.select(*ANALYSIS_KEY, "line_id", "logged_at", *ROW_COUNTS).toDF(
        "run", "commit", "completed_line_id", "completed_at", *ROW_COUNTS
    )
    joined = left.join(
        right,
        F.expr(f"execution_id = run AND commit_hash = commit AND {within_time_limit}"),
    )
    return joined.withColumns(
        {
            "elapsed_seconds": seconds_between("started_at", "completed_at"),
            "sign": F.lit(1),
        }
    )


def _stream_alerts(events: DataFrame, delay_seconds: int) -> DataFrame:
    """Return a stream of stall alerts and their retractions.

    All event types are passed to the stateful operator, because filtered-out events would not advance the watermark.
    """
    ship_package(events.sparkSession)
    alert = F.when(F.expr(STARTED), F.to_json(F.struct(*_ALERT_COLUMNS))).alias("alert")
    timer_group = F.pmod(F.xxhash64(*ANALYSIS_KEY), F.lit(NUM_TIMER_GROUPS)).alias(
        "timer_group"
    )
    analysis_key = F.to_json(F.array(*ANALYSIS_KEY)).alias("analysis")
    alert_changes = (
        events.select(
            timer_group,
            analysis_key,
            "logged_at",
            "event_type",
            F.unix_micros("logged_at").alias("moment"),
            alert,
        )
        .groupBy("timer_group")
        .applyInPandasWithState(
            partial(_update_alert_group, 1000 * delay_seconds),
            "alert string, moment long, sign int",
            "memory string",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    parsed_changes = alert_changes.withColumn(
        "alert", F.from_json("alert", events.select(*_ALERT_COLUMNS).schema)
    )
    alerts = parsed_changes.select(
        "alert.*", F.timestamp_micros("moment").alias("started_at"), "sign"
    )
    return alerts.withColumn("deadline", add_seconds("started_at", TIME_LIMIT_SECONDS))


def _update_alert_group(
    delay_ms: int, _key: tuple, arrived: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit and retract alerts for a group of analyses, and set the group's timeout to the earliest analysis timeout."""
    analysis_states = json.loads(state.get[0]) if state.exists else {}
    for events in arrived:
        columns = (
            events[name].tolist()
            for name in ("analysis", "event_type", "moment", "alert")
        )
        for analysis_key, event_type, event_time_us, alert in zip(*columns):
            starts, completions, _ = analysis_states.setdefault(
                analysis_key, ({}, [], [])
            )
            if event_type == "started":
                starts[alert] = event_time_us
            elif event_type == "completed":
                completions.append(event_time_us)

    watermark_ms = state.getCurrentWatermarkMs()
    retained_states = {}
    timeouts = []
    changes = []
    for analysis_key, analysis_state in analysis_states.items():
        analysis_changes, next_state, timeout_ms = _advance_analysis_state(
            *analysis_state, watermark_ms, delay_ms
        )
        changes += analysis_changes
        if timeout_ms is not None:
            retained_states[analysis_key] = next_state
            timeouts.append(timeout_ms)
    if retained_states:
        state.update((json.dumps(retained_states),))
        state.setTimeoutTimestamp(max(min(timeouts), 1))
    elif state.exists:
        state.remove()
    if changes:
        yield pd.DataFrame(changes, columns=["alert", "moment", "sign"])


def _advance_analysis_state(
    starts: dict[str, int],
    completions: list[int],
    active_alerts: list[str],
    watermark_ms: int,
    delay_ms: int,
) -> tuple[list[tuple], tuple, int | None]:
    """Advance one analysis to the watermark and return its alert changes, retained state and next timeout, if any.

    The watermark delay is subtracted from alert timeouts so that they fire at the deadline.
    """
    limit_us = TIME_LIMIT_SECONDS * MICROS_PER_SECOND
    timeouts = {
        alert: (started_us + limit_us) // 1000 - delay_ms - 1
        for alert, started_us in starts.items()
        if not any(
            0 <= completed_us - started_us <= limit_us for completed_us in completions
        )
    }
    due_alerts = {
        alert for alert, timeout_ms in timeouts.items() if timeout_ms < watermark_ms
    }
    changes = [
        (alert, starts[alert], 1 if alert in due_alerts else -1)
        for alert in due_alerts.symmetric_difference(active_alerts)
    ]

    starts = {
        alert: started_us
        for alert, started_us in starts.items()
        if started_us // 1000 >= watermark_ms
    }
    completions = sorted(
        {
            completed_us
            for completed_us in completions
            if completed_us // 1000 >= watermark_ms
        }
    )
    event_times_us = [*starts.values(), *completions]
    next_timeout_ms = (
        min(
            [
                max(event_times_us) // 1000,
                *map(timeouts.get, timeouts.keys() - due_alerts),
            ]
        )
        if event_times_us
        else None
    )
    return (
        changes,
        (starts, completions, sorted(due_alerts & starts.keys())),
        next_timeout_ms,
    )


def _compute_due_alerts(events: DataFrame, clock: int) -> DataFrame:
    """Return the alerts due as of ``clock``, compared at millisecond precision to match timeouts and watermarks."""
    return progress.find_timed_out_starts(events).where(
        F.unix_millis("deadline") <= clock // 1000
    )


COMPLETION_MONITOR = Monitor(
    _join_completions, lambda events, _clock: progress.match_timely_completions(events)
)
ALERT_MONITOR = Monitor(_stream_alerts, _compute_due_alerts)

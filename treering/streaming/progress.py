"""Monitoring tables maintained from a stream of console log lines. Late-arriving lines are never dropped."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.monitoring import progress
from treering.sources.progress_log import classify_lines, delivered_events
from treering.streaming import monitors
from treering.streaming.change_log import ChangeLog
from treering.streaming.keyed_table import KeyedTable


def _build_report_table(
    log: DataFrame,
    keys: Sequence[str],
    build_report: Callable[[DataFrame], DataFrame],
    folder: str,
) -> KeyedTable:
    events = progress.with_hour_start(delivered_events(classify_lines(log)))
    return KeyedTable(events, keys, lambda df: build_report(df.distinct()), folder)


def build_duration_table(log: DataFrame, folder: str) -> ChangeLog:
    """Build a change log of commit analyses that completed within the time limit."""
    return ChangeLog(
        delivered_events(classify_lines(log)), monitors.COMPLETION_MONITOR, folder
    )


def build_status_table(log: DataFrame, folder: str) -> KeyedTable:
    """Build a status table with one row per execution."""
    return _build_report_table(log, ["execution_id"], progress.execution_status, folder)


def build_throughput_table(log: DataFrame, folder: str) -> KeyedTable:
    """Build a throughput table with one row per hour."""
    return _build_report_table(log, ["hour_start"], progress.hourly_throughput, folder)


def build_alert_table(log: DataFrame, folder: str) -> ChangeLog:
    """Build a change log that emits an alert when a started analysis reaches its deadline without completing.

    A late-arriving completion event retracts the alert if its event time is within the time limit.
    """
    return ChangeLog(
        delivered_events(classify_lines(log)), monitors.ALERT_MONITOR, folder
    )


def filter_due_alerts(alerts: ChangeLog) -> DataFrame:
    """Return active alerts whose deadline is before the latest event time. Timeouts can fire a millisecond ahead of this cutoff."""
    return alerts.results().filter(F.unix_micros("deadline") < alerts.clock())

"""Run metrics derived from progress events. All functions expect redelivered events to be deduplicated already."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.functions.times import add_seconds, period_start, seconds_between
from treering.operators.joins import join_aggregated
from treering.operators.ordering import with_running_aggregates
from treering.sources.progress_log import ROW_COUNTS
from treering.workspace import materialize

ANALYSIS_KEY = ["execution_id", "commit_hash"]
TIME_LIMIT_SECONDS = 3600
SECONDS_PER_HOUR = 3600

STARTED = "event_type = 'started'"
COMPLETED = "event_type = 'completed'"


def compute_analysis_durations(events: DataFrame) -> DataFrame:
    """Match each completion to the latest start at or before it, and count the attempts up to that point."""
    timeline = with_running_aggregates(
        events.filter(f"{STARTED} OR {COMPLETED}"),
        ANALYSIS_KEY,
        ["logged_at", F.expr(COMPLETED), "line_id"],
        sums={"attempts": F.expr(f"int({STARTED})")},
        maxima={"started_at": F.expr(f"if({STARTED}, logged_at, null)")},
    )
    return timeline.filter(f"{COMPLETED} AND attempts > 0").select(
        "line_id",
        "execution_id",
        "repo",
        "commit_hash",
        "started_at",
        F.col("logged_at").alias("completed_at"),
        "attempts",
        seconds_between("started_at", "logged_at").alias("elapsed_seconds"),
        "duration_seconds",
        *ROW_COUNTS,
    )


def find_stalled_analyses(
    events: DataFrame, log: DataFrame, timeout_seconds: int = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Return commits with no completion at or after their latest start.

    ``is_culprit`` flags each run's most recently started stalled commit. ``timed_out`` uses the latest timestamp in
    ``log`` as the current time.
    """
    stalled_df = materialize(
        events.groupBy(*ANALYSIS_KEY)
        .agg(
            F.expr(f"max(logged_at) FILTER (WHERE {STARTED}) AS started_at"),
            F.expr(f"max(logged_at) FILTER (WHERE {COMPLETED}) AS completed_at"),
            F.expr(f"count_if({STARTED}) AS attempts"),
        )
        .filter("attempts > 0 AND (completed_at >= started_at) IS NOT TRUE")
    )
    latest_stalled_df = stalled_df.groupBy("execution_id").agg(
        F.expr("max(struct(started_at, commit_hash)).commit_hash AS culprit")
    )
    now = log.select(F.max("logged_at")).scalar()
    return join_aggregated(stalled_df, latest_stalled_df, ["execution_id"]).select(
        *ANALYSIS_KEY,
        "started_at",
        "attempts",
        F.expr("commit_hash = culprit AS is_culprit"),
        (now > add_seconds("started_at", timeout_seconds)).alias("timed_out"),
    )


def _select_start_events(events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Return start events with deadlines, exploded over the two time buckets that can hold an on-time completion."""
    starts = events.filter(STARTED).select(
        "line_id",
        "execution_id",
        "repo",
        "commit_hash",
        "commit_index",
        F.col("logged_at").alias("started_at"),
        add_seconds("logged_at", timeout_seconds).alias("deadline"),
    )
    periods = F.array(
        period_start("started_at", timeout_seconds),
        period_start("deadline", timeout_seconds),
    )
    return starts.withColumn("period", F.explode(periods))


def _select_completion_events(events: DataFrame, timeout_seconds: int) -> DataFrame:
    return events.filter(COMPLETED).select(
        F.col("line_id").alias("completed_line_id"),
        *ANALYSIS_KEY,
        F.col("logged_at").alias("completed_at"),
        period_start("logged_at", timeout_seconds).alias("period"),
        *ROW_COUNTS,
    )


def match_timely_completions(
    events: DataFrame, timeout_seconds: int = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Join each start event to every completion of the same analysis that follows within the timeout."""
    return (
        _select_start_events(events, timeout_seconds)
        .join(
            _select_completion_events(events, timeout_seconds),
            [*ANALYSIS_KEY, "period"],
        )
        .filter("completed_at BETWEEN started_at AND deadline")
        .select(
            F.col("line_id").alias("started_line_id"),
            "completed_line_id",
            *ANALYSIS_KEY,
            "started_at",
            "completed_at",
            seconds_between("started_at", "completed_at").alias("elapsed_seconds"),
            *ROW_COUNTS,
        )
    )


def find_timed_out_starts(
    events: DataFrame, timeout_seconds: int = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Return start events with no matching completion within the timeout.

    The timeout interval spans the end of one time bucket and the beginning of the next, so it is enough to check the
    first and last completion in each bucket.
    """
    completion_bounds = (
        _select_completion_events(events, timeout_seconds)
        .groupBy(*ANALYSIS_KEY, "period")
        .agg(F.array(F.min("completed_at"), F.max("completed_at")).alias("extremes"))
    )
    starts = _select_start_events(events, timeout_seconds)
    return (
        join_aggregated(starts, completion_bounds, [*ANALYSIS_KEY, "period"], "left")
        .groupBy(*starts.drop("period").columns)
        .agg(
            F.expr(
                "bool_or(exists(extremes, moment -> moment >= started_at AND moment <= deadline)) AS answered"
            )
        )
        .filter("answered IS NOT TRUE")
        .drop("answered")
    )


def execution_status(events: DataFrame) -> DataFrame:
    """Return the number of commits selected, started and completed for each execution."""
    return (
        events.groupBy("execution_id", "event_type", "commit_hash")
        .agg(
            F.count("*").alias("lines"),
            F.min("repo").alias("repo"),
            F.max("total_commits").alias("total_commits"),
            F.min("logged_at").alias("first_event_at"),
            F.max("logged_at").alias("last_event_at"),
        )
        .groupBy("execution_id")
        .agg(
            F.min("repo").alias("repo"),
            F.max("total_commits").alias("total_commits"),
            F.expr("sum(if(event_type = 'selected', lines, 0)) AS attempts"),
            F.expr(f"count_if({STARTED}) AS commits_started"),
            F.expr(f"count_if({COMPLETED}) AS commits_completed"),
            F.min("first_event_at").alias("first_event_at"),
            F.max("last_event_at").alias("last_event_at"),
        )
        .withColumn(
            "status",
            F.expr("if(commits_completed >= total_commits, 'complete', 'incomplete')"),
        )
    )


def with_hour_start(events: DataFrame) -> DataFrame:
    """Add ``hour_start``, the event timestamp truncated to the UTC hour."""
    return events.withColumn("hour_start", period_start("logged_at", SECONDS_PER_HOUR))


def hourly_throughput(events: DataFrame) -> DataFrame:
    """Aggregate commits started and completed, rows produced and processing time per hour, across all runs."""
    total_rows_expr = " + ".join(f"coalesce({count}, 0L)" for count in ROW_COUNTS)
    return (
        with_hour_start(events.filter(f"{STARTED} OR {COMPLETED}"))
        .groupBy("hour_start")
        .agg(
            F.expr(f"count_if({STARTED}) AS commits_started"),
            F.expr(f"count_if({COMPLETED}) AS commits_completed"),
            F.expr(f"sum(if({COMPLETED}, {total_rows_expr}, 0)) AS rows_produced"),
            F.expr(
                f"coalesce(sum(duration_seconds) FILTER (WHERE {COMPLETED}), 0) AS busy_seconds"
            ),
            F.expr(
                f"max(duration_seconds) FILTER (WHERE {COMPLETED}) AS slowest_seconds"
            ),
        )
    )

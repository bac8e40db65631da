"""Predict which files will change again.

The first 75% of a repository's commits form the observation window. The model is trained on a second 75/25 temporal
split within that window, which prevents leakage from later commits.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treering.models.linear import linear_predictor
from treering.operators.joins import join_aggregated
from treering.operators.ordering import with_row_number
from treering.schemas import FILE_KEYS, SNAPSHOT_KEYS
from treering.workspace import materialize

_FEATURE_EXPRS = [
    "ln(past_changes)",
    "ln(1 + focused_changes)",
    "recency",
    "int(is_gone)",
    "ln(cutoff)",
]
# Commits that touch more files than this are bulk changes, which carry little signal about any one file.
MAX_FOCUSED_COMMIT_FILES = 10


def _build_change_timeline(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each change with its commit's ``position``. A rename adds a row that only marks the old path removed."""
    commit_times = commits.groupBy(*SNAPSHOT_KEYS).agg(
        F.min("committed_at").alias("committed_at")
    )
    deduped_changes = changes.select(*FILE_KEYS, "old_path", "change_type").distinct()
    focus_flags = deduped_changes.groupBy(*SNAPSHOT_KEYS).agg(
        (F.count("*") <= MAX_FOCUSED_COMMIT_FILES).alias("is_focused")
    )
    numbered_commits = with_row_number(
        commit_times, ["repo"], ["committed_at", "commit_hash"]
    ).join(focus_flags, SNAPSHOT_KEYS)
    return (
        join_aggregated(deduped_changes, numbered_commits, SNAPSHOT_KEYS)
        .selectExpr(
            "repo",
            "position",
            "group_size AS commits",
            "is_focused",
            """stack(2,
                file_path, true, change_type = 'delete',
                if(change_type = 'rename', old_path, null), false, true) AS (file_path, is_change, is_gone)""",
        )
        .filter("file_path IS NOT NULL")
    )


def _build_labelled_features(timeline: DataFrame, end_expr: str) -> DataFrame:
    """Compute per-file features from the first 75% of the commits up to ``end_expr``, and labels from the rest."""
    is_past_change = "position <= cutoff AND is_change"
    return (
        timeline.filter(f"position <= {end_expr}")
        .withColumn("cutoff", F.expr(f"3 * ({end_expr}) DIV 4"))
        .groupBy("repo", "file_path", "cutoff")
        .agg(
            F.expr(f"count_if({is_past_change}) AS past_changes"),
            F.expr(f"count_if({is_past_change} AND is_focused) AS focused_changes"),
            F.expr(
                f"max(position) FILTER (WHERE {is_past_change}) / cutoff AS recency"
            ),
            F.expr(
                "max(2 * position + int(NOT is_gone)) FILTER (WHERE position <= cutoff) % 2 = 0 AS is_gone"
            ),
            F.expr("bool_or(position > cutoff AND is_change) AS changed_later"),
        )
        .filter("past_changes > 0")
    )


def _fit_probability_model(training_df: DataFrame) -> Column:
    features = [F.expr(feature).cast("double") for feature in _FEATURE_EXPRS]
    row_count, positive_count = training_df.select(
        F.count("*"), F.count_if("changed_later")
    ).first()
    if positive_count in (0, row_count):
        # A classifier needs both classes; fall back to assuming that files keep changing at their historical rate.
        return F.expr("1 - exp(-past_changes / 3)")
    samples = training_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr("int(changed_later) AS label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(samples)
    return 1 / (1 + F.exp(-linear_predictor(model, features)))


def predict_change_probabilities(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the probability that each file changed before the cutoff changes again, along with the actual outcome."""
    timeline = materialize(_build_change_timeline(commits, changes))
    probability = _fit_probability_model(
        materialize(_build_labelled_features(timeline, "3 * commits DIV 4"))
    )
    file_features = _build_labelled_features(timeline, "commits")
    return file_features.select(
        "repo",
        "file_path",
        "past_changes",
        "changed_later",
        probability.alias("probability"),
    )

"""Predict how long a commit takes to analyse from its output row counts."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treering.models.linear import linear_predictor
from treering.sources.progress_log import ROW_COUNTS
from treering.workspace import materialize_and_count

HELD_OUT_DAY_DIVISOR = 5
REWEIGHTING_ITERATIONS = 3
# The residual, in log space, at which a sample's weight is halved.
OUTLIER_SCALE = 0.4

_TRAINING_FILTER = "NOT held_out AND duration_seconds < double('inf')"
# Added to durations before taking logarithms, since they can be zero.
_MIN_DURATION_SECONDS = 0.01


def fit_duration_model(training_df: DataFrame) -> Column:
    """Fit a power law to the three row counts and return it as an expression for the duration in seconds.

    Uses iteratively reweighted least squares in log space, with Cauchy weights to limit the influence of outliers.
    """
    counts = [F.col(count).cast("double") for count in ROW_COUNTS]
    features = [*map(F.log1p, counts), F.log1p(sum(counts))]
    samples = training_df.withColumns(
        {
            "features": array_to_vector(F.array(*features)),
            "label": F.log(F.col("duration_seconds") + _MIN_DURATION_SECONDS),
        }
    )
    estimator = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight")
    weight = F.lit(1.0)
    for _ in range(REWEIGHTING_ITERATIONS):
        log_prediction = linear_predictor(
            estimator.fit(samples.withColumn("weight", weight)), features
        )
        weight = 1 / (1 + F.pow((F.col("label") - log_prediction) / OUTLIER_SCALE, 2))
    max_duration = training_df.select(F.max("duration_seconds")).scalar()
    return F.least(
        F.greatest(F.exp(log_prediction) - _MIN_DURATION_SECONDS, F.lit(0.0)),
        max_duration,
    )


def predict_held_out_durations(events: DataFrame) -> DataFrame:
    """Return actual and predicted durations for every fifth UTC day of the month, training on all other days."""
    valid_filter = " AND ".join(
        f"{measure} >= 0" for measure in ("duration_seconds", *ROW_COUNTS)
    )
    utc_day = (
        "dayofmonth(date_from_unix_date(int(floor(unix_seconds(logged_at) / 86400))))"
    )
    completions = events.filter(f"event_type = 'completed' AND {valid_filter}")
    split_df = completions.withColumn(
        "held_out", F.expr(f"{utc_day} % {HELD_OUT_DAY_DIVISOR} = 0")
    )
    samples, training_count = materialize_and_count(split_df, _TRAINING_FILTER)
    prediction = (
        fit_duration_model(samples.filter(_TRAINING_FILTER))
        if training_count
        else F.lit(None).cast("double")
    )
    return samples.filter("held_out").select(
        "line_id",
        "execution_id",
        "commit_hash",
        F.col("duration_seconds").alias("actual_seconds"),
        prediction.alias("predicted_seconds"),
    )

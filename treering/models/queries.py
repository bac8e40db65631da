"""Queries that train and apply the models on the tables in a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treering.models.change_risk import predict_change_probabilities
from treering.models.duration import predict_held_out_durations
from treering.models.profiles import class_profiles
from treering.sources.tables import read_table


def predict_change_prone_files(spark: SparkSession, folder: str) -> DataFrame:
    """Predict how likely each file is to change again, to help prioritize review and refactoring."""
    return predict_change_probabilities(
        read_table(spark, folder, "git_commits"),
        read_table(spark, folder, "file_changes"),
    )


def cluster_class_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each class to one of five metric profiles."""
    return class_profiles(read_table(spark, folder, "stored_class_metrics"))

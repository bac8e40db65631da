"""Batch queries on the progress log in a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treering.monitoring import progress
from treering.sources.tables import read_table
from treering.workspace import materialize, new_scratch_path

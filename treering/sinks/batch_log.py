"""Tables with atomic batch appends, for jobs that must recover from an interruption at any point."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from treering.generations import MarkerLog
from treering.schemas import STRING
from treering.sources.published import empty_dataframe
from treering.workspace import list_names, move


class BatchLog:
    """Parquet tables in one folder, where each batch adds a ``<table>/batch=<name>`` partition to each table.

    A batch is staged outside the tables, committed with a marker, and only then moved into place, so even a plain
    Parquet reader never sees a partially written batch. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, StructType]
    ) -> None:
        """Open the tables and finish moving the last committed batch into place if that was interrupted."""
        self._spark = spark
        self._folder = folder
        self._schemas = schemas
        self._markers = MarkerLog(spark, f"{folder}/_batches")
        for batch_name in self.live()[-1:]:
            self._move_in(batch_name)

    def count(self) -> int:
        """Return the total number of committed batches, including replaced ones."""
        return self._markers.count()

    def live(self) -> list[str]:
        """Return the names of committed batches that have not been replaced. Names sort in commit order."""
        return self._markers.last()

    @contextmanager
    def batch(self, replacing: Sequence[str] = ()) -> Iterator[str]:
        """Yield a new batch name and commit the batch if the block exits without an exception."""
        batch_name = f"b{self.count():010}_{uuid4().hex}"
        yield batch_name
        self._markers.add(
            [
                *(
                    live_batch
                    for live_batch in self.live()
                    if live_batch not in replacing
                ),
                batch_name,
            ]
        )
        self._move_in(batch_name)

    def write(self, table_name: str, batch_name: str, df: DataFrame) -> DataFrame:
        """Append to a table's staged batch. Return the rows staged so far, which must be read before the commit."""
        schema = self._schemas[table_name]
        staging_path = f"{self._folder}/staged/{batch_name}/{table_name}"
        df.select(*schema.names).write.parquet(staging_path, "append")
        return self._spark.read.schema(schema).parquet(staging_path)

    def read(
        self, table_name: str, batch_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given batches (all live batches by default), including the ``batch`` partition column."""
        schema = StructType([*self._schemas[table_name], StructField("batch", STRING)])
        table_path = f"{self._folder}/{table_name}"
        partition_paths = [
            f"{table_path}/batch={name}"
            for name in (self.live() if batch_names is None else batch_names)
        ]
        if not partition_paths:
            return empty_dataframe(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*partition_paths)
        )

    def _move_in(self, batch_name: str) -> None:
        staging_path = f"{self._folder}/staged/{batch_name}"
        for table_name in list_names(self._spark, f"{staging_path}/*"):
            move(
                self._spark,
                f"{staging_path}/{table_name}",
                f"{self._folder}/{table_name}/batch={batch_name}",
            )

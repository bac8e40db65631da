"""A multi-branch table where publishing a branch overwrites all of its rows and leaves other branches unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treering.functions.paths import partition_path_column
from treering.generations import GenerationStore
from treering.operators.joins import join_null_safe, union_all
from treering.schemas import BRANCH_KEYS, RESULT_SCHEMAS, STRING, build_schema
from treering.sinks.tables import balanced
from treering.sources.published import empty_dataframe, read_if_exists
from treering.workspace import Workspace

MOST_LIVE_GENERATIONS = 8

_OWNERS_SCHEMA = build_schema(("repo branch generation", STRING))


class BranchTable:
    """A result table stored at a path, partitioned by repository and branch.

    Each publish creates a generation containing ``rows`` for its branches and an ``owners`` manifest that maps every
    branch in the table to its current generation. Once the live generation limit is reached, the next publish also
    compacts the half with the fewest branches into the new one, so readers scan at most ``most_live`` generations.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_name: str,
        most_live: int = MOST_LIVE_GENERATIONS,
    ) -> None:
        self._spark = spark
        self._schema = RESULT_SCHEMAS[table_name]
        self._most_live = most_live
        self._generations = GenerationStore(spark, path, "publication")
        self._written_here: dict[str, Workspace] = {}

    def publish(self, df: DataFrame) -> None:
        """Overwrite the branches present in ``df``.

        Their stale partitions are deleted if this instance wrote them. Others remain on disk and are ignored by readers.
        """
        previous_owners_df = self._owners()
        # An empty string is stored as the null partition.
        branches_df = df.selectExpr(
            *[f"nullif({key}, '') AS {key}" for key in BRANCH_KEYS]
        ).distinct()
        unchanged_owners_df = join_null_safe(
            previous_owners_df, branches_df, BRANCH_KEYS, "left_anti"
        )
        live_generations = _generations_by_branch_count(previous_owners_df)
        generations_to_compact = (
            live_generations[self._most_live // 2 :]
            if len(live_generations) >= self._most_live
            else []
        )
        with self._generations.writing() as generation:
            df = df.select(*self._schema.names).unionByName(
                self._rows_of(unchanged_owners_df, generations_to_compact)
            )
            balanced(df, BRANCH_KEYS).write.parquet(
                f"{generation.path}/rows", partitionBy=BRANCH_KEYS
            )
            retained_generation = F.when(
                ~F.col("generation").isin(*generations_to_compact), F.col("generation")
            )
            owners_df = union_all([unchanged_owners_df, branches_df]).withColumn(
                "generation", F.coalesce(retained_generation, F.lit(generation.name))
            )
            owners_df.write.parquet(f"{generation.path}/owners")

        written_partitions_df = previous_owners_df.filter(
            F.col("generation").isin(*self._written_here)
        )
        stale_partitions_df = join_null_safe(
            written_partitions_df, branches_df, BRANCH_KEYS, "left_semi"
        )
        for generation_name, partition_path in stale_partitions_df.select(
            "generation", partition_path_column(BRANCH_KEYS)
        ).toLocalIterator():
            self._written_here[generation_name].remove(f"rows/{partition_path}")
        self._written_here[generation.name] = generation

    def read(self) -> DataFrame:
        """Read the most recently published rows for each branch."""
        owners_df = self._owners()
        return self._rows_of(owners_df, _generations_by_branch_count(owners_df))

    def expirable_folders(self) -> list[str]:
        """Return generation folders that no branch references. Age is irrelevant: the oldest may hold an inactive branch."""
        superseded_folders = self._generations.superseded()
        live_folders = {
            f"{self._generations.root}/{name}"
            for name in _generations_by_branch_count(self._owners())
        }
        return [folder for folder in superseded_folders if folder not in live_folders]

    def _rows_of(
        self, owners_df: DataFrame, generation_names: Sequence[str]
    ) -> DataFrame:
        def read_generation(name: str) -> DataFrame:
            df = read_if_exists(
                self._spark, f"{self._generations.root}/{name}/rows", self._schema
            )
            return join_null_safe(
                df,
                owners_df.filter(F.col("generation") == name),
                BRANCH_KEYS,
                "left_semi",
            )

        return union_all(
            [
                empty_dataframe(self._spark, self._schema),
                *map(read_generation, generation_names),
            ]
        )

    def _owners(self) -> DataFrame:
        current_path = self._generations.current()
        return read_if_exists(
            self._spark, current_path and f"{current_path}/owners", _OWNERS_SCHEMA
        )


def _generations_by_branch_count(owners_df: DataFrame) -> list[str]:
    """Return live generation names by descending branch count. There are few enough to collect to the driver."""
    branch_counts = owners_df.groupBy("generation").count().collect()
    return [
        name
        for name, _ in sorted(
            branch_counts, key=lambda row: (-row["count"], row.generation)
        )
    ]

"""An incrementally maintained table that stays correct with late and duplicate input rows.

Spark's stateful operators either drop rows behind a watermark or retain state indefinitely. Here the state is plain
Parquet, and each micro-batch recomputes and upserts results only for the affected keys. It appends to:

``journal``  the input rows
``results``  the full recomputed results for the affected keys, which supersede earlier results
``index``    the affected keys, which later batches and readers use to locate data

Compaction follows the carries of a binary counter: every second batch is merged with its predecessor, every fourth with
the two live batches before it, and so on. After n micro-batches, at most log2(n) + 1 batches are live.

The journal and index are sorted by key, and a micro-batch reads only the pages around its values of the first key
column. Lookups of a few keys or adjacent keys therefore read few pages regardless of history size. Page skipping helps
little when there are many scattered keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from treering.operators.ranges import build_range_filter
from treering.sinks.batch_log import BatchLog
from treering.sources.published import empty_dataframe


class KeyedTable:
    """Maintains ``compute(all rows so far)`` in a folder.

    ``compute`` must derive each key's results from only that key's input rows, preserve the key columns, and be
    unaffected by duplicate rows, which also makes batch replays idempotent. Keys must not be null.
    """

    def __init__(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        compute: Callable[[DataFrame], DataFrame],
        folder: str,
    ) -> None:
        self._stream = stream
        self._keys = list(keys)
        self._compute = compute
        self._folder = folder
        schemas = {
            "journal": stream.schema,
            "results": compute(
                empty_dataframe(stream.sparkSession, stream.schema)
            ).schema,
            "index": stream.select(*keys).schema,
        }
        self._log = BatchLog(stream.sparkSession, folder, schemas)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint, with the given trigger."""
        writer = self._stream.writeStream.option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        return (
            writer.foreachBatch(lambda batch_df, _: self._absorb(batch_df))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> KeyedTable:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def results(self) -> DataFrame:
        """Return each key's result rows from the latest batch that updated it."""
        return self._results_of(self._log.live())

    def history(self, keys: DataFrame) -> DataFrame:
        """Return all input rows received for the given keys."""
        range_filter = build_range_filter(keys, self._keys[0])
        index_matches = (
            self._log.read("index")
            .filter(range_filter)
            .join(keys, self._keys, "left_semi")
        )
        batches = [
            row.batch for row in index_matches.select("batch").distinct().collect()
        ]
        return (
            self._log.read("journal", batches)
            .filter(range_filter)
            .drop("batch")
            .join(keys, self._keys, "left_semi")
        )

    def _results_of(self, batches: Sequence[str]) -> DataFrame:
        results = self._log.read("results", batches)
        latest_batches = (
            self._log.read("index", batches)
            .groupBy(*self._keys)
            .agg(F.max("batch").alias("batch"))
        )
        return results.join(latest_batches, [*self._keys, "batch"], "left_semi").select(
            *results.drop("batch").columns
        )

    def _absorb(self, batch_df: DataFrame) -> None:
        live_batches = self._log.live()
        committed_count = self._log.count()
        to_compact = live_batches[(committed_count + 1).bit_count() - 1 :]
        with self._log.batch(replacing=to_compact) as batch:
            new_rows = self._log.write(
                "journal", batch, batch_df.sortWithinPartitions(*self._keys)
            )
            affected_keys = new_rows.select(*self._keys).distinct()
            input_rows = (
                new_rows.unionByName(self.history(affected_keys))
                if live_batches
                else new_rows
            )
            results, index_keys = self._compute(input_rows), new_rows.select(
                *self._keys
            )
            if to_compact:
                results = results.unionByName(
                    self._results_of(to_compact).join(
                        affected_keys, self._keys, "left_anti"
                    )
                )
                index_keys = index_keys.unionByName(
                    self._log.read("index", to_compact).drop("batch")
                )
                self._log.write(
                    "journal",
                    batch,
                    self._log.read("journal", to_compact).transform(self._clustered),
                )
            self._log.write(
                "results", batch, results.hint("rebalance") if to_compact else results
            )
            self._log.write(
                "index", batch, index_keys.distinct().sortWithinPartitions(*self._keys)
            )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort by key, salting with a row hash to spread hot keys across files."""
        return df.repartitionByRange(
            *self._keys, F.xxhash64(*df.columns)
        ).sortWithinPartitions(*self._keys)

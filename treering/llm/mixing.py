"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

1. Weights are converted to token targets. No source is repeated more than ``max_epochs`` times; any shortfall is
   redistributed to the other sources by weight.
2. The mix is a sequence of blocks. Block k of a source has the quotient ``target / (2k + 1)``, and blocks are selected
   in descending quotient order. Every prefix of that order is itself a fair apportionment, so splitting it into shards
   gives each shard integer quotas that track the targets.
3. The seed shuffles each source's documents into a circular token sequence and selects the starting block. Reading
   sequentially from there splits few documents, and repeats none until all the others have been read.

Tokens are words. Sources, candidate blocks and documents are all DataFrames, so none has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treering.llm.corpus import WORD_PATTERN, text_or_empty
from treering.operators.joins import join_null_safe, join_aggregated
from treering.operators.ordering import with_row_number, with_running_aggregates
from treering.session import get_parallelism
from treering.workspace import materialize

# A source's candidate blocks (bids) are generated in pages of this size, so the pages can be processed in parallel.
BIDS_PER_PAGE = 4096
MAX_BLOCK_TOKENS = 1024
MIN_BLOCKS = 16384


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix. ``share`` is the size of the mix relative to the corpus.

    Each block holds ``block_tokens`` tokens, and a source can miss its target by about one block. If unset, the size
    comes from :func:`choose_block_tokens`. :attr:`MixPlan.block_tokens` records the size used.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int | None = None
    shard_blocks: int = 4096
    seed: int = 42


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``layout`` holds each document's offset in its source's circular token sequence, ``sources`` holds sizes and
    targets, and ``seats`` has one row per block of the mix.
    """

    layout: DataFrame
    sources: DataFrame
    seats: DataFrame
    block_tokens: int
    settings: MixSettings

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.seats.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def spans(self) -> DataFrame:
        """Return the document word ranges ``[first_word, end_word)`` that fill each ``seat`` of each ``shard``."""
        block_size = self.block_tokens
        epochs = (
            join_null_safe(self.layout.filter("size > 0"), self.sources, ["source"])
            .withColumn(
                "lap", F.explode(F.sequence(F.lit(0), F.lit(self.settings.max_epochs)))
            )
            .withColumn("origin", F.expr("offset + lap * source_size - start"))
            .withColumn("low", F.expr("greatest(origin, 0)"))
            .withColumn(
                "high", F.expr(f"least(origin + size, supply, bids * {block_size})")
            )
            .filter("low < high")
        )
        spans = epochs.selectExpr(
            "*",
            f"explode(sequence(low div {block_size}, (high - 1) div {block_size})) AS block",
        ).selectExpr(
            "source",
            "block",
            "doc_id",
            "position",
            f"greatest(low, block * {block_size}) - origin AS first_word",
            f"least(high, (block + 1) * {block_size}) - origin AS end_word",
            "size",
        )
        return join_null_safe(spans, self.seats, ["source", "block"])

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's ``source_size`` and ``target``.

        ``copies`` rounds the usage to whole documents by counting how often the mix includes the middle word.
        """
        doc_usage = (
            self.spans()
            .groupBy("source", "position")
            .agg(
                F.expr("sum(end_word - first_word) AS taken"),
                F.expr(
                    "count_if(first_word <= size div 2 AND size div 2 < end_word) AS copies"
                ),
            )
        )
        joined = join_aggregated(
            self.layout, doc_usage, ["source", "position"], "left"
        ).fillna(0, ["taken", "copies"])
        return join_null_safe(joined, self.sources, ["source"])

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the full rows of the documents that the mix was planned for, each repeated ``copies`` times.

        The copy count changes at most three times along a source's sampling order. Only those breakpoints are joined
        to the documents, so the texts need no shuffle. Duplicate rows all get the same count.
        """
        breakpoints = (
            self.usage()
            .filter("size > 0")
            .groupBy("source", "copies", F.expr("offset + size div 2 < start"))
            .agg(F.min("draw").alias("draw"))
            .groupBy("source")
            .agg(F.collect_list(F.struct("draw", "copies")).alias("steps"))
        )
        rows = docs.filter(text_or_empty().rlike(WORD_PATTERN)).select(
            "source", _sampling_hash(self.settings), F.struct("*").alias("row")
        )
        copies_expr = "array_max(filter(steps, step -> step.draw <= draw)).copies"
        joined = join_null_safe(rows, materialize(breakpoints), ["source"])
        return joined.selectExpr(
            "row", f"explode(array_repeat(true, int({copies_expr})))"
        ).select("row.*")


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in source name order with nulls last."""
    ranked = with_row_number(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight = F.get(
        F.array(*map(F.lit, weights)),
        ((F.col("position") - 1) % len(weights)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def choose_block_tokens(mix_tokens: float) -> int:
    """Return the largest block size that yields at least ``MIN_BLOCKS`` blocks, clamped to 1..``MAX_BLOCK_TOKENS``."""
    return int(min(max(mix_tokens // MIN_BLOCKS, 1), MAX_BLOCK_TOKENS))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of documents with a ``source`` column, given one ``weight`` per source.

    Null is treated as a regular source. Sources without a positive weight and texts that are null or have no words
    contribute nothing, and a long text spans multiple blocks. Rows with null or duplicate ids are separate documents.
    Ties between quotients are broken by source name. The plan depends only on the seed, ids, texts and sources, not on
    other columns, row order or partitioning. Empty input produces an empty mix.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count, _sampling_hash(settings))
    )
    cumulative = with_running_aggregates(
        doc_sizes,
        ["source"],
        ["draw", "doc_id", "size"],
        {"position": F.lit(1), "end": F.col("size")},
    )
    layout = materialize(
        cumulative.selectExpr(*doc_sizes.columns, "position", "`end` - size AS offset")
    )

    source_sizes = layout.groupBy("source").agg(F.sum("size").alias("source_size"))
    capacities = materialize(
        join_null_safe(
            source_sizes, weights.select("source", "weight"), ["source"], "left"
        ).selectExpr(
            *source_sizes.columns,
            "greatest(double(weight), 0) AS weight",
            f"source_size * {settings.max_epochs} AS supply",
        )
    )
    num_sources, corpus_size, total_capacity, total_weight = capacities.selectExpr(
        "count(*)",
        *(
            f"zeroifnull(sum({expr}))"
            for expr in ["source_size", "if(weight > 0, supply, 0)", "weight"]
        ),
    ).first()
    budget = min(settings.share * corpus_size, total_capacity)
    block_size = settings.block_tokens or choose_block_tokens(budget)
    num_blocks = round(budget / block_size)

    tokens_per_weight = _solve_tokens_per_weight(capacities, budget, total_weight)
    # A source's allocation is bounded by its proportional share of the total block count plus half a block per source.
    max_blocks = (
        F.floor(F.col("target") * ((num_blocks + num_sources / 2) / max(budget, 1))) + 2
    )
    num_candidates = F.when(
        F.col("target") > 0, F.least(max_blocks, F.ceil(F.col("supply") / block_size))
    ).otherwise(0)
    first_block = F.pmod(
        F.xxhash64(F.lit(settings.seed), "source"),
        F.expr(f"greatest(source_size div {block_size}, 1)"),
    )
    sources = materialize(
        capacities.withColumn(
            "target",
            F.least(
                F.col("supply").cast("double"), F.col("weight") * tokens_per_weight
            ),
        )
        .withColumn("bids", num_candidates)
        .withColumn("start", first_block * block_size)
    )
    return MixPlan(
        layout,
        sources,
        _apportion_blocks(sources, num_blocks, settings.shard_blocks),
        block_size,
        settings,
    )


def _sampling_hash(settings: MixSettings) -> Column:
    return F.xxhash64(F.lit(settings.seed), "doc_id", text_or_empty()).alias("draw")


def _solve_tokens_per_weight(
    capacities: DataFrame, budget: float, total_weight: float
) -> float:
    """Solve for the rate at which the sum of ``min(supply, rate * weight)`` equals the token budget.

    Sources are exhausted in ascending order of ``supply / weight``. Assuming that exactly a given prefix of that order
    is exhausted yields a lower bound on the rate. The bound is exact for one prefix, so the maximum is the solution.
    """
    order_by = [F.col("supply") / F.col("weight"), "source"]
    running_sums = {"supplied": F.col("supply"), "weighed": F.col("weight")}
    cumulative = with_running_aggregates(
        capacities.filter("weight > 0"), [], order_by, running_sums
    )
    remaining_weight = F.greatest(total_weight - F.col("weighed"), F.lit(0))
    rate = (budget - F.expr("supplied - supply")) / (F.col("weight") + remaining_weight)
    return cumulative.select(F.max(rate)).first()[0] or 0.0


def _apportion_blocks(
    sources: DataFrame, num_blocks: int, shard_blocks: int
) -> DataFrame:
    """Return the top blocks by quotient: ``source``, ``block`` index, position in the mix (``seat``) and ``shard``."""
    pages = sources.filter("bids > 0").selectExpr(
        "*", f"explode(sequence(0L, bids - 1, {BIDS_PER_PAGE}L)) AS page"
    )
    candidates = (
        pages.repartition(get_parallelism(sources.sparkSession), "source", "page")
        .selectExpr(
            "source",
            "target",
            f"explode(sequence(page, least(page + {BIDS_PER_PAGE}, bids) - 1)) AS block",
        )
        .selectExpr("source", "block", "target / (2 * block + 1) AS quotient")
    )
    ranked = with_row_number(
        candidates, [], [F.desc("quotient"), F.asc_nulls_last("source"), "block"]
    )
    return ranked.filter(F.col("position") <= num_blocks).selectExpr(
        "source",
        "block",
        "position - 1 AS seat",
        f"(position - 1) div {shard_blocks} AS shard",
    )

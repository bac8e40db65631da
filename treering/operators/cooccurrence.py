"""Find pairs of items that co-occur in at least a given number of baskets.

A full self-join would let one very large basket produce a quadratic number of rows, most of which are later discarded.
Instead, each item's ``min_support - 1`` largest baskets are excluded from candidate generation (prefix filtering;
Chaudhuri et al., 2006). A frequent pair must still co-occur in a basket that neither item excluded, so the few excluded
baskets are looked up only for these candidate pairs. The counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.operators.joins import join_aggregated
from treering.operators.ordering import top_n_per_group
from treering.session import get_parallelism
from treering.workspace import materialize

TILE_SIZE = 256


def find_frequent_pairs(
    basket_items: DataFrame,
    group_cols: Sequence[str],
    min_support: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with each item's basket count and their ``shared`` basket count.

    The input must contain distinct ``basket`` and ``item`` rows.
    """
    item_keys = [*group_cols, "item"]
    basket_keys = [*group_cols, "basket"]
    item_counts = (
        basket_items.groupBy(*item_keys)
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
    frequent = join_aggregated(basket_items, item_counts, item_keys)
    with_sizes = materialize(
        join_aggregated(
            frequent,
            frequent.groupBy(*basket_keys).agg(F.count("*").alias("size")),
            basket_keys,
        )
    )
    largest_baskets = top_n_per_group(
        with_sizes, item_keys, [F.desc("size"), F.desc("basket")], min_support - 1
    )
    excluded_baskets = largest_baskets.groupBy(*item_keys).agg(
        F.sort_array(F.collect_list("basket")).alias("aside")
    )
    prefix_rows = (
        join_aggregated(with_sizes, excluded_baskets, item_keys, "left")
        .withColumn("aside", F.expr("coalesce(aside, array())"))
        .filter("size > 1 AND NOT array_contains(aside, basket)")
    )

    pair_cols = [*group_cols, "item_a", "item_b", "baskets_a", "baskets_b"]
    candidates = (
        _self_join_by_basket(prefix_rows, basket_keys, tile_size)
        .groupBy(*pair_cols, "aside_a", "aside_b")
        .agg(F.count("*").alias("met"))
    )
    lookups = candidates.selectExpr(
        *pair_cols,
        "met",
        """inline_outer(concat(
            transform(aside_a, basket -> struct(basket, item_b AS item)),
            transform(array_except(aside_b, aside_a), basket -> struct(basket, item_a AS item))))""",
    )
    return (
        lookups.join(
            with_sizes.select(*basket_keys, "item", "size"),
            [*basket_keys, "item"],
            "left",
        )
        .groupBy(*pair_cols)
        .agg(F.expr("max(met) + count(size) AS shared"))
        .filter(F.col("shared") >= min_support)
    )


def _self_join_by_basket(
    prefix_rows: DataFrame, basket_keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Pair the items in each basket, splitting large baskets into tiles to spread the work across tasks."""
    tiled = prefix_rows.withColumn("tiles", F.ceil(F.col("size") / tile_size))

    def build_join_side(suffix: str, tile_expr: str) -> DataFrame:
        columns = [
            f"{name} AS {name}_{suffix}" for name in ("item", "baskets", "aside")
        ]
        df = tiled.selectExpr(*basket_keys, f"{tile_expr} AS tile", *columns)
        return df.repartition(
            get_parallelism(prefix_rows.sparkSession), *basket_keys, "tile"
        )

    replicated = build_join_side("a", "explode(sequence(0, tiles - 1))")
    salted = build_join_side("b", "pmod(xxhash64(item), tiles)")
    return replicated.join(salted, [*basket_keys, "tile"]).filter("item_a < item_b")

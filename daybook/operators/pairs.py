"""Exact co-occurrence totals for items that share baskets.

A self-join on the basket key would shuffle every item pair and send all pairs of a hot key to one
task. Instead, identical baskets are first merged into one weighted basket, so the work scales
with the number of distinct baskets, and pair weights are pre-aggregated in each task, so only
totals are shuffled. Large baskets are split into blocks that are distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.expressions import total
from daybook.operators.joins import cross_join_config
from daybook.scratch import materialize
from daybook.session import get_shuffle_partitions

# Maximum number of items on each side of a block pair.
BLOCK_SIZE = 256


def compute_cooccurrence(
    baskets: DataFrame, block_size: int = BLOCK_SIZE, with_unshared: bool = False
) -> DataFrame:
    """For each pair of co-occurring items, sum the weights of the baskets that contain both.

    Args:
        baskets: ``items`` (an array of distinct items), ``weight`` and any other columns to sum.
            A basket of n items produces n * (n - 1) / 2 result rows, so the basket itself is
            always small relative to the output.
        with_unshared: whether to include a zero-filled row for pairs that share no basket.

    Returns:
        One row per pair with ``item_a`` < ``item_b``, containing each summed column, ``weight_a``
        and ``weight_b`` (the total weight of each item's baskets) and ``weight_all`` (the total
        weight of all baskets).
    """
    sums = [total(name).alias(name) for name in baskets.columns if name != "items"]
    merged = baskets.groupBy(F.sort_array("items").alias("items")).agg(*sums)
    merged = materialize(merged.withColumn("basket", F.monotonically_increasing_id()))
    is_large = F.size("items") > block_size
    block_pairs = (
        merged.filter(~is_large)
        .withColumns({"a": F.col("items"), "b": F.col("items")})
        .drop("items")
        .unionByName(_build_block_pairs(merged.filter(is_large), block_size))
        .repartition(get_shuffle_partitions(baskets.sparkSession), "a", "b")
    )
    # The diagonal (item_a == item_b) holds the per-item totals.
    pair_totals = materialize(
        block_pairs.withColumn("item_a", F.explode("a"))
        .withColumn("item_b", F.explode("b"))
        .filter(F.col("item_a") <= F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(*sums)
    )
    on_diagonal = F.col("item_a") == F.col("item_b")
    item_weights = pair_totals.filter(on_diagonal).select("item_a", "weight")
    weights_a = item_weights.toDF("item_a", "weight_a")
    weights_b = item_weights.toDF("item_b", "weight_b")
    if with_unshared:
        all_pairs = cross_join_config(weights_a, weights_b).filter(
            F.col("item_a") < F.col("item_b")
        )
        pairs = all_pairs.join(pair_totals, ["item_a", "item_b"], "left").fillna(0)
    else:
        pairs = (
            pair_totals.filter(~on_diagonal)
            .join(weights_a, "item_a")
            .join(weights_b, "item_b")
        )
    return pairs.withColumn("weight_all", merged.agg(F.sum("weight")).scalar())


def _build_block_pairs(baskets: DataFrame, block_size: int) -> DataFrame:
    """Split each basket's ``items`` into blocks and return all pairs ``(a, b)``, including self-pairs.

    Blocks are repartitioned before pairing, so no single task builds all block pairs of a basket.
    """
    block_start = F.col("own")
    other_start = F.col("other")
    passthrough_columns = baskets.drop("items").columns
    block_starts = F.sequence(F.lit(1), "size", F.lit(block_size))
    return (
        baskets.withColumn("size", F.size("items"))
        .withColumn("own", F.explode(block_starts))
        .withColumn("items", F.slice("items", block_start, block_size))
        .repartition(get_shuffle_partitions(baskets.sparkSession), "basket", "own")
        .withColumn("other", F.explode(block_starts))
        .groupBy(
            *passthrough_columns,
            F.least(block_start, other_start),
            F.greatest(block_start, other_start),
        )
        .agg(F.min("items").alias("a"), F.max("items").alias("b"))
        .select(*passthrough_columns, "a", "b")
    )


def jaccard() -> Column:
    """Return the Jaccard index for a row from ``compute_cooccurrence``."""
    return F.col("weight") / (F.col("weight_a") + F.col("weight_b") - F.col("weight"))

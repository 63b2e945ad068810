"""Mix sources to target weights with hierarchical token budgets, using only built-in functions.

Documents are grouped into the leaves of a hierarchy, such as domain, language, source. The token
budget is allocated top-down, with each node splitting its budget among its children by weight.
Budget that a child cannot fill is redistributed to its siblings, and goes to other branches only
when all siblings are exhausted.

Each leaf is sampled in epochs, each with its own seeded order: full epochs first, then the longest
prefix of the next epoch that fits the budget. That prefix is defined by a cutoff on the sample key,
found without sorting the leaf, so the documents themselves are only filtered and replicated.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.expressions import total
from daybook.operators.joins import join_lookup
from daybook.scratch import materialize_with_stats

# Exclusive upper bound of the sample keys that order documents within an epoch.
SAMPLE_KEY_RANGE = 2**62


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy, with a node for each value of a column, including null.

    Attributes:
        weights: each node's weight relative to its siblings, keyed by its value or by its path
            from the root as a tuple. Path keys take precedence. A zero weight excludes the node.
        default_weight: the weight of nodes not listed in ``weights``.
    """

    column: str
    weights: Mapping[str | None | tuple[str | None, ...], float] = field(
        default_factory=dict
    )
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    Attributes:
        levels: hierarchy levels, ordered from root to leaf.
        tokens: total token budget. Defaults to ``share`` times the corpus size.
        max_epochs: maximum passes over a leaf. This cap can leave the mix below its budget.
    """

    levels: Sequence[Level]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words to approximate a token count without a tokenizer."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long")


def mix(documents: DataFrame, recipe: Recipe, token_count: Column) -> DataFrame:
    """Return one row per sampled document and epoch, with a zero-based ``epoch`` column.

    All columns are preserved, except that an existing ``epoch`` is replaced. No leaf exceeds its
    budget, and any shortfall is smaller than its next document. Sampling depends on ids, token
    counts and the recipe, never on partitioning.

    A null or negative ``token_count`` is treated as zero. Such documents are still selected by
    sample key, but a leaf with no tokens is excluded. Rows in a leaf with the same id, including
    null, share a sample key and are selected together. Empty input returns an empty DataFrame.
    """
    sizes = _document_sizes(documents, recipe, token_count)
    sampling_plan = materialize_with_stats(
        _leaf_budgets(sizes, recipe)
        .filter(F.col("budget") > 0)
        .select(
            "path",
            F.expr("budget div tokens").alias("whole_epochs"),
            (F.col("budget") % F.col("tokens")).alias("rest"),
            F.ceil(SAMPLE_KEY_RANGE / F.sqrt("documents")).alias("places_per_range"),
        )
    )
    cutoffs = materialize_with_stats(_cutoffs(sizes, sampling_plan, recipe.seed))
    rows = documents.select(
        _path(recipe), "doc_id", F.struct("*").dropFields("epoch").alias("row")
    )
    num_copies = F.col("whole_epochs") + (
        _sample_key(recipe.seed) < F.col("cutoff")
    ).cast("int")
    return (
        join_lookup(rows, cutoffs, "path")
        .filter(num_copies > 0)
        .select(
            "row.*",
            F.explode(F.sequence(F.lit(0), num_copies.cast("int") - 1)).alias("epoch"),
        )
    )


def compute_budgets(
    documents: DataFrame, recipe: Recipe, token_count: Column
) -> DataFrame:
    """Return ``path, documents, tokens, budget`` for each leaf, as ``mix`` would allocate it."""
    return _leaf_budgets(_document_sizes(documents, recipe, token_count), recipe)


def _path(recipe: Recipe) -> Column:
    return F.array(
        *(F.col(level.column).cast("string") for level in recipe.levels)
    ).alias("path")


def _document_sizes(
    documents: DataFrame, recipe: Recipe, token_count: Column
) -> DataFrame:
    size = F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens")
    return materialize_with_stats(documents.select(_path(recipe), "doc_id", size))


def _leaf_budgets(sizes: DataFrame, recipe: Recipe) -> DataFrame:
    leaves = materialize_with_stats(
        sizes.groupBy("path").agg(
            F.count("*").alias("documents"), total("tokens").alias("tokens")
        )
    )
    weights = [
        _weight(level, depth) for depth, level in enumerate(recipe.levels, start=1)
    ]
    eligible = leaves.withColumn(
        "supply", F.floor(F.col("tokens") * recipe.max_epochs)
    ).filter((F.array_min(F.array(*weights)) > 0) & (F.col("supply") > 0))
    total_budget = F.coalesce(
        F.lit(recipe.tokens), F.floor(total("tokens") * recipe.share)
    )
    budgets = leaves.agg(
        F.array().cast("array<string>").alias("path"), total_budget.alias("budget")
    )
    for depth, weight in enumerate(weights, start=1):
        nodes = (
            eligible.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(F.sum("supply").alias("supply"))
            .withColumns({"parent": F.slice("path", 1, depth - 1), "weight": weight})
        )
        budgets = _allocate_budget(
            nodes.join(budgets.toDF("parent", "available"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna(0, "budget")


def _weight(level: Level, depth: int) -> Column:
    """Return the weight of the node at ``depth`` on a row's path."""
    weight = F.when(F.lit(False), 0.0)
    for key in sorted(level.weights, key=lambda key: not isinstance(key, tuple)):
        values = key if isinstance(key, tuple) else (key,)
        path_suffix = F.slice("path", depth - len(values) + 1, len(values))
        key_array = F.array(*(F.lit(value).cast("string") for value in values))
        weight = weight.when(path_suffix == key_array, float(level.weights[key]))
    return weight.otherwise(float(level.default_weight))


def _allocate_budget(nodes: DataFrame) -> DataFrame:
    """Split the ``available`` budget among siblings by ``weight``, capping each at its ``supply``.

    Returns ``path, budget``. All uncapped siblings get the same tokens per unit of weight. Each
    candidate number of capped siblings gives a lower bound on that rate, so the maximum is the true
    rate. Budgets are then rounded to whole tokens by the largest remainder method.
    """
    supply = F.col("supply")
    weight = F.col("weight")
    available = F.col("available")
    by_parent = Window.partitionBy("parent")
    sort_key = F.struct(supply / weight, "path")
    preceding_supply = F.sum(supply).over(by_parent.orderBy(sort_key)) - supply
    remaining_weight = F.sum(weight).over(by_parent.orderBy(sort_key.desc()))

    exact, floored = F.col("exact"), F.floor("exact")
    by_remainder = by_parent.orderBy(floored == supply, floored - exact, "path")
    rounds_up = F.row_number().over(by_remainder) <= available - F.sum(floored).over(
        by_parent
    )
    return (
        nodes.withColumn("rate", (available - preceding_supply) / remaining_weight)
        .withColumn("exact", F.least(supply, F.max("rate").over(by_parent) * weight))
        .select(
            "path", F.least(supply, floored + rounds_up.cast("long")).alias("budget")
        )
    )


def _sample_key(seed: int) -> Column:
    """Return the seeded hash that orders a document within its leaf's final, partial epoch."""
    return F.pmod(
        F.xxhash64(F.lit(seed), "whole_epochs", "doc_id"), F.lit(SAMPLE_KEY_RANGE)
    )


def _cutoffs(sizes: DataFrame, sampling_plan: DataFrame, seed: int) -> DataFrame:
    """Return ``path, whole_epochs, cutoff``, where ``cutoff`` is the first sample key over budget.

    A leaf of n documents is aggregated into about sqrt(n) key ranges, and only the range where the
    partial epoch's budget runs out is searched. No task sorts much more than sqrt(n) rows per leaf.
    """
    keyed_sizes = (
        join_lookup(sizes, sampling_plan, "path")
        .withColumn("place", _sample_key(seed))
        .withColumn("range", F.expr("place div places_per_range"))
    )
    cutoff_ranges = materialize_with_stats(
        _first_step_over_budget(keyed_sizes, "range")
    )
    candidates = join_lookup(
        keyed_sizes.drop("rest", "whole_epochs"), cutoff_ranges, ["path", "range"]
    )
    cutoff_keys = _first_step_over_budget(candidates, "place").select("path", "place")
    cutoff = F.when(F.col("rest") > 0, F.col("place")).otherwise(0)
    return sampling_plan.join(cutoff_keys, "path").select(
        "path", "whole_epochs", cutoff.alias("cutoff")
    )


def _first_step_over_budget(keyed_sizes: DataFrame, step_col: str) -> DataFrame:
    """Find each leaf's first ``step_col`` value over budget, with the unspent budget as ``rest``."""
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(step_col)
    ) - F.col("tokens")
    return (
        keyed_sizes.groupBy("path", "whole_epochs", "rest", step_col)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("rest", F.col("rest") - preceding_tokens)
        .filter((F.col("rest") >= 0) & (F.col("rest") < F.col("tokens")))
        .drop("tokens")
    )

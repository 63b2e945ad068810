"""HyperLogLog sketches: bounded-size approximate distinct counts that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.expressions import zero_if_null

# A sketch has 2**14 buckets: at most 16 KiB, with a standard error of 0.8%.
LG_BUCKETS = 14

# By default, a task with more than 128 groups falls back to sort-based aggregation. This higher
# threshold uses at most 128 MiB and builds sketches several times faster.
BUILD_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"}


def build_sketch(column: str) -> Column:
    """Aggregate a non-null column into an HLL sketch.

    Values are hashed first because the sketch skips empty strings, which must be counted here.
    """
    return F.hll_sketch_agg(F.xxhash64(column), LG_BUCKETS)


def estimate_union(sketches: Column) -> Column:
    """Merge a group's sketches and estimate the distinct count; return 0 if there are none."""
    return zero_if_null(F.hll_sketch_estimate(F.hll_union_agg(sketches)))

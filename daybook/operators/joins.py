"""Join and union helpers that keep partitions balanced under key skew."""

from __future__ import annotations

import math
import operator
from collections import Counter, defaultdict
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    plan_has_generator,
    get_shuffle_partitions,
)

# Up to this many ids are inlined in a filter for predicate pushdown; larger lists use a join.
MAX_INLINE_IDS = 1_000

# Skew is detected by counting fact rows in several hash buckets per shuffle task. Buckets larger
# than an average partition are salted, with a target size of at least ROWS_PER_SALT rows per salt.
BUCKETS_PER_TASK = 4
MIN_SKEW_BUCKETS = 4_096
ROWS_PER_SALT = 50_000

# Maximum number of entries in a broadcast list, regardless of its size in bytes.
MAX_LIST_ENTRIES = 100_000

# Maximum fan-out within existing partitions; above this, rows are repartitioned first.
MAX_REPEATS_IN_PLACE = 100

# Maximum number of 64-bit words in the ``bloom_prefilter`` Bloom filter (8 MiB).
FILTER_WORDS = 2**20


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation replaces a full outer join with a single shuffle and
    benefits from map-side partial aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns. Nulls never match.

    A small key set is inlined as a filter for predicate pushdown. A larger one uses a join.
    """
    *scope_cols, id_col = keys_df.columns
    keys_df = keys_df.dropna()
    key_rows = keys_df.take(MAX_INLINE_IDS + 1)
    if len(key_rows) > MAX_INLINE_IDS:
        return join_lookup(df, keys_df.distinct(), keys_df.columns).select(*df.columns)

    ids_by_scope = defaultdict(set)
    for *scope, id_value in key_rows:
        ids_by_scope[tuple(scope)].add(id_value)
    predicate = F.lit(False)
    for scope, ids in ids_by_scope.items():
        scope_conditions = (
            F.col(name) == value for name, value in zip(scope_cols, scope)
        )
        predicate |= reduce(
            operator.and_, scope_conditions, F.col(id_col).isin(sorted(ids))
        )
    return df.filter(predicate)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows matching ``keys_df``, plus a few false positives, without shuffling ``df``.

    This prunes a table before an exact join, using a Bloom filter of bounded size. The false
    positive rate is under 1% at 5 million keys. Key column types must match on both sides.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    one = F.lit(1).cast("long")
    word_index = F.pmod(F.shiftright(key_hash, 18), FILTER_WORDS)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = keys_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    might_contain = (F.col("filter_word") == word_index) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join a skewed fact table to a lookup table with few rows per key.

    A lookup within the session's broadcast threshold is broadcast. Otherwise, a first pass counts
    fact rows in a bounded number of hash buckets, and only the skewed buckets are salted: their
    fact rows are distributed across as many tasks as needed, and their lookup rows are replicated
    for each salt. Replication grows the lookup by at most about 25%.

    The salt is derived from the input partition id. Unlike a row hash, it also distributes
    duplicate rows, and unlike a random number, it is stable across task retries.
    """
    join_keys = [on] if isinstance(on, str) else on
    if estimate_size_bytes(lookup) > get_broadcast_threshold(lookup.sparkSession):
        return _join_salted(facts, lookup, join_keys, how)
    if plan_has_generator(lookup) and not is_broadcastable(lookup):
        return _join_salted(facts, lookup.hint("merge"), join_keys, how)
    return facts.join(F.broadcast(lookup), join_keys, how)


def _join_salted(
    facts: DataFrame, lookup: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    num_salts = _salt_counts(facts, join_keys)
    if num_salts is None:
        return facts.join(lookup, join_keys, how)
    salted_facts = facts.withColumn("salt", F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")


def _salt_counts(facts: DataFrame, join_keys: list[str]) -> Column | None:
    """Return the number of salts for each row's join key, or ``None`` if there is no skew."""
    num_buckets = max(
        MIN_SKEW_BUCKETS, BUCKETS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    )
    bucket = F.pmod(F.xxhash64(*join_keys), num_buckets)
    bucket_sizes = Counter(dict(facts.groupBy(bucket).count().collect()))
    skew_threshold = max(
        ROWS_PER_SALT, bucket_sizes.total() / num_buckets * BUCKETS_PER_TASK
    )
    salt_counts = {
        bucket_id: math.ceil(size / skew_threshold)
        for bucket_id, size in bucket_sizes.most_common()
        if size > skew_threshold
    }
    if not salt_counts:
        return None
    salts_by_bucket = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.when(
        bucket.isin(list(salt_counts)), salts_by_bucket[bucket.cast("int")]
    ).otherwise(1)


def join_config(
    facts: DataFrame, config_df: DataFrame, on: str | list[str]
) -> DataFrame:
    """Join like ``join_lookup``, but measure the config table instead of estimating its size.

    Counting the config is cheaper than counting the facts. This matters for database sources and
    views, where Spark has no size statistics.
    """
    if is_broadcastable(config_df):
        return facts.join(F.broadcast(config_df), on)
    return _join_salted(
        facts, config_df.hint("merge"), [on] if isinstance(on, str) else on, "inner"
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast by reading a bounded number of rows."""
    return _count_if_broadcastable(df) is not None


def _count_if_broadcastable(df: DataFrame) -> int | None:
    """Return the row count if the uncompressed data fits the broadcast limits, else ``None``."""
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return None
    row_sizes = df.selectExpr("octet_length(to_json(struct(*)))").take(
        MAX_LIST_ENTRIES + 1
    )
    within_limits = (
        len(row_sizes) <= MAX_LIST_ENTRIES
        and sum(size for (size,) in row_sizes) <= threshold
    )
    return len(row_sizes) if within_limits else None


def cross_join_config(df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with a config table to generate every cell of a report.

    If the config is too large to broadcast, it is hashed into pages and ``df`` into blocks. Each
    ``(block, page)`` pair is then a distinct join key, with several keys per shuffle partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    config_count = _count_if_broadcastable(config_df)
    if config_count is not None:
        if config_count > MAX_REPEATS_IN_PLACE:
            df = df.repartition(num_partitions, *df.columns)
        return df.select(
            "*", F.inline(config_df.agg(F.collect_list(F.struct("*"))).scalar())
        )

    num_blocks = 2 * math.ceil(math.sqrt(num_partitions))
    bucket_counts = {
        "block": num_blocks,
        "page": max(num_blocks, math.ceil(config_df.count() / MAX_LIST_ENTRIES)),
    }

    def bucket_and_replicate(
        input_df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        return input_df.select(
            "*",
            F.pmod(F.hash(*input_df.columns), bucket_counts[bucket_col]).alias(
                bucket_col
            ),
            F.explode(
                F.sequence(F.lit(0), F.lit(bucket_counts[replica_col] - 1))
            ).alias(replica_col),
        ).repartition(num_partitions, *bucket_counts)

    config_pages = bucket_and_replicate(config_df, "page", "block").hint("merge")
    return (
        bucket_and_replicate(df, "block", "page")
        .join(config_pages, list(bucket_counts))
        .drop(*bucket_counts)
    )

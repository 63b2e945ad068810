"""Test the core operators used by jobs against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from daybook.operators import components, joins, pairs
from tests.comparison import assert_same_rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_spreads_identical_hot_key_rows_across_partitions(spark, configure, how):
    configure("spark.sql.shuffle.partitions", "32")
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 7).when(id_col % 3 == 1, id_col % 1000)
    facts_df = spark.range(0, 30_000, numPartitions=64).select(key.alias("key"))
    lookup_df = spark.range(900).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )

    joined_df = joins.join_lookup(facts_df, lookup_df, "key", how).withColumn(
        "task", F.spark_partition_id()
    )
    rows = joined_df.collect()
    assert_same_rows(
        [row[:2] for row in rows], facts_df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 10


@pytest.mark.parametrize("entries", [0, 3, 20])
def test_cross_join_is_complete_with_or_without_broadcast(spark, monkeypatch, entries):
    monkeypatch.setattr(joins, "MAX_LIST_ENTRIES", 3)
    joined_df = joins.cross_join_config(
        spark.range(2), spark.range(entries).toDF("entry")
    )
    assert sorted(joined_df.collect()) == list(product(range(2), range(entries)))


def test_is_broadcastable_uses_actual_size_and_session_threshold(spark, configure):
    def explode_rows(df, count):
        return df.select(F.explode(F.sequence(F.lit(1), F.lit(count))))

    assert not joins.is_broadcastable(
        explode_rows(explode_rows(spark.range(1), 4_000), 5_000)
    )
    assert not joins.is_broadcastable(
        spark.range(6_000).select(F.repeat(F.lit("x"), 2_000))
    )
    assert joins.is_broadcastable(spark.range(6_000))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not joins.is_broadcastable(spark.range(1))


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_large_cross_join_is_spread_across_partitions(spark, configure, limit):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    single_partition_df = spark.range(0, 300, numPartitions=1)
    joined_df = joins.cross_join_config(
        single_partition_df, single_partition_df.toDF("entry")
    )
    partition_sizes = dict(
        joined_df.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 300 * 300 and max(partition_sizes) <= 300 * 300 / 2


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 50)
    candidate_keys = {
        key for (key,) in joins.bloom_prefilter(spark.range(100_000), keys_df).collect()
    }
    assert candidate_keys >= set(range(0, 100_000, 50)) and len(candidate_keys) < 2_020


@pytest.mark.parametrize("tile_items", [1, 3, 256])
def test_cooccurrence_is_exact_for_any_tile_size(spark, tile_items):
    rng = random.Random(3)
    baskets = [
        (rng.sample(range(20), rng.choice([0, 1, 2, 2, 7, 20])), 2) for _ in range(80)
    ]
    item_counts = Counter(item for items, _ in baskets for item in items)
    pair_counts = Counter(
        pair for items, _ in baskets for pair in combinations(sorted(items), 2)
    )

    baskets_df = spark.createDataFrame(baskets, "items array<int>, weight int")
    totals_df = pairs.compute_cooccurrence(baskets_df, tile_items)
    assert_same_rows(
        totals_df.select(
            "item_a", "item_b", "weight", "weight_a", "weight_b", "weight_all"
        ).collect(),
        [
            (a, b, 2 * count, 2 * item_counts[a], 2 * item_counts[b], 160)
            for (a, b), count in pair_counts.items()
        ],
    )


def test_connected_components_converge_quickly_on_long_chains_and_stars(
    spark, monkeypatch
):
    chain = range(3000)
    star = range(5000, 7000)
    ring = [8000, 8001, 8002]
    edges = [
        *pairwise(chain),
        *((leaf, star[-1]) for leaf in star),
        *pairwise(ring * 2),
    ]
    edges += [(9000, 9000), (9001, None)]
    seeds = []
    choose_merges = components._choose_merges

    def choose_merges_spy(edges, seed):
        seeds.append(seed)
        return choose_merges(edges, seed)

    monkeypatch.setattr(components, "_choose_merges", choose_merges_spy)
    labels_df = components.label_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    groups = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in groups) == [list(chain), list(star), ring]
    assert all(component in nodes for component, nodes in groups)
    assert len(seeds) <= 12

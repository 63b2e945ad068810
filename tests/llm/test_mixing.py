from collections import defaultdict
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql import functions as F

from daybook.llm import mixing
from daybook.llm.mixing import Level, Recipe
from tests.comparison import assert_same_rows
from tests.llm.rows import get_executed_plan, table, with_conflicting_columns

SIZE_SCHEMA = "doc_id long, lang string, source string, size long"


def test_budget_shortfall_is_redistributed_to_siblings_first(spark):
    leaf_sizes = {
        ("en", "a"): 100,
        ("en", "b"): 9000,
        ("en", "c"): 9000,
        ("de", "a"): 9000,
    }
    leaf_sizes |= {
        ("de", "b"): 9000,
        ("fr", "a"): 30,
        ("fr", None): 20,
        ("xx", "a"): 9000,
    }
    documents_df = table(
        spark, SIZE_SCHEMA, ((1, *leaf, size) for leaf, size in leaf_sizes.items())
    )
    levels = Level("lang", {"en": 2, "xx": 0}), Level(
        "source", {"c": 3, ("de", "b"): 4}
    )
    budgets = mixing.compute_budgets(
        documents_df, Recipe(levels, tokens=1551), F.col("size")
    ).collect()
    assert {tuple(row.path): row.budget for row in budgets} == {
        **{("fr", "a"): 30, ("fr", None): 20, ("xx", "a"): 0},
        **{("en", "a"): 100, ("en", "b"): 225, ("en", "c"): 676},
        **{("de", "a"): 100, ("de", "b"): 400},
    }


def reference_hash_position(seed, epoch, doc_id):
    digest = 42
    for value, num_bytes in ((seed, 4), (epoch, 8), (doc_id, 8)):
        if value is not None:
            digest = xxhash.xxh64_intdigest(value.to_bytes(num_bytes, "little"), digest)
    return digest % mixing.SAMPLE_KEY_RANGE


def reference_sample(rows, budget, seed):
    full_epochs, remainder = divmod(budget, sum(row[3] or 0 for row in rows))
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[reference_hash_position(seed, full_epochs, row[0])].append(row)
    groups = [rows_by_key[key] for key in sorted(rows_by_key)]
    running_totals = accumulate(sum(row[3] or 0 for row in group) for group in groups)
    prefix = [
        row
        for group, total in zip(groups, running_totals)
        if 0 < remainder >= total
        for row in group
    ]
    full_epoch_rows = [(row, epoch) for row in rows for epoch in range(full_epochs)]
    return full_epoch_rows + [(row, full_epochs) for row in prefix]


def test_each_leaf_samples_full_epochs_then_prefix_within_budget(spark):
    hot = [(doc_id, "en", "hot", 1 + doc_id % 40) for doc_id in range(600)]
    small = [(doc_id, None, "small", 25) for doc_id in range(600, 620)]
    small += [
        (600, None, "small", 25),
        (None, None, "small", 25),
        (621, None, "small", None),
    ]
    scarce = [(700, None, None, 10), (701, None, None, 0)]
    rows = [*hot, *small, *scarce, (800, "de", "blank", 0)]
    documents_df = with_conflicting_columns(
        table(spark, SIZE_SCHEMA, rows), "path", "row", "tokens", "epoch"
    )
    recipe = Recipe(
        [Level("lang", {"en": 3}), Level("source")], 6000, max_epochs=3, seed=7
    )

    mixed_df = mixing.mix(documents_df, recipe, F.col("size"))
    assert "Exchange hashpartitioning" not in get_executed_plan(mixed_df)
    expected = [
        (*row, *["mine"] * 5, epoch)
        for leaf_rows, budget in ((hot, 4500), (small, 1470), (scarce, 30))
        for row, epoch in reference_sample(leaf_rows, budget, seed=7)
    ]
    assert_same_rows(mixed_df.collect(), expected)


def test_word_count_covers_full_text(spark):
    texts_df = table(
        spark, "text string", [(None,), ("",), (" a\n b ",), ("word " * 200_000,)]
    )
    assert [count for (count,) in texts_df.select(mixing.word_count()).collect()] == [
        0,
        0,
        2,
        200_000,
    ]


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="lang"):
        Level("lang", {"en": -1})

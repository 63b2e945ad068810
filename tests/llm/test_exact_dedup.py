import duckdb
from pyspark.sql import functions as F

from daybook.llm import exact_dedup
from daybook.plain_sql import load_statement
from tests.comparison import assert_same_rows
from tests.llm.rows import (
    TEXT_SCHEMA,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

LONG_TEXT = generate_text(0, 100_000)
ROWS = [
    *((doc_id, generate_text(doc_id % 150, 5)) for doc_id in range(200)),
    *((doc_id, "a hot text") for doc_id in range(200, 320)),
    *[(400, None), (401, ""), (402, " "), (403, "Case"), (404, "case")],
    *[(405, LONG_TEXT), (406, LONG_TEXT), (407, LONG_TEXT + ".")],
    *[(408, "twice"), (408, "twice"), (None, "twice"), (None, "no id")],
]


def test_groups_match_sql_even_with_saturated_bloom_filter(spark, as_if_large):
    documents_df = table(spark, TEXT_SCHEMA, ROWS)
    with duckdb.connect() as connection:
        connection.register("documents", documents_df.toArrow())
        expected = connection.sql(load_statement("exact_duplicates")).fetchall()
    for filter_words in (exact_dedup.MAX_FILTER_WORDS, 3):
        groups_df = exact_dedup.duplicate_groups(
            with_conflicting_columns(documents_df, "hash", "kept"), filter_words
        )
        assert_same_rows(groups_df.collect(), expected)


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    documents_df = with_conflicting_columns(
        table(spark, TEXT_SCHEMA, ROWS), "hash", "row", "word"
    )
    deduped_df = exact_dedup.drop_duplicates(documents_df)
    sorted_rows = sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0])
    expected = {
        text or "": (doc_id, text, *["mine"] * 5) for doc_id, text in sorted_rows
    }
    assert deduped_df.columns == documents_df.columns
    assert "Python" not in get_executed_plan(
        deduped_df
    ) and "Arrow" not in get_executed_plan(deduped_df)
    assert_same_rows(deduped_df.collect(), list(expected.values()))


def test_most_unique_rows_bypass_shuffle(spark):
    hashes_df = spark.range(20_000).select(
        F.xxhash64(F.col("id") % 19_000).alias("hash")
    )
    unique_df = exact_dedup.DuplicateBloomFilter(hashes_df).certainly_unique(hashes_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(unique_df)
    assert 17_000 < unique_df.count() <= 18_000


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.duplicate_groups(table(spark, TEXT_SCHEMA)).collect() == []

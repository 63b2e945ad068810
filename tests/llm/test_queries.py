"""Test the corpus queries on the sample tables with production settings."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from daybook.llm import queries
from tests.comparison import assert_same_rows
from tests.llm import test_embedding_dedup, test_licenses, test_simhash


@pytest.fixture
def rows_of(sample_tables):
    def read_rows(table, *columns):
        arrow_table = pq.read_table(
            f"{sample_tables}/{table}.parquet", columns=list(columns)
        )
        return list(zip(*arrow_table.to_pydict().values()))

    return read_rows


def test_license_scan_matches_brute_force(spark, sample_tables, rows_of):
    actual = [
        row[:3] for row in queries.license_matches(spark, sample_tables).collect()
    ]
    documents = rows_of("documents", "doc_id", "text")
    expected = {
        match for row in documents for match in test_licenses.reference_matches(*row)
    }
    assert len({name for _, name, _ in expected}) >= 4
    assert_same_rows(actual, list(expected))


def test_every_document_has_a_token_count(spark, sample_tables, rows_of):
    counts = {
        row[0]: row for row in queries.document_tokens(spark, sample_tables).collect()
    }
    for doc_id, text in rows_of("documents", "doc_id", "text"):
        assert text.count(" ") < counts.pop(doc_id).tokens <= len(text.encode()) + 1
    assert not counts


def test_source_mix_matches_recipe_weights(spark, sample_tables):
    mixed_pdf = queries.source_mix(spark, sample_tables).toPandas()
    shares = mixed_pdf.groupby("domain")["tokens"].sum() / mixed_pdf["tokens"].sum()
    assert shares.to_dict() == pytest.approx(queries.RECIPE.levels[0].weights, abs=0.03)
    assert (
        set(mixed_pdf["epoch"]) == {0, 1, 2}
        and not mixed_pdf.duplicated(["doc_id", "epoch"]).any()
    )


def test_simhash_fingerprints_and_groups_match_brute_force(
    spark, sample_tables, rows_of
):
    groups = test_simhash.plain_groups(rows_of("documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{bits % 2**64:016x}", group_id) for doc_id, bits, group_id in groups
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_tables).collect(), expected)


def test_page_text_matches_article_content(spark, sample_tables, rows_of):
    def extract_article(page):
        blocks = re.split("<p>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        return text, len(text)

    expected = [
        (*row[:2], *extract_article(row[2]))
        for row in rows_of("pages", "page_id", "url", "html")
    ]
    assert_same_rows(queries.page_texts(spark, sample_tables).collect(), expected)


def test_packing_preserves_all_tokens_with_little_padding(
    spark, sample_tables, rows_of
):
    chunks_pdf = queries.packed_pieces(spark, sample_tables).toPandas()
    by_document = chunks_pdf.groupby("doc_id")
    seq_lengths = chunks_pdf.groupby("sequence_id")["length"].sum()
    assert len(by_document) == len(rows_of("documents", "doc_id"))
    assert by_document["length"].sum().equals(by_document["doc_tokens"].first())
    assert seq_lengths.max() == 2048 and seq_lengths.mean() > 0.99 * 2048


def test_url_model_blocks_only_unwanted_hosts(spark, sample_tables):
    predictions = (
        queries.url_verdicts(spark, sample_tables).where("rule IS NULL").collect()
    )
    block_pattern = re.compile(r"\b(spam|bets|pills|ads|casino|adult)\b")
    verdicts = Counter(
        (bool(block_pattern.search(row.host)), row.verdict) for row in predictions
    )
    assert set(verdicts) == {(True, "block"), (False, "allow")}


def test_embedding_groups_match_brute_force(spark, sample_tables, rows_of):
    embeddings = rows_of("embeddings", "vec_id", "embedding", "label")
    expected = list(test_embedding_dedup.reference_groups(embeddings, 0.93))
    assert_same_rows(queries.embedding_groups(spark, sample_tables).collect(), expected)


def test_toxicity_model_predicts_held_out_labels(spark, sample_tables, rows_of):
    scored = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, sample_tables).collect()
    }
    assert len(scored) == len(rows_of("documents", "doc_id"))
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
    labels = [
        (scored[doc_id], toxic)
        for doc_id, toxic in rows_of("labels", "doc_id", "toxic")
    ]
    clean, toxic = (
        [row.predicted for row, y in labels if row.held_out and y == v] for v in (0, 1)
    )
    assert np.mean(clean) <= 0.05 and np.mean(toxic) >= 0.75

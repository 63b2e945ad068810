"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage results are materialized as Parquet
in the cluster's shared checkpoint directory, so losing an executor never reruns an earlier stage.

``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables. In every stage,
empty input gives empty output, texts are not truncated, and null text is treated as empty. All
stages but the last return exactly ``DOCUMENT_COLUMNS``, unchanged, and drop any other columns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from daybook.llm import exact_dedup, mixing, queries, simhash, toxicity
from daybook.scratch import materialize_with_stats

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Cap at one epoch so that mixing does not reintroduce duplicates after deduplication.
MIXING_RECIPE = replace(queries.RECIPE, share=0.8, max_epochs=1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a text-only classifier trained on the labelled documents."""
    model = queries.toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), model, queries.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id (nulls last)."""
    return exact_dedup.drop_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster.

    Rows that share an id are kept or dropped together. Rows with a null id are always kept.
    """
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to best match the domain, language and source mix in ``MIXING_RECIPE``.

    Shares are measured by word count. A null language or source is its own category. Within a
    source, rows that share an id are kept or dropped together.
    """
    docs_with_domain = docs.select(*DOCUMENT_COLUMNS, queries.domain())
    return mixing.mix(docs_with_domain, MIXING_RECIPE, mixing.word_count()).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the sequences. Duplicate rows are each packed."""
    return queries.packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_stats(stage(spark, docs, sf_dir))
    return docs

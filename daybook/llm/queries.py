"""Queries that run each operator on its full input table with production settings.

``source`` is a directory containing the tables as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (
    embedding_dedup,
    exact_dedup,
    html_text,
    licenses,
    mixing,
    packing,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from daybook.scratch import materialize_with_stats
from daybook.sources.tables import Folder

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_COSINE = 0.93

TOXICITY_THRESHOLD = 0.5
FOLDS = 5

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1

# Curated sources by domain. All other sources are treated as web crawl data.
DOMAIN_SOURCES = {
    "wiki": ("src1", "src2"),
    "books": ("src3", "src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}

RECIPE = mixing.Recipe(
    levels=(
        mixing.Level("domain", {"web": 0.45, "books": 0.2, "news": 0.2, "wiki": 0.15}),
        mixing.Level(
            "lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default_weight=0.02
        ),
        mixing.Level("source", {"src0": 4}),
    ),
    max_epochs=3,
)

URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)

# Gambling, adult, drug, advertising and fraud keywords, used to label training hosts as blocked.
UNWANTED_HOST_WORDS = (
    "bets betting casino gambling jackpot lottery poker roulette slots"
    " adult escort nude porn xxx"
    " cialis pills steroids viagra"
    " ads adserver clickbait popunder"
    " keygen malware phishing scam spam warez"
).split()

# Neutral words that are common in host names but rare in titles.
COMMON_HOST_WORDS = (
    "www com net org edu gov info blog shop store news forum wiki mail online web site"
    " best buy cheap club free live my now top win"
).split()


def license_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses detected in each document, with the matching passages."""
    return licenses.scan(read(spark, source, "documents"))


def document_tokens(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram model with a 32,000-piece vocabulary."""
    pieces = token_counts.read_pieces(
        _tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    documents = read(spark, source, "documents")
    return token_counts.count_tokens(documents, token_counts.Vocabulary(pieces))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Sample a corpus-sized mix using ``RECIPE``, with one row per sampled document and epoch."""
    sizes = read(spark, source, "documents").select(
        "doc_id", domain(), "lang", "source", mixing.word_count().alias("tokens")
    )
    return mixing.mix(materialize_with_stats(sizes), RECIPE, F.col("tokens"))


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    documents = read(spark, source, "documents")
    groups = simhash.near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text and its character count."""
    texts = html_text.extract(read(spark, source, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return packing_layout(read(spark, source, "documents"), tokenizer_dir)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a word-based classifier.

    Word frequencies come from page titles and paths. The URLs are unlabelled, so hosts containing
    an unwanted word serve as blocked examples, and the model learns the co-occurring features.
    """
    pages = read(spark, source, "pages")
    title = F.regexp_extract("html", r"(?i)<title[^<>]*>([^<]*)", 1)
    corpus = pages.select(
        F.concat_ws(" ", title, url_filter.path_of_url()).alias("text")
    )
    segmenter = url_filter.Segmenter.learn(
        corpus, UNWANTED_HOST_WORDS + COMMON_HOST_WORDS
    )
    parsed = materialize_with_stats(
        url_filter.parse(pages.select("page_id", "url"), segmenter)
    )
    is_unwanted = F.arrays_overlap("host_words", F.lit(UNWANTED_HOST_WORDS))
    model = url_filter.NaiveBayes.train(parsed, is_unwanted)
    return url_filter.decide(parsed, URL_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict", "log_odds", "host_words"
    )


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the smallest id in its group."""
    return embedding_dedup.near_duplicate_groups(
        read(spark, source, "embeddings"), MIN_COSINE
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document to keep."""
    return exact_dedup.duplicate_groups(read(spark, source, "documents"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    documents = read(spark, source, "documents").select("doc_id", "text")
    return toxicity.score(documents, toxicity_model(spark, source)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, source: str) -> toxicity.Model:
    labels = read(spark, source, "labels").filter(~_is_held_out())
    return toxicity.train(read(spark, source, "documents"), labels)


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return Folder(source).read(spark, table)


def domain() -> Column:
    cases = (
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*cases, F.lit("web")).alias("domain")


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack ``documents``, replacing each chunk's token ids with a checksum."""
    tokenizer_path = _tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    chunks = packing.tokenize_and_chunk(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksums = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_sequences(checksums, SEQUENCE_TOKENS)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def _tokenizer_file(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)

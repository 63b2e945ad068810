"""Detect license notices with MinHash LSH over text windows, using only built-in functions.

Documents are split into overlapping windows of word shingles. Templates are split into parts short
enough that each fits entirely within a window of any text containing it. A window and a part that
collide in a band of their MinHash signatures make the passage around the window a candidate, which
is then verified by the exact containment of the template's shingles in that passage.

The template LSH index is broadcast, so matching shuffles only candidate passages, not full texts.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.expressions import let, make_struct, explode_structs
from daybook.llm.license_notices import NOTICES, Template
from daybook.session import repartition_if_small

WINDOW_SHINGLES = 8
PART_SHINGLES = 3

# Limit hashes to 31 bits so that hash * multiplier cannot overflow.
HASH_MASK = 2**31 - 1

# Size limit for the broadcast index, which has one row per template part and band.
MAX_INDEX_ROWS = 2_000_000


@dataclass(frozen=True)
class SearchConfig:
    """Match threshold and LSH parameters for license detection.

    Attributes:
        min_containment: minimum fraction of a template's distinct shingles found in one passage.
        recall: minimum probability that a single part retrieves a true match. A template has one
            part per three shingles, and a collision on any of them is sufficient.
        band_rows: MinHash values per band. More rows reduce false positives but need more bands.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    recall: float = 0.999
    band_rows: int = 1

    def bands(self, fewest_shingles: int) -> int:
        """Return the number of bands needed to reach ``recall``, given the shortest template.

        At least one part of a match has containment as high as the whole template, which bounds
        its Jaccard similarity J with the enclosing window. The two collide in at least one of b
        bands with probability 1 - (1 - J^rows)^b.
        """

        def jaccard_bound(part_size: int) -> float:
            # A short part is an entire template. Full parts may overlap and miss the same shingle.
            round_fn = math.ceil if part_size < PART_SHINGLES else math.floor
            overlap = max(1, round_fn(self.min_containment * part_size))
            return overlap / (WINDOW_SHINGLES + part_size - overlap)

        min_jaccard = min(
            map(
                jaccard_bound,
                range(min(fewest_shingles, PART_SHINGLES), PART_SHINGLES + 1),
            )
        )
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(min_jaccard**self.band_rows))
        )


def scan(
    documents: DataFrame,
    templates: Sequence[Template] = NOTICES,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``doc_id, license, containment, passage`` for each license found in a document.

    Full texts are tokenized into lowercase alphanumeric words. A passage spans the template's
    length plus a 25% margin on each side. Where licenses of the same family match overlapping
    words, only the best match is kept, including ties. Each remaining license is reported with
    the earliest of its highest-scoring remaining passages.

    Null and empty texts match nothing. Rows with the same id, including null, are treated as one
    document. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    template_shingles = _build_template_shingles(
        documents.sparkSession, templates, config.shingle_words
    )
    index, num_bands = _build_lsh_index(template_shingles, config)
    texts = repartition_if_small(documents.select("doc_id", "text"), "doc_id")
    last_start = F.greatest(
        F.size("words") - config.shingle_words - PART_SHINGLES + 1, F.lit(0)
    )
    starts = F.sequence(
        F.lit(0), last_start, F.lit(WINDOW_SHINGLES - PART_SHINGLES + 1)
    )
    # The hash distinguishes texts that share an id. The generator evaluates it only once per text.
    tokenized = explode_structs(
        make_struct(text_hash=F.xxhash64("text"), words=_words("text"))
    )
    windows = texts.select("doc_id", tokenized).withColumn("start", F.explode(starts))

    margin = F.ceil(F.col("length") / 4).cast("int")
    match_start = F.col("start") - F.col("part_start")
    passage_start = F.greatest(match_start - margin, F.lit(0))
    passage_end = match_start + WINDOW_SHINGLES + F.col("length") + margin
    passage = F.array_join(
        F.slice("words", passage_start + 1, passage_end - passage_start), " "
    )
    candidates = (
        _with_band_keys(windows, WINDOW_SHINGLES, num_bands, config)
        .join(F.broadcast(index), "key")
        .select(
            "doc_id",
            "text_hash",
            "template",
            passage_start.alias("first"),
            passage.alias("passage"),
        )
        .distinct()
    )

    passage_shingles = _shingles(F.split("passage", " "), config.shingle_words)
    containment = F.col("containment")
    matches = (
        candidates.join(F.broadcast(template_shingles), "template")
        .withColumns(
            {
                "quoted": passage_shingles,
                "shared": F.array_intersect("shingles", passage_shingles),
            }
        )
        .withColumn("containment", F.size("shared") / F.size("shingles"))
        .filter(containment >= config.min_containment)
    )
    return (
        _drop_overlapping_matches(matches, config.shingle_words)
        .groupBy("doc_id", "family", "license")
        .agg(
            F.max(containment).alias("containment"),
            F.min(F.struct(-containment, "first", "passage"))["passage"].alias(
                "passage"
            ),
        )
        .select("doc_id", "license", "containment", "passage")
    )


def _drop_overlapping_matches(matches: DataFrame, shingle_words: int) -> DataFrame:
    """Drop matches that overlap a higher-scoring match from the same license family.

    Overlap uses the shortest covering spans, without passage margins, so adjacent notices do not
    suppress each other. Comparing by word position keeps the cost linear in the matches per text.
    """
    group_keys = ("doc_id", "text_hash", "family")
    span_start = F.col("first") + F.col("offset")
    positions = F.sequence(span_start, span_start + F.col("size") + shingle_words - 2)
    return (
        matches.select(
            "*", F.inline(_shortest_covering_spans(F.col("quoted"), F.col("shared")))
        )
        .withColumn("position", F.explode(positions))
        .withColumn(
            "passage", F.when(F.col("position") == span_start, F.col("passage"))
        )
        .withColumn(
            "best",
            F.max("containment").over(Window.partitionBy(*group_keys, "position")),
        )
        .groupBy(*group_keys, "license", "containment", "first", "offset", "size")
        .agg(F.max("best").alias("best"), F.min("passage").alias("passage"))
        .filter(F.col("containment") == F.col("best"))
    )


def _shortest_covering_spans(shingles: Column, required: Column) -> Column:
    """Return ``offset, size`` for the shortest spans of ``shingles`` that cover ``required``."""

    def covering_prefix_size(values: Column) -> Column:
        return F.array_max(
            F.transform(required, lambda shingle: F.array_position(values, shingle))
        )

    def span_at(offset: Column) -> Column:
        return make_struct(
            offset=offset,
            size=let(
                F.slice(shingles, offset + 1, F.size(shingles)), covering_prefix_size
            ),
        )

    def keep_shortest(spans: Column) -> Column:
        return F.filter(spans, lambda span: span["size"] == F.array_min(spans["size"]))

    max_offset = F.size(shingles) - let(F.reverse(shingles), covering_prefix_size).cast(
        "int"
    )
    offsets = F.filter(
        F.sequence(F.lit(0), max_offset),
        lambda i: F.array_contains(required, shingles[i]),
    )
    return let(F.transform(offsets, span_at), keep_shortest)


def _build_template_shingles(
    spark: SparkSession, templates: Sequence[Template], shingle_words: int
) -> DataFrame:
    rows = [
        {"template": i, **template._asdict()} for i, template in enumerate(templates)
    ]
    schema = (
        "array<struct<template: int, license: string, family: string, text: string>>"
    )
    return (
        spark.tvf.inline(F.from_json(F.lit(json.dumps(rows)), schema))
        .select("template", "license", "family", _words("text"))
        .withColumn(
            "shingles", F.array_distinct(_shingles(F.col("words"), shingle_words))
        )
    )


def _build_lsh_index(
    templates: DataFrame, config: SearchConfig
) -> tuple[DataFrame, int]:
    """Return ``key, template, length, part_start`` per part and band, and the number of bands."""
    num_shingles = F.size("words") - config.shingle_words + 1
    min_shingles, num_parts = templates.agg(
        F.min(num_shingles), F.sum(F.ceil(num_shingles / PART_SHINGLES))
    ).first()
    if min_shingles is None or min_shingles < 1:
        raise ValueError(
            f"give templates of at least {config.shingle_words} words each"
        )
    num_bands = config.bands(min_shingles)
    if num_parts * num_bands > MAX_INDEX_ROWS:
        raise ValueError(
            "too many templates for one broadcast; scan for some families at a time"
        )

    last_start = F.greatest(num_shingles - PART_SHINGLES, F.lit(0))
    starts = F.sequence(F.lit(0), num_shingles - 1, F.lit(PART_SHINGLES))
    parts = templates.withColumn("start", F.explode(starts)).withColumn(
        "start", F.least("start", last_start)
    )
    index = _with_band_keys(parts, PART_SHINGLES, num_bands, config).select(
        "key",
        "template",
        F.size("words").alias("length"),
        F.col("start").alias("part_start"),
    )
    return index, num_bands


def _with_band_keys(
    spans: DataFrame, size: int, num_bands: int, config: SearchConfig
) -> DataFrame:
    """Emit one row per band, with the LSH ``key`` of ``size`` shingles of ``words`` from ``start``.

    Hashes are stored as columns rather than arrays to stay within a single codegen loop. Hashes
    past the end of the text are null, which ``least`` ignores.
    """

    def word_hash(offset: int) -> Column:
        position = F.col("start") + offset
        return F.when(position < F.size("words"), F.xxhash64(F.get("words", position)))

    def shingle_hash(offset: int) -> Column:
        word_hashes = (
            F.shiftright(f"word_{offset + n}", n) for n in range(config.shingle_words)
        )
        return reduce(Column.bitwiseXOR, word_hashes).bitwiseAND(HASH_MASK)

    def min_hash(row: int) -> Column:
        multiplier = F.get("multipliers", row)
        permuted = (
            (F.col(f"shingle_{n}") * multiplier).bitwiseAND(HASH_MASK)
            for n in range(size)
        )
        return F.least(*permuted)

    randrange = random.Random(0).randrange
    odd_multipliers = [
        [randrange(1, HASH_MASK, 2) for _ in range(config.band_rows)]
        for _ in range(num_bands)
    ]
    multipliers = F.from_json(
        F.lit(json.dumps(odd_multipliers)), "array<array<bigint>>"
    )
    num_words = size + config.shingle_words - 1
    return (
        spans.withColumns({f"word_{n}": word_hash(n) for n in range(num_words)})
        .withColumns({f"shingle_{n}": shingle_hash(n) for n in range(size)})
        .select("*", F.posexplode(multipliers).alias("band", "multipliers"))
        .withColumn("key", F.xxhash64("band", *map(min_hash, range(config.band_rows))))
    )


def _words(text_col: str) -> Column:
    lowered = F.lower(F.coalesce(text_col, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{N}]+"), 0).alias("words")


def _shingles(words: Column, shingle_words: int) -> Column:
    """Return the shingles in order. Too few words yield one short shingle that matches nothing."""
    count = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
    columns = (F.slice(words, start, count) for start in range(1, shingle_words + 1))

    def concat_pairwise(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda acc, word: F.concat_ws(" ", acc, word))

    return reduce(concat_pairwise, columns)

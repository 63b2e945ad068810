"""Exact copies, found with a two-pass Bloom filter and built-in functions only.

The first pass sets each text's bits in a Bloom filter and keeps the bits that were set more than
once. The second tests every row against those. A row that misses one is certainly unique and passes
straight through. Only the others are shuffled, and grouped by their SHA-256.

The filter is blocked (Putze, Sanders and Singler, WEA 2007): all bits of a text lie in one 64-bit
word, so a filter is a table of words and a test is one lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import join_lookup
from daybook.scratch import materialize_with_stats

# A text sets one bit in each 16-bit quarter of its word.
BITS_PER_TEXT = 4

# The filter that goes to every executor has at most this many words: 32 MB of bits. Past some 30
# million different repeated texts it fills up, and more unique rows shuffle. Results stay exact.
MAX_FILTER_WORDS = 2**22


def duplicate_groups(
    documents: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``documents``.

    Whole texts are compared unchanged, with null as empty. ``keep_id`` is the largest id among
    equal texts. A repeated row counts each time, and ``kept`` is true for all rows of that id. A
    null id ranks below any other. Other columns are ignored, and no rows give no rows.
    """
    digests = materialize_with_stats(
        documents.select(
            "doc_id", _hash("text").alias("hash"), _sha256("text").alias("sha256")
        )
    )
    repeats = DuplicateBloomFilter(digests, max_filter_words)
    suspects = repeats.possibly_repeated(digests)
    figures = F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    groups = materialize_with_stats(suspects.groupBy("sha256").agg(*figures))
    alone = repeats.certainly_unique(digests).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    return alone.unionByName(join_lookup(suspects, groups, "sha256")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def drop_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Exactly one row per text, the one with the largest id, with all its columns unchanged.

    Texts and ids compare as in ``duplicate_groups``. If rows tie on both, the one whose other
    columns come last as JSON stays. Copies are reduced to one per task before they shuffle.
    """
    hashes = materialize_with_stats(documents.select(_hash("text").alias("hash")))
    repeats = DuplicateBloomFilter(hashes, max_filter_words)
    rows = documents.select(_hash("text").alias("hash"), F.struct("*").alias("row"))
    rank = F.struct("row.doc_id", F.to_json(F.col("row").dropFields("text")))
    last_copies = (
        repeats.possibly_repeated(rows)
        .groupBy(_sha256("row.text"))
        .agg(F.max_by("row", rank).alias("row"))
    )
    return (
        repeats.certainly_unique(rows)
        .select("row.*")
        .union(last_copies.select("row.*"))
    )


class DuplicateBloomFilter:
    """The Bloom filter bits that more than one row may have set. It has no false negatives.

    It is built across the cluster with at least one word per row of ``hashes``, and then folded
    onto at most ``max_words`` for the broadcast. All tables here have a 64-bit column ``hash``.
    """

    def __init__(self, hashes: DataFrame, max_words: int = MAX_FILTER_WORDS) -> None:
        rows = max(hashes.count(), 1)
        self.words = min(rows, max_words)
        folds = -(-rows // self.words)
        filled = hashes.groupBy(_word_index(self.words * folds).alias("word")).agg(
            F.bit_or(_bit_mask()).alias("seen"),
            F.bit_xor(_bit_mask()).alias("odd"),
            (F.count("*") * BITS_PER_TEXT).alias("times_set"),
        )
        # If the bits seen, and once more those set an even number of times, account for every
        # time a bit was set, none was set thrice. Otherwise any of them may have been.
        even = F.col("seen").bitwiseXOR(F.col("odd"))
        at_most_twice = F.bit_count("seen") + F.bit_count(even) == F.col("times_set")
        again = F.when(at_most_twice, even).otherwise(F.col("seen"))
        self._table = materialize_with_stats(
            filled.filter(F.bit_count(again) >= BITS_PER_TEXT)
            .groupBy((F.col("word") % self.words).alias("word"))
            .agg(F.bit_or(again).alias("again"))
        )

    def possibly_repeated(self, rows: DataFrame) -> DataFrame:
        return self._test(rows, "left_semi")

    def certainly_unique(self, rows: DataFrame) -> DataFrame:
        return self._test(rows, "left_anti")

    def _test(self, rows: DataFrame, how: str) -> DataFrame:
        all_set = F.col("again").bitwiseAND(_bit_mask()) == _bit_mask()
        in_word = F.col("word") == _word_index(self.words)
        return rows.join(F.broadcast(self._table), in_word & all_set, how)


def _text_bytes(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def _hash(column: str) -> Column:
    return F.xxhash64(_text_bytes(column))


def _sha256(column: str) -> Column:
    return F.sha2(_text_bytes(column), 256)


def _word_index(words: int) -> Column:
    return F.shiftrightunsigned("hash", 4 * BITS_PER_TEXT) % words


def _bit_mask() -> Column:
    """The text's bits in its word, each chosen by four of the hash's lowest bits."""

    def bit(quarter: int) -> Column:
        position = (
            F.shiftright("hash", 4 * quarter).bitwiseAND(15).cast("int") + 16 * quarter
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return reduce(Column.bitwiseOR, map(bit, range(BITS_PER_TEXT)))

"""Detect near-duplicates with SimHash, using a grid index over per-segment bit counts.

Each fingerprint (Charikar, STOC 2002) is split into segments, whose popcounts are the coordinates
of a grid point. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on the Hamming distance. Each point is expanded to the cells within half the
maximum distance, so two points share a cell if and only if they are in range. These candidate pairs
are then verified by exact Hamming distance, with no false negatives.

Only distinct fingerprints are indexed, so a group of duplicates costs the same as one document.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import Batches, map_texts
from daybook.llm.components import with_component_ids
from daybook.operators.joins import join_lookup
from daybook.scratch import materialize_with_stats
from daybook.session import get_shuffle_partitions

BITS = 64
HASH_SEED = 42

# Maximum number of shingle hashes whose bits are counted at once, regardless of text length.
SHINGLES_PER_STEP = 2**15


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 32,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``documents``.

    ``fingerprint`` is a signed 64-bit integer. Fingerprints within Hamming distance
    ``max_distance`` are connected, and ``component_id`` is the smallest id in the connected
    component.

    Null or blank texts have fingerprint zero and are matched normally. Texts are not truncated, and
    duplicate rows are preserved. Rows with a null id are matched too, but never supply the
    ``component_id``, which is null only if all ids in the component are null. Other columns are
    ignored. Empty input returns an empty DataFrame.

    Args:
        num_segments: 8, 16 or 32; affects the cost, not the result. At distance 2, a fingerprint
            expands to about 17, 31 or 49 cells, and two unrelated fingerprints collide with a
            probability of about 3e-4, 3e-7 or 2e-11, respectively.
    """
    fingerprint_df = materialize_with_stats(fingerprints(documents, shingle_words))
    nodes = materialize_with_stats(
        fingerprint_df.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    edges = find_near_duplicate_pairs(
        nodes.select(F.col("node").alias("fingerprint")), max_distance, num_segments
    )
    components = with_component_ids(nodes, edges).select(
        F.col("node").alias("fingerprint"), "component_id"
    )
    return join_lookup(fingerprint_df, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Deduplication is by id: rows that share an id are all kept if any of them represents a group.
    Rows with a null id are always kept. See ``near_duplicate_groups`` for details.
    """
    duplicates = (
        near_duplicate_groups(documents, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(F.max("component_id").alias("leader"))
        .filter(F.col("leader") < F.col("doc_id"))
    )
    duplicate_ids = materialize_with_stats(duplicates.select("doc_id"))
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the SimHash of every row, returning ``doc_id, fingerprint``."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            simhashes = pa.array(
                [_fingerprint(text, shingle_words) for text in texts], pa.int64()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": simhashes})

    return map_texts(
        documents.select("doc_id", "text"),
        process_partition,
        "doc_id long, fingerprint long",
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a SimHash: the bits set in more than half of the shingle hashes, counting duplicates.

    The text is processed as bytes, so lowercasing and whitespace splitting are ASCII-only. A text
    with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while (batch := np.fromiter(islice(hashes, SHINGLES_PER_STEP), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += batch.size
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def find_near_duplicate_pairs(
    fingerprint_df: DataFrame, max_distance: int, num_segments: int = 32
) -> DataFrame:
    """Return fingerprint pairs ``a < b`` within ``max_distance`` bits, once per shared cell."""
    if num_segments not in (8, 16, 32):
        raise ValueError("a fingerprint is cut into 8, 16 or 32 segments")
    width = BITS // num_segments
    points = fingerprint_df.repartition(
        get_shuffle_partitions(fingerprint_df.sparkSession), "fingerprint"
    ).select("fingerprint", _bit_counts(F.col("fingerprint"), width).alias("cell"))
    left = _neighbor_cells(points, max_distance // 2, width).toDF("a", "cell")
    right = _neighbor_cells(points, (max_distance + 1) // 2, width).toDF("b", "cell")
    a, b = F.col("a"), F.col("b")
    # Force a sort-merge join: Spark's size estimate ignores exploded rows, so broadcast is unsafe.
    candidates = left.hint("merge").join(right, "cell")
    return candidates.filter(
        (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)
    ).select("a", "b")


def _bit_counts(fingerprint: Column, width: int) -> Column:
    """Encode a grid point as one integer, replacing each ``width``-bit segment by its popcount."""

    def coordinate(shift: int) -> Column:
        segment = F.shiftrightunsigned(fingerprint, shift).bitwiseAND(2**width - 1)
        return F.shiftleft(F.bit_count(segment).cast("long"), shift)

    return reduce(Column.bitwiseOR, map(coordinate, range(0, BITS, width)))


def _neighbor_cells(points: DataFrame, radius: int, width: int) -> DataFrame:
    """Expand each fingerprint to the grid cells within Manhattan distance ``radius`` of its point.

    Move ``2 * i`` decrements coordinate i, move ``2 * i + 1`` increments it, and move -1 is a
    no-op. Moves are applied in ascending order to avoid duplicates from permuting the same moves.
    """
    move = F.col("move")
    shift = F.shiftright(F.greatest(move, F.lit(0)), 1) * width
    old_coord = F.call_function("shiftrightunsigned", F.col("cell"), shift).bitwiseAND(
        2**width - 1
    )
    new_coord = old_coord + F.when(move < 0, 0).otherwise(move % 2 * 2 - 1)
    new_cell = F.col("cell").bitwiseXOR(
        F.call_function("shiftleft", old_coord.bitwiseXOR(new_coord), shift)
    )

    cells = points.withColumn("move", F.lit(-1))
    for _ in range(radius):
        cells = (
            cells.withColumn(
                "move", F.explode(F.sequence(move, F.lit(2 * BITS // width - 1)))
            )
            .filter(new_coord.between(0, width))
            .withColumn("cell", new_cell)
        )
    return cells.select("fingerprint", "cell")

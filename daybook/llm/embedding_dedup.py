"""Near copies among embeddings, by cross-polytope hashing and exact cosines.

Equal vectors are first merged into one with a count. Bucket keys are counted before any vector
moves, so only vectors that meet another are shuffled to their buckets. A crowded bucket is cut into
tiles, which are spread over the cluster. A tile verifies its candidates with one matrix product and
returns a row per vector, never per pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from daybook.llm.batches import Batches, sizes_to_offsets
from daybook.llm.components import find_roots, with_component_ids
from daybook.llm.cross_polytope import (
    Hasher,
    probes_home_bucket,
    l2_normalize,
    padded_width,
)
from daybook.operators.joins import join_lookup, bloom_prefilter
from daybook.scratch import materialize_with_stats
from daybook.session import get_shuffle_partitions

PROBES = 4

# A tile compares about this many vectors with as many others.
TILE_VECTORS = 1024

# Vectors are rotated in groups of about this many numbers, which stay in the processor's cache.
NUMBERS_PER_ROTATION = 2**16


def near_duplicate_groups(
    embeddings: DataFrame, threshold: float, recall: float = 0.99, seed: int = 0
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Rows link if they have the same label and length and a cosine, in double precision, of at least
    ``threshold``. No other pair is ever linked. ``n_links`` counts a row's direct partners,
    ``component_id`` is the smallest id that links lead to, and the row with that id is ``kept``.

    A row links with nothing if its label is null, or its vector is null, empty, zero or has a null
    or non-finite component. Repeated rows each get their row and link with each other. A row
    without an id links too, but names no component and is not kept. Other columns are ignored, and
    no rows give no rows.

    Args:
        recall: the chance of finding a pair right at the threshold. Equal vectors always link.
    """
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "label", "embedding") for half in (0, 1))
    )
    digest = digest.cast("struct<high: bigint, low: bigint>").alias("digest")
    rows = embeddings.select("vec_id", "label", "embedding")
    usable = rows.filter(_is_valid_embedding())
    distinct = (
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .select("*", digest, F.monotonically_increasing_id().alias("node"))
    )
    points = materialize_with_stats(
        _with_bucket_keys(distinct, _build_hashers(usable, threshold, recall, seed))
    )
    found = materialize_with_stats(_verify_candidates(_build_tiles(points), threshold))

    partners = found.groupBy(F.col("a").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    by_digest = (
        with_component_ids(points.select("node", "first_id", "digest", "copies"), found)
        .join(partners, "node", "left")
        .select("digest", n_links.alias("n_links"), "component_id")
    )
    digests = materialize_with_stats(usable.select("vec_id", digest))
    linkable = join_lookup(digests, by_digest, "digest")
    alone = rows.filter(~_is_valid_embedding()).select("vec_id", F.lit(0), "vec_id")
    return (
        linkable.select("vec_id", "n_links", "component_id")
        .union(alone)
        .withColumn(
            "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
        )
    )


def _is_valid_embedding() -> Column:
    # NaN is greater than infinity here.
    lowest = F.array_min("embedding")
    highest = F.array_max("embedding")
    is_finite = (lowest > float("-inf")) & (highest < float("inf"))
    is_whole = ~F.exists("embedding", F.isnull)
    is_usable = (
        F.isnotnull("label") & is_whole & is_finite & ((lowest != 0) | (highest != 0))
    )
    return F.coalesce(is_usable, F.lit(False))


def _build_hashers(
    vectors: DataFrame, threshold: float, recall: float, seed: int
) -> dict[int, Hasher]:
    """A hasher for each padded width, of which there are a few dozen at most."""
    next_power = F.pow(F.lit(2), F.length(F.bin(F.size("embedding") - 1))).cast("long")
    counts = Counter()
    for dimensions, count in vectors.groupBy(next_power).count().collect():
        counts[padded_width(dimensions)] += count
    return {
        width: Hasher.plan(count, width, threshold, recall, PROBES, seed)
        for width, count in counts.items()
    }


def _with_bucket_keys(vectors: DataFrame, hashers: Mapping[int, Hasher]) -> DataFrame:
    """Add ``keys``: table by table, the buckets that a vector probes."""

    def task(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for dimensions in np.unique(lengths).tolist():
                alike, hasher = (
                    batch.filter(lengths == dimensions),
                    hashers[padded_width(dimensions)],
                )
                step = max(1, NUMBERS_PER_ROTATION // hasher.width)
                for part in (
                    alike.slice(first, step) for first in range(0, len(alike), step)
                ):
                    values = (
                        part["embedding"].flatten().to_numpy().reshape(len(part), -1)
                    )
                    keys = hasher.keys(l2_normalize(values))
                    bounds = np.arange(0, keys.size + 1, keys[0].size, dtype=np.int32)
                    yield part.append_column(
                        "keys", pa.ListArray.from_arrays(bounds, keys.ravel())
                    )

    schema = StructType([*vectors.schema, StructField("keys", ArrayType(LongType()))])
    return vectors.mapInArrow(task, schema)


def _build_tiles(points: DataFrame) -> DataFrame:
    """The ``members`` of each tile: a block of a bucket's visitors and a block of its residents."""
    scope = F.xxhash64("label", F.size("embedding")).alias("scope")
    visits = points.select(
        "node", scope, F.posexplode("keys").alias("position", "key")
    ).select("node", "position", F.xxhash64("scope", "key").alias("bucket"))
    at_home = F.col("position") % PROBES == 0
    shared_buckets = materialize_with_stats(
        visits.groupBy("bucket")
        .agg(F.count("*").alias("visitors"), F.count_if(at_home).alias("residents"))
        .filter((F.col("visitors") > 1) & (F.col("residents") > 0))
        .select(
            "bucket",
            F.ceil(F.col("visitors") / TILE_VECTORS).alias("rows"),
            F.ceil(F.col("residents") / TILE_VECTORS).alias("columns"),
        )
    )

    rows = F.col("rows")
    columns = F.col("columns")
    tile = F.col("tile")
    row_start = F.pmod(F.xxhash64("node"), rows) * columns
    column = F.pmod(F.xxhash64("node"), columns)
    own_row = F.sequence(row_start, row_start + columns - 1)
    own_column = F.sequence(column, rows * columns - 1, columns)
    own_tiles = F.when(at_home, F.array_union(own_row, own_column)).otherwise(own_row)
    table = F.floor(F.col("position") / PROBES)
    member = F.struct(
        "node",
        "copies",
        "embedding",
        "keys",
        (tile - tile % columns == row_start).alias("visits"),
        (at_home & (tile % columns == column)).alias("resides"),
    )
    meetings = materialize_with_stats(join_lookup(visits, shared_buckets, "bucket"))
    return (
        bloom_prefilter(points, meetings.select("node"))
        .join(meetings, "node")
        .withColumn("keys", F.slice("keys", 1, (table + 1) * PROBES))
        .withColumn("tile", F.explode(own_tiles))
        .repartition(get_shuffle_partitions(points.sparkSession), "bucket", "tile")
        .groupBy("bucket", "tile", table.alias("table"), "label", F.size("embedding"))
        .agg(F.collect_list(member).alias("members"))
        .select("table", "members")
    )


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Per tile and linked node ``a``: the rows it links with there, and a node ``b`` it reaches."""

    def task(batches: Batches) -> Batches:
        for batch in batches:
            members = TileMembers(batch["members"].flatten())
            bounds = pairwise(
                sizes_to_offsets(batch["members"].value_lengths()).tolist()
            )
            found = [
                members.summarise(first, end, *links)
                for table, (first, end) in zip(batch["table"].to_pylist(), bounds)
                if (links := members.links(first, end, table, threshold))[0].size
            ]
            if found:
                yield pa.record_batch(
                    list(np.hstack(found)), names=["a", "b", "partners"]
                )

    return tiles.mapInArrow(task, "a long, b long, partners long")


class TileMembers:
    """The members of consecutive tiles, as arrays."""

    def __init__(self, members: pa.StructArray) -> None:
        self._nodes, self._copies, self._visits, self._resides = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("node", "copies", "visits", "resides")
        )
        self._lists = {
            name: (lists.flatten().to_numpy(), sizes_to_offsets(lists.value_lengths()))
            for name, lists in (
                (name, members.field(name)) for name in ("embedding", "keys")
            )
        }

    def links(
        self, first: int, end: int, table: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs that one tile accounts for, as positions in the tile.

        A pair belongs to the first table in which it meets, and if each probes the other's home
        there, to the greater node's home. So it counts once without ever being shuffled.
        """
        keys = self._matrix("keys", first, end).reshape(end - first, -1, PROBES)
        visitors = np.flatnonzero(self._visits[first:end])
        residents = np.flatnonzero(self._resides[first:end])
        theirs = keys[visitors, None]
        ours = keys[None, residents]
        is_own = self._nodes[first + visitors, None] < self._nodes[first + residents]
        is_own |= ~probes_home_bucket(ours[:, :, table], theirs[:, :, table])
        for earlier in range(table):
            a, b = theirs[:, :, earlier], ours[:, :, earlier]
            is_own &= ~(probes_home_bucket(a, b) | probes_home_bucket(b, a))
            if not is_own.any():
                break
        if is_own.any():
            vectors = l2_normalize(self._matrix("embedding", first, end))
            is_own &= vectors[visitors] @ vectors[residents].T >= threshold
        a, b = np.nonzero(is_own)
        return visitors[a], residents[b]

    def summarise(
        self, first: int, end: int, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """A tile's linked nodes, one node for all that are connected, and each one's partners."""
        nodes = self._nodes[first:end]
        copies = self._copies[first:end]
        partners = np.bincount(a, copies[b], len(nodes)) + np.bincount(
            b, copies[a], len(nodes)
        )
        summary = np.stack(
            [nodes, nodes[find_roots(a, b, len(nodes))], partners.astype(np.int64)]
        )
        return summary[:, partners > 0]

    def _matrix(self, name: str, first: int, end: int) -> np.ndarray:
        values, bounds = self._lists[name]
        return values[bounds[first] : bounds[end]].reshape(end - first, -1)

"""Pack documents into training sequences with the minimum bin slack heuristic.

Only documents longer than a sequence are split, into full-length chunks and one remainder.
Remainders are hash-partitioned into pools of bounded size. Within a pool, each sequence starts with
the longest unassigned remainder and is filled as tightly as possible by solving subset-sum over the
remaining lengths (Gupta and Ho, 1999, using the variant of Fleszar and Hindi, 2002).
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import Batches, map_texts
from daybook.llm.encoding import Encoder, TokenizerFile
from daybook.scratch import materialize_with_stats

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into chunks: ``doc_id, start, length, doc_tokens, ids``.

    Each text is encoded in full with ``end_id`` appended, so a null or empty text yields a single
    one-token chunk. ``start`` is the chunk's token offset in the document, and ``ids`` holds its
    token ids as ``ID_TYPE``. Duplicate rows and rows with a null id are processed normally. Other
    columns are ignored. Empty input returns an empty DataFrame.

    Args:
        tokenizer_path: a ``tokenizers`` JSON file on the machine that submits the job.
    """
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    end_bytes = np.array(end_id, ID_TYPE).tobytes()

    def chunk_batch(batch: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
        ids, offsets = encoder.encode(batch["text"])
        chunks = []
        for doc_id, (doc_start, doc_end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            tokens = np.frombuffer(
                ids[doc_start:doc_end].astype(ID_TYPE).tobytes() + end_bytes, ID_TYPE
            )
            for start in range(0, len(tokens), capacity):
                chunk = tokens[start : start + capacity]
                chunks.append((doc_id, start, len(chunk), len(tokens), chunk.tobytes()))
        *int_columns, token_bytes = zip(*chunks)
        columns = [
            *(pa.array(column, pa.int64()) for column in int_columns),
            pa.array(token_bytes),
        ]
        return pa.record_batch(
            columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def process_partition(batches: Batches) -> Batches:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_file)
            yield chunk_batch(batch, encoder)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(documents.select("doc_id", "text"), process_partition, schema)


def assign_sequences(
    chunks: DataFrame, capacity: int, pool_size: int = 16_384
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Other columns pass through,
    except that existing ``sequence_id`` and ``offset`` columns are replaced. Chunks of equal length
    are interchangeable, and pools are assigned per row, so frequent ids or lengths cannot cause
    skew. Sequence ids are unique but not consecutive. The result is deterministic for the same
    input and partitioning.

    Args:
        pool_size: approximate number of chunks a task packs together and holds in memory.
    """
    # Each chunk starts in its own sequence. Materialize the ids to keep them stable across retries.
    initial_columns = {
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"),
    }
    chunks = materialize_with_stats(chunks.withColumns(initial_columns))
    is_full = F.col("length").eqNullSafe(capacity)
    remainders = chunks.filter(~is_full)
    num_pools = max(1, math.ceil(remainders.count() / pool_size))

    def pack_group(pool: pa.Table) -> pa.Table:
        return _pack_pool(pa.Table.from_struct_array(pool["piece"]), capacity)

    pool_id = F.pmod(F.xxhash64("sequence_id"), F.lit(num_pools))
    packed = (
        remainders.select(pool_id.alias("pool"), F.struct("*").alias("piece"))
        .repartition(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_group, chunks.schema)
    )
    return chunks.filter(is_full).unionByName(packed)


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Concatenate chunks into one row per sequence: ``sequence_id``, ``tokens`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded_length = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.withColumn(
        "ids", F.rpad("ids", (padded_length * ID_TYPE.itemsize).cast("int"), padding)
    )


def _pack_pool(chunks: pa.Table, capacity: int) -> pa.Table:
    """Pack a pool's chunks into sequences, each reusing the ``sequence_id`` of its first chunk."""
    chunks = chunks.sort_by("sequence_id")
    rows_by_length = defaultdict(list)
    for row, length in enumerate(chunks["length"].to_pylist()):
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} fits no sequence of {capacity} tokens"
            )
        rows_by_length[length].append(row)

    initial_ids = chunks["sequence_id"].to_numpy()
    sequence_ids = np.empty_like(initial_ids)
    offsets = np.empty_like(initial_ids)
    length_counts = Counter(
        {length: len(rows) for length, rows in rows_by_length.items()}
    )
    for lengths, repeats in minimum_slack_patterns(length_counts, capacity):
        rows = np.array(
            [
                [rows_by_length[length].pop() for length in lengths]
                for _ in range(repeats)
            ]
        )
        sequence_ids[rows] = initial_ids[rows[:, :1]]
        offsets[rows] = np.cumsum(lengths) - lengths
    for name, values in {"sequence_id": sequence_ids, "offset": offsets}.items():
        chunks = chunks.set_column(chunks.schema.get_field_index(name), name, [values])
    return chunks


def minimum_slack_patterns(
    length_counts: Counter[int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield packing patterns as (chunk lengths, number of sequences) until all chunks are used."""
    length_counts = +length_counts
    lengths = sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        length_counts[longest] -= 1
        pattern = Counter([longest]) + _closest_fill(
            length_counts, lengths, capacity - longest
        )
        length_counts[longest] += 1
        repeats = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            length_counts[length] -= count * repeats
            if not length_counts[length]:
                lengths.remove(length)
        yield list(pattern.elements()), repeats


def _closest_fill(
    length_counts: Counter[int], lengths: list[int], target: int
) -> Counter[int]:
    """Return counts per length whose total length is closest to ``target`` without exceeding it.

    Solves subset-sum with a bitset: bit n of ``sums`` is set if the lengths seen so far can sum to
    n. Longer lengths are tried first, and backtracking uses as few short chunks as possible, which
    saves them for later sequences.
    """
    sums, mask, history = 1, (2 << target) - 1, []
    for length in reversed(lengths[: bisect_right(lengths, target)]):
        history.append((length, sums))
        for _ in range(min(length_counts[length], target // length)):
            sums |= (sums << length) & mask
        if sums >> target:
            break
    remaining = sums.bit_length() - 1
    counts = Counter()
    for length, previous_sums in reversed(history):
        while not previous_sums >> remaining & 1:
            remaining -= length
            counts[length] += 1
    return counts

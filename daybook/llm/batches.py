"""Helpers for running vectorized Python over whole texts with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import repartition_if_small

Batches = Iterator[pa.RecordBatch]

# Maximum bytes of text per batch, excluding its last text. Texts are never split.
BATCH_BYTES = 2 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_text_batches(df: DataFrame, key: str) -> DataFrame:
    """Cap the Arrow batch size and repartition small inputs so a Python step uses all cores.

    Spark's default batches are several times larger, and two copies of each are held off-heap.
    The batch size is a session-level config, which is set here unless the user has already set it.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, BATCH_BYTES)
    return repartition_if_small(df, key)


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to a DataFrame with a leading id column and a ``text`` column.

    ``func`` receives the id as a 64-bit integer and the text as valid UTF-8, with null text
    replaced by an empty string.
    """

    def process_batches(batches: Batches) -> Batches:
        yield from func(
            batch[part] for batch in batches for part in _batch_slices(batch["text"])
        )
        release_memory()

    id_column = df.columns[0]
    df = df.withColumns(
        {id_column: F.col(id_column).cast("long"), "text": _sanitize_text("text")}
    )
    return prepare_text_batches(df, id_column).mapInArrow(process_batches, schema)


def apply_text_udf(
    column: str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF, with texts sanitized and sliced as in ``map_texts``."""

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([func(texts[part]) for part in _batch_slices(texts)])
        release_memory()

    return process_batches(_sanitize_text(column))


def release_memory() -> None:
    """Release unused Arrow memory so that reused Python workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _sanitize_text(column: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def _batch_slices(texts: pa.Array) -> list[slice]:
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    _, batch_starts = np.unique(byte_offsets // BATCH_BYTES, return_index=True)
    return [
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(texts)])
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the offsets of each string."""
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings)
    joined = pc.binary_join(list_array, pa.scalar("", strings.type))[0].as_py()
    characters = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return characters, sizes_to_offsets(pc.utf8_length(strings).to_numpy())

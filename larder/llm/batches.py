"""Helpers for running NumPy code on Arrow batches of text in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from larder.llm.columns import text_or_empty

CHUNK_BYTES = 2 << 20


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of UTF-8 texts (see ``pieces``) to get one value per document."""

    @arrow_udf(result_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in pieces(texts, chunk_bytes)]
        )

    return map_chunks(text_bytes())


def pieces(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, each at most ``chunk_bytes`` plus the size of its last text."""
    chunk_ids = to_ragged_bytes(texts)[1][:-1] // chunk_bytes
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def to_list_array(
    values: pa.Array, sorted_row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group ``values`` by row index into an Arrow array of ``num_rows`` lists."""
    return pa.ListArray.from_arrays(
        np.searchsorted(sorted_row_indices, np.arange(num_rows + 1)), values
    )

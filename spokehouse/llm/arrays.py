"""NumPy and Arrow helpers for ragged arrays, where each row has a variable number of values."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans and return them sorted. Ends are exclusive."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), dtype=bool)
    is_span_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to ``limit``, or a single oversized row."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(start + 1, int(find_parent_indices(offsets, offsets[start] + limit)))
        yield slice(start, stop)
        start = stop


def slices_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of up to ``limit`` bytes of text, or a single oversized text."""
    return slices_by_weight(pc.binary_length(texts).to_numpy(), limit)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach ``min_bytes``. The last may be smaller."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_list_array(
    parent_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group values into ``num_rows`` lists. Sorted ``parent_indices`` give each value's row."""
    offsets = np.searchsorted(parent_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

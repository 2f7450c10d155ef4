"""Vectorised NumPy and Arrow helpers for processing batches of text within a task.

Elements of all texts share one flat array; text i spans `offsets[i]` to `offsets[i + 1]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a fast stable argsort of integers. Each key packed with its index must fit 63 bits."""
    index_bits = len(keys).bit_length()
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1


def grouped_argsort(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the same order as `np.lexsort((values, groups))`, but much faster.

    Sort by quantised integer keys first, then re-sort the few misordered ties by exact value.
    """
    max_levels = (1 << 60 - len(groups).bit_length()) // (
        int(groups.max(initial=0)) + 1
    )
    levels = min(1 << 32, max_levels)
    scale = levels / np.abs(values).max(initial=1)
    keys = groups * np.int64(2 * levels + 1) + (values * scale).astype(np.int64)
    order = stable_argsort(keys)
    keys = keys.take(order)
    values = values.take(order)
    misordered_keys = np.unique(
        keys[1:][(keys[1:] == keys[:-1]) & (values[1:] < values[:-1])]
    )
    starts, stops = np.searchsorted(keys, [misordered_keys, misordered_keys + 1])
    ties = concat_ranges(starts, stops - starts)
    order[ties] = order[ties][np.lexsort((values[ties], keys[ties]))]
    return order


def weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to `limit`. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Batch whole texts by byte size to limit task memory. `texts` must not contain nulls."""
    return weighted_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def unpack_binary_array(
    values: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow string or binary array into a flat `dtype` array and its offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data_buf = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from values and offsets. Inverse of `unpack_binary_array`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        (tokens, offsets)
        if is_word.all()
        else (tokens.filter(is_word), lengths_to_offsets(is_word)[offsets])
    )


def dictionary_encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words as `bytes` and the dictionary index of each input word."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    vocabulary, indices = dictionary_encode_words(words)
    return np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))[
        indices
    ]


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, base: int
) -> np.ndarray:
    """Hash each window as the sum of `values[start + i] * base ** i` modulo 2 ** 64.

    `base` must be odd. All windows share one prefix sum, so cost is independent of window length.
    """
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(base, -1, 1 << 64), len(values))
    return (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[
        starts
    ]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values uniformly with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))

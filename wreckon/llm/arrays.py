"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels need tens of bytes of working memory per byte of a slice.
SLICE_SIZE = 2 * 1024 * 1024
_ROW_SIZE = 512


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each totaling at most ``limit`` plus its first element's size."""
    starts = np.flatnonzero(mark_run_starts(np.cumsum(sizes, dtype=np.int64) // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def get_sizes(values: pa.Array) -> np.ndarray:
    """Return the length of each list or the byte length of each string, with zero for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into slices of bounded size. Structs are sized by their first field."""
    sizes = get_sizes(values.field(0) if pa.types.is_struct(values.type) else values)
    return (values[chunk] for chunk in chunk_by_size(sizes + _ROW_SIZE, SLICE_SIZE))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the offsets that delimit each value."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split the buffer of ``data`` into binary values at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the offsets that delimit each text."""
    utf32 = str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def from_code_points(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build strings from code points and offsets; the inverse of :func:`to_code_points`."""
    data = np.frombuffer(str(code_points.astype("<u4"), "utf-32-le").encode(), np.uint8)
    return split_bytes(data, character_offsets(data)[offsets]).cast(pa.string())


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the total byte length."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def all_characters() -> pa.Array:
    """Return one string per code point, for character class tables. Surrogates become U+FFFD."""
    code_points = np.arange(0x110000)
    code_points[0xD800:0xE000] = 0xFFFD
    return from_code_points(code_points, np.arange(len(code_points) + 1))


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def join_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between consecutive offsets."""
    return as_lists(lists.flatten(), sizes_to_offsets(get_sizes(lists))[offsets])


def pack_little_endian(ids: pa.Array) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    return split_bytes(
        ids.flatten().to_numpy().astype("<u4"), 4 * sizes_to_offsets(get_sizes(ids))
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by ``keys`` so that no group spans two batches."""
    pending = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else ()), batch]
        )
        last_start = np.flatnonzero(
            mark_run_starts(*(table[key].to_numpy() for key in keys))
        )[-1]
        if last_start:
            yield table[:last_start]
        pending = table[last_start:]
    if pending:
        yield pending


@lru_cache(maxsize=1)
def resident[T](build: Callable[..., T], *arguments) -> T:
    """Cache one large object per worker across tasks; the next operator's object evicts it."""
    return build(*arguments)


def release_freed_memory() -> None:
    """Release freed memory that Arrow and NumPy allocators would retain until the worker exits."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class BatchCache:
    """An LRU cache for a function that maps an array of keys to an array of results.

    Words repeat often, so only a small fraction of them reaches ``compute``. When the cache is
    full, the least recently used half is evicted.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 600_000
    ):
        self._compute, self._capacity = compute, capacity
        self._keys = self._results = None
        self._last_used = np.empty(0, np.int32)
        self._clock = 0

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the result for each key, computing only the cache misses."""
        encoded = keys.dictionary_encode()
        slots = self._slots(encoded.dictionary)
        results = self._results.take(slots[encoded.indices.to_numpy()])
        self._clock += 1
        self._last_used[slots] = self._clock
        if len(self._keys) > self._capacity:
            recent = np.sort(
                np.argsort(-self._last_used, kind="stable")[: self._capacity // 2]
            )
            self._keys, self._results = self._keys.take(recent), self._results.take(
                recent
            )
            self._last_used = self._last_used[recent]
        return results

    def _slots(self, distinct_keys: pa.Array) -> np.ndarray:
        if self._keys is None:
            self._keys, self._results = distinct_keys[:0], self._compute(
                distinct_keys[:0]
            )
        # Hashing the few requested keys is cheaper than hashing the whole cache.
        request_indices = (
            pc.index_in(self._keys, value_set=distinct_keys).fill_null(-1).to_numpy()
        )
        slots = np.full(len(distinct_keys), -1)
        slots[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        missing_keys = distinct_keys.filter(slots < 0)
        slots[slots < 0] = len(self._keys) + np.arange(len(missing_keys))
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        self._results = pa.concat_arrays([self._results, self._compute(missing_keys)])
        self._last_used = np.pad(self._last_used, (0, len(missing_keys)))
        return slots

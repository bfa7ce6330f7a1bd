"""A static, Elias-Fano encoded trie of integer labels, with vectorized lookups over a memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017). Each structure
is a list of arrays of 64-bit words: ``encode`` builds the list, and the constructor consumes it from an iterator.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tickloom.llm.ragged import row_offsets, find_runs

# One random-access lookup costs about as much as decoding this many values sequentially.
_VALUES_PER_LOOKUP = 8


class PackedInts:
    """Bit-packed integers, stored at the minimum bit width for their range."""

    def __init__(self, parts: Iterator[np.ndarray]):
        self._least, self._width = next(parts).view(np.int64).tolist()
        words = next(parts)
        self._at_byte = np.ndarray((words.nbytes - 7,), "<i8", words, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        min_value = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - min_value).bit_length()
        if width > 56:
            raise ValueError("Packed integers span at most 56 bits.")
        # Each row of 64 codes fills ``width`` words, so all codes in a column share the same shift.
        codes = np.zeros(
            (len(values) // 64 + 1, 64), np.min_scalar_type((1 << width) - 1)
        )
        np.subtract(
            values, min_value, out=codes.ravel()[: len(values)], casting="unsafe"
        )
        columns = np.zeros((width + 1, len(codes)), np.uint64)
        for i in range(min(len(values), 64)):
            (word, shift), column = divmod(i * width, 64), codes[:, i].astype(np.uint64)
            columns[word] |= column << shift
            if shift + width > 64:
                columns[word + 1] |= column >> (64 - shift)
        words = np.pad(columns[:width].T.ravel(), (0, 2))[
            : len(values) * width // 64 + 2
        ]
        return [np.array([min_value, width]).view(np.uint64), words]

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        bit_offset = index * self._width
        values = self._at_byte[bit_offset >> 3]
        values >>= bit_offset & 7
        values &= (1 << self._width) - 1
        return values + self._least if self._least else values


@cache
def _build_select_table() -> np.ndarray:
    """Build a lookup table where entry ``16 * bits + k`` is the position of the k-th set bit in 16-bit ``bits``."""
    unset = np.unpackbits(
        ~np.arange(2**16, dtype="<u2").view(np.uint8), bitorder="little"
    ).reshape(-1, 16)
    return np.argsort(unset, axis=1, kind="stable").astype(np.uint8).ravel()


class _BitSelectIndex:
    """A select index over a bit vector, mapping the rank of a set bit to its position."""

    def __init__(self, words: np.ndarray):
        self._bits = words.view("<u2")
        self._before = row_offsets(np.bitwise_count(self._bits))

    def __getitem__(self, number: np.ndarray) -> np.ndarray:
        # Search only the slice of the rank directory that covers the requested ranks.
        first, last = np.searchsorted(
            self._before, [number.min(initial=2**62), number.max(initial=0)], "right"
        )
        index = np.searchsorted(self._before[first:last], number, "right") + (first - 1)
        entry = (
            (self._bits.take(index).astype(np.intp) << 4)
            + number
            - self._before.take(index)
        )
        return (index << 4) + _build_select_table().take(entry)


class _DecodedSlice:
    """A decoded contiguous slice of a sequence, indexed by position in the full sequence."""

    def __init__(self, first: int, values: np.ndarray):
        self._first, self._values = first, values

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return self._values.take(index - self._first)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        index = np.searchsorted(self._values, targets)
        return index + self._first, self._values.take(index, mode="clip") == targets


class EliasFano:
    """A non-empty, non-decreasing sequence, stored as bit-packed low bits and unary-coded high bits."""

    def __init__(self, parts: Iterator[np.ndarray]):
        self._low_bits, self._last = next(parts).tolist()
        self._high = next(parts)
        self._low = PackedInts(parts)

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        last = int(values[-1])
        low_bits = max((last // len(values)).bit_length() - 1, 0)
        # Each bucket of values with equal high bits is delimited by a zero on both sides.
        bit_positions = (values >> low_bits) + np.arange(1, len(values) + 1)
        unary = np.zeros((bit_positions[-1] + 1) // 64 * 64 + 64, bool)
        unary[bit_positions] = True
        high = np.packbits(unary, bitorder="little").view(np.uint64)
        return [
            np.array([low_bits, last], np.uint64),
            high,
            *PackedInts.encode(values & ((1 << low_bits) - 1)),
        ]

    @cached_property
    def _ones(self) -> _BitSelectIndex:
        return _BitSelectIndex(self._high)

    @cached_property
    def _zeros(self) -> _BitSelectIndex:
        return _BitSelectIndex(~self._high)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return (self._ones[index] - index - 1) << self._low_bits | self._low[index]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets, self._last) >> self._low_bits
        low = targets - (bucket << self._low_bits)
        starts, repeats = find_runs(bucket)
        begin, end = (
            np.repeat(self._zeros[rank] - rank, repeats)
            for rank in (bucket[starts], bucket[starts] + 1)
        )
        # Binary search all buckets at once. Sorting the largest first makes the active searches at each step a prefix.
        n_steps = np.frexp(end - begin)[1].astype(np.uint8)
        order = np.argsort(~n_steps, kind="stable")
        left = begin[order] - 1
        right = end[order] - 1
        target_low = low[order]
        active_counts = np.cumsum(np.bincount(n_steps)[::-1])[:-1]
        for power, count in zip(range(len(active_counts) - 1, -1, -1), active_counts):
            probe = np.minimum(left[:count] + (1 << power), right[:count])
            left[:count] += (probe - left[:count]) * (
                self._low[probe] < target_low[:count]
            )
        begin[order] = left + 1
        return begin, (begin < end) & (self._low[begin] == low)

    def between(self, first: int, last: int, n_lookups: int) -> "EliasFano | _Stretch":
        """Return ``self`` or a decoded slice from ``first`` to ``last``, whichever is cheaper for ``n_lookups``."""
        if last - first > _VALUES_PER_LOOKUP * n_lookups:
            return self
        begin, end = self._ones[np.array([first, last])].tolist()
        unary = np.unpackbits(
            self._high.view(np.uint8)[begin >> 3 : (end >> 3) + 1], bitorder="little"
        ).view(bool)
        index = np.arange(first, last + 1)
        high = np.flatnonzero(unary[begin & 7 :])[: len(index)] + (begin - 1) - index
        return _DecodedSlice(first, high << self._low_bits | self._low[index])


class TrieLevel:
    """The trie nodes at one depth, ordered by parent and label.

    Monotonic pointers map each parent to its range of children. A child's label is stored relative to the last value
    before that range, so the labels of the whole level also form a single increasing sequence.
    """

    def __init__(self, parts: Iterator[np.ndarray]):
        self._pointers = EliasFano(parts)
        self._labels = EliasFano(parts)

    @staticmethod
    def encode(
        parents: np.ndarray, labels: np.ndarray, n_parents: int
    ) -> list[np.ndarray]:
        gaps = np.diff(labels, prepend=0)
        run_starts, _ = find_runs(parents)
        gaps[run_starts] = labels[run_starts] + 1
        pointers = row_offsets(np.bincount(parents, minlength=n_parents))
        return [*EliasFano.encode(pointers), *EliasFano.encode(row_offsets(gaps))]

    def children(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each parent's child with the given label, or -1 if there is none or the parent is -1.

        Sorted inputs reduce repeated work and improve memory locality.
        """
        nodes = np.full(len(parents), -1)
        valid_indices = np.flatnonzero(parents >= 0)
        if not len(valid_indices):
            return nodes
        parents = parents.take(valid_indices)
        labels = labels.take(valid_indices)
        pointers = self._pointers.between(
            parents.min(), parents.max() + 1, len(valid_indices)
        )
        begin = pointers[parents]
        end = pointers[parents + 1]
        stored_labels = self._labels.between(begin.min(), end.max(), len(valid_indices))
        index, is_match = stored_labels.successor(stored_labels[begin] + labels + 1)
        nodes[valid_indices] = index * (is_match & (index <= end)) - 1
        return nodes


def serialize_arrays(parts: Sequence[np.ndarray]) -> bytes:
    """Serialize the arrays, prefixed by a header with their count and lengths."""
    header = np.array([len(parts), *map(len, parts)], np.uint64)
    return b"".join(part.tobytes() for part in (header, *parts))


def deserialize_arrays(content: pa.Buffer) -> Iterator[np.ndarray]:
    """Return the serialized arrays as zero-copy views of ``content``."""
    words = np.frombuffer(content, np.uint64)
    header_size = int(words[0]) + 1
    return iter(
        np.split(
            words[header_size:], row_offsets(words[1:header_size].view(np.int64))[1:-1]
        )
    )


def write_file_atomic(store: fs.SubTreeFileSystem, path: str, content: bytes) -> None:
    """Write a file atomically, so that task retries are safe."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with store.open_output_stream(temp_path) as output:
        output.write(content)
    store.move(temp_path, path)


def memory_map_file(store: fs.SubTreeFileSystem, path: str) -> pa.Buffer:
    """Memory-map a file, or read it into a single buffer if the filesystem is not local."""
    is_local = isinstance(store.base_fs, fs.LocalFileSystem)
    with (
        pa.memory_map(store.base_path + path)
        if is_local
        else store.open_input_file(path)
    ) as source:
        return source.read_buffer()

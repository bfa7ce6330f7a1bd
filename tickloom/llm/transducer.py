"""A minimal acyclic finite-state transducer (FST) that maps byte strings to their ordinals in lexicographic order.

Keys share the states of their common prefixes and suffixes. Each arc outputs the number of keys it skips, so the
outputs along a key's path sum to its ordinal. The same arcs support reverse lookup from an ordinal to its key.

The unshared part of a key forms a *chain*: each state has a single arc, to the state numbered just before it. This
makes even multi-megabyte keys, such as text in a script without spaces, cheap to store and traverse.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterable
from itertools import count
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.ragged import find_sorted, from_binary, row_offsets

# Label of the arc that accepts a key. It sorts before all byte labels, which are the byte value plus one.
_END = 0
_LABEL_BITS = 9
_ACCEPTED = 0
_NO_CHAIN = -1
# After the first WORD_BYTES bytes, each step looks ahead by STRETCH_BYTES, divided among the keys still active.
WORD_BYTES, STRETCH_BYTES = 64, 16_384


class _States:
    """Registry of finalized states, deduplicated by their arcs. Chain states are found by number and need no entry."""

    def __init__(self) -> None:
        self.arcs = array("q")
        self.targets = array("i")
        self.outputs = array("i")
        self._n_keys = array("i", [1])
        self._chain_labels = array("h", [_NO_CHAIN])
        self._entries = {(): _ACCEPTED}

    def with_arcs(self, outgoing_arcs: tuple[tuple[int, int], ...]) -> int:
        """Return the state with the given (label, target) arcs, creating it if it does not exist."""
        new_state = len(self._n_keys)
        chain_label = _NO_CHAIN
        if len(outgoing_arcs) == 1:
            label, target = outgoing_arcs[0]
            if target + 1 == new_state:
                chain_label = label
            elif self._chain_labels[target + 1] == label:
                return target + 1
        if (
            chain_label == _NO_CHAIN
            and (existing := self._entries.setdefault(outgoing_arcs, new_state))
            != new_state
        ):
            return existing
        n_skipped = 0
        for label, target in outgoing_arcs:
            self.arcs.append(new_state << _LABEL_BITS | label)
            self.targets.append(target)
            self.outputs.append(n_skipped)
            n_skipped += self._n_keys[target]
        self._n_keys.append(n_skipped)
        self._chain_labels.append(chain_label)
        return new_state


class Transducer(NamedTuple):
    """An FST stored as arcs sorted by state and label, with their targets and outputs. The start state comes last."""

    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def build(cls, keys: Iterable[bytes]) -> "Transducer":
        """Build it in one pass over strictly ascending keys.

        Once a key branches off the path of the key before, the states beyond the branch are complete. Each is then
        replaced by a known state with the same arcs, if there is one, so the result is minimal.
        """
        states, path = _States(), defaultdict(list)

        def finalize_suffix(key: bytes, prefix_length: int) -> None:
            for depth in reversed(range(prefix_length, len(key))):
                path[depth].append(
                    (key[depth] + 1, states.with_arcs(tuple(path.pop(depth + 1))))
                )

        previous = b""
        for key in keys:
            if key <= previous and path:
                raise ValueError("The keys of a transducer must be strictly ascending.")
            finalize_suffix(previous, len(commonprefix((previous, key))))
            path[len(key)].append((_END, _ACCEPTED))
            previous = key
        finalize_suffix(previous, 0)
        states.with_arcs(tuple(path[0]))
        return cls(
            np.asarray(states.arcs, "<i8"),
            np.asarray(states.targets, "<i4"),
            np.asarray(states.outputs, "<i4"),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Transducer":
        arcs, rest = np.split(np.frombuffer(content, "<i4"), 2)
        return cls(arcs.view("<i8"), *np.split(rest, 2))

    def to_bytes(self) -> bytes:
        return b"".join(column.tobytes() for column in self)

    @property
    def start(self) -> int:
        return int(self.arcs[-1]) >> _LABEL_BITS if len(self.arcs) else _ACCEPTED

    def ordinals(self, keys: pa.Array) -> np.ndarray:
        """Look up the ordinals of all keys in one vectorized traversal, returning -1 for unknown keys.

        Keys advance one byte per step. After ``WORD_BYTES`` steps, they also skip along chains many bytes at a time.
        """
        data, sizes = from_binary(keys)
        labels = np.insert(data.astype(np.int16) + 1, np.cumsum(sizes), _END)
        ordinals = np.full(len(keys), -1)
        active = np.arange(len(keys))
        position = row_offsets(sizes + 1)[:-1]
        state = np.full(len(keys), self.start)
        total = np.zeros(len(keys), np.int64)
        steps = count()
        while len(active) and len(self.arcs):
            arc = find_sorted(self.arcs, state << _LABEL_BITS | labels[position])
            total = total + self.outputs[arc]
            if next(steps) >= WORD_BYTES:
                n_chained = self._chain_lengths(arc, labels, position)
                arc = arc - n_chained
                position = position + n_chained
            state = np.where(arc < 0, arc, self.targets[arc])
            accepted = state == _ACCEPTED
            pending = np.flatnonzero(state > _ACCEPTED)
            ordinals[active[accepted]] = total[accepted]
            active = active[pending]
            position = position[pending] + 1
            state = state[pending]
            total = total[pending]
        return ordinals

    def _chain_lengths(
        self, arc: np.ndarray, labels: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        """Count how many further bytes of each key follow the zero-output arcs stored immediately before ``arc``."""
        lookahead = np.arange(1, STRETCH_BYTES // len(arc) + 1)
        candidates = arc[:, None] - lookahead
        state = self.targets.take(candidates + 1, mode="clip").astype(np.int64)
        expected = state << _LABEL_BITS | labels.take(
            position[:, None] + lookahead, mode="clip"
        )
        matches = (self.arcs.take(candidates, mode="clip") == expected) & (
            self.outputs.take(candidates, mode="clip") == 0
        )
        return np.logical_and.accumulate(matches & (candidates >= 0), axis=1).sum(
            axis=1
        )

    def spell(self, ordinal: int) -> bytes:
        """Return the key for an ordinal. At each state, take the last arc whose output is at most the remainder."""
        labels, state = [], self.start
        while state != _ACCEPTED:
            first, end = self.arcs.searchsorted(
                [state << _LABEL_BITS, (state + 1) << _LABEL_BITS]
            )
            arc = first + self.outputs[first:end].searchsorted(ordinal, "right") - 1
            labels.append(int(self.arcs[arc]) - (state << _LABEL_BITS))
            state = int(self.targets[arc])
            ordinal = ordinal - int(self.outputs[arc])
        return bytes(label - 1 for label in labels[:-1])

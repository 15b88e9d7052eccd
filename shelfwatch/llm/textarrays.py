"""Numpy views of text columns: word and line spans, and 64-bit hashes of spans.

Operators that look at every word of a corpus work on Arrow batches inside
``mapInArrow``.  These helpers treat a whole slice of texts as one byte array,
so the cost per word is a few array operations and no Python loop.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; one longer text forms a slice of its own.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + np.uint64((seed * 0xD1B54A32D192ED03 + _MULTIPLIER) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), seed=1)


def _powers(kind: str, count: int) -> np.ndarray:
    """Powers of an odd multiplier (or of its inverse) modulo 2**64."""
    held = _POWERS.get(kind)
    if held is None or len(held) < count:
        base = _MULTIPLIER if kind == "up" else pow(_MULTIPLIER, -1, 2**64)
        steps = np.full(max(count, 2 * SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        held = np.cumprod(steps, dtype=np.uint64)
        if count <= 2 * SLICE_BYTES:
            _POWERS[kind] = held
    return held


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``SLICE_BYTES`` of text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


class Texts:
    """The texts of one slice as a single byte array; a null text is empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
        offsets = offsets[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = whole[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.count = len(column)
        self._prefix: np.ndarray | None = None

    def with_data(self, data: np.ndarray) -> Texts:
        """The same texts with other bytes in the same places."""
        other = copy.copy(self)
        other.data, other._prefix = data, None
        return other

    def _spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.zeros(len(inside), dtype=bool)
        before[1:] = inside[:-1]
        after = np.zeros(len(inside), dtype=bool)
        after[:-1] = inside[1:]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each run without spaces, tabs or line breaks."""
        return self._spans(~_SPACE[self.data])

    def runs(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each run of bytes for which ``members`` is true."""
        return self._spans(members[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each ``\\n``-separated line, empty lines included."""
        breaks = np.flatnonzero(self.data == 10)
        owner = np.searchsorted(self.offsets, breaks, side="right") - 1
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        texts = np.concatenate([np.arange(self.count), owner])
        order = np.lexsort((starts, texts))
        starts, texts = starts[order], texts[order]
        ends = np.empty_like(starts)
        ends[:-1] = starts[1:] - 1
        last = np.flatnonzero(np.append(texts[1:] != texts[:-1], True))
        ends[last] = self.offsets[1:]
        return starts, ends, texts

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span; equal bytes give equal hashes wherever they lie."""
        size = len(self.data)
        if self._prefix is None:
            self._prefix = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * _powers("up", size + 1)[:size], out=self._prefix[1:])
        spread = (self._prefix[ends] - self._prefix[starts]) * _powers("down", size + 1)[starts]
        return mix(spread + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, texts: np.ndarray, count: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` successive words and their text numbers.

    ``count`` is the number of texts.  A text with fewer words than ``size``
    gives one shingle of all its words, a text without words none.
    """
    sizes = np.bincount(texts, minlength=count)
    first = np.cumsum(sizes) - sizes
    padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    total = np.zeros(len(words), dtype=np.uint64)
    place = np.arange(len(words)) - first[texts]
    for k in range(size):
        within = place + k < sizes[texts]
        total += np.where(within, mix(padded[k : k + len(words)], seed=k + 2), np.uint64(0))
    keep = (place + size <= sizes[texts]) | ((place == 0) & (sizes[texts] < size))
    return mix(total[keep]), texts[keep]

"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and return.
Each word gets a 64-bit hash of its bytes; hashes are equal on every executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are handled together; a single longer text is a block of its own.
BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (multiply and shift)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` of the hash base and of its inverse, modulo 2^64."""
    if len(_powers.get("up", ())) <= n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES) + 1, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of ``texts`` neighbouring texts: word ``i`` is in text ``text[i]`` at bytes ``start[i]`` to ``end[i]``."""

    texts: int
    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def spelled(self, which: np.ndarray) -> list[bytes]:
        """Bytes of the words numbered ``which``."""
        data = self.data.tobytes()
        return [data[a:b] for a, b in zip(self.start[which].tolist(), self.end[which].tolist())]

    def per_text(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.texts)


def range_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that gives a 64-bit hash of the bytes in each range."""
    up, down = _power(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return scrambled((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))

    return hashed


def _split(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    first = np.zeros(len(data) + 1, dtype=bool)  # a text starts here, so a word can't run on
    first[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(len(offsets) - 1, data, text, start, end, range_hashes(data)(start, end))


def text_blocks(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the number of the first text, the bytes of all texts and their offsets, block by block; null counts as empty.

    ``lower`` turns A to Z into a to z.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
        block = data[offsets[at] : offsets[to]]
        if lower:
            block = np.where((block >= 65) & (block <= 90), block + 32, block).astype(np.uint8)
        yield at, block, offsets[at : to + 1] - offsets[at]
        at = to


def word_blocks(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, Words]]:
    """Yield the number of the first text and the words of each block of :func:`text_blocks`."""
    for at, data, offsets in text_blocks(texts, lower):
        yield at, _split(data, offsets)

"""Search terms of many texts at once: runs of ASCII letters and digits and of all characters beyond ASCII."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .words import Words, _split, text_blocks

#: Bytes of a term once A to Z are lower-cased; the bytes of characters beyond ASCII all belong to terms.
IN_TERM = np.zeros(256, dtype=bool)
IN_TERM[ord("0") : ord("9") + 1] = IN_TERM[ord("a") : ord("z") + 1] = IN_TERM[128:] = True


def term_blocks(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """Yield the number of the first text and the terms of each block of neighbouring texts; null counts as empty."""
    for at, data, offsets in text_blocks(texts):
        yield at, _split(np.where(IN_TERM[data], data, np.uint8(32)), offsets)


def term_hashes(texts: list[str]) -> list[np.ndarray]:
    """Hashes of the distinct terms of each text, ascending."""
    found = []
    for _, words in term_blocks(pa.array(texts, pa.string())):
        ends = np.cumsum(words.per_text())
        found += [np.unique(words.hash[a:b]) for a, b in zip(ends - words.per_text(), ends)]
    return found

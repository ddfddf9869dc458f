"""Finding passages of benchmark items in training texts, edited copies included.

All word n-grams of the items serve as seeds.  Where a text holds a seed, the words around it are
aligned with the item by Smith-Waterman local alignment, which tolerates changed, missing and added
words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .shingle_join import _STEPS
from .words import Words, scrambled, word_blocks

#: Items that are looked for in one pass over the corpus; more take further passes.
ITEMS_AT_ONCE = 20_000


def _grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one text."""
    if len(words.text) < size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    start = np.flatnonzero(words.text[size - 1 :] == words.text[: len(words.text) - size + 1])
    with np.errstate(over="ignore"):
        return start, scrambled(sum((words.hash[start + k] * _STEPS[k] for k in range(size)), np.uint64(size)))


class _Seeds:
    """Sorted n-gram hashes with a bitmap in front that turns away most others."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, self.bits = hashes, np.zeros(1 << 22, dtype=bool)
        self.bits[hashes >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a seed, and which seed."""
        maybe = np.flatnonzero(self.bits[hashes >> np.uint64(42)])
        place = np.searchsorted(self.hashes, hashes[maybe])
        hit = place < len(self.hashes)
        maybe, place = maybe[hit], place[hit]
        hit = self.hashes[place] == hashes[maybe]
        return maybe[hit], place[hit]


def alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman score of two word sequences and the end of the best stretch in ``text``.

    An equal word counts 1; a changed, missing or added one costs 1.
    """
    steps, best, end = np.arange(len(text) + 1), 0, 0
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for word in item:
        new = np.maximum(row - 1, 0)
        np.maximum(new[1:], row[:-1] + np.where(text == word, 1, -1), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best, end


def _windows(places: np.ndarray, length: int, count: int) -> Iterator[tuple[int, int]]:
    """Stretches of a text of ``count`` words around seeds of an item of ``length`` words."""
    reach, at = length + length // 4, 0
    while at < len(places):
        to = int(np.searchsorted(places, places[at] + 2 * length, side="right"))
        yield max(0, int(places[at]) - reach), min(count, int(places[to - 1]) + reach)
        at = to


def _found(documents: DataFrame, items: list, size: int, share: float) -> DataFrame:
    spelled, gram_of, gram = [], [], []
    for at, words in word_blocks(pa.array([r["text"] for r in items], pa.string())):
        ends = np.cumsum(words.per_text())
        spelled += [words.hash[a:b] for a, b in zip(ends - words.per_text(), ends)]
        start, hashes = _grams(words, size)
        gram_of.append(words.text[start] + at)
        gram.append(hashes)
    owner, hashes = np.concatenate(gram_of), np.concatenate(gram)
    order = np.lexsort((owner, hashes))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    shared = documents.sparkSession.sparkContext.broadcast((hashes[new], owner[new], spelled, [r["item_id"] for r in items]))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, items_of, spelled, names = shared.value
        distinct, first = np.unique(hashes, return_index=True)
        held = np.diff(np.append(first, len(hashes)))
        seeds = _Seeds(distinct)
        for batch in batches:
            for at, words in word_blocks(batch.column("text")):
                start, own = _grams(words, size)
                place, seed = seeds.find(own)
                # A seed can belong to several items.
                times = held[seed]
                item = items_of[np.repeat(first[seed] - np.cumsum(times) + times, times) + np.arange(times.sum())]
                place = np.repeat(start[place], times)
                text = words.text[place]
                order = np.lexsort((place, item, text))
                text, item, place = text[order], item[order], place[order]
                cuts = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (item[1:] != item[:-1]), [True]]))
                ends = np.cumsum(words.per_text())
                begin = ends - words.per_text()
                rows = []
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()) if len(text) else ():
                    t, wanted = int(text[a]), spelled[item[a]]
                    own_words = words.hash[begin[t] : ends[t]]
                    best = (0, 0)
                    for low, high in _windows(place[a:b] - begin[t], len(wanted), len(own_words)):
                        near = own_words[low:high]
                        if np.isin(wanted, near).sum() >= share * len(wanted):  # else the score can't be reached
                            score, end = alignment(wanted, near)
                            best = max(best, (score, low + end))
                    if best[0] >= share * len(wanted):
                        rows.append((at + t, names[item[a]], best[0] / len(wanted), best[1]))
                which, found, score, end = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(which, pa.int64())), pa.array(found, pa.int64()),
                     pa.array(score, pa.float64()), pa.array(end, pa.int64())], ["doc_id", "item_id", "score", "end_word"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(aligned, f"doc_id {kind}, item_id long, score double, end_word long")


def contaminated(documents: DataFrame, benchmark: DataFrame, size: int = 4, share: float = 0.5) -> DataFrame:
    """Texts that hold a benchmark item: ``doc_id``, ``item_id``, ``score`` and ``end_word``.

    ``score`` is the alignment score over the item's number of words, at least ``share``; ``end_word``
    is the number of words up to the passage's end.  Words are compared in lower case (A to Z).
    A copy needs ``size`` unchanged words in a row; items of fewer words, or null, can't be found.
    Repeated rows give repeated findings; an empty table gives none; other columns are left out.
    """
    wanted = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = wanted.count() // ITEMS_AT_ONCE + 1
    found = documents.sparkSession.createDataFrame([], f"doc_id {dict(documents.dtypes)['doc_id']}, item_id long, score double, end_word long")
    for block in range(blocks):
        items = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if items:
            found = found.union(_found(documents, items, size, share))
    return found

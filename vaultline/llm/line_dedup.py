"""Removing lines that repeat, with small changes, anywhere in a corpus.

A line's set is made of its character shingles, one from every character on.  MinHash signatures
are cut into bands.  Lines that share a band are compared by the exact Jaccard similarity of their
sets, and similar lines are united.  The first line of each component, by document and place, stays.
Long lines of one language share bands by chance, so a sketch of the signature rules out most such
pairs before any text is fetched.

Signatures and comparisons run over Arrow batches; everything else is joins and groupings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .shingle_join import linked
from .tables import hinted, kept
from .words import range_hashes, scrambled, text_blocks

#: Characters of a shingle; a shorter line is one shingle.  At a similarity of 0.75, lines from 39 characters on
#: still link after one changed character.
LENGTH = 5
#: Lines with a similarity of 0.75 share one of the bands with a probability of 0.997.
BANDS, ROWS = 15, 4
#: Shingles hashed at once; so few stay in a core's cache.
_AT_ONCE = 1 << 16
_FACTORS = [np.uint32(scrambled(np.uint64([k + 1]))[0] >> np.uint64(32) | np.uint64(1)) for k in range(BANDS * ROWS)]


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number in the text, start and end of every line with a word, without white space at its ends."""
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([offsets[1:], breaks]))
    count = np.diff(np.searchsorted(breaks, offsets)) + 1
    text = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    inside = np.flatnonzero((data != 32) & ((data < 9) | (data > 13)))
    first, last = np.searchsorted(inside, start), np.searchsorted(inside, end) - 1
    held = first <= last
    return text[held], number[held], inside[first[held]], inside[last[held]] + 1


def _shingles(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each line, its number of shingles, and the hashes of all shingles in order."""
    hashed = range_hashes(data)
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first, after = np.searchsorted(characters, start), np.searchsorted(characters, end)
    count = np.maximum(after - first - LENGTH + 1, 1)
    at = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
    to = np.minimum(at + LENGTH, np.repeat(after, count))
    return hashed(start, end), count, hashed(characters[at], characters[to])


def _minima(count: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """MinHash signature of each line, one row per hash function."""
    ends, short = np.cumsum(count), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(_FACTORS), len(count)), dtype=np.uint32)
    at = 0
    while at < len(count):
        begin = ends[at] - count[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + _AT_ONCE, side="right")))
        some, starts = short[begin : ends[to - 1]], ends[at:to] - count[at:to] - begin
        for k, factor in enumerate(_FACTORS):
            least[k, at:to] = np.minimum.reduceat(some * factor, starts)
        at = to
    return least


def _bands(least: np.ndarray) -> np.ndarray:
    """Hashes of each line's bands, one row per line."""
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (least.shape[1], 1))
    with np.errstate(over="ignore"):
        for k, values in enumerate(least):
            band = bands[:, k // ROWS]
            band[:] = scrambled(band * np.uint64(0x9E3779B97F4A7C15) + values)
    return bands.view(np.int64)


def _sketches(least: np.ndarray) -> np.ndarray:
    """Two bits of each value of the signatures, in two numbers per line."""
    half = len(least) // 2
    sketch = np.zeros((least.shape[1], 2), dtype=np.uint64)
    for k, values in enumerate(least):
        bits = (values * np.uint32(0x9E3779B1)) >> np.uint32(30)
        sketch[:, k // half] |= bits.astype(np.uint64) << np.uint64(2 * (k % half))
    return sketch.view(np.int64)


def _alike(percent: int) -> Callable[[Column, Column], Column]:
    """Whether two sketches can belong to similar lines; wrongly denied less than once in 10,000 similar pairs.

    A value of the signature is equal with the lines' similarity as probability, and by chance in a quarter of the other cases.
    """
    values = len(_FACTORS)
    expected = (3 * percent / 100 + 1) / 4
    most = int(values * (1 - expected) + 4.3 * (values * expected * (1 - expected)) ** 0.5)

    def possible(one: Column, other: Column) -> Column:
        differ = [one[i].bitwiseXOR(other[i]) for i in (0, 1)]
        return sum(F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(0x5555555555555555))) for d in differ) <= most

    return possible


def _signed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0), ``set`` (hash of the line), ``bands`` and ``sketch`` of every line with a word.

    Of equal lines in a block only one has bands and a sketch.  A text without such lines gives one row with null in their place.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column("text")):
                text, number, start, end = _lines(data, offsets)
                own, count, shingles = _shingles(data, start, end)
                new = np.zeros(len(own), dtype=bool)
                new[np.unique(own, return_index=True)[1]] = True
                least = _minima(count[new], shingles[np.repeat(new, count)])
                bare = np.setdiff1d(np.arange(len(offsets) - 1), text)
                held = np.concatenate([[0], np.cumsum(new), np.full(len(bare), new.sum())])
                none = pa.nulls(len(bare), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at + np.concatenate([text, bare]))),
                     pa.concat_arrays([pa.array(number, pa.int64()), none]).cast(pa.int32()),
                     pa.concat_arrays([pa.array(own.view(np.int64)), none]),
                     *[pa.ListArray.from_arrays(pa.array(held * values.shape[1], pa.int32()), pa.array(values.ravel()))
                       for values in (_bands(least), _sketches(least))]],
                    ["doc_id", "line_no", "set", "bands", "sketch"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, line_no int, set long, bands array<long>, sketch array<long>")


def _spelled(documents: DataFrame) -> DataFrame:
    """``set`` and ``line`` (bytes) of all lines; of equal lines in a block only one."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                _, _, start, end = _lines(data, offsets)
                own, new = np.unique(range_hashes(data)(start, end), return_index=True)
                whole = data.tobytes()
                spelled = [whole[a:b] for a, b in zip(start[new].tolist(), end[new].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(spelled, pa.binary())], ["set", "line"])

    return documents.select("text").mapInArrow(rows, "set long, line binary")


def _similar(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Pairs of lines whose sets have a Jaccard similarity of ``percent`` or more."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column("both"), lower=False):
                _, _, start, end = _lines(data, offsets)  # lines 2i and 2i + 1 make up pair i
                _, count, value = _shingles(data, start, end)
                line = np.repeat(np.arange(len(count)), count)
                order = np.lexsort((line, value, line // 2))
                line, value = line[order], value[order]
                new = np.ones(len(line), dtype=bool)
                new[1:] = (line[1:] != line[:-1]) | (value[1:] != value[:-1])
                pair, value = line[new] // 2, value[new]
                shared = (pair[1:] == pair[:-1]) & (value[1:] == value[:-1])
                n = len(offsets) - 1
                both = np.bincount(pair[1:][shared], minlength=n)
                alike = both * 100 >= (np.bincount(pair, minlength=n) - both) * percent
                yield batch.select(["a", "b"]).slice(at, n).filter(pa.array(alike))

    left, right = (lines.select(F.col("set").alias(c), F.col("line").alias(f"of_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.concat("of_a", F.lit(b"\n"), "of_b").alias("both")).mapInArrow(rows, "a long, b long")


def repeated(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_lines`` (lines with a word) and ``repeated``, the numbers of lines to remove.

    Lines are compared in lower case (A to Z) without white space at the ends; ``percent`` is the least
    Jaccard similarity.  Line numbers count from 0.  A null or empty text has no lines; repeated rows
    count as one document, as do all rows without ``doc_id``; an empty table gives an empty result; other columns are
    left out.
    """
    signed = kept(_signed(documents), "lines")
    entries = signed.select(F.explode("bands").alias("gram"), "set")
    shared = kept(entries.groupBy("gram").agg(F.min("set").alias("least"), F.max("set").alias("most"))
                  .where("least <> most").select("gram"), "shared")
    # Sizes are left to the exact comparison: each entry counts as a set of one.
    found = kept(entries.join(hinted(shared, 1_000_000), "gram").distinct(), "found")
    wanted = kept(found.select("set").distinct(), "sets")
    sketches = signed.where(F.size("sketch") > 0).select("set", "sketch").join(hinted(wanted, 1_000_000), "set", "left_semi")
    lists = kept(found.join(sketches.dropDuplicates(["set"]), "set").select(
        "gram", "set", F.lit(1).alias("n"), F.lit(0).alias("place"), "sketch"), "lists")
    lines = kept(_spelled(documents).join(hinted(wanted, 1_000_000), "set", "left_semi").dropDuplicates(["set"]), "spelled")
    roots = linked(lists, lambda pairs: _similar(pairs, lines, percent), percent, _alike(percent))

    united = signed.select("doc_id", "line_no", "set").distinct()
    if roots is not None:
        united = united.join(hinted(roots.select(F.col("node").alias("set"), "root"), 1_000_000), "set", "left")
        united = united.select("doc_id", "line_no", F.coalesce("root", "set").alias("root"))
    else:
        united = united.withColumnRenamed("set", "root")
    united = kept(united, "united")
    place = F.struct("doc_id", "line_no")
    first = kept(united.where("root IS NOT NULL").groupBy("root").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"), "first")
    again = F.when(F.col("first") != place, F.col("line_no"))
    return united.join(hinted(first, 1_000_000), "root", "left").groupBy("doc_id").agg(
        F.count("line_no").alias("n_lines"), F.array_sort(F.collect_set(again)).alias("repeated"))


def without_repeats(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``documents`` with the repeated lines removed from ``text``."""
    again = repeated(documents, percent).select("doc_id", F.col("repeated").alias("__repeated"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("__repeated", i)), "\n")
    return documents.join(again, "doc_id", "left").select(
        *[(F.when(F.size("__repeated") > 0, left).otherwise(F.col("text")).alias(c) if c == "text" else f"`{c}`") for c in documents.columns])

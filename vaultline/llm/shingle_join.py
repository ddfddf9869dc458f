"""Exact similarity join of texts on their sets of word n-grams, by Jaccard similarity.

Texts with equal sets form one class, and classes are compared through an inverted index.  Two
sets that are similar enough share an entry among the first of each, in any order that all sets
follow; so only that prefix is indexed.  N-grams that many texts share come last in the order.

Index lists are cut into blocks of similar set size, and entries are skipped if what follows
their position cannot reach the needed overlap.  Answers are derived from those of similar sets: a
set is first compared with one leader of its block, and what links to the leader takes over its
answers.  Only sets that are still in different components are compared further, until every
remaining pair of the index has been decided.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from .components import components
from .tables import hinted, kept, least_of, passing
from .words import BLOCK_BYTES, Words, scrambled, word_blocks

#: Most n-grams whose frequency all tasks know.  A larger number only saves comparisons.
KNOWN_COMMON = 1_000_000
_STEPS = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(64)], dtype=np.uint64)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each text's distinct word n-grams, ordered by text and hash.

    A text with fewer than ``size`` words has its whole sequence as the only one.
    """
    count = words.per_text()
    first = np.cumsum(count) - count
    texts, hashes = [], []
    with np.errstate(over="ignore"):
        for n in range(1, size + 1):
            if n < size:
                start = first[count == n]
            else:
                start = np.flatnonzero(words.text[size - 1 :] == words.text[: len(words.text) - size + 1])
            value = np.full(len(start), n, dtype=np.uint64)
            for k in range(n):
                value += words.hash[start + k] * _STEPS[k]
            texts.append(words.text[start])
            hashes.append(scrambled(value))
    text, value = np.concatenate(texts), np.concatenate(hashes)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: number of the first text, n-grams by text, number per text, and each set's own hash."""
    for at, words in word_blocks(texts):
        text, value = shingles(words, size)
        count = np.bincount(text, minlength=words.texts)
        ends = np.cumsum(count)
        with np.errstate(over="ignore"):
            sums = np.zeros(len(value) + 1, dtype=np.uint64)
            np.cumsum(scrambled(value), out=sums[1:])
            own = scrambled(sums[ends] - sums[ends - count] + count.astype(np.uint64)).view(np.int64)
        yield at, text, value, count, own


def _once(own: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Marks the first text of each distinct set that isn't empty."""
    mark = np.zeros(len(own), dtype=bool)
    mark[np.unique(own, return_index=True)[1]] = True
    return mark & (count > 0)


def measured(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set`` (the set's hash) of every text; ``common`` lists n-grams met in several sets."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text, value, count, own in _sets(batch.column("text"), size):
                common, met = np.unique(value[_once(own, count)[text]], return_counts=True)
                common, met = common[met > 1].view(np.int64), met[met > 1]
                held = pa.array(np.concatenate([[0], np.full(len(count), len(common))]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(count)), pa.array(count), pa.array(own),
                     pa.ListArray.from_arrays(held, pa.array(common)), pa.ListArray.from_arrays(held, pa.array(met))],
                    ["doc_id", "n_shingles", "set", "common", "met"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, n_shingles long, set long, common array<long>, met array<long>")


def _needed(n: Column | np.ndarray, percent: int):
    """Smallest overlap that a set of ``n`` can have with a similar one."""
    return (n * percent + 99) // 100


def postings(documents: DataFrame, size: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Index entries: ``gram``, ``set``, ``n`` (the set's size) and ``place`` (in the set's order)."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, met = shared.value
        for batch in batches:
            for _, text, value, count, own in _sets(batch.column("text"), size):
                used = _once(own, count)[text]
                text, value = text[used], value[used].view(np.int64)
                often = np.zeros(len(value), dtype=np.int64)
                if len(grams):
                    place = np.minimum(np.searchsorted(grams, value), len(grams) - 1)
                    often = np.where(grams[place] == value, met[place], 0)
                order = np.lexsort((value, often, text))  # in every block, as all sets must follow one order
                text, value = text[order], value[order]
                n = count[text]
                start = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else text
                place = np.arange(len(text)) - np.repeat(start, n[start])
                first = place <= n - (n * percent + 99) // 100
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value[first]), pa.array(own[text[first]]), pa.array(n[first].astype(np.int32)),
                     pa.array(place[first].astype(np.int32))], ["gram", "set", "n", "place"])

    return documents.select("text").mapInArrow(rows, "gram long, set long, n int, place int")


def shared_lists(entries: DataFrame) -> DataFrame:
    """Entries of n-grams that stand in the prefixes of two sets or more."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def full(batch: pa.RecordBatch) -> pa.RecordBatch:
            gram, own = (np.asarray(batch.column(c)) for c in (0, 1))
            new = np.concatenate([[True], (gram[1:] != gram[:-1]) | (own[1:] != own[:-1])])
            batch, gram = batch.filter(pa.array(new)), gram[new]
            same = np.concatenate([[False], gram[1:] == gram[:-1], [False]])
            return batch.filter(pa.array(same[1:] | same[:-1]))

        for batch in batches:  # a list may run on into the next batch
            gram = np.asarray(batch.column(0))
            if not len(gram):
                continue
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut or (held and np.asarray(held[-1].column(0))[-1] != gram[0]):
                joined = pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks().to_batches()
                yield from map(full, joined)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from map(full, pa.Table.from_batches(held).combine_chunks().to_batches())

    return entries.repartition("gram").sortWithinPartitions("gram", "set").mapInArrow(rows, entries.schema)


def _possible(percent: int) -> Column:
    """Whether entries (n, place) and (m, at) of one list can belong to sets that are similar enough."""
    needed = F.ceil((F.col("n") + F.col("m")) * percent / F.lit(100.0 + percent) - 1e-6)
    after = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("at"))
    return (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent) & (after >= needed)


def _pairs(candidates: DataFrame) -> DataFrame:
    return candidates.select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")).distinct()


def _grams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the distinct n-grams of all texts."""
    found = [(text + at, value) for at, words in word_blocks(texts) for text, value in [shingles(words, size)]]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _similar(pairs: DataFrame, members: Callable[[DataFrame], DataFrame], size: int, percent: int) -> DataFrame:
    """Pairs whose exact overlap is large enough.

    Texts are sent, not their n-grams: they are smaller and compress well.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(sum(pc.binary_length(batch.column(c)).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("of_a", "of_b")))
            at = 0
            while at < len(ends):  # so many pairs at once as fit in a block of texts
                before = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
                some, n = batch.slice(at, to - at), to - at
                (left, of_a), (right, of_b) = (_grams(some.column(c), size) for c in ("of_a", "of_b"))
                pair, value = np.concatenate([left, right]), np.concatenate([of_a, of_b])
                order = np.lexsort((value, pair))
                pair, value = pair[order], value[order]
                both = np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (value[1:] == value[:-1])], minlength=n)
                alike = both * 100 >= (np.bincount(pair, minlength=n) - both) * percent
                yield some.select(["a", "b"]).filter(pa.array(alike))
                at = to

    members = members(kept(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "wanted"))
    left, right = (members.select(F.col("set").alias(c), F.col("text").alias(f"of_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(rows, "a long, b long")


def linked(lists: DataFrame, similar: Callable[[DataFrame], DataFrame], percent: int,
           alike: Callable[[Column, Column], Column] | None = None) -> DataFrame | None:
    """``node`` and ``root`` of all sets that are similar to another; None if there are none.

    ``lists`` are the index entries as of :func:`postings`.  ``similar`` keeps those of a table of candidate
    pairs (``a`` and ``b``) whose sets are similar enough.  If ``alike`` is given, the entries have a column ``sketch``,
    and only pairs whose two sketches meet that condition become candidates.
    """
    spark = lists.sparkSession
    sketch = ["sketch"] if alike else []
    possible = _possible(percent) & alike(F.col("sketch"), F.col("its_sketch")) if alike else _possible(percent)
    block = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100.0 / percent)))
    rows = lists.withColumn("block", block).withColumn("root", F.col("set"))
    with passing(spark) as held:
        # The leader has the fewest rarer n-grams before the list's own: it is the most typical set of the list,
        # so most others are similar to it.  Aggregated before the shuffle and joined back, so that a long list
        # isn't one task's work.
        leaders = rows.groupBy("gram", "block").agg(F.min(F.struct(F.col("place").alias("at"), "set", F.col("n").alias("m"), *sketch)).alias("leader"))
        candidates = rows.join(leaders, ["gram", "block"]).select(
            "*", "leader.at", "leader.m", F.col("leader.set").alias("other"), *[F.col(f"leader.{c}").alias(f"its_{c}") for c in sketch])
        tried = held(_pairs(candidates.where((F.col("set") != F.col("other")) & possible)), "pairs")
        links = held(similar(tried), "links")
        roots = None if links.isEmpty() else components(links)

        if roots is not None:
            rows = rows.drop("root").join(roots, rows["set"] == roots["node"], "left").drop("node").withColumn("root", F.coalesce("root", "set"))
        near = rows.select("gram", F.col("block").alias("its_block"), F.col("set").alias("other"), F.col("root").alias("its"),
                           F.col("n").alias("m"), F.col("place").alias("at"), *[F.col(c).alias(f"its_{c}") for c in sketch])
        # Of two sets in different components, one at least is outside of the list's largest component.  Only such sets
        # look for others, so a large group of near copies isn't compared with itself.
        largest = rows.groupBy("gram", "root").count().groupBy("gram").agg(F.max_by("root", "count").alias("largest"))
        outside = rows.join(largest, "gram").where(F.col("root") != F.col("largest"))
        # A similar set is in the same block or a neighbouring one.
        candidates = outside.withColumn("its_block", F.explode(F.array(*[F.col("block") + i for i in (-1, 0, 1)]))).join(
            near, ["gram", "its_block"]).where((F.col("root") != F.col("its")) & possible)
        rest = held(_pairs(candidates).join(tried, ["a", "b"], "left_anti"), "pairs")
        links = held(similar(rest), "links")
        if links.isEmpty():
            return roots
        return components(links if roots is None else links.union(roots.select("node", "root")))


def joined(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Link texts whose sets of ``size``-word n-grams have a Jaccard similarity of ``percent`` or more.

    Words are compared in lower case (A to Z).  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links.  A null or empty text has an empty set
    and links with nothing, not even another empty text.  Repeated rows count as copies; an empty
    table gives an empty result; other columns are left out.
    """
    sets = kept(measured(documents, size), "sets")
    met = kept(sets.select(F.explode(F.arrays_zip("common", "met")).alias("c")).groupBy(F.col("c.common").alias("gram"))
               .agg(F.sum("c.met").alias("met")), "common")
    known = met.where(F.col("met") >= least_of(met, "met", KNOWN_COMMON)).toPandas().sort_values("gram")
    entries = postings(documents, size, percent, (known["gram"].to_numpy(), known["met"].to_numpy()))
    lists = kept(shared_lists(entries), "lists")

    # One text of each set stands for all that share it.
    classes = kept(sets.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id")), "classes")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, _, count, own in _sets(batch.column("text"), size):
                yield pa.RecordBatch.from_arrays([pa.array(own), batch.column("text").slice(at, len(count))], ["set", "text"])

    def members(wanted: DataFrame) -> DataFrame:
        texts = hinted(kept(classes.join(wanted, "set", "left_semi").select("doc_id"), "texts"), 500_000)
        return documents.select("doc_id", "text").join(texts, "doc_id", "left_semi").mapInArrow(
            contents, "set long, text string").dropDuplicates(["set"])

    roots = linked(lists, lambda pairs: _similar(pairs, members, size, percent), percent)
    of_set = classes.select(F.col("set").alias("node"), "doc_id")
    if roots is not None:
        of_set = of_set.join(roots, "node", "left")
        least = of_set.groupBy(F.coalesce("root", "node").alias("root")).agg(F.min("doc_id").alias("component_id"))
        of_set = of_set.select("node", F.coalesce("root", "node").alias("root")).join(least, "root").select("node", "component_id")
    else:
        of_set = of_set.withColumnRenamed("doc_id", "component_id")
    return sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set")).alias("node")).join(
        of_set, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

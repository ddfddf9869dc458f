"""Hard negatives: for an anchor and each of its positives, the most similar rows of other labels.

A negative's score must lie in a window below the positive's score, and an anchor's windows overlap.
The upper limits of the windows cut the scores into disjoint slots.  One pass over the vectors keeps
the best rows of every slot, and any window is then answered by its slots from the top down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from vaultline.sources.store import TableStore

from .best import Best
from .tables import kept

#: Anchors compared with all vectors in one pass; more take further passes.
ANCHORS_AT_ONCE = 8192
#: Scores that a task holds at a time.
SCORES_AT_ONCE = 4_000_000


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` integers each, one per row."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with those of ``b``, exact in 64-bit integers."""
    largest = float(np.abs(a.astype(np.float64)).max(initial=0)) * float(np.abs(b.astype(np.float64)).max(initial=0))
    if largest * a.shape[1] < 2**53:  # whole numbers of this size are exact in doubles, which multiply faster
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _scored(vectors: DataFrame, anchors: np.ndarray, size: int, k: int, floors: np.ndarray, tops: np.ndarray,
            offered) -> DataFrame:
    """The ``k`` best vectors of each anchor and slot, of each task: ``anchor``, ``slot``, ``found`` and ``score``.

    Slot ``j`` of an anchor holds scores above ``floors[:, j]`` up to ``tops[:, j]``.  ``offered`` takes
    the ids and labels of some vectors and returns which anchors may have which of them.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, floors, tops))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, floors, tops = shared.value
        slots = floors.shape[1]
        found, most = Best(len(anchors) * slots, k), 64  # few rows at first, as nearly all of them get in
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                some = batch.slice(at, most)
                at, most = at + most, min(2 * most, max(1, SCORES_AT_ONCE // len(anchors)))
                ids, labels = some.column(0).to_numpy(), some.column(1).to_numpy()
                scores, allowed = _products(anchors, _matrix(some.column(2), size)), offered(ids, labels)
                for slot in range(slots):
                    # Vectors come by ascending id, so one that only equals the last of k comes too late.
                    above = np.maximum(floors[:, slot], found.last[slot::slots])
                    anchor, row = np.nonzero((scores > above[:, None]) & (scores <= tops[:, slot, None]) & allowed)
                    if len(anchor):
                        found.add(anchor * slots + slot, scores[anchor, row], ids[row])
        group, score, ids = found.entries()
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (group // slots, group % slots, ids, score)], ["anchor", "slot", "found", "score"])

    return vectors.sortWithinPartitions("vec_id").mapInArrow(best, "anchor long, slot long, found long, score long")


def _ranked(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and slot over all tasks, with their ``place`` from 1."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "found")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _mined(vectors: DataFrame, anchors: pa.Table, size: int, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    names, kinds = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    matrix = _matrix(anchors["vector"].combine_chunks(), size)
    least, most = np.iinfo(np.int64).min, np.iinfo(np.int64).max

    def same(ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (kinds[:, None] == labels) & (names[:, None] != ids)

    def other(ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return kinds[:, None] != labels

    all_scores = np.full((len(names), 1), least), np.full((len(names), 1), most)
    near = _ranked(_scored(vectors, matrix, size, positives, *all_scores, same), positives).toArrow()
    anchor, place, score = (near[c].to_numpy() for c in ("anchor", "place", "score"))

    # Slot j reaches from the next window's upper limit, not included, to its own; the last one down to
    # the least lower limit.  Whole numbers n meet 100 n <= high p from floor(high p / 100) down.
    tops = np.full((len(names), positives + 1), least)
    tops[anchor, place - 1] = [high * s // 100 for s in score.tolist()]
    ends = np.full(len(names), most)
    np.minimum.at(ends, anchor, np.array([-(-low * s // 100) - 1 for s in score.tolist()], dtype=np.int64))
    floors = np.maximum(tops[:, 1:], ends[:, None])
    slots = _ranked(_scored(vectors, matrix, size, negatives, floors, tops[:, :-1], other), negatives)

    descending = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "found", "slot")))
    slots = slots.groupBy("anchor").agg(descending.alias("rows"))
    windows = vectors.sparkSession.createDataFrame(pa.table({
        "anchor": anchor, "anchor_id": names[anchor], "positive_id": near["found"], "first": place - 1, "positive_score": score}))
    of_window = F.slice(F.filter("rows", lambda r: r["slot"] >= F.col("first")), 1, negatives)
    rows = windows.join(slots, "anchor").select("anchor_id", "positive_id", "positive_score", F.posexplode(of_window).alias("at", "row"))
    score = -F.col("row.below")
    return rows.select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.found").alias("negative_id"),
        "positive_score", score.alias("negative_score"),
    ).where(F.col("negative_score") * 100 >= F.col("positive_score") * low)


def mined(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
          scale: int = 256) -> DataFrame:
    """Hard negatives of the rows that meet ``anchors``, by columns ``vec_id``, ``label`` and ``embedding``.

    Components are multiplied by ``scale`` and rounded down, and a score is the inner product of two such
    vectors in 64-bit integers (larger products wrap around).  An anchor's positives are the ``positives``
    other rows of its label with the highest scores.  For each, the ``negatives`` best rows of other
    labels are returned whose score is ``low`` to ``high`` per cent of the positive's; of equal scores the
    smaller ``vec_id`` comes first.  Result: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null in a column or component, with a component that isn't finite, or with fewer or more
    components than most rows take no part.  Rows with one ``vec_id`` are separate candidates, and of
    anchors with one the row with the least label and vector counts.  An anchor without positives, and a
    positive without negatives in its window, have no rows.  Other columns are left out.
    """
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    whole = kept(usable.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), anchors.alias("is_anchor"),
        F.transform(parts, lambda x: F.floor(x * scale).cast("long")).alias("vector")), "vectors")
    common = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    store = TableStore.fresh(vectors.sparkSession, "hard-negatives")
    store.append("rows", vectors.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
    if common:
        whole = whole.where(F.size("vector") == common["size"])
        chosen = whole.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
        blocks = chosen.count() // ANCHORS_AT_ONCE + 1
        for block in range(blocks):
            some = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
            if some.num_rows:
                rows = whole.select("vec_id", "label", "vector")
                store.append("rows", _mined(rows, some, common["size"], positives, negatives, low, high))
    return store.read("rows")

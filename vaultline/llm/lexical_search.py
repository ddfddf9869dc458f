"""Ranked search of documents for many queries at once.

A document's share of a score differs by term.  Its shares are folded into a short sketch: each term is
hashed to one of a few buckets, and a bucket holds the largest share of its terms.  One product of the
sketches with the queries' term weights then bounds every score from above.  Documents are rescored
exactly from the highest bound down, until no bound reaches the scores already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from vaultline.sources.store import TableStore

from .best import Best
from .tables import kept
from .terms import term_blocks, term_hashes

#: Queries answered in one pass over the documents; more take further passes.
QUERIES_AT_ONCE = 4096
BUCKETS = 1024
#: Documents sketched together.
DOCUMENTS_AT_ONCE = 2048
_LAST = np.iinfo(np.int64).max


def _postings(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with terms: ``doc_id`` (null last), ``length`` in terms, and which ``vocabulary`` terms occur how often."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            for at, words in term_blocks(batch.column("text")):
                place = np.searchsorted(vocabulary, words.hash)
                place[place == len(vocabulary)] = 0
                known = np.flatnonzero(vocabulary[place] == words.hash)
                pair, times = np.unique(words.text[known] * len(vocabulary) + place[known], return_counts=True)
                offsets = np.searchsorted(pair, np.arange(words.texts + 1) * len(vocabulary)).astype(np.int32)
                columns = [
                    batch.column("doc_id").slice(at, words.texts), pa.array(words.per_text()),
                    pa.ListArray.from_arrays(offsets, pa.array((pair % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(times))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "times"])

    ids = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"), "text")
    found = ids.mapInArrow(counted, "doc_id long, length long, terms array<int>, times array<long>")
    return kept(found.where("length > 0"), "postings")


class _Queries:
    """Terms and weights of a block of queries, with the exact scoring of chosen documents."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray):
        self.terms, self.weights = terms, weights
        self.buckets = np.zeros((BUCKETS, len(terms)), dtype=np.float32)
        for query, own in enumerate(terms):
            np.add.at(self.buckets[:, query], own % BUCKETS, weights[own].astype(np.float32))
        self.buckets *= np.float32(1.001)  # keeps rounding in single precision from lowering a bound

    def bounds(self, document: np.ndarray, term: np.ndarray, share: np.ndarray, count: int) -> np.ndarray:
        """Upper bounds of the scores of ``count`` documents (rows) for all queries (columns)."""
        sketch = np.zeros((count, BUCKETS), dtype=np.float32)
        np.maximum.at(sketch, (document, term % BUCKETS), share.astype(np.float32))
        return sketch @ self.buckets

    def scores(self, keys: np.ndarray, share: np.ndarray, document: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a document and a query; ``keys`` number the postings by document and term."""
        sizes = np.array([len(t) for t in self.terms])[query]
        pair = np.repeat(np.arange(len(query)), sizes)
        term = np.concatenate([self.terms[q] for q in query.tolist()])
        wanted = document[pair] * len(self.weights) + term
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        held = keys[place] == wanted
        total = np.zeros(len(query), dtype=np.int64)
        np.add.at(total, pair[held], self.weights[term[held]] * share[place[held]])
        return total


def _searched(postings: DataFrame, queries: _Queries, best: int, documents: int, words: int) -> DataFrame:
    """The ``best`` documents of each query, of each task: ``query``, ``doc_id`` and ``score``."""
    shared = postings.sparkSession.sparkContext.broadcast(queries)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        found = Best(len(queries.terms), best)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                ids, length, terms, times = batch.slice(at, DOCUMENTS_AT_ONCE).columns
                ids, length, held = ids.to_numpy(), length.to_numpy(), terms.value_lengths().to_numpy()
                term, times = terms.flatten().to_numpy(), times.flatten().to_numpy()
                if not len(term):
                    continue
                document = np.repeat(np.arange(len(ids)), held)
                share = 1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * length * documents // words)[document])
                keys = document * len(queries.weights) + term
                bounds, take = queries.bounds(document, term, share, len(ids)), 2 * best
                while True:
                    bounds[bounds <= np.maximum(found.last, 0)] = 0  # can't get in any more
                    if not bounds.any():
                        break
                    take = min(take, len(ids))
                    top = np.argpartition(-bounds, take - 1, axis=0)[:take]
                    row, query = top.ravel(), np.tile(np.arange(bounds.shape[1]), take)
                    open_ = bounds[row, query] > 0
                    row, query = row[open_], query[open_]
                    bounds[row, query] = 0
                    score = queries.scores(keys, share, row, query)
                    some = score > 0
                    found.add(query[some], score[some], ids[row[some]])
                    take *= 2
        query, score, ids = found.entries()
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(score)], ["query", "doc_id", "score"])

    return postings.mapInArrow(ranked, "query long, doc_id long, score long")


def ranked(documents: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` (a whole number) and ``text``, ``items`` have ``item_id`` and ``text``.
    Terms are runs of letters and digits, A to Z in lower case.  A term counts more the fewer documents
    hold it, the more often it occurs in the document and the shorter the document is (BM25 in whole
    numbers).  Only documents that share a term with a weight above 0 are ranked; equal scores are
    ranked by ascending ``doc_id``, null last.

    Rows with one ``item_id``, null included, are one item with the terms of all their texts.  Repeated
    documents are ranked side by side.  Null and empty texts have no terms.  Other columns are left out.
    """
    spark = documents.sparkSession
    store = TableStore.fresh(spark, "ranked")
    kind = dict(items.dtypes)["item_id"]
    store.append("rows", spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long"))
    wanted = kept(items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")), "items")
    blocks = wanted.count() // QUERIES_AT_ONCE + 1
    for block in range(blocks):
        some = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        terms = term_hashes([r["text"] for r in some])
        if not sum(map(len, terms)):
            continue
        vocabulary = np.unique(np.concatenate(terms))
        postings = _postings(documents, vocabulary)
        total = postings.agg(F.count("*").alias("documents"), F.sum("length").alias("words")).first()
        holders = np.zeros(len(vocabulary), dtype=np.int64)
        for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holders[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * n + 1))) for n in holders.tolist()])
        queries = _Queries([np.searchsorted(vocabulary, t) for t in terms], weights)
        if not total["documents"]:
            continue
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(some)], f"query long, item_id {kind}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = _searched(postings, queries, best, total["documents"], total["words"])
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        store.append("rows", found.join(F.broadcast(names), "query").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(_LAST)).alias("doc_id"), "score"))
    return store.read("rows")

"""Token ids of a corpus in Parquet files.

Each row holds one document's ids as a list next to its length and its offset in the file, and
rows ascend by ``doc_id`` within and across files.  Lists are dictionary or delta encoded, row groups and pages
have set sizes, and pages are indexed.  So a reader can fetch the lengths without the ids, or the ids
of a few documents without the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .tables import kept, least_of
from .words import word_blocks

#: Words whose ids a task remembers at most.
REMEMBERED = 400_000
#: Documents from which common words are taken, and most such words; all tasks get their ids.
SAMPLED_DOCUMENTS, COMMON_WORDS = 32_768, 1_000_000
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}


class _Encoder:
    """Encodes texts word by word, which gives the ids of the whole text if no token spans white space.

    ``known`` are words encoded before: their hashes in order, where each one's ids end, and the ids.
    """

    def __init__(self, tokenizer: str, known: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known = known or (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32))
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.first, self.ids = np.concatenate([[0], self.known[1]]), self.known[2]

    def word_ids(self, spelled: list[bytes]) -> list[list[int]]:
        """Ids of each of some words."""
        texts = [w.decode("utf-8", "replace") for w in spelled]
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def places(self, words, hashes: np.ndarray, example: np.ndarray) -> np.ndarray:
        """Place of each distinct word in the remembered ones, after encoding the new ones."""
        if len(self.place) > REMEMBERED:
            self.forget()
        known = self.known[0]
        place = np.searchsorted(known, hashes)
        rare = np.flatnonzero(known[np.minimum(place, len(known) - 1)] != hashes) if len(known) else np.arange(len(hashes))
        keys = hashes[rare].tolist()
        new = [i for i, h in enumerate(keys) if h not in self.place]
        if new:
            ids = self.word_ids(words.spelled(example[rare[new]]))
            self.place.update(zip((keys[i] for i in new), range(len(self.first) - 1, len(self.first) - 1 + len(new))))
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(x) for x in ids])])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), dtype=np.int32)])
        place[rare] = np.fromiter(map(self.place.__getitem__, keys), dtype=np.int64, count=len(keys))
        return place

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the first text's number, the ids and the lengths of each block of texts, end ids included."""
        for at, words in word_blocks(texts, lower=False):
            distinct, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
            place = self.places(words, distinct, example)[which]
            length = self.first[place + 1] - self.first[place]
            per_text = np.bincount(words.text, weights=length, minlength=words.texts).astype(np.int64) + 1
            ids = np.full(per_text.sum(), end_id, dtype=np.int32)
            before = np.cumsum(length) - length
            step = np.arange(length.sum())
            ids[step + np.repeat(words.text, length)] = self.ids[step + np.repeat(self.first[place] - before, length)]
            yield at, ids, per_text


def _common_words(documents: DataFrame, tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words met in several places of a sample of the texts, encoded once for all tasks.

    They only save time: a task encodes every other word itself.  Sample and words are bounded.
    """
    share = documents.count() // SAMPLED_DOCUMENTS + 1

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in word_blocks(batch.column("text"), lower=False):
                hashes, example = np.unique(words.hash, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(words.spelled(example), pa.binary())], ["hash", "word"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer.value)
        for batch in batches:
            ids = encoder.word_ids(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("hash"), pa.array(ids, pa.list_(pa.int32()))], ["hash", "ids"])

    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text")
    met = sample.mapInArrow(distinct, "hash long, word binary").groupBy("hash").agg(F.count("*").alias("met"), F.min("word").alias("word"))
    met = kept(met.where("met > 1"), "words")
    found = met.where(F.col("met") >= least_of(met, "met", COMMON_WORDS)).select("hash", "word").mapInArrow(
        encoded, "hash long, ids array<int>").toArrow()
    hashes, ids = found["hash"].to_numpy().view(np.uint64), found["ids"].combine_chunks()
    order = np.argsort(hashes)
    ids = ids.take(pa.array(order))
    return hashes[order], np.cumsum(ids.value_lengths().to_numpy()).astype(np.int64), ids.flatten().to_numpy()


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, encoding: str = "dictionary",
                 row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode ``text`` of every document, append ``end_id`` and write the files.

    The tokenizer must be one whose tokens never contain white space.  A null or empty text gives
    ``end_id`` alone; null ids come first; repeated rows are kept; an empty table gives empty files;
    other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = documents.sparkSession.sparkContext.broadcast(f.read())
    common = documents.sparkSession.sparkContext.broadcast(_common_words(documents, tokenizer))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, before = _Encoder(tokenizer.value, common.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, ids, lengths in encoder.encode(batch.column("text"), end_id):
                ends = np.cumsum(lengths)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(lengths)), pa.array(np.full(len(lengths), file, np.int32)),
                     pa.array(before + ends - lengths), pa.array(lengths), lists],
                    ["doc_id", "file", "file_offset", "n_tokens", "ids"])
                before += int(ends[-1])

    kind = dict(documents.dtypes)["doc_id"]
    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encoded, f"doc_id {kind}, file int, file_offset long, n_tokens long, ids array<int>")
     .write.options(**ENCODINGS[encoding], compression="zstd", **{
         "parquet.block.size": row_group_bytes, "parquet.page.size": page_bytes}).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the files: ``doc_id``, ``file``, ``file_offset``, ``n_tokens`` and ``ids``; unused columns aren't read."""
    return spark.read.parquet(path)


def file_starts(tokens: DataFrame) -> DataFrame:
    """Number of ids in all files before each ``file``, from the lengths alone."""
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return tokens.groupBy("file").agg(F.sum("n_tokens").alias("held")).select(
        "file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("file_start"))


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``file``, ``file_offset``, ``n_tokens`` and ``ids_crc32`` of the ids as 32-bit little-endian numbers."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            at = np.asarray(lists.offsets, dtype=np.int64)
            data = memoryview(np.ascontiguousarray(np.asarray(lists.values), dtype="<i4").tobytes())
            found = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), batch.column("file_offset"),
                 pa.array(np.diff(at)), pa.array(found, pa.int64())],
                ["doc_id", "file", "file_offset", "n_tokens", "ids_crc32"])

    kind = dict(tokens.dtypes)["doc_id"]
    return tokens.select("doc_id", "file", "file_offset", "ids").mapInArrow(
        summed, f"doc_id {kind}, file int, file_offset long, n_tokens long, ids_crc32 long")

"""Scoring texts with a subword language model that sums over all segmentations.

The pieces come from an existing vocabulary.  Their probabilities are their shares of the training
texts.  A word's probability is the sum over all ways to write it as pieces, found by a forward
recursion in log space along the word, and a text's is the product over its words and its end.
Every distinct word is worked out once: frequent words travel to all tasks in a table of limited size, the
others are joined by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from .tables import kept, least_of
from .words import word_blocks

#: Most words in the table of frequent words that every task holds.
COMMON_WORDS = 300_000
#: Added to every piece's count, so that pieces the training texts lack stay possible.
PIECE_PRIOR = 0.5


@dataclass
class Pieces:
    """Log10 probabilities of pieces and of single bytes; ``end`` is that of a text's end."""

    logs: dict[str, float]
    bytes: list[float]
    end: float
    longest: int


def word_log10(word: str, pieces: Pieces) -> float:
    """Log10 of the summed probability of all segmentations of ``word``, which starts with a word mark."""
    text = "▁" + word
    logs, longest = pieces.logs, pieces.longest
    upto = [0.0]
    for i in range(1, len(text) + 1):
        # A character outside the vocabulary, or any other, can be written as its bytes.
        ways = [upto[i - 1] + sum(pieces.bytes[b] for b in text[i - 1].encode("utf-8", "replace"))]
        for j in range(max(0, i - longest), i):
            if (log := logs.get(text[j:i])) is not None:
                ways.append(upto[j] + log)
        top = max(ways)
        upto.append(top + math.log10(sum(10.0 ** (w - top) for w in ways)))
    return upto[-1]


def word_counts(documents: DataFrame, training: Column) -> DataFrame:
    """``hash``, ``word``, ``trained`` (count in training texts) and ``seen`` (in all texts) of every distinct word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = np.asarray(batch.column("training").fill_null(False).to_numpy(zero_copy_only=False), dtype=bool)
            for at, words in word_blocks(batch.column("text")):
                distinct, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct.view(np.int64)), pa.array(words.spelled(example), pa.binary()),
                     pa.array(np.bincount(which, weights=train[at + words.text], minlength=len(distinct)).astype(np.int64)),
                     pa.array(np.bincount(which, minlength=len(distinct)))],
                    ["hash", "word", "trained", "seen"])

    found = documents.select("text", training.alias("training")).mapInArrow(
        counted, "hash long, word binary, trained long, seen long")
    return found.groupBy("hash", "word").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))


def fitted_pieces(counts: DataFrame, texts: int, vocabulary_file: str) -> Pieces:
    """Probabilities of the vocabulary's pieces from all training words; ``texts`` is the number of training texts."""
    import sentencepiece

    with open(vocabulary_file, "rb") as f:
        model = f.read()
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = vocabulary.vocab_size()
    shared = counts.sparkSession.sparkContext.broadcast(model)

    def segmented(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        total = np.zeros(size)
        for frame in frames:
            ids = processor.encode([w.decode("utf-8", "replace") for w in frame["word"]], num_threads=1)
            lengths = [len(x) for x in ids]
            total += np.bincount(np.fromiter((t for x in ids for t in x), dtype=np.int64, count=sum(lengths)),
                                 weights=np.repeat(frame["trained"].to_numpy(), lengths), minlength=size)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"piece": used, "count": total[used]})

    used = counts.where("trained > 0").select("word", "trained").mapInPandas(segmented, "piece long, count double")
    share = np.full(size, PIECE_PRIOR)
    for row in used.groupBy("piece").agg(F.sum("count").alias("count")).collect():  # one row per piece at most
        share[row["piece"]] += row["count"]
    share[vocabulary.unk_id()] = share[vocabulary.bos_id()] = 0
    share[vocabulary.eos_id()] = texts + PIECE_PRIOR
    with np.errstate(divide="ignore"):
        log = np.log10(share / share.sum()).tolist()
    single = [log[vocabulary.piece_to_id(f"<0x{b:02X}>")] for b in range(256)]
    logs = {vocabulary.id_to_piece(i): log[i] for i in range(size)
            if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))}
    return Pieces(logs, single, log[vocabulary.eos_id()], max(map(len, logs)))


def scored(documents: DataFrame, training: Column, vocabulary_file: str) -> DataFrame:
    """Score every text with models learnt from the texts for which ``training`` holds.

    Words are lower-cased in A to Z; each text has one end token more than words.  Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 under smoothed word frequencies) and ``score`` (log10 under the subword
    model).  A null or empty text scores as its end alone; repeated rows are scored each; an empty
    table gives an empty result; other columns are left out.
    """
    training = F.coalesce(training, F.lit(False))
    counts = kept(word_counts(documents, training), "words")
    texts = documents.where(training).count()
    total = counts.agg(F.coalesce(F.sum("trained"), F.lit(0)).alias("tokens"),
                       F.coalesce(F.sum((F.col("trained") > 0).cast("long")), F.lit(0)).alias("words")).first()
    tokens, distinct = total["tokens"] + texts, total["words"] + (texts > 0)
    below = tokens + 0.5 * (distinct + 1)
    pieces = fitted_pieces(counts, texts, vocabulary_file)
    shared = documents.sparkSession.sparkContext.broadcast(vars(pieces))

    def lexicon_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Pieces(**shared.value)
        for frame in frames:
            spelled = (w.decode("utf-8", "replace") for w in frame.pop("word"))
            yield frame.assign(log=[word_log10(w, own) for w in spelled])

    lexicon = kept(counts.select("hash", "word", "trained", "seen").mapInPandas(
        lexicon_rows, "hash long, trained long, seen long, log double"), "lexicon")
    least = least_of(lexicon, "seen", COMMON_WORDS)
    common = lexicon.where(F.col("seen") >= least).select("hash", "trained", "log").toPandas().sort_values("hash")
    known = documents.sparkSession.sparkContext.broadcast(tuple(common[c].to_numpy() for c in common))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, trained, logs = known.value
        base = np.log10((trained + 0.5) / below)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at, words in word_blocks(batch.column("text")):
                n, h = words.texts, words.hash.view(np.int64)
                place = np.minimum(np.searchsorted(hashes, h), max(len(hashes) - 1, 0))
                hit = hashes[place] == h if len(hashes) else np.zeros(len(h), dtype=bool)
                text, place = words.text[hit], place[hit]
                rest = np.bincount(words.text[~hit], minlength=n)
                sums = [np.bincount(text, weights=x[place], minlength=n) for x in (trained > 0, base, logs)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), batch.column("doc_id").slice(at, n),
                     batch.column("training").slice(at, n), pa.array(words.per_text() + 1),
                     pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rest)]), pa.int32()), pa.array(h[~hit]))],
                    ["row", "doc_id", "training", "n_tokens", "n_known", "base_score", "score", "others"])
                row += n

    kind = dict(documents.dtypes)["doc_id"]
    partial = kept(documents.select("doc_id", "text", training.alias("training")).mapInArrow(
        summed, f"row long, doc_id {kind}, training boolean, n_tokens long, n_known long, base_score double, "
                "score double, others array<long>"), "scores")
    others = (
        partial.select("row", F.explode("others").alias("hash")).join(lexicon.where(F.col("seen") < least), "hash")
        .groupBy("row").agg(F.sum((F.col("trained") > 0).cast("long")).alias("known"),
                            F.sum(F.log10((F.col("trained") + 0.5) / below)).alias("base"), F.sum("log").alias("log"))
    )
    end = math.log10((texts + 0.5) / below)
    known_words, base, log = (F.coalesce(F.col(c), F.lit(0)) for c in ("known", "base", "log"))
    return partial.join(others, "row", "left").select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens",
        (F.col("n_known") + known_words + int(texts > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + base + end).alias("base_score"),
        (F.col("score") + log + pieces.end).alias("score"))

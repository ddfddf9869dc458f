"""The corpus operators applied, with production parameters, to the tables of a data folder.

Every function takes (spark, folder) and returns one row per document or page, or per finding.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from vaultline.sources.store import work_root

from . import (
    decontamination, hard_negatives, language_model, lexical_search, line_dedup, mixing, notices, page_text, personal_data, quality,
    sharding, shingle_join, token_files,
)
from .tables import kept


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of equal row counts, with size and checksum of its text."""
    documents = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.sharded(kept(documents, "sizes"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    turns = mixing.queued(kept(documents, "sizes"), size="size")
    return turns.select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda total, turn: total + turn["taken"]).alias("taken"),
        F.array_min(F.transform("copies", lambda turn: turn["finish"])).alias("first_finish"),
    ).orderBy(F.col("first_finish").asc_nulls_last(), "doc_id")


def score_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Log10 probability of every text under a subword model learnt from four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return language_model.scored(_table(spark, folder, "documents"), ~held_out, vocabulary)


def tokenize_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Position, length and checksum of every document's token ids, as read back from the token files."""
    path = f"{work_root(spark)}/tokens-{uuid.uuid4().hex[:12]}"
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    tokens = token_files.read_tokens(spark, path)
    return token_files.checksums(tokens).join(token_files.file_starts(tokens), "file").select(
        "doc_id", (F.col("file_start") + F.col("file_offset")).alias("start"), "n_tokens", "ids_crc32")


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document: 5-word shingle sets with a Jaccard similarity of 0.75 or more."""
    return shingle_join.joined(_table(spark, folder, "documents"), size=5, percent=75)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and quality verdict of every document; cutoffs per language from the labelled documents."""
    measures = kept(quality.measured(_table(spark, folder, "documents")).drop("text"), "measures")
    labelled = measures.join(_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    return quality.judged(measures, quality.safe_cutoffs(labelled, "lang"), "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one, with the item and the alignment score."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, read by the wrapper of its host."""
    texts = page_text.main_texts(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and checksum of the base spans, and all spans."""
    found = personal_data.redactions(_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
                        personal_data.listed(F.concat("base", "added")).alias("spans"), F.size("added").alias("n_added"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that say much the same as an earlier line of the corpus."""
    return line_dedup.repeated(_table(spark, folder, "documents"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector and each of its 5 nearest of one label, the 10 nearest of other labels in its window.

    Every seventh vector gets the next label first, so that some neighbours carry a wrong one.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mined(_table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that rank highest for each benchmark item."""
    return lexical_search.ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), best=10)


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document: places, labels and how close the best wording comes."""
    found = notices.scanned(_table(spark, folder, "documents"))
    words, base, near = F.col("phrases.word"), F.col("phrases.label"), F.col("notices.label")
    closeness = F.array_max(F.transform("notices", lambda n: 1 - n["edits"] / F.greatest(n["end"] - n["start"], n["edits"], F.lit(1))))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, near)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(closeness, F.lit(0.0))).alias("score"),
        F.to_json("notices").alias("notices"))

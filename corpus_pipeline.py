"""Preparation of a training corpus: each stage reads what the one before kept.

Documents of poor quality go, of near-duplicates one stays, benchmark passages are kept out, the
sources are brought to their target weights, and the result is dealt into shards.  All stages but
the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vaultline.llm import decontamination, mixing, quality, sharding, shingle_join
from vaultline.llm.tables import hinted, kept


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` isn't in ``ids``; null ids stay."""
    return docs.join(hinted(kept(ids.distinct(), "removed"), 500_000), "doc_id", "left_anti").select(*docs.columns)


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that fail the quality rules; cutoffs come from the labelled documents."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    measures = kept(quality.measured(docs.select("doc_id", "text", "lang")).drop("text"), "measures")
    verdicts = quality.judged(measures, quality.safe_cutoffs(measures.join(labels, "doc_id"), "lang"), "lang")
    return _without(docs, verdicts.where("not kept").select("doc_id"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest ``doc_id``."""
    return _without(docs, shingle_join.joined(docs).where("component_id <> doc_id").select("doc_id"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item or an edited copy of one."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontamination.contaminated(docs, benchmark).select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; documents of small sources may occur up to three times."""
    return mixing.mixed(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards of equal row counts."""
    return sharding.sharded(docs, shards=16)


STAGES = [
    ("quality rules", reject_poor_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's rows are written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

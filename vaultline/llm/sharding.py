"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows get gapless global numbers, and a Feistel network turns each number into its place in the
shuffled corpus.  The network permutes a power of four of at least the row count; a value that
falls outside the corpus goes through it again until it lands inside (cycle walking).  Place ``p``
is slot ``p // shards`` of shard ``p % shards``, so any number's shard and slot, and the number at
any slot, can be computed without reading the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from .tables import kept

ROUNDS = 6


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """Scramble 64-bit numbers (multiply and shift)."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _network(x: np.ndarray, half: int, seed: int, back: bool) -> np.ndarray:
    mask, h = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = x >> h, x & mask
    for r in reversed(range(ROUNDS)) if back else range(ROUNDS):
        key = seed * ROUNDS + r
        if back:
            left, right = right ^ (_mixed(left, key) & mask), left
        else:
            left, right = right, left ^ (_mixed(right, key) & mask)
    return (left << h) | right


def _walk(numbers, count: int, seed: int, back: bool) -> np.ndarray:
    x = np.asarray(numbers, dtype=np.uint64)
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    with np.errstate(over="ignore"):
        x = _network(x, half, seed, back)
        while (outside := x >= count).any():
            x[outside] = _network(x[outside], half, seed, back)
    return x.astype(np.int64)


def place_of(numbers, count: int, seed: int = 1) -> np.ndarray:
    """Places in the shuffled corpus of ``count`` rows for row numbers from 0 to ``count`` - 1."""
    return _walk(numbers, count, seed, back=False)


def number_at(places, count: int, seed: int = 1) -> np.ndarray:
    """Row numbers at the given places: the inverse of :func:`place_of`."""
    return _walk(places, count, seed, back=True)


def numbered(rows: DataFrame, keys: list[str], name: str = "row_number") -> DataFrame:
    """Add gapless numbers from 0 that depend on the rows alone, not on files or partitions.

    Rows are dealt into buckets by a hash of ``keys`` and numbered inside each bucket by that hash;
    the counts of the buckets before are added.  ``keys`` should tell most rows apart, as rows equal
    in all of them meet in one task.  Fully equal rows are interchangeable.
    """
    buckets = max(256, rows.count() // 100_000)
    hashed = rows.select(F.struct("*").alias("row"), F.xxhash64(*keys).alias("hash"))
    hashed = hashed.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    order = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        kept(rows.select(F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket")).groupBy("bucket").count(), "buckets")
        .select("bucket", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy("bucket").orderBy("hash", F.xxhash64("row"))
    return (
        hashed.withColumn("inside", F.row_number().over(inside)).join(before, "bucket")
        .select(*[F.col(f"row.`{c}`") for c in rows.columns if c.lower() != name],
                (F.col("before") + F.col("inside") - 1).alias(name))
    )


def sharded(rows: DataFrame, shards: int = 16, seed: int = 1, keys: list[str] | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards differ by one row at most.  The same rows, ``shards`` and ``seed`` give the same result
    whatever the file layout.  Columns already called ``shard``, ``slot`` or ``row_number`` are
    replaced.  ``keys`` default to ``doc_id``; null keys and repeated rows are placed like others,
    and an empty table stays empty.
    """
    count = rows.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(place_of(numbers, count, seed))

    placed = numbered(rows, keys or ["doc_id"]).withColumn("row_number", place("row_number"))
    return placed.select(
        *[f"`{c}`" for c in rows.columns if c.lower() not in ("shard", "slot", "row_number")],
        (F.col("row_number") % shards).cast("int").alias("shard"),
        F.floor(F.col("row_number") / shards).cast("long").alias("slot"),
    )


def write_shards(placed: DataFrame, path: str, shards: int) -> None:
    """Write one folder per shard, its rows in slot order."""
    (placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))

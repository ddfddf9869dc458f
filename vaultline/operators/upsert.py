"""Upsert by key and schema-evolving appends on append-only Parquet tables.

Parquet has no MERGE, so an upsert writes the merged state to a new table
version: stored rows whose key is in the batch are dropped
(``left_anti``), the batch is appended (``unionByName``), and the result is
written next to, never over, its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.sources.store import TableStore


def upsert_step(existing: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """One upsert: the batch replaces stored rows of its keys; other keys keep theirs."""
    if existing is None:
        return batch
    return existing.join(batch.select(*keys).distinct(), keys, "left_anti").unionByName(batch)


def upsert_by_key(store: TableStore, name: str, rows: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Apply ``rows`` batch by batch in ``order_col`` order, each step written to a new table version.

    The batch list is the distinct ``order_col`` values (one per delivery),
    which is small; the rows themselves never leave the cluster.
    """
    batches = [r[0] for r in rows.select(order_col).distinct().orderBy(order_col).collect()]
    current = None
    for i, b in enumerate(batches):
        batch = rows.filter(F.col(order_col) == F.lit(b))
        merged = upsert_step(current, batch, keys)
        version = f"{name}__v{i:05d}"
        store.overwrite(version, merged)
        current = store.read(version)
    if current is None:
        return rows.limit(0)
    return current


def append_with_new_columns(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Append rows that may carry extra columns; old files stay untouched and read NULL there."""
    store.append(name, rows)
    return store.read(name)

"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from vaultline.sources.store import TableStore

#: Most rows of a table that is sent whole to every executor; larger ones are joined by shuffle.
BROADCAST_ROWS = 50_000

#: A word: any run of characters other than blank, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def kept(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the session's shared work folder and read them back.

    Cuts the lineage: later jobs, and retries after a lost executor, read the files.
    """
    store = TableStore.fresh(rows.sparkSession, label)
    store.overwrite("rows", rows)
    return store.read("rows")


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`kept` whose tables are removed at the end of the block.

    Nothing that is read later may depend on them.
    """
    stores: list[TableStore] = []

    def held(rows: DataFrame, label: str) -> DataFrame:
        stores.append(TableStore.fresh(spark, label))
        stores[-1].overwrite("rows", rows)
        return stores[-1].read("rows")

    try:
        yield held
    finally:
        for store in stores:
            store.discard()


def hinted(stored: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``most`` rows; otherwise leave the join to Spark."""
    return F.broadcast(stored) if stored.count() <= most else stored


def without(rows: DataFrame, *names: str) -> list[str]:
    """Columns of ``rows`` other than ``names``, quoted, for a select that puts new columns in their place."""
    gone = {n.lower() for n in names}
    return [f"`{c}`" for c in rows.columns if c.lower() not in gone]


def least_of(rows: DataFrame, column: str, most: int) -> int:
    """Smallest value of a count ``column`` such that at most ``most`` rows have it or more."""
    least, held = 1 << 62, 0
    for row in rows.groupBy(column).count().orderBy(F.desc(column)).toLocalIterator():
        if (held := held + row["count"]) > most:
            break
        least = row[column]
    return least

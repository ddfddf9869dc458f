"""Parquet table store for load, vault, snapshot and mart tables.

Tables live under one root folder, which on a cluster must be shared
storage; :func:`work_root` takes it from the session's
``spark.checkpoint.dir``.  Each table keeps its schema next to its files so
that an empty append still reads back with the right columns.  Vault tables
are append-only; marts are overwritten; PIT tables replace whole snapshot
partitions.  Writes never target the folder they read from.
"""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """Shared folder for materialised tables, from ``spark.checkpoint.dir``.

    In local mode an unset setting is filled with a fresh folder of its own;
    on a cluster the setting is required, because a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for warehouse tables")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vaultline-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _fs(spark: SparkSession, path: str):
    """Hadoop file system and path object of ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_text(spark: SparkSession, path: str) -> str | None:
    """Whole text of a small file on any Hadoop file system, or None when it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file: written beside the target, then renamed over it."""
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = threading.Lock()
_writing: dict[str, tuple[int, str | None]] = {}


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove a query's shuffle files when it ends, for queries that run in the block.

    Otherwise they stay until the driver collects garbage, so the files of many writes add up on
    the executors' disks.  Blocks may overlap in several threads; the session's own setting returns
    after the last one.
    """
    session = spark._jsparkSession.sessionUUID()
    with _lock:
        running, before = _writing.get(session) or (0, spark.conf.get(_CLEANUP, None))
        _writing[session] = running + 1, before
        spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            running, before = _writing.pop(session)
            if running > 1:
                _writing[session] = running - 1, before
            elif before is None:
                spark.conf.unset(_CLEANUP)
            else:
                spark.conf.set(_CLEANUP, before)


class TableStore:
    """Named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}
        self._made_here = False

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "TableStore":
        """A new, empty store in the session's shared work folder; it is removed when the application ends."""
        store = cls(spark, f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}")
        store._made_here = True
        fs, folder = _fs(spark, store.root)
        fs.mkdirs(folder)
        fs.deleteOnExit(folder)
        return store

    def discard(self) -> None:
        """Remove all tables of a store that :meth:`fresh` made; others are never removed."""
        if not self._made_here:
            raise ValueError(f"{self.root} was not made by this run")
        fs, p = _fs(self.spark, self.root)
        fs.delete(p, True)
        self._schemas.clear()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _schema_file(self, name: str) -> str:
        return f"{self.root}/_schemas/{name}.json"

    def _save_schema(self, name: str, schema: StructType) -> None:
        self._schemas[name] = schema
        write_text(self.spark, self._schema_file(name), schema.json())

    def schema(self, name: str) -> StructType | None:
        if name in self._schemas:
            return self._schemas[name]
        text = read_text(self.spark, self._schema_file(name))
        if text is None:
            return None
        s = StructType.fromJson(json.loads(text))
        self._schemas[name] = s
        return s

    def exists(self, name: str) -> bool:
        return self.schema(name) is not None

    def read(self, name: str) -> DataFrame:
        schema = self.schema(name)
        if schema is None:
            raise KeyError(f"table {name} has not been written")
        return self.spark.read.schema(schema).parquet(self.path(name))

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows; new columns extend the stored schema, old rows read NULL there."""
        old = self.schema(name)
        schema = df.schema
        if old is not None:
            merged = StructType(list(old.fields) + [f for f in df.schema.fields if f.name not in old.fieldNames()])
            schema = merged
        with brief_shuffles(self.spark):
            df.write.mode("append").parquet(self.path(name))
        self._save_schema(name, schema)

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Replace the table; the rows must not be computed from the same table."""
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        with brief_shuffles(self.spark):
            w.parquet(self.path(name))
        self._save_schema(name, df.select(*[c for c in df.columns if c not in (partition_by or [])], *(partition_by or [])).schema)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
        with brief_shuffles(self.spark):
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(
                self.path(name))
        self._save_schema(name, df.select(*[c for c in df.columns if c not in partition_by], *partition_by).schema)

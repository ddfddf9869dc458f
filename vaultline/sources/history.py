"""Parquet tables that change together, or not at all.

A write goes to a new folder of its table.  It counts only once a log entry names it.  The entry lists
the folders of every table, is written last, and gets its number by one rename.  What a stopped run has
left behind is therefore in no table, and the run can simply be repeated.

History can be taken back from a point on: older folders keep their files, and the entry notes up to
where their rows count.  Tables are thus never rewritten when a late delivery changes recent history.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from vaultline.sources.store import TableStore, _fs, brief_shuffles, read_text


class HistoryStore(TableStore):
    """A table store whose writes are committed by a log.

    Writes inside ``with store.changes():`` are seen by this store at once and by others only when the
    block ends; if it fails, none of them counts.  A write outside of a block is committed by itself.
    One run may write at a time; a second one fails when it commits.
    """

    def __init__(self, spark, root: str):
        super().__init__(spark, root)
        self._lock = threading.RLock()
        self._number, self._state = self._latest()
        self._open: dict | None = None

    # ------------------------------------------------------------------- log
    def _latest(self) -> tuple[int, dict]:
        fs, folder = _fs(self.spark, f"{self.root}/_log")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        number = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)
        if not number:
            return 0, {"tables": {}, "notes": {}}
        return number, json.loads(read_text(self.spark, f"{self.root}/_log/{number:010d}.json"))

    @contextmanager
    def changes(self):
        """Commit everything written in the block together."""
        if self._open is not None:  # part of a larger change
            yield self
            return
        self._open = copy.deepcopy(self._state)
        try:
            yield self
            if self._open != self._state:
                self._commit(self._open)
        finally:
            self._open = None

    def _commit(self, state: dict) -> None:
        number = self._number + 1
        fs, entry = _fs(self.spark, f"{self.root}/_log/{number:010d}.json")
        _, draft = _fs(self.spark, f"{self.root}/_log/{uuid.uuid4().hex}.draft")
        out = fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(state).encode("utf-8")))
        finally:
            out.close()
        if fs.exists(entry) or not fs.rename(draft, entry):
            raise RuntimeError(f"another run has changed {self.root}; repeat this one")
        self._number, self._state = number, state

    @property
    def _now(self) -> dict:
        return self._state if self._open is None else self._open

    def note(self, name: str, default=None):
        """A small fact kept with the tables, such as how far a stage has come."""
        return self._now["notes"].get(name, default)

    def set_note(self, name: str, value) -> None:
        """Change a fact together with the tables written in the same block."""
        with self._lock, self.changes():
            self._now["notes"][name] = value

    # ---------------------------------------------------------------- tables
    def schema(self, name: str) -> StructType | None:
        table = self._now["tables"].get(name)
        return StructType.fromJson(table["schema"]) if table else None

    def read(self, name: str) -> DataFrame:
        table, schema = self._now["tables"].get(name), self.schema(name)
        if table is None:
            raise KeyError(f"table {name} has not been written")
        column, groups = table["ordered_by"], {}
        for part in table["parts"]:
            groups.setdefault(part["below"], []).append(f"{self.path(name)}/write={part['write']}")
        frames = []
        for below, folders in groups.items():
            rows = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*folders).select(
                *[f"`{c}`" for c in schema.names])
            if below is not None:
                rows = rows.where(F.col(column).isNull() | (F.col(column) < F.lit(below).cast(schema[column].dataType)))
            frames.append(rows)
        return reduce(lambda a, b: a.unionByName(b), frames) if frames else self.spark.createDataFrame([], schema)

    def _write(self, name: str, rows: DataFrame, partition_by: list[str] | None) -> tuple[dict, dict]:
        write = f"w{uuid.uuid4().hex}"
        writer = rows.write.option("compression", "zstd")  # hash keys in hex take half the space
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with brief_shuffles(self.spark):
            writer.parquet(f"{self.path(name)}/write={write}")
        last = partition_by or []
        schema = rows.select(*[f"`{c}`" for c in rows.columns if c not in last], *last).schema
        return json.loads(schema.json()), {"write": write, "from": None, "upto": None, "below": None}

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows; new columns extend the stored schema, old rows read NULL there."""
        schema, part = self._write(name, df, None)
        with self._lock, self.changes():
            table = self._now["tables"].setdefault(name, {"schema": schema, "ordered_by": None, "parts": []})
            known = {f["name"] for f in table["schema"]["fields"]}
            table["schema"]["fields"] += [f for f in schema["fields"] if f["name"] not in known]
            table["parts"].append(part)

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Replace the table; its old rows may be read for that."""
        schema, part = self._write(name, df, partition_by)
        with self._lock, self.changes():
            self._now["tables"][name] = {"schema": schema, "ordered_by": None, "parts": [part]}

    def replace_from(self, name: str, df: DataFrame, column: str, start: str | None, end: str | None = None,
                     partition_by: list[str] | None = None) -> None:
        """Take back the rows whose ``column`` is ``start`` or later and append ``df`` in their place.

        ``df`` has no earlier rows, and none after ``end`` if that is given.  Without ``start`` the whole
        table is replaced.  ``column`` is the same for every write of a table, and values are compared as
        text of one format.  Rows without a value in it stay.
        """
        schema, part = self._write(name, df, partition_by)
        part |= {"from": start, "upto": end}
        with self._lock, self.changes():
            table = self._now["tables"].setdefault(name, {"schema": schema, "ordered_by": column, "parts": []})
            kept = []
            for old in table["parts"] if start is not None else []:
                if old["upto"] is not None and old["upto"] < start:
                    kept.append(old)  # ends before, so its rows need no filter
                elif old["from"] is None or old["from"] < start:
                    kept.append(old | {"below": min(start, old["below"] or start)})
            table.update(schema=schema, ordered_by=column, parts=[*kept, part])

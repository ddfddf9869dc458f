"""One warehouse run: landed deliveries -> load tables -> raw vault -> snapshots.

Each of the three stages commits its tables together, with a note of what the next stage has still to
take.  A run that stops anywhere has changed nothing since its last finished stage, and the next run
goes on from there.

A stage works from the earliest new load time on.  What a table holds from that time on is taken back
and loaded again in order, with all deliveries since.  In weekly runs there is nothing to take back;
after a late delivery, history reads as if it had come in time.

A warehouse :meth:`Warehouse.on_demand` runs no stage as a whole: it makes a table when it is first read.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.keys import business_key, end_of_time, hub_hash, key_text, link_hash, normalise_key
from vaultline.functions.lineage import load_time
from vaultline.operators import snapshots as snap
from vaultline.operators.loading import accepted, quarantine, stamped, typed_load
from vaultline.operators.status import (
    effectivity_delta,
    effectivity_full,
    record_tracking,
    status_full,
    status_partial,
)
from vaultline.operators.vault import KeySource, hub, link, ma_satellite, nh_link, ref_hub, satellite
from vaultline.plans import model as M
from vaultline.plans.feeds import FEEDS, FEEDS_BY_TABLE
from vaultline.sources.history import HistoryStore
from vaultline.sources.landed import LandedTables, read_landed


@dataclass(frozen=True)
class RunSettings:
    """Calendar and clock of a run.

    ``today`` is the business date the run reports for; ``now`` the run time
    stamped on audit and mark rows (the wall clock when None).
    """

    start: dt.date = dt.date(2022, 1, 1)
    today: dt.date = dt.date(2022, 3, 31)
    fiscal_end: dt.date = dt.date(2023, 12, 31)
    now: dt.datetime | None = None
    time_of_day: str = "23:59:59"
    parallel_jobs: int = 8  # independent table loads submitted to Spark at the same time


_FILES = "table_name string, rsrc string, ldts timestamp_ntz, size long"
_LATE = "table_name string, rsrc string, ldts timestamp_ntz, hwm_ldts timestamp_ntz, detected_at timestamp_ntz"
_MARKS = "object_name string, hwm_ldts timestamp_ntz, load_date timestamp_ntz"
SYSTEMS = ("webshop", "roadshow", "misc")
#: Stands for "from the beginning" among load times, which are compared as text.
BEGINNING = ""


def time_text(t: dt.datetime) -> str:
    """A time as text that sorts like the time."""
    return t.strftime("%Y-%m-%d %H:%M:%S.%f")


@dataclass
class Warehouse:
    """The tables of ``store``, filled from ``source``: landed tables or delivery files.

    Without ``source`` the landed Parquet tables in ``landed_root`` are read.
    """

    spark: SparkSession
    landed_root: str
    store: HistoryStore
    settings: RunSettings = field(default_factory=RunSettings)
    source: object = None
    makes_tables: bool = False  # make missing tables when they are read
    _view_lock: object = field(default_factory=threading.RLock, repr=False)

    def __post_init__(self):
        self.source = self.source or LandedTables(self.spark, self.landed_root)

    @classmethod
    def on_demand(cls, spark: SparkSession, landed_root: str, settings: RunSettings) -> "Warehouse":
        """A warehouse in a new store that makes each table when it is first read, with those it is made from.

        A reader of a few tables thus neither waits for all others nor needs disk for them.
        """
        now = settings.now or dt.datetime.now().replace(microsecond=0)
        wh = cls(spark, landed_root, HistoryStore.fresh(spark), replace(settings, now=now), makes_tables=True)
        wh.store.set_note("built", uuid.uuid4().hex)
        return wh

    def latest_landed_day(self) -> DataFrame:
        """One row, ``m``: the latest load date named in any delivery path of the landed tables."""
        from vaultline.functions.lineage import load_day
        from vaultline.plans.feeds import LANDED_TABLES

        days = None
        for t in LANDED_TABLES:
            names = read_landed(self.spark, self.landed_root, t).select("file_name").distinct()
            d = names.select(load_day(F.col("file_name")).alias("d"))
            days = d if days is None else days.unionByName(d)
        return days.agg(F.max("d").alias("m"))

    def load_marks(self) -> dict:
        """Newest loaded ``ldts`` per load table (one row per feed, so collected)."""
        if not self.store.exists("meta_hwm"):
            return {}
        rows = self.store.read("meta_hwm").groupBy("object_name").agg(F.max("hwm_ldts").alias("m")).collect()
        return {r["object_name"]: r["m"] for r in rows}

    # --------------------------------------------------------------------- run
    def run(self, upto: dt.datetime | None = None, feeds=None) -> None:
        """Take all deliveries not loaded yet (none after ``upto``) into loads, vault and snapshots.

        ``feeds`` restricts the run to some feeds; vault tables then take only
        the sources that have a load table.
        """
        self.load_stage(upto, feeds or FEEDS)
        self.vault_stage()
        self.snapshot_stage()

    def make(self, names) -> "Warehouse":
        """Make the tables ``names`` if they are missing and made on demand, independent ones side by side."""
        if self.makes_tables:
            with self._view_lock:
                needed, more = set(), set(names)
                while more:
                    needed |= more
                    more = {t for n in more for t in self._made_from(n)} - needed
                missing = {n for n in needed if not self.store.exists(n)}
                feeds = [f for f in FEEDS if f.table_name in missing]
                if feeds:
                    self.load_stage(feeds=feeds)
                if "load_days" in missing:
                    self._load_for_days()
                if missing & self._vault_names():
                    self.vault_stage(missing)
                if missing & {"load_days", "snapshot_control", *M.ALL_PITS}:
                    self.snapshot_stage(missing)
        return self

    def _vault_names(self) -> set[str]:
        return {name for name, _, _ in self._vault_tables()} | set(M.EFFECTIVITY_FULL) | set(M.EFFECTIVITY_DELTA)

    def _made_from(self, name: str) -> list[str]:
        """The tables from which a run makes ``name``."""
        if name in M.ALL_PITS:
            return ["snapshot_control", M.ALL_PITS[name].base, *M.ALL_PITS[name].tables.values()]
        if name == "snapshot_control":
            return ["load_days"]
        if name in ("load_audit", "meta_files", "meta_hwm", "meta_late_deliveries"):
            return [f.table_name for f in FEEDS]
        pair = {**M.EFFECTIVITY_FULL, **M.EFFECTIVITY_DELTA}.get(name)
        if pair:
            return [pair.source, *([pair.events] if pair.events else [])]
        return next((sources for n, sources, _ in self._vault_tables() if n == name), [])

    def _load_for_days(self) -> None:
        """Load as many feeds as it takes to tell on which days of delivery any feed has an accepted row.

        Loaded feeds are asked first, then small ones.  A feed that only delivered on days known by then isn't needed.
        """
        files = {spec.table_name: self.source.files(spec) for spec in FEEDS}
        found = set()
        for spec in sorted(FEEDS, key=lambda f: (not self.store.exists(f.table_name), sum(files[f.table_name].values()))):
            times = {load_time(f) for f in files[spec.table_name]}
            if {t and t.date() for t in times} - found:
                if not self.store.exists(spec.table_name):
                    self.load_stage(feeds=[spec])
                days = accepted(self.store.read(spec.table_name)).select(F.to_date("ldts").alias("day")).distinct()
                found |= {r["day"] for r in days.collect()}

    def _run_all(self, tasks) -> None:
        """Run independent table loads as concurrent Spark jobs; the first failure is raised."""
        with ThreadPoolExecutor(max_workers=max(1, self.settings.parallel_jobs)) as pool:
            for done in [pool.submit(fn, *args) for fn, *args in tasks]:
                done.result()

    def _waiting(self, stage: str, starts: dict) -> None:
        """Note for the next stage from which load time on each table has changed."""
        waiting = dict(self.store.note(stage, {}))
        for table, start in starts.items():
            waiting[table] = min(start, waiting.get(table, start))
        self.store.set_note(stage, waiting)

    # -------------------------------------------------------------- load stage
    def load_stage(self, upto: dt.datetime | None = None, feeds=FEEDS) -> None:
        """Load the new files of each feed, feeds side by side, and record files, marks and counts."""
        now = self.settings.now or dt.datetime.now().replace(microsecond=0)
        known: dict = {}
        if self.store.exists("meta_files"):
            for r in self.store.read("meta_files").collect():
                known.setdefault(r["table_name"], {})[r["rsrc"]] = max(r["size"], known.get(r["table_name"], {}).get(r["rsrc"], 0))
        files, late, marks, starts = [], [], [], {}

        def load_feed(spec):
            table, old = spec.table_name, known.get(spec.table_name, {})
            new = {f: n for f, n in self.source.files(spec).items() if n > old.get(f, 0)}
            times = {f: load_time(f) for f in {**old, **new}}
            if upto is not None:
                new = {f: n for f, n in new.items() if times[f] is not None and times[f] <= upto}
            if not new and self.store.exists(table):
                return
            dated = [times[f] for f in new if times[f] is not None]
            first = min(dated) if old and dated else None
            taken = [f for f in {**old, **new} if first is None or (times[f] is not None and times[f] >= first)]
            newest = max((times[f] for f in taken if times[f] is not None), default=None)
            start = time_text(first) if first else None
            self.store.replace_from(table, typed_load(stamped(self.source.rows(spec, taken), taken), spec), "ldts", start,
                                    time_text(newest) if newest else None)
            mark = max((times[f] for f in old if times[f] is not None), default=None)
            files.extend((table, f, times[f], n) for f, n in new.items())
            late.extend((table, f, times[f], mark, now) for f in new if mark and times[f] and times[f] < mark)
            reached = max([*dated, *([mark] if mark else [])], default=None)
            if reached:
                marks.append((table, reached, now))
            starts[table] = start or BEGINNING

        with self.store.changes():
            self._run_all([(load_feed, spec) for spec in feeds])
            for name, rows, schema in (("meta_files", files, _FILES), ("meta_late_deliveries", late, _LATE), ("meta_hwm", marks, _MARKS)):
                if rows or not self.store.exists(name):
                    self.store.append(name, self.spark.createDataFrame(rows, schema).coalesce(1))
            if starts:
                self._audit(min(starts.values()) or None, now)
                self._waiting("vault_waits_for", starts)

    def _audit(self, start: str | None, now: dt.datetime) -> None:
        """Replace the counts of accepted rows of the deliveries loaded in this run."""
        counts = []
        for spec in FEEDS:
            if self.store.exists(spec.table_name):
                rows = self._since(spec.table_name, start)
                counts.append(accepted(rows).groupBy(F.col("ldts").alias("file_ldts")).agg(F.count("*").alias("rowcount")).select(
                    F.lit(spec.table_name).alias("table_name"), "file_ldts", "rowcount", F.lit(now).cast("timestamp_ntz").alias("ldts")))
        self.store.replace_from("load_audit", reduce(lambda a, b: a.unionByName(b), counts).coalesce(1), "file_ldts", start)

    def _since(self, table: str, start: str | None) -> DataFrame:
        rows = self.store.read(table)
        return rows if not start else rows.where(F.col("ldts") >= F.lit(start).cast("timestamp_ntz"))

    # -------------------------------------------------------------- vault stage
    def vault_stage(self, only: set[str] | None = None) -> None:
        """Bring every vault table, or just those in ``only``, up to date; independent tables load side by side."""
        waiting = self.store.note("vault_waits_for", {})
        if not waiting and only is None:
            return
        have = self.store.exists
        newest = time_text(max(self.load_marks().values(), default=dt.datetime(1, 1, 1)))

        def brought_up(name, sources, build):
            """Replace ``name`` from the earliest change of its sources on by the rows that ``build`` makes."""
            sources = [t for t in sources if have(t)]
            changed = [waiting[t] for t in sources if t in waiting]
            if not sources or not (changed or not have(name)):
                return
            start = (min(changed) if changed and have(name) else BEGINNING) or None
            stored = self.store.read(name).where(F.col("ldts") < F.lit(start).cast("timestamp_ntz")) if start else None
            self.store.replace_from(name, build(sources, lambda t: self._since(t, start), stored), "ldts", start, newest)

        tasks = [task for task in self._vault_tables() if only is None or task[0] in only]
        intervals = [(self._effectivity, n, p, waiting, newest) for n, p in {**M.EFFECTIVITY_FULL, **M.EFFECTIVITY_DELTA}.items()
                     if (p.source in waiting if only is None else n in only)]
        with self.store.changes():
            self._run_all([(brought_up, *task) for task in tasks])
            self._run_all(intervals)  # read the status tables
            if only is None:
                self._waiting("snapshots_wait_for", waiting)
                self.store.set_note("vault_waits_for", {})

    def _vault_tables(self) -> list[tuple]:
        """Name, sources and builder of every vault table made from load tables alone."""
        tables = [f.table_name for f in FEEDS]
        tasks = [(f"quarantine_{s}", [t for t in tables if FEEDS_BY_TABLE[t].system == s], self._quarantine(s)) for s in SYSTEMS]
        tasks += [("error_hub", tables, self._error_hub)]
        tasks += [(f"error_{s}_sat", [t for t in tables if FEEDS_BY_TABLE[t].system == s], self._error_sat) for s in SYSTEMS]
        tasks += [(n, [t for t, _ in h.sources], self._hub(h)) for n, h in M.HUBS.items()]
        tasks += [(n, [t for t, _ in ln.sources], self._link(ln)) for n, ln in M.LINKS.items()]
        tasks += [("delivery_event_link", [M.DELIVERY_EVENT["source"]], self._event_link)]
        tasks += [(n, [t], self._ref_hub(key, nk)) for n, (t, key, nk) in M.REF_HUBS.items()]
        tasks += [(n, [d.source], self._satellite(d, satellite)) for n, d in M.SATELLITES.items()]
        tasks += [(n, [d.source], self._satellite(d, ma_satellite)) for n, d in M.MA_SATELLITES.items()]
        tasks += [(n, [d[0]], self._ref_satellite(*d[1:])) for n, d in M.REF_SATS.items()]
        tasks += [(n, [t], self._status_full(self._hub_rows(h, key), self._hub_keys(h))) for n, (t, h, key) in M.STATUS_FULL.items()]
        tasks += [(n, [p.source], self._status_full(self._pair_rows(p), self._pair_keys(p))) for n, p in M.PAIR_STATUS_FULL.items()]
        tasks += [(n, [t], self._status_full(lambda rows, k=key, nk=nk: self.ref_stage(rows, k, nk), [nk]))
                  for n, (t, key, nk) in M.REF_STATUS_FULL.items()]
        tasks += [(n, [t], self._first_seen(self._hub_rows(h, key), self._hub_keys(h))) for n, (t, h, key) in M.STATUS_PARTIAL.items()]
        tasks += [(n, [p.source], self._first_seen(self._pair_rows(p), self._pair_keys(p))) for n, p in M.PAIR_STATUS_PARTIAL.items()]
        tasks += [(n, [p.source], self._first_seen(self._pair_rows(p), self._pair_keys(p), for_ever=True))
                  for n, p in M.VALID_FOR_EVER.items()]
        tasks += [(n, [t], self._tracking(self._hub_rows(h, key), self._hub_keys(h))) for n, (t, h, key) in M.TRACKING.items()]
        tasks += [(n, [p.source], self._tracking(self._pair_rows(p), self._pair_keys(p))) for n, p in M.LINK_TRACKING.items()]
        return tasks

    # Each builder returns a function of the sources, of a reader of a source's rows since the change, and
    # of the stored rows before it; that function gives the table's rows since the change.
    @staticmethod
    def _quarantine(system: str):
        return lambda tables, since, stored: reduce(
            lambda a, b: a.unionByName(b), [quarantine(since(t), system) for t in tables])

    def _hub(self, h):
        def build(tables, since, stored):
            sources = [KeySource(accepted(since(t)), {"k": cols}) for t, cols in h.sources if t in tables]
            return hub(sources, h.hk, h.bk, stored)

        return build

    def _link(self, ln):
        def build(tables, since, stored):
            sources = [KeySource(accepted(since(t)), keys) for t, keys in ln.sources if t in tables]
            return link(sources, list(ln.roles), ln.hk, ln.required, stored)

        return build

    def _event_link(self, tables, since, stored):
        ev = M.DELIVERY_EVENT
        rows = nh_link(KeySource(accepted(since(ev["source"])), ev["keys"]), list(ev["roles"]), ev["hk"], list(ev["payload"]), stored)
        return rows.select(
            "hk_delivery_l", "hk_order_h", "hk_position_h", "hk_deliveryadress_h", "hk_deliveryservice_h",
            "deliveryadress_bk", "deliveryservice_bk", "order_bk", "position_bk", "lieferdatum", "ldts", "rsrc",
        )

    def _ref_hub(self, key: str, nk: str):
        return lambda tables, since, stored: ref_hub(accepted(since(tables[0])), key, nk, stored)

    def _satellite(self, s, loader):
        rows, keys = self._hub_rows(s.hub, s.key), self._hub_keys(s.hub)
        return lambda tables, since, stored: loader(rows(accepted(since(tables[0]))), keys, s.hd, list(s.payload), stored)

    def _ref_satellite(self, key: str, nk: str, hd: str, payload: tuple):
        return lambda tables, since, stored: satellite(
            self.ref_stage(accepted(since(tables[0])), key, nk), [nk], hd, list(payload), stored)

    @staticmethod
    def _status_full(present, keys: list[str]):
        def build(tables, since, stored):
            rows = since(tables[0])
            return status_full(present(accepted(rows)), rows.select("ldts", "rsrc"), keys, stored).select(*keys, "ldts", "rsrc", "cdc")

        return build

    @staticmethod
    def _first_seen(present, keys: list[str], for_ever: bool = False):
        """First sightings in a delta feed: status rows or, ``for_ever``, intervals that nothing ends."""
        def build(tables, since, stored):
            rows = status_partial(present(accepted(since(tables[0]))), keys, stored)
            if not for_ever:
                return rows.select(*keys, "ldts", "rsrc", "cdc")
            return rows.select(*keys, "ldts", end_of_time().alias("ledts"), F.lit(True).alias("is_current"), "rsrc")

        return build

    @staticmethod
    def _tracking(present, keys: list[str]):
        return lambda tables, since, stored: record_tracking(present(accepted(since(tables[0]))), keys, stored).select(
            *keys, "ldts", "rsrc")

    def _effectivity(self, name: str, p, waiting: dict, newest: str) -> None:
        """Close and open the intervals of a relationship that deliveries since the change affect.

        Closed intervals that ended before stay as they are.  Others are carried on: each counts as
        opened when it began, and the events since then end it or leave it open.
        """
        drv, oth = (r for role in (p.driver, p.other) for r in M.LINKS[p.link].roles if r.name == role)
        hk, open_name = M.LINKS[p.link].hk, f"{name}__open"
        keys = [hk, drv.bk, oth.bk]
        start = (waiting[p.source] if self.store.exists(name) else BEGINNING) or None
        if p.events:
            rows = self._since(p.events, start).select(*keys, "ldts", "rsrc", "cdc")
        else:
            rows = record_tracking(self.pair_stage(accepted(self._since(p.source, start)), p), keys).select(*keys, "ldts", "rsrc")
        ended = None
        if start:
            # An interval ends 1 microsecond before the event that ends it.
            ended = time_text(dt.datetime.fromisoformat(start) - dt.timedelta(microseconds=1))
            began = F.col("ldts") < F.lit(start).cast("timestamp_ntz")
            carried = self._stored(name).where(began & (F.col("ledts") >= F.lit(ended).cast("timestamp_ntz")))
            rows = rows.unionByName(carried.select(*keys, "ldts", "rsrc", *([F.lit("I").alias("cdc")] if p.events else [])))
        if p.events:
            intervals = effectivity_full(rows, hk, [drv.bk], [oth.bk])
        else:
            intervals = effectivity_delta(rows.withColumn("row_number", F.lit(0)), drv.bk, oth.bk).withColumn(
                hk, link_hash(*[F.col(r.bk) for r in M.LINKS[p.link].roles]))
        intervals = intervals.select(*keys, "ldts", "ledts", "is_current", "rsrc").persist()
        try:
            self.store.replace_from(name, intervals.where("not is_current"), "ledts", ended, newest)
            self.store.overwrite(open_name, intervals.where("is_current"))
        finally:
            intervals.unpersist()

    def _hub_keys(self, hub_name: str) -> list[str]:
        return [M.HUBS[hub_name].hk, M.HUBS[hub_name].bk]

    def _hub_rows(self, hub_name: str, key: tuple):
        return lambda rows: self.hub_stage(rows, key, *self._hub_keys(hub_name))

    def _pair_keys(self, p) -> list[str]:
        return [M.LINKS[p.link].hk, *[r.bk for r in M.LINKS[p.link].roles]]

    def _pair_rows(self, p):
        return lambda rows: self.pair_stage(rows, p)

    @staticmethod
    def hub_stage(rows: DataFrame, key: tuple, hk: str, bk: str) -> DataFrame:
        """Accepted rows with the hub's hash key and business key, gathered by key; incomplete keys skipped.

        Loaders group and sort by these keys, which then needs no further shuffle.  The hash follows the
        shuffle, as it doesn't compress.
        """
        parts = [normalise_key(F.col(k)) for k in key]
        complete = F.lit(True)
        for p in parts:
            complete = complete & p.isNotNull()
        return rows.filter(complete).withColumn(bk, business_key(*parts)).repartition(bk).withColumn(hk, hub_hash(*parts))

    def ref_stage(self, rows: DataFrame, key: str, nk: str) -> DataFrame:
        code = F.trim(F.col(key))
        return rows.withColumn(nk, F.when(code != "", code)).filter(F.col(nk).isNotNull())

    def pair_stage(self, rows: DataFrame, p) -> DataFrame:
        """Rows with the link hash and role keys of a relationship, gathered by these; the driving key must be complete."""
        ln = M.LINKS[p.link]
        cols, role_parts = {}, []
        for r in ln.roles:
            parts = [normalise_key(F.col(k)) for k in p.keys[r.name]]
            complete = F.lit(True)
            for x in parts:
                complete = complete & x.isNotNull()
            kept = [F.when(complete, x) for x in parts]
            role_parts += kept
            cols[r.bk] = business_key(*kept)
            if r.name == p.driver:
                driver_ok = complete
        out = rows.filter(driver_ok).withColumns(cols).repartition(*cols)
        return out.withColumn(ln.hk, link_hash(*role_parts))

    @staticmethod
    def _rejected(tables, since) -> DataFrame:
        frames = [since(t).filter(~F.col("is_check_ok")).select(
            F.lit(FEEDS_BY_TABLE[t].system).alias("source_system"), "rsrc", "row_number", "ldts", "raw_data", "chk_all_msg") for t in tables]
        return reduce(lambda a, b: a.unionByName(b), frames).withColumn("hk_error", F.md5(key_text(F.col("rsrc"), F.col("row_number"))))

    def _error_hub(self, tables, since, stored) -> DataFrame:
        """Rejected rows keyed by file and row number."""
        first = self._rejected(tables, since).groupBy("hk_error").agg(
            F.min(F.struct("ldts", "rsrc", "row_number", "source_system")).alias("f"))
        rows = first.select(
            "hk_error", F.col("f.rsrc").alias("error_file"), F.col("f.row_number").alias("error_row_number"), "f.ldts", "f.source_system")
        return rows if stored is None else rows.join(stored.select("hk_error"), "hk_error", "left_anti")

    def _error_sat(self, tables, since, stored) -> DataFrame:
        return satellite(self._rejected(tables, since), ["hk_error"], "hd_error", ["raw_data", "chk_all_msg"], stored)

    # ------------------------------------------------------------ snapshot stage
    def snapshot_stage(self, only: set[str] | None = None) -> None:
        """Load days, reporting snapshots and point-in-time tables from the earliest changed day on.

        With ``only``, just the tables named there, from the first day on.
        """
        if only is not None:
            with self.store.changes():
                if only & {"load_days", "snapshot_control"}:
                    self._choose_snapshots(None)
                self._run_all([(self._pit, name, p, None) for name, p in M.ALL_PITS.items() if name in only])
            return
        waiting = self.store.note("snapshots_wait_for", {})
        if not waiting:
            return
        day = min(waiting.values())[:10] or None
        with self.store.changes():
            self._choose_snapshots(day)
            start = f"{day} 00:00:00.000000" if day else None
            self._run_all([(self._pit, name, p, start) for name, p in M.ALL_PITS.items()])
            self.store.set_note("snapshots_wait_for", {})
            self.store.set_note("built", uuid.uuid4().hex)

    def _choose_snapshots(self, day: str | None) -> None:
        """Load days from ``day`` on, and the reporting snapshots of all load days."""
        loads = [accepted(self._since(f.table_name, day)).select(F.to_date("ldts").alias("load_date"))
                 for f in FEEDS if self.store.exists(f.table_name)]
        days = reduce(lambda a, b: a.unionByName(b), loads).distinct().coalesce(1)
        self.store.replace_from("load_days", days, "load_date", day)
        days = self.store.read("load_days").select("load_date")
        calendar = snap.snapshot_calendar(self.spark, self.settings.start, self.settings.today, load_days=days,
                                          time_of_day=self.settings.time_of_day)
        self.store.overwrite("snapshot_control", snap.reporting_snapshots(calendar, days).coalesce(1))

    def _pit(self, name: str, p, start: str | None) -> None:
        """Compute a point-in-time table for the snapshots from ``start`` on; earlier ones stay."""
        if not all(self.store.exists(t) for t in (p.base, *p.tables.values())):
            return
        start = start if self.store.exists(name) else None
        todo = self.store.read("snapshot_control")
        if start:
            todo = todo.where(F.col("sdts") >= F.lit(start).cast("timestamp_ntz"))
        tables = {column: self._stored(t).select(p.hk, "ldts") for column, t in p.tables.items()}
        rows = snap.pit(self.store.read(p.base), p.hk, list(p.bks), tables, todo, p.dimension_key)
        self.store.replace_from(name, rows.withColumn("snapshot_date", F.to_date("sdts")), "sdts", start, partition_by=["snapshot_date"])

    def load_days(self) -> DataFrame:
        return self.make(["load_days"]).store.read("load_days").select("load_date")

    def snapshots(self) -> DataFrame:
        """Reporting snapshots (persisted control table)."""
        return self.make(["snapshot_control"]).store.read("snapshot_control")

    def derived(self, name: str, build) -> DataFrame:
        """A table of the business layer, computed once per state of the vault and kept.

        Snapshot views, line rules and dimensions are read by several marts; storing them keeps each
        mart's plan small.  After a run that changed something they are computed again when next read.
        """
        with self._view_lock:
            built = self.store.note("built")
            if built is None or self.store.note(f"view {name}") != built:
                rows = build()
                with self.store.changes():
                    self.store.overwrite(name, rows)
                    self.store.set_note(f"view {name}", built)
        return self.store.read(name)

    def table(self, name: str) -> DataFrame:
        """A stored table: intervals with the open ones, point-in-time tables without snapshots no longer reported."""
        return self.make([name])._stored(name)

    def _stored(self, name: str) -> DataFrame:
        rows = self.store.read(name)
        if self.store.exists(f"{name}__open"):
            rows = rows.unionByName(self.store.read(f"{name}__open"))
        if name in M.ALL_PITS:
            rows = snap.restrict_to_snapshots(rows.drop("snapshot_date"), self.store.read("snapshot_control"))
        return rows

    def load(self, table: str) -> DataFrame:
        return self.make([table]).store.read(table)

"""A warehouse filled in several runs holds the same rows as one filled at once, whatever happened in between."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultline.functions.lineage import load_time
from vaultline.plans import jobs
from vaultline.plans.feeds import FEEDS
from vaultline.plans.warehouse import RunSettings, Warehouse
from vaultline.sources.history import HistoryStore
from vaultline.sources.landed import LandedTables, read_landed

TABLES = [f.table_name for f in FEEDS] + jobs.STORED_TABLES + [
    "quarantine_webshop", "quarantine_roadshow", "quarantine_misc", "error_hub", "error_webshop_sat", "load_days", "snapshot_control",
    "order_customer_pit", "position_product_pit", "productcategory_hierarchy_ws_status", "position_product_rs_effectivity"]
SETTINGS = RunSettings(now=dt.datetime(2022, 3, 31, 12))


def _contents(wh):
    """Row count and order-independent checksum of every table."""
    def summed(name):
        rows = wh.table(name)
        return rows.agg(F.count("*"), F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")), F.lit(name))

    found = summed(TABLES[0])
    for name in TABLES[1:]:
        found = found.union(summed(name))
    return {name: (count, total) for count, total, name in found.collect()}


@pytest.fixture(scope="module")
def at_once(spark, small_dir):
    wh = Warehouse(spark, small_dir, HistoryStore.fresh(spark), SETTINGS)
    wh.run()
    return _contents(wh)


def _same(contents, expected):
    assert {n: (c, expected[n]) for n, c in contents.items() if c != expected[n]} == {}


def test_deliveries_one_by_one(spark, small_dir, at_once):
    wh = Warehouse(spark, small_dir, HistoryStore.fresh(spark), SETTINGS)
    for t in sorted({load_time(f) for spec in FEEDS for f in wh.source.files(spec)}):
        wh = Warehouse(spark, small_dir, HistoryStore(spark, wh.store.root), SETTINGS)  # each run in a new process
        wh.run(upto=t)
    _same(_contents(wh), at_once)
    entries = wh.store._number
    wh.run()
    assert wh.store._number == entries  # nothing new, nothing written


def test_tables_are_made_when_read(spark, small_dir, at_once):
    wh = Warehouse.on_demand(spark, small_dir, SETTINGS)
    assert wh.table("delivery_adherence_ref_sat").count()
    made = {name for name in TABLES if wh.store.exists(name)}
    assert made == {"delivery_adherence_ref_sat", "load_misc_kategorie_termintreue"}
    assert wh.load_days().count() == at_once["load_days"][0]
    assert not wh.store.exists("load_webshop_position")  # small feeds tell the days
    _same(_contents(wh), at_once)


def test_late_delivery_is_put_in_its_place(spark, small_dir, at_once):
    late = F.col("file_name").rlike("^ldts/webshop/.*_20220321_080000")
    store = HistoryStore.fresh(spark)
    first = LandedTables(spark, read=lambda table: read_landed(spark, small_dir, table).where(~late))
    Warehouse(spark, small_dir, store, SETTINGS, first).run()
    wh = Warehouse(spark, small_dir, store, SETTINGS)
    wh.run()
    _same(_contents(wh), at_once)
    reported = wh.table("meta_late_deliveries").collect()
    assert len(reported) == 11 and {r.hwm_ldts for r in reported} == {dt.datetime(2022, 3, 28, 8)}
    assert set(wh.load_marks().values()) == {dt.datetime(2022, 3, 28, 8), dt.datetime(2022, 3, 21, 8)}


def test_stopped_runs_go_on(spark, small_dir, at_once, monkeypatch):
    """Stops in the middle of each stage, right before a commit, and between two stages."""
    root, write, commit = HistoryStore.fresh(spark).root, HistoryStore._write, HistoryStore._commit
    left = {}

    def failing(kind, real):
        def call(self, *args):
            left[kind] = left.get(kind, 10**9) - 1
            if left[kind] < 0:
                raise KeyboardInterrupt("stopped by the test")
            return real(self, *args)

        return call

    monkeypatch.setattr(HistoryStore, "_write", failing("write", write))
    monkeypatch.setattr(HistoryStore, "_commit", failing("commit", commit))
    for stop in ({"write": 5}, {"commit": 0}, {"commit": 1}, {"write": 40}, {"commit": 1}):
        left.clear()
        left.update(stop)
        with pytest.raises(KeyboardInterrupt):
            Warehouse(spark, small_dir, HistoryStore(spark, root), SETTINGS).run()
    left.clear()
    wh = Warehouse(spark, small_dir, HistoryStore(spark, root), SETTINGS)
    wh.run()
    _same(_contents(wh), at_once)


def test_writes_count_only_once_committed(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    rows = spark.createDataFrame([("2022-01-01", 1), ("2022-01-02", 2), (None, 3)], "day string, n int")
    store.replace_from("t", rows, "day", None, "2022-01-02")
    with pytest.raises(ValueError), store.changes():
        store.append("t", rows)
        assert store.read("t").count() == 6
        raise ValueError
    assert store.read("t").count() == HistoryStore(spark, str(tmp_path)).read("t").count() == 3
    store.replace_from("t", spark.createDataFrame([("2022-01-02", 9)], "day string, n int"), "day", "2022-01-02", "2022-01-02")
    assert sorted(r.n for r in HistoryStore(spark, str(tmp_path)).read("t").collect()) == [1, 3, 9]
    store.replace_from("t", rows.limit(0), "day", "2022-01-01")
    assert [r.n for r in store.read("t").collect()] == [3]
    other = HistoryStore(spark, str(tmp_path))
    store.append("u", rows)
    with pytest.raises(RuntimeError, match="another run"):
        other.append("u", rows)


def test_days_with_only_rejected_rows_in_small_feeds_need_the_others(spark, small_dir):
    """Made-up deliveries: on one day small feeds have nothing but lines with too few fields."""
    def read(table):
        rows = read_landed(spark, small_dir, table)
        if table != "feed_lines":
            return rows
        broken = F.col("file_name").contains("_20220321_080000") & (F.col("line_no") > 1)
        return rows.withColumn("line", F.when(broken, "broken").otherwise(F.col("line")))

    def days(wh):
        return sorted(r.load_date for r in wh.load_days().collect())

    wh = Warehouse.on_demand(spark, small_dir, SETTINGS)
    wh.source = LandedTables(spark, read=read)
    assert dt.date(2022, 3, 21) in days(wh) and days(wh) == days(Warehouse.on_demand(spark, small_dir, SETTINGS))

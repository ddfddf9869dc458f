import datetime as dt

from pyspark.sql import functions as F

from vaultline.operators.status import effectivity_delta, effectivity_full, record_tracking, status_full, status_partial
from vaultline.operators.vault import KeySource, Role, hub, link, ma_satellite, satellite
from vaultline.plans.warehouse import Warehouse

D1, D2, D3 = (dt.datetime(2022, 3, d, 8) for d in (14, 21, 28))
END = dt.datetime(8888, 12, 31, 23, 59, 59)


def _sat_rows(spark, rows):
    return spark.createDataFrame(
        rows, "hk string, bk string, ldts timestamp_ntz, rsrc string, row_number long, a string, b string")


def test_satellite_changes(spark):
    rows = [("h1", "K1", D1, "f1", 1, "A", None), ("h1", "K1", D2, "f2", 1, "B", None), ("h1", "K1", D3, "f3", 1, "A", None),
            ("h2", "K2", D1, "f1", 2, "A", "x"), ("h2", "K2", D2, "f2", 2, "A", "x"), ("h2", "K2", D3, "f3", 2, "A", "x"),
            ("h3", "K3", D1, "f1", 3, "a", None), ("h3", "K3", D1, "f1", 9, "b", None)]
    out = satellite(_sat_rows(spark, rows), ["hk", "bk"], "hd", ["a", "b"]).collect()
    by = {}
    for r in out:
        by.setdefault(r.bk, []).append(r)
    assert len(by["K1"]) == 3 and len(by["K2"]) == 1
    assert [r.a for r in by["K3"]] == ["a"]


def test_satellite_stepwise_equals_together(spark):
    rows = [("h1", "K1", D1, "f1", 1, "A", None), ("h1", "K1", D2, "f2", 1, "A", None), ("h1", "K1", D3, "f3", 1, "B", None),
            ("h2", "K2", D2, "f2", 2, "A", "x"), ("h2", "K2", D3, "f3", 2, "a", "x")]
    together = satellite(_sat_rows(spark, rows), ["hk", "bk"], "hd", ["a", "b"])
    stored = None
    for d in (D1, D2, D3):
        step = satellite(_sat_rows(spark, [r for r in rows if r[2] == d]), ["hk", "bk"], "hd", ["a", "b"], stored)
        stored = step if stored is None else stored.unionByName(step)
        stored = spark.createDataFrame(stored.collect(), stored.schema)
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, stored.collect()))
    replay = satellite(_sat_rows(spark, [r for r in rows if r[2] == D3]), ["hk", "bk"], "hd", ["a", "b"], stored)
    assert replay.count() == 0


def test_multi_active_sets(spark):
    rows = [("h", "K", D1, "f1", 1, "x", None), ("h", "K", D1, "f1", 2, "y", None),
            ("h", "K", D2, "f2", 1, "y", None), ("h", "K", D2, "f2", 2, "x", None),
            ("h", "K", D3, "f3", 1, "x", None)]
    out = ma_satellite(_sat_rows(spark, rows), ["hk", "bk"], "hd", ["a", "b"]).collect()
    per = {}
    for r in out:
        per[r.ldts] = per.get(r.ldts, 0) + 1
    assert per == {D1: 2, D3: 1}
    assert len({r.hd for r in out if r.ldts == D1}) == 1


def test_hub_first_arrival_and_ties(spark):
    a = spark.createDataFrame([(" k1 ", D2, "b", 5), ("k2", D1, "b", 1)], "id string, ldts timestamp_ntz, rsrc string, row_number long")
    b = spark.createDataFrame([("K1", D2, "c", 1), ("", D1, "c", 2), (None, D1, "c", 3)],
                              "id string, ldts timestamp_ntz, rsrc string, row_number long")
    out = {r.bk: r for r in hub([KeySource(a, {"k": ("id",)}), KeySource(b, {"k": ("id",)})], "hk", "bk").collect()}
    assert set(out) == {"K1", "K2"}
    assert out["K1"].rsrc == "b"
    again = hub([KeySource(a, {"k": ("id",)})], "hk", "bk", spark.createDataFrame(list(out.values())))
    assert again.count() == 0


def test_link_unknown_partner(spark):
    rows = spark.createDataFrame([("o1", None, D1, "f", 1), ("o1", " c1", D1, "f", 2), (None, "c2", D1, "f", 3)],
                                 "o string, c string, ldts timestamp_ntz, rsrc string, row_number long")
    out = link([KeySource(rows, {"order": ("o",), "customer": ("c",)})],
               [Role("order", "hk_o", "order_bk"), Role("customer", "hk_c", "customer_bk")], "hk_l", "order").collect()
    assert len(out) == 2
    unknown = [r for r in out if r.customer_bk is None][0]
    assert unknown.hk_c == "0" * 32


def _presence(spark, rows):
    return spark.createDataFrame(rows, "k string, ldts timestamp_ntz, rsrc string, row_number long")


def test_status_full_delete_and_return(spark):
    present = _presence(spark, [("A", D1, "f1", 1), ("A", D3, "f3", 1), ("B", D1, "f1", 2), ("B", D2, "f2", 2),
                                ("B", D3, "f3", 2), ("C", D2, "f2", 3)])
    deliveries = spark.createDataFrame([(D1, "f1"), (D2, "f2"), (D3, "f3")], "ldts timestamp_ntz, rsrc string")
    out = sorted((r.k, r.ldts, r.cdc) for r in status_full(present, deliveries, ["k"]).collect())
    assert out == [("A", D1, "I"), ("A", D2, "D"), ("A", D3, "I"), ("B", D1, "I"), ("C", D2, "I"), ("C", D3, "D")]


def test_status_full_stepwise(spark):
    rows = [("A", D1, "f1", 1), ("A", D3, "f3", 1), ("B", D1, "f1", 2), ("C", D2, "f2", 3)]
    dl = [(D1, "f1"), (D2, "f2"), (D3, "f3")]
    together = status_full(_presence(spark, rows), spark.createDataFrame(dl, "ldts timestamp_ntz, rsrc string"), ["k"])
    stored = None
    for d, f in dl:
        step = status_full(_presence(spark, [r for r in rows if r[1] == d]),
                           spark.createDataFrame([(d, f)], "ldts timestamp_ntz, rsrc string"), ["k"], stored)
        got = step.collect()
        base = [] if stored is None else stored.collect()
        stored = spark.createDataFrame(base + got, "k string, ldts timestamp_ntz, rsrc string, cdc string")
    assert sorted((r.k, r.ldts, r.cdc) for r in together.collect()) == sorted((r.k, r.ldts, r.cdc) for r in stored.collect())


def test_status_partial_and_tracking(spark):
    present = _presence(spark, [("A", D1, "f1", 1), ("A", D3, "f3", 1)])
    assert [(r.ldts, r.cdc) for r in status_partial(present, ["k"]).collect()] == [(D1, "I")]
    assert record_tracking(present, ["k"]).count() == 2


def test_effectivity_full_partner_change(spark):
    ev = spark.createDataFrame(
        [("l1", "O", "A", D1, "f1", "I"), ("l2", "O", "B", D2, "f2", "I"), ("l1", "O", "A", D2, "f2", "D"),
         ("l2", "O", "B", D3, "f3", "D"), ("l1", "O", "A", D3, "f3", "I")],
        "hk string, drv string, oth string, ldts timestamp_ntz, rsrc string, cdc string")
    out = sorted((r.oth, r.ldts, r.ledts, r.is_current) for r in effectivity_full(ev, "hk", ["drv"], ["oth"]).collect())
    one_us = dt.timedelta(microseconds=1)
    assert out == [("A", D1, D2 - one_us, False), ("A", D3, END, True), ("B", D2, D3 - one_us, False)]


def test_effectivity_delta_sightings(spark):
    s = spark.createDataFrame(
        [("O", "A", D1, "f1", 0), ("O", "B", D2, "f2", 0), ("O", "A", D3, "f3", 0), ("P", None, D1, "f1", 0),
         ("P", "X", D1, "f1", 0), ("Q", "Y", D1, "f1", 0), ("Q", "Y", D2, "f2", 0)],
        "drv string, oth string, ldts timestamp_ntz, rsrc string, row_number long")
    out = sorted((r.drv, r.oth or "", r.ldts, r.is_current) for r in effectivity_delta(s, "drv", "oth").collect())
    assert out == [("O", "A", D1, False), ("O", "A", D3, True), ("O", "B", D2, False),
                   ("P", "", D1, True), ("P", "X", D1, True), ("Q", "Y", D1, True)]


def _shuffles_by_key(rows) -> int:
    """Shuffles of a plan that send the business or hash key."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning(" in line and ("bk#" in line or "hk#" in line) for line in plan.splitlines())


def test_status_and_versions_shuffle_each_row_once(spark):
    rows = spark.createDataFrame([("A", D1, "f1", 1, "x"), ("A", D3, "f3", 1, "y"), ("B", D2, "f2", 1, "x")],
                                 "id string, ldts timestamp_ntz, rsrc string, row_number long, a string")
    staged = Warehouse.hub_stage(rows, ("id",), "hk", "bk")
    status = status_full(staged, rows.select("ldts", "rsrc"), ["hk", "bk"])
    versions = satellite(staged, ["hk", "bk"], "hd", ["a"])
    assert _shuffles_by_key(status) == 1 and _shuffles_by_key(versions) == 1
    assert sorted((r.bk, r.ldts, r.cdc) for r in status.collect()) == [
        ("A", D1, "I"), ("A", D2, "D"), ("A", D3, "I"), ("B", D2, "I"), ("B", D3, "D")]
    assert sorted((r.bk, r.ldts, r.a) for r in versions.collect()) == [("A", D1, "x"), ("A", D3, "y"), ("B", D2, "x")]

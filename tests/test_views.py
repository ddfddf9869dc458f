"""Snapshot views, histories and marts against plain Python over the tables they are made from."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from vaultline.functions.keys import UNKNOWN_KEY
from vaultline.operators.groups import connected_groups
from vaultline.plans import checks, jobs, marts
from vaultline.plans import model as M
from vaultline.plans.relationships import ENDS
from vaultline.sources.store import TableStore

NEVER = dt.datetime(1, 1, 1, 0, 0, 1)
END = dt.datetime(8888, 12, 31, 23, 59, 59)
A_MOMENT = dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return jobs.warehouse(spark, small_dir)


@pytest.fixture(scope="module")
def days(wh):
    return sorted(r.sdts for r in wh.snapshots().collect())


def _by_key(rows, *keys):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.ldts):
        found[tuple(r[k] for k in keys)].append(r)
    return found


def _last(rows, at):
    return next((r for r in reversed(rows) if r.ldts <= at), None)


def test_order_snapshot_view(spark, small_dir, wh, days):
    sats, ws, rs = (_by_key(wh.table(t).collect(), "order_bk") for t in ("order_ws_sat", "order_ws_status", "order_rs_status"))
    want = {}
    for hub in wh.table("order_hub").collect():
        for day in [d for d in days if hub.ldts <= d]:
            told = [s.cdc for s in (_last(t[hub.order_bk,], day) for t in (ws, rs)) if s]
            if not told or set(told) != {"D"}:
                sat = _last(sats[hub.order_bk,], day)
                want[day, hub.order_bk] = (hub.ldts, hub.rsrc, sat is not None, sat and sat.bestelldatum, sat and sat.rabatt)
    got = jobs.order_snapshot_view(spark, small_dir).collect()
    assert {(r.sdts, r.order_bk): (r.ldts, r.rsrc, r.has_ws_data, r.bestelldatum, r.rabatt) for r in got} == want
    assert len(got) == len(want) < sum(1 for h in wh.table("order_hub").collect() for d in days if h.ldts <= d)


def test_link_status_history_equals_presence_per_delivery(spark, small_dir, wh):
    """Recomputed from the load tables for two links whose keys may lack the partner."""
    got = defaultdict(dict)
    for r in jobs.link_status_history(spark, small_dir).collect():
        assert r.ldts not in got[r.link_name, r.channel, r.left_bk, r.right_bk]
        got[r.link_name, r.channel, r.left_bk, r.right_bk][r.ldts] = r.cdc
    assert {(link, "rs") for link in ("order_customer", "order_associationpartner", "order_position", "position_product")} <= {k[:2] for k in got}

    def normal(text):
        return (text or "").strip().upper() or None

    for link, table, left, right in (("customer_associationpartner", M.WS_CUSTOMER, "kundeid", "vereinspartnerid"),
                                     ("productcategory_hierarchy", M.WS_CATEGORY, "oberkatid", "katid")):
        loads = wh.load(table).collect()
        times = sorted({r.ldts for r in loads})
        present = {t: {(normal(r[left]), normal(r[right])) for r in loads if r.ldts == t and r.is_check_ok} for t in times}
        want = {}
        for pair in set().union(*present.values()):
            before, events = False, {}
            for t in times:
                if (pair in present[t]) != before:
                    before = not before
                    events[t] = "I" if before else "D"
            want[link, "ws", *pair] = events
        assert {k: v for k, v in got.items() if k[0] == link and k[1] == "ws"} == want


def test_link_snapshots_and_pointers(spark, small_dir, wh, days):
    views = defaultdict(set)
    for r in jobs.link_snapshot_views(spark, small_dir).collect():
        views[r.link_name] |= {(r.sdts, r.left_bk, r.right_bk, c) for c in ("ws", "rs") if r[f"in_{c}"]}
    pointers = {(r.entity, r.sdts, r.left_bk, r.right_bk): r for r in jobs.point_in_time_tables(spark, small_dir).collect()}
    assert len(pointers) == jobs.point_in_time_tables(spark, small_dir).count()  # no key twice at one snapshot
    for link, (left, right) in ENDS.items():
        keys = {(r[left], r[right]): r.ldts for r in wh.table(f"{link}_link").collect()}
        assert {k[1:] for k in pointers if k[0] == link} == {(d, *k) for k, t in keys.items() for d in days if t <= d}
        want = set()
        for channel in ("ws", "rs"):
            intervals = {**M.EFFECTIVITY_FULL, **M.EFFECTIVITY_DELTA, **M.VALID_FOR_EVER}
            names = {"es": f"{link}_{channel}_effectivity", "sts": f"{link}_{channel}_status"}
            for kind, known in (("es", intervals), ("sts", {**M.PAIR_STATUS_FULL, **M.PAIR_STATUS_PARTIAL})):
                column = f"ldts_{channel}_{kind}"
                rows = _by_key(wh.table(names[kind]).collect(), left, right) if names[kind] in known else None
                for (entity, day, *key), r in pointers.items():
                    if entity == link and column in r:
                        last = _last(rows[tuple(key)], day) if rows is not None else None
                        assert r[column] == (None if rows is None else last.ldts if last else NEVER), (link, column, key)
                if rows is not None and (kind == "es" or names["es"] not in intervals):
                    for key, own in rows.items():
                        for day in days:
                            last = _last(own, day)
                            if any(r.ldts <= day <= r.ledts for r in own) if kind == "es" else last and last.cdc == "I":
                                want.add((day, *key, channel))
        if link != "order_customer":
            assert views[link] == want, link


def test_fact_sales_row_by_row(spark, small_dir, wh, days):
    fact = jobs.fact_sales(spark, small_dir).collect()
    live = {(r.sdts, r.order_bk) for r in jobs.order_snapshot_view(spark, small_dir).collect()}
    lines = {(r.sdts, r.position_bk): r for r in jobs.sales_line_measures(spark, small_dir).collect()}
    wanted = {(d, p) for d, p in lines if (d, p.rsplit("_", 1)[0]) in live}
    assert {(r.reporting_date, r.position_bk) for r in fact} == wanted and len(fact) == len(wanted) < len(lines)
    shipped = defaultdict(list)
    for r in wh.table("delivery_event_link").collect():
        shipped[r.position_bk].append(r)
    bridge, customers = defaultdict(list), {(r.sdts, r.customer_bk): r.hk_customer_d for r in jobs.dim_customer(spark, small_dir).collect()}
    for r in jobs.order_customer_bridge(spark, small_dir).collect():
        bridge[r.sdts, r.order_bk].append(r.customer_bk)
    addresses = {r.deliveryadress_bk: r.hk_deliveryadress_h for r in wh.table("deliveryadress_hub").collect()}
    for r in fact:
        events = [(-(e.lieferdatum or dt.date(1, 1, 1)).toordinal(), e.deliveryadress_bk or "") for e in shipped[r.position_bk] if e.ldts <= r.reporting_date]
        assert r.hk_deliveryadress_h == (addresses.get(min(events)[1], UNKNOWN_KEY) if events else UNKNOWN_KEY)
        customer = min(bridge[r.reporting_date, r.order_bk], default=None)
        assert r.hk_customer_d == customers.get((r.reporting_date, customer), UNKNOWN_KEY)
        assert r.revenue == lines[r.reporting_date, r.position_bk].revenue
    assert any(r.hk_deliveryadress_h == UNKNOWN_KEY for r in fact if r.ordersource == "ws")  # unshipped lines exist


def test_revenue_changes_explain_the_totals(spark, small_dir, days):
    fact, changes = jobs.fact_sales(spark, small_dir).collect(), jobs.revenue_changes(spark, small_dir).collect()
    revenue = defaultdict(dict)
    for r in fact:
        revenue[r.reporting_date][r.ordersource, r.position_bk] = r.revenue
    want = defaultdict(lambda: [0, Decimal(0)])
    for before, day in zip([None, *days], days):
        old, new = revenue[before], revenue[day]
        for line in old.keys() | new.keys():
            change = "new" if line not in old else "gone" if line not in new else "changed" if old[line] != new[line] else None
            if change:
                want[day.date(), line[0], change][0] += 1
                want[day.date(), line[0], change][1] += (new.get(line) or 0) - (old.get(line) or 0)
    assert {(r.reporting_date, r.ordersource, r.change): [r.n_lines, r.revenue_change] for r in changes} == dict(want)
    assert {c for _, _, c in want} == {"new", "gone", "changed"}


def test_dashboard_and_baskets(spark, small_dir, days):
    fact, board = jobs.fact_sales(spark, small_dir).collect(), jobs.sales_dashboard(spark, small_dir).collect()
    assert Counter(r.reporting_date.date() for r in fact) == sum((Counter({r.reporting_date: r.n_lines}) for r in board), Counter())
    assert sum(r.revenue or 0 for r in board) == sum(r.revenue or 0 for r in fact)
    assert len({tuple(r)[:8] for r in board}) == len(board)
    day = dt.datetime(2022, 3, 7, 23, 59, 59)
    rows = [(day, "o1_1", "x"), (day, "o1_2", "y"), (day, "o1_3", "y"), (day, "o2_1", "x"), (day, "o2_2", "y"), (day, "o3_1", "x"),
            (day, "o4_1", "z"), (day, "o5_1", None)]
    lines = spark.createDataFrame(rows, "sdts timestamp_ntz, position_bk string, product_bk string")
    assert [tuple(r)[1:6] + (round(r.lift, 4),) for r in marts.products_bought_together(lines).collect()] == [("x", "y", 2, 3, 2, 1.3333)]


def test_customer_history_holds_at_every_moment(spark, small_dir, wh):
    got = defaultdict(list)
    for r in jobs.customer_history_dimension(spark, small_dir).orderBy("valid_from").collect():
        got[r.customer_bk].append(r)
    sats, presence = (_by_key(wh.table(t).collect(), "customer_bk") for t in ("customer_ws_sat", "customer_ws_status"))
    clubs = _by_key(wh.table("customer_associationpartner_ws_effectivity").collect(), "customer_bk")
    moments = [dt.datetime(2022, 3, d, 8) + e for d in (14, 21, 28) for e in (-A_MOMENT, A_MOMENT * 0, A_MOMENT)] + [END]
    assert set(got) == {k for k, in sats}
    for customer, periods in got.items():
        assert periods[-1].valid_to == END and all(a.valid_to + A_MOMENT == b.valid_from for a, b in zip(periods, periods[1:]))
        assert all(tuple(a)[3:] != tuple(b)[3:] for a, b in zip(periods, periods[1:]))
        for at in moments:
            sat, state = _last(sats[customer,], at), _last(presence[customer,], at)
            own = [p for p in periods if p.valid_from <= at <= p.valid_to]
            assert len(own) == (1 if sat else 0)
            if sat:
                club = min((c.associationpartner_bk for c in clubs[customer,] if c.associationpartner_bk and c.ldts <= at <= c.ledts), default=None)
                assert (own[0].email, own[0].name, own[0].associationpartner_bk) == (sat.email, sat.name, club)
                assert own[0].is_live == (not state or state.cdc != "D")


def test_groups_follow_long_chains(spark):
    links = [(f"{i:03}", f"t{i}") for i in range(60)] + [(f"{i:03}", f"t{i + 1}") for i in range(60)]  # one chain
    links += [(f"b{i}", "shared") for i in range(30)] + [("alone", "x"), ("b7", "y"), ("a", "y"), ("a", "y")]
    got = connected_groups(spark.createDataFrame(links, "node string, token string"), TableStore.fresh(spark))
    want = {f"{i:03}": "000" for i in range(60)} | {f"b{i}": "a" for i in range(30)} | {"a": "a", "alone": "alone"}
    assert {r.node: r.root for r in got.collect()} == want


def test_customers_with_one_card_are_one_person(spark, small_dir, wh):
    group = {r.customer_bk: {r.customer_bk} for r in wh.table("customer_ws_sat").collect()}
    cards = defaultdict(set)
    for r in wh.table("customer_ws_sat").collect():
        card = tuple((r[c] or "").strip() for c in ("kreditkarte", "gueltigbis", "kkfirma"))
        if all(card) and "(unknown)" not in card:
            cards[card].add(r.customer_bk)
    for holders in cards.values():
        for a, b in combinations(sorted(holders), 2):
            merged = group[a] | group[b]
            for k in merged:
                group[k] = merged
    got = {r.customer_bk: (r.same_as_bk, r.n_customers) for r in jobs.customer_identities(spark, small_dir).collect()}
    assert got == {k: (min(g), len(g)) for k, g in group.items()}


def test_delivery_profile(spark, small_dir, wh):
    got = {(r.feed, r.ldts, r.column_name): tuple(r)[3:] for r in jobs.delivery_profile(spark, small_dir).collect()}
    for table, feed, column in (("bestellposition", "webshop/position", "preis"), ("kunde", "webshop/kunde", "name")):
        rows = {tuple(r) for r in spark.read.parquet(f"{small_dir}/{table}.parquet").select("file_name", "row_number", column).collect()}
        values = defaultdict(list)
        for name, _, value in rows:
            values[dt.datetime.strptime(name[-19:-4], "%Y%m%d_%H%M%S")].append((value or "").strip(" ") or None)
        before = None
        for t in sorted(values):
            own = {v for v in values[t] if v}
            lengths = [len(v) for v in own]
            fresh = (None, None) if before is None else (len(own - before), len(before - own))
            assert got[feed, t, column] == (len(values[t]), values[t].count(None), len(own), min(lengths), max(lengths), *fresh)
            before = own


class _Faulty:
    """A warehouse whose tables were tampered with."""

    def __init__(self, wh, **changes):
        self._wh, self._changes = wh, changes

    def __getattr__(self, name):
        return getattr(self._wh, name)

    def table(self, name):
        rows = self._wh.table(name)
        return self._changes[name](rows) if name in self._changes else rows


def test_round_trips_find_planted_faults(wh):
    assert all((r.n_missing, r.n_extra or 0) == (0, 0) and r.n_input > 0 for r in checks.round_trip_web_feeds(wh).collect())
    key = wh.table("product_ws_sat").agg(F.min("product_bk")).first()[0]
    spoilt = F.when(F.col("product_bk") == key, "0").otherwise(F.col("hd_product_ws_s"))
    changed = _Faulty(wh, product_ws_sat=lambda r: r.withColumn("hd_product_ws_s", spoilt))
    assert {(r.key, r.problem) for r in checks.lost_and_extra_keys(changed, M.WS_PRODUCT).collect()} == {(key, "payload")}
    unlinked = _Faulty(wh, order_customer_link=lambda r: r.where("order_bk <> '133'"))
    assert {(r.key, r.problem) for r in checks.lost_and_extra_keys(unlinked, M.WS_ORDER).collect()} == {("133", "order_customer_link")}
    undead = _Faulty(wh, order_ws_status=lambda r: r.where("cdc = 'I'"))
    assert {r.problem for r in checks.lost_and_extra_keys(undead, M.WS_ORDER).collect()} == {"extra"}


def test_key_checks_find_planted_faults(wh):
    twice = _Faulty(wh, customer_hub=lambda r: r.unionByName(r.where("customer_bk = '1'")))
    assert [(r.table_name, r.key_text, r.n) for r in checks.check_unique_keys(twice).collect()] == [("customer_hub", "1", 2)]
    orphaned = _Faulty(wh, product_hub=lambda r: r.where("product_bk <> '1007'"))
    found = checks.check_relationships(orphaned).collect()
    assert found and {r.bk_value for r in found} == {"1007"} and "product_ws_sat" in {r.table_name for r in found}
    blank = _Faulty(wh, order_ws_sat=lambda r: r.withColumn("ldts", F.when(F.col("order_bk") != "133", F.col("ldts"))))
    assert {(r.table_name, r.column_name) for r in checks.check_not_null_keys(blank).collect()} == {("order_ws_sat", "ldts")}

"""Checks over the retail warehouse: grain, NULL keys, parents and round trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_diff, link_hash, normalise_key
from vaultline.operators import quality as Q
from vaultline.operators import snapshots as snap
from vaultline.operators.vault import set_hash
from vaultline.plans import model as M
from vaultline.plans.warehouse import Warehouse

# Identity of every vault and PIT table.
VAULT_KEYS = {
    **{name: [h.bk] for name, h in M.HUBS.items()},
    "product_type_ref_hub": ["product_type_nk"],
    "delivery_adherence_ref_hub": ["category_deliveryadherence_nk"],
    **{name: [r.bk for r in ln.roles] for name, ln in M.LINKS.items()},
    "delivery_event_link": ["deliveryadress_bk", "deliveryservice_bk", "order_bk", "position_bk"],
    **{name: [M.HUBS[s.hub].bk, "ldts"] for name, s in M.SATELLITES.items()},
    "customer_residence_ma_sat": ["customer_bk", "ldts", "von"],
    "product_type_ref_sat": ["product_type_nk", "ldts"],
    "delivery_adherence_ref_sat": ["category_deliveryadherence_nk", "ldts"],
    **{name: [M.HUBS[h].bk, "ldts"] for name, (_, h, _k) in M.STATUS_FULL.items()},
    **{name: [*[r.bk for r in M.LINKS[p.link].roles], "ldts"] for name, p in {**M.PAIR_STATUS_FULL, **M.PAIR_STATUS_PARTIAL}.items()},
    "delivery_adherence_status": ["category_deliveryadherence_nk", "ldts"],
    **{name: [M.HUBS[h].bk] for name, (_, h, _k) in M.STATUS_PARTIAL.items()},
    "order_rs_tracking": ["order_bk", "ldts"],
    "order_customer_rs_tracking": ["order_bk", "customer_bk", "ldts"],
    **{name: [*[r.bk for r in M.LINKS[p.link].roles], "ldts"]
       for name, p in {**M.EFFECTIVITY_FULL, **M.EFFECTIVITY_DELTA, **M.VALID_FOR_EVER}.items()},
    **{name: [*p.bks, "sdts"] for name, p in M.ALL_PITS.items()},
}

HUB_OF_KEY = {
    "customer_bk": "customer_hub", "associationpartner_bk": "associationpartner_hub", "order_bk": "order_hub",
    "position_bk": "position_hub", "product_bk": "product_hub", "productcategory_bk": "productcategory_hub",
    "parent_bk": "productcategory_hub", "deliveryadress_bk": "deliveryadress_hub",
    "deliveryservice_bk": "deliveryservice_hub", "category_deliveryadherence_nk": "delivery_adherence_ref_hub",
    "product_type_nk": "product_type_ref_hub",
}


def _hub_column(hub_name: str) -> str:
    if hub_name in M.HUBS:
        return M.HUBS[hub_name].bk
    return {"delivery_adherence_ref_hub": "category_deliveryadherence_nk",
            "product_type_ref_hub": "product_type_nk"}[hub_name]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null_keys(wh: Warehouse) -> DataFrame:
    frames = []
    for name in VAULT_KEYS:
        df = wh.table(name)
        cols = [c for c in df.columns if c.startswith("hk_")] + (["ldts"] if "ldts" in df.columns else [])
        frames.append(Q.check_not_null(df, name, cols))
    return _union(frames)


def check_unique_keys(wh: Warehouse, extra: dict | None = None) -> DataFrame:
    frames = [Q.check_unique(wh.table(name), name, keys) for name, keys in VAULT_KEYS.items()]
    for name, (df, keys) in (extra or {}).items():
        frames.append(Q.check_unique(df, name, keys))
    return _union(frames)


def check_relationships(wh: Warehouse) -> DataFrame:
    frames = []
    hubs = set(M.HUBS) | {"product_type_ref_hub", "delivery_adherence_ref_hub"}
    for name in VAULT_KEYS:
        if name in hubs:
            continue
        df = wh.table(name)
        for col, hub_name in HUB_OF_KEY.items():
            if col in df.columns:
                frames.append(Q.check_relationship(df, name, col, wh.table(hub_name), _hub_column(hub_name)))
    return _union(frames)


def _deliveries_as_snapshots(load: DataFrame) -> DataFrame:
    return load.select(F.col("ldts").alias("sdts")).distinct()


KUNDE_PAYLOAD = ["email", "geburtsdatum", "geschlecht", "gueltigbis", "kkfirma", "kreditkarte", "mobil", "name",
                 "telefon", "vorname"]


def round_trip_kunde(wh: Warehouse) -> DataFrame:
    """Rebuild every customer delivery from the vault and compare both ways with the accepted input."""
    load = wh.load(M.WS_CUSTOMER)
    deliveries = _deliveries_as_snapshots(load)
    inp = (
        load.filter("is_check_ok")
        .withColumn("customer_bk", normalise_key(F.col("kundeid")))
        .filter(F.col("customer_bk").isNotNull())
        .groupBy("ldts", "customer_bk")
        .agg(F.min(F.struct("row_number", *KUNDE_PAYLOAD)).alias("f"))
        .select("ldts", "customer_bk", *[F.col(f"f.{c}").alias(c) for c in KUNDE_PAYLOAD])
    )
    sts = wh.table("customer_ws_status")
    live = snap.as_of(sts.select("hk_customer_h", "ldts"), "hk_customer_h", deliveries).join(
        sts.select("hk_customer_h", "ldts", "cdc", "customer_bk"), ["hk_customer_h", "ldts"]
    ).filter(F.col("cdc") == "I").select("hk_customer_h", "customer_bk", "sdts")
    sat = wh.table("customer_ws_sat")
    ver = snap.as_of(sat.select("hk_customer_h", "ldts"), "hk_customer_h", deliveries).join(
        sat.drop("customer_bk", "rsrc"), ["hk_customer_h", "ldts"]).drop("ldts")
    vault = live.join(ver, ["hk_customer_h", "sdts"], "left").select(
        F.col("sdts").alias("ldts"), "customer_bk", *KUNDE_PAYLOAD)
    a = inp.exceptAll(vault).withColumn("side", F.lit("input_only"))
    b = vault.exceptAll(inp).withColumn("side", F.lit("vault_only"))
    return a.unionByName(b).select("ldts", "side", "customer_bk", *KUNDE_PAYLOAD)


RS_PAYLOAD = ["bestellungid", "gueltigbis", "kaufdatum", "kkfirma", "kreditkarte", "menge", "preis", "produktid", "rabatt"]


def round_trip_roadshow(wh: Warehouse) -> DataFrame:
    """Every accepted roadshow line must be found again in the vault at its load time."""
    load = wh.load(M.RS)
    o, p, c = (normalise_key(F.col(x)) for x in ("bestellungid", "produktid", "kundeid"))
    rows = (
        load.filter("is_check_ok")
        .withColumns({"_o": o, "_p": p, "_c": c})
        .filter(F.col("_o").isNotNull() & F.col("_p").isNotNull())
        .withColumn("position_bk", F.concat("_o", F.lit("_"), "_p"))
        .groupBy("ldts", "position_bk")
        .agg(F.min(F.struct("row_number", "_o", "_p", "_c", *RS_PAYLOAD)).alias("f"))
        .select("ldts", "position_bk", *[F.col(f"f.{x}").alias(x) for x in ["_o", "_p", "_c", *RS_PAYLOAD]])
        .withColumns({
            "_hd": hash_diff(*RS_PAYLOAD),
            "_op": link_hash(F.col("_o"), F.col("_p"), F.col("_o")),
            "_oc": link_hash(F.col("_o"), F.col("_c")),
        })
    )
    hub = wh.table("position_hub").select("position_bk", F.lit(True).alias("_hub"))
    sat = wh.table("position_rs_sat")
    deliveries = rows.select(F.col("ldts").alias("sdts")).distinct()
    ver = snap.as_of(sat.select("position_bk", "ldts"), "position_bk", deliveries).join(
        sat.select("position_bk", "ldts", "hd_position_rs_s"), ["position_bk", "ldts"]).select(
        F.col("sdts").alias("ldts"), "position_bk", "hd_position_rs_s")
    op = wh.table("order_position_link").select(F.col("hk_order_position_l").alias("_op"), F.lit(True).alias("_has_op"))
    oc = wh.table("order_customer_link").select(F.col("hk_order_customer_l").alias("_oc"), F.lit(True).alias("_has_oc"))
    j = rows.join(hub, "position_bk", "left").join(ver, ["ldts", "position_bk"], "left").join(op, "_op", "left") \
        .join(oc, "_oc", "left")
    failed = (
        F.when(F.col("_hub").isNull(), "hub")
        .when(F.col("hd_position_rs_s").isNull() | (F.col("hd_position_rs_s") != F.col("_hd")), "payload")
        .when(F.col("_has_op").isNull(), "order_link")
        .when(F.col("_has_oc").isNull(), "customer_link")
    )
    return j.select("ldts", "position_bk", failed.alias("failed")).filter(F.col("failed").isNotNull())


# Which status tells that a key of a web feed is live; the two without one don't track departures.
LIVE_BY = {
    M.WS_ADDRESS: "deliveryadress_customer_ws_status", M.WS_ORDER: "order_ws_status", M.WS_POSITION: "position_ws_status",
    M.WS_PRODUCT: "product_ws_status", M.WS_CATEGORY: "productcategory_hierarchy_ws_status",
    M.WS_CARRIER: "deliveryservice_ws_status", M.WS_PARTNER: "associationpartner_ws_status",
    M.WS_RESIDENCE: None, M.WS_SHIPMENT: None,
}


def _satellite_of(table: str):
    """Name and definition of the satellite that a feed fills, if any."""
    return next(((n, s) for n, s in {**M.SATELLITES, **M.MA_SATELLITES}.items() if s.source == table), (None, None))


def _delivered_keys(wh: Warehouse, table: str) -> DataFrame:
    """Accepted keys of a web feed per delivery: ``ldts``, ``key``, payload hash ``_hd`` and a hash per relationship."""
    rows = wh.load(table).filter("is_check_ok")
    links = [ln for ln in M.LINKS.values() if table in dict(ln.sources)]
    name, sat = _satellite_of(table)
    hub_name, columns = (sat.hub, sat.key) if sat else ("position_hub", ("bestellungid", "posid"))
    hub = M.HUBS[hub_name]
    rows = wh.hub_stage(rows, columns, hub.hk, hub.bk).withColumn("key", F.col(hub.bk))
    if name in M.MA_SATELLITES:
        return set_hash(rows, ["key"], sat.payload).select("ldts", "key", "_hd")
    if table == M.WS_SHIPMENT:
        event = [normalise_key(F.col(c)) for r in M.DELIVERY_EVENT["roles"] for c in M.DELIVERY_EVENT["keys"][r.name]]
        rows = rows.withColumns({"key": link_hash(*event), "_event": link_hash(*event)})
    for ln in links:
        parts = [[normalise_key(F.col(c)) for c in dict(ln.sources)[table][r.name]] for r in ln.roles]
        known = [F.when(reduce(lambda a, b: a & b, [x.isNotNull() for x in role]), part) for role in parts for part in role]
        rows = rows.withColumn(f"_{ln.hk}", link_hash(*known))
    if sat:
        rows = rows.withColumn("_hd", hash_diff(*sat.payload))
    carried = [c for c in rows.columns if c in ("_hd", "_event") or c.startswith("_hk_")]
    return rows.groupBy("ldts", "key").agg(F.min(F.struct("row_number", hub.bk, *carried)).alias("f")).select(
        "ldts", "key", f"f.{hub.bk}", *[f"f.{c}" for c in carried])


def lost_and_extra_keys(wh: Warehouse, table: str) -> DataFrame:
    """Keys of a web feed on which vault and delivery differ: ``ldts``, ``key`` and ``problem``.

    Each delivery is compared with the vault as of its load time.  A key is lost if hub or event link lack
    it, if its payload differs (by hash, NULL equal to NULL) or if a relationship has no link row.  A key
    is extra if it was live but not delivered.
    """
    rows = _delivered_keys(wh, table)
    deliveries = _deliveries_as_snapshots(wh.load(table))
    name, sat = _satellite_of(table)
    hub = M.HUBS[sat.hub if sat else "position_hub"]
    found = [("hub", wh.table(sat.hub if sat else "position_hub").select(F.col(hub.bk).alias("_k"), F.col("ldts").alias("_t")),
              F.col(hub.bk) if hub.bk in rows.columns else F.col("key"))]
    if "_event" in rows.columns:
        found.append(("event", wh.table("delivery_event_link").select(F.col("hk_delivery_l").alias("_k"), F.col("ldts").alias("_t")), F.col("_event")))
    for link_name, ln in M.LINKS.items():
        if f"_{ln.hk}" in rows.columns:
            found.append((link_name, wh.table(link_name).select(F.col(ln.hk).alias("_k"), F.col("ldts").alias("_t")), F.col(f"_{ln.hk}")))
    problem = F.lit(None).cast("string")
    for what, keys, wanted in found:
        rows = rows.join(keys, wanted == F.col("_k"), "left").withColumn(f"_no {what}", F.col("_t").isNull() | (F.col("_t") > F.col("ldts"))).drop("_k", "_t")
        problem = F.coalesce(problem, F.when(F.col(f"_no {what}"), what))
    if sat:
        versions = wh.table(name).select(F.col(hub.bk).alias("key"), "ldts", F.col(sat.hd).alias("_stored")).distinct()
        valid = snap.as_of(versions, "key", deliveries).join(versions, ["key", "ldts"]).select("key", F.col("sdts").alias("ldts"), "_stored")
        rows = rows.join(valid, ["key", "ldts"], "left")
        problem = F.coalesce(problem, F.when(~F.col("_stored").eqNullSafe(F.col("_hd")), "payload"))
    lost = rows.select("ldts", "key", problem.alias("problem")).where("problem is not null")
    if not LIVE_BY[table]:
        return lost
    status = wh.table(LIVE_BY[table]).select(F.col(hub.bk).alias("key"), *[c for c in wh.table(LIVE_BY[table]).columns if c.startswith("hk_")], "ldts", "cdc")
    hk = next(c for c in status.columns if c.startswith("hk_"))
    live = snap.as_of(status, hk, deliveries).join(status, [hk, "ldts"]).where("cdc = 'I'").select(F.col("sdts").alias("ldts"), "key").distinct()
    return lost.unionByName(live.join(rows, ["ldts", "key"], "left_anti").withColumn("problem", F.lit("extra")))


def round_trip_web_feeds(wh: Warehouse) -> DataFrame:
    """Per delivery of nine web feeds: keys delivered, keys lost in the vault and keys live there but not delivered."""
    frames = []
    for table, live in LIVE_BY.items():
        per_delivery = wh.load(table).select("ldts").distinct()
        given = _delivered_keys(wh, table).groupBy("ldts").agg(F.count("*").alias("n_input"))
        failed = lost_and_extra_keys(wh, table).groupBy("ldts").agg(
            F.count_if(F.col("problem") != "extra").alias("n_missing"), F.count_if(F.col("problem") == "extra").alias("n_extra"))
        counts = per_delivery.join(given, "ldts", "left").join(failed, "ldts", "left")
        extra = F.coalesce("n_extra", F.lit(0)) if live else F.lit(None).cast("long")
        frames.append(counts.select(
            F.lit(table.removeprefix("load_webshop_")).alias("feed"), "ldts", F.coalesce("n_input", F.lit(0)).alias("n_input"),
            F.coalesce("n_missing", F.lit(0)).alias("n_missing"), extra.alias("n_extra")))
    return _union(frames)

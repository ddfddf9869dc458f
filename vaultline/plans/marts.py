"""Snapshot views, business rules and the sales star schema.

Every join also matches on ``sdts``.  Snapshot-sized tables (one row per
reporting day, or per band and day) are broadcast; entity-sized tables join
on their keys and let the adaptive planner pick the strategy.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.keys import UNKNOWN_KEY, dimension_key, hub_hash
from vaultline.operators import snapshots as snap
from vaultline.plans.warehouse import Warehouse

# Display order of the punctuality bands, by their rating text.
BAND_SORT_ORDER = {
    "Abverkauf, keine Lieferung": 1,
    "mehr als 10 Tage zu früh": 2,
    "bis zu 10 Tagen zu früh": 3,
    "mehr als 5 Tage früher": 4,
    "bis zu 5 Tagen zu früh": 5,
    "bis zu 3 Tagen zu früh": 6,
    "pünktlich": 7,
    "bis zu 3 Tagen zu spät": 8,
    "4 bis 10 Tage zu spät": 9,
    "mehr als 10 Tage spät": 10,
    "bis zu 10 Tage zu spät": 11,
    "Auftrag zu lange aktiv": 12,
}
UNLISTED_BAND_ORDER = -9999999


def order_of_position(position_bk: Column) -> Column:
    """Order key of a position key: the part before the last '_'."""
    return F.regexp_extract(position_bk, r"^(.*)_[^_]*$", 1)


def in_force(intervals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Interval rows repeated for every snapshot with ``ldts <= sdts <= ledts`` (snapshots broadcast)."""
    s = snapshots.select("sdts")
    return intervals.join(F.broadcast(s), (F.col("ldts") <= F.col("sdts")) & (F.col("sdts") <= F.col("ledts")))


def _pointed_at(pit: DataFrame, history: DataFrame, key: str, pointer: str) -> DataFrame:
    """``pit`` with the columns of the ``history`` rows that its ``pointer`` names, NULL where there is none.

    Rows meet by ``key`` alone and the time is compared then, so joins with several histories of a key
    shuffle the point-in-time table once.
    """
    rows = history.withColumnsRenamed({key: "_key", pointer: "_at"})
    same_time = (F.col(pointer) <= F.col("_at")) & (F.col("_at") <= F.col(pointer))
    return pit.join(rows, (F.col(key) == F.col("_key")) & same_time, "left").drop("_key", "_at")


# ------------------------------------------------------------------ snapshot views
def customer_snapshot_view(wh: Warehouse) -> DataFrame:
    return wh.derived("customer_snapshot_view", lambda: _customer_snapshot_view(wh))


def _customer_snapshot_view(wh: Warehouse) -> DataFrame:
    pit = wh.table("customer_pit")
    hub = wh.table("customer_hub").select("hk_customer_h", F.col("ldts").alias("hub_ldts"), F.col("rsrc").alias("hub_rsrc"))
    sat = wh.table("customer_ws_sat").withColumnRenamed("ldts", "ldts_customer_ws_s").drop("customer_bk", "rsrc")
    sts = wh.table("customer_ws_status").select(
        "hk_customer_h", F.col("ldts").alias("ldts_customer_ws_sts"), "cdc"
    )
    v = _pointed_at(pit, sat, "hk_customer_h", "ldts_customer_ws_s")
    v = _pointed_at(v, sts, "hk_customer_h", "ldts_customer_ws_sts").filter(
        F.col("cdc").isNull() | (F.col("cdc") != "D")).join(hub, "hk_customer_h")
    return v.select(
        "sdts", "customer_bk", "hk_customer_d", F.col("hub_ldts").alias("ldts"), F.col("hub_rsrc").alias("rsrc"),
        F.col("hd_customer_ws_s").isNotNull().alias("has_ws_data"),
        "vorname", "name", "geschlecht", "geburtsdatum", "telefon", "mobil", "email", "kreditkarte", "gueltigbis",
        "kkfirma",
    )


def position_snapshot_view(wh: Warehouse) -> DataFrame:
    return wh.derived("position_snapshot_view", lambda: _position_snapshot_view(wh))


def _position_snapshot_view(wh: Warehouse) -> DataFrame:
    pit = wh.table("position_pit")
    ws = wh.table("position_ws_sat").select(
        "hk_position_h", F.col("ldts").alias("ldts_position_ws_s"), F.lit(True).alias("has_ws_data"),
        "menge", "preis", "spezlieferadrid",
    )
    rs = wh.table("position_rs_sat").select(
        "hk_position_h", F.col("ldts").alias("ldts_position_rs_s"), F.lit(True).alias("has_rs_data"),
        *[F.col(c).alias(f"{c}_rs") for c in ("menge", "preis", "rabatt", "kaufdatum", "kreditkarte", "gueltigbis",
                                               "kkfirma")],
    )
    ws_sts = wh.table("position_ws_status").select(
        "hk_position_h", F.col("ldts").alias("ldts_position_ws_sts"), F.col("cdc").alias("ws_cdc"))
    rs_sts = wh.table("position_rs_status").select(
        "hk_position_h", F.col("ldts").alias("ldts_position_rs_sts"), F.col("cdc").alias("rs_cdc"))
    v = pit
    for history, pointer in ((ws, "ldts_position_ws_s"), (rs, "ldts_position_rs_s"), (ws_sts, "ldts_position_ws_sts"),
                             (rs_sts, "ldts_position_rs_sts")):
        v = _pointed_at(v, history, "hk_position_h", pointer)
    has_status = F.col("ws_cdc").isNotNull() | F.col("rs_cdc").isNotNull()
    all_deleted = (F.coalesce("ws_cdc", F.lit("D")) == "D") & (F.coalesce("rs_cdc", F.lit("D")) == "D")
    return v.filter(~(has_status & all_deleted)).select(
        "sdts", "position_bk", "hk_position_h", "hk_position_d",
        F.coalesce("has_ws_data", F.lit(False)).alias("has_ws_data"),
        F.coalesce("has_rs_data", F.lit(False)).alias("has_rs_data"),
        "menge", "preis", "spezlieferadrid", "menge_rs", "preis_rs", "rabatt_rs", "kaufdatum_rs", "kreditkarte_rs",
        "gueltigbis_rs", "kkfirma_rs",
    )


def order_snapshot_view(wh: Warehouse) -> DataFrame:
    return wh.derived("order_snapshot_view", lambda: _order_snapshot_view(wh))


def _order_snapshot_view(wh: Warehouse) -> DataFrame:
    """Live orders of both channels: an order is hidden once every source with a status has deleted it."""
    hub = wh.table("order_hub").select("hk_order_h", "ldts", "rsrc")
    sat = wh.table("order_ws_sat").select(
        "hk_order_h", F.col("ldts").alias("ldts_order_ws_s"), F.lit(True).alias("has_ws_data"),
        "allglieferadrid", "bestelldatum", "wunschdatum", "rabatt")
    ws_sts = wh.table("order_ws_status").select("hk_order_h", F.col("ldts").alias("ldts_order_ws_sts"), F.col("cdc").alias("ws_cdc"))
    rs_sts = wh.table("order_rs_status").select("hk_order_h", F.col("ldts").alias("ldts_order_rs_sts"), F.col("cdc").alias("rs_cdc"))
    v = wh.table("order_pit")
    for history, pointer in ((sat, "ldts_order_ws_s"), (ws_sts, "ldts_order_ws_sts"), (rs_sts, "ldts_order_rs_sts")):
        v = _pointed_at(v, history, "hk_order_h", pointer)
    v = v.join(hub, "hk_order_h")
    return v.filter(F.coalesce("ws_cdc", "rs_cdc").isNull() | (F.col("ws_cdc") != "D") | (F.col("rs_cdc") != "D")).select(
        "sdts", "order_bk", "hk_order_h", "hk_order_d", "ldts", "rsrc", F.coalesce("has_ws_data", F.lit(False)).alias("has_ws_data"),
        "allglieferadrid", "bestelldatum", "wunschdatum", "rabatt")


def order_customer_snapshot_view(wh: Warehouse) -> DataFrame:
    return wh.derived("order_customer_snapshot_view", lambda: _order_customer_snapshot_view(wh))


def _order_customer_snapshot_view(wh: Warehouse) -> DataFrame:
    snaps = wh.snapshots()
    ws = in_force(wh.table("order_customer_ws_effectivity"), snaps).select(
        "sdts", "order_bk", "customer_bk", F.col("rsrc").alias("rsrc_ws"), F.lit(None).cast("string").alias("rsrc_rs"))
    rs = in_force(wh.table("order_customer_rs_effectivity"), snaps).select(
        "sdts", "order_bk", "customer_bk", F.lit(None).cast("string").alias("rsrc_ws"), F.col("rsrc").alias("rsrc_rs"))
    both = ws.unionByName(rs)
    return both.groupBy("sdts", "order_bk", "customer_bk").agg(
        F.coalesce(F.min("rsrc_ws"), F.lit("")).alias("rsrc_ws"),
        F.coalesce(F.min("rsrc_rs"), F.lit("")).alias("rsrc_rs"),
    )


def delivery_snapshot(wh: Warehouse) -> DataFrame:
    ev = wh.table("delivery_event_link")
    return ev.join(F.broadcast(wh.snapshots().select("sdts")), F.col("ldts") <= F.col("sdts")).select(
        "sdts", "deliveryadress_bk", "deliveryservice_bk", "order_bk", "position_bk", "lieferdatum"
    )


def _as_of_rows(history: DataFrame, key: str, snapshots: DataFrame) -> DataFrame:
    """History rows valid at each snapshot: ``(sdts, history columns...)``."""
    found = snap.as_of(history, key, snapshots)
    return found.join(history, [key, "ldts"])


def delivery_adherence_snapshot(wh: Warehouse) -> DataFrame:
    return wh.derived("delivery_adherence_snapshot", lambda: _delivery_adherence_snapshot(wh))


def _delivery_adherence_snapshot(wh: Warehouse) -> DataFrame:
    nk = "category_deliveryadherence_nk"
    snaps = wh.snapshots()
    sat = _as_of_rows(wh.table("delivery_adherence_ref_sat"), nk, snaps)
    sts = _as_of_rows(wh.table("delivery_adherence_status"), nk, snaps).select(nk, "sdts", "cdc")
    v = sat.join(sts, [nk, "sdts"], "left").filter(F.col("cdc").isNull() | (F.col("cdc") != "D"))
    return v.select(
        "sdts", nk, dimension_key(F.col(nk), F.col("sdts")).alias("hk_category_deliveryadherence_d"),
        F.col("anzahl_tage_von").alias("cdm_count_days_from"),
        F.col("anzahl_tage_bis").alias("cdm_count_days_to"),
        F.col("bezeichnung").alias("cdm_name"),
    )


# ------------------------------------------------------------------ business rules
def _trimmed(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when((t != "") & (t != "(unknown)"), t)


def card_match_customer(wh: Warehouse, psv: DataFrame | None = None, csv: DataFrame | None = None,
                        ocsv: DataFrame | None = None) -> DataFrame:
    psv = psv if psv is not None else position_snapshot_view(wh)
    csv = csv if csv is not None else customer_snapshot_view(wh)
    ocsv = ocsv if ocsv is not None else order_customer_snapshot_view(wh)
    rs_cards = psv.filter("has_rs_data").select(
        "sdts",
        order_of_position(F.col("position_bk")).alias("order_bk"),
        _trimmed("kreditkarte_rs").alias("kk"), _trimmed("gueltigbis_rs").alias("gb"), _trimmed("kkfirma_rs").alias("kf"),
    )
    named = ocsv.filter(F.col("customer_bk").isNotNull()).select("sdts", "order_bk").distinct()
    anonymous = rs_cards.join(named, ["sdts", "order_bk"], "left_anti").filter(
        F.col("kk").isNotNull() & F.col("gb").isNotNull() & F.col("kf").isNotNull()
    ).distinct()
    cust = csv.select(
        "sdts", "customer_bk", _trimmed("kreditkarte").alias("kk"), _trimmed("gueltigbis").alias("gb"),
        _trimmed("kkfirma").alias("kf"),
    ).filter(F.col("kk").isNotNull() & F.col("gb").isNotNull() & F.col("kf").isNotNull())
    matched = anonymous.join(cust, ["sdts", "kk", "gb", "kf"])
    return matched.groupBy("sdts", "order_bk").agg(F.min("customer_bk").alias("customer_bk")).select(
        "sdts", "order_bk", "customer_bk", F.lit("br 1").alias("rsrc")
    )


def order_customer_bridge(wh: Warehouse) -> DataFrame:
    return wh.derived("order_customer_bridge", lambda: _order_customer_bridge(wh))


def _order_customer_bridge(wh: Warehouse) -> DataFrame:
    psv, csv, ocsv = position_snapshot_view(wh), customer_snapshot_view(wh), order_customer_snapshot_view(wh)
    live = csv.select("sdts", "customer_bk")
    recorded = ocsv.filter(F.col("customer_bk").isNotNull()).join(live, ["sdts", "customer_bk"], "left_semi").select(
        "sdts", "order_bk", "customer_bk",
        F.when(F.col("rsrc_ws") != "", F.col("rsrc_ws")).otherwise(F.col("rsrc_rs")).alias("rsrc"),
    )
    matches = card_match_customer(wh, psv, csv, ocsv).join(
        recorded.select("sdts", "order_bk"), ["sdts", "order_bk"], "left_anti")
    return recorded.unionByName(matches)


def partner_attribution(wh: Warehouse, bridge: DataFrame | None = None) -> DataFrame:
    snaps = wh.snapshots()
    bridge = bridge if bridge is not None else order_customer_bridge(wh)
    rs_orders = wh.table("order_rs_status").select("order_bk", F.col("ldts").alias("_first"))
    rs = in_force(wh.table("order_associationpartner_rs_effectivity"), snaps).filter(
        F.col("associationpartner_bk").isNotNull()
    ).select("sdts", "order_bk", "associationpartner_bk", F.lit("rs").alias("rsrc"))
    web_bridge = bridge.join(rs_orders, "order_bk", "left").filter(
        F.col("_first").isNull() | (F.col("_first") > F.col("sdts"))
    )
    membership = in_force(wh.table("customer_associationpartner_ws_effectivity"), snaps).filter(
        F.col("associationpartner_bk").isNotNull()
    ).select("sdts", "customer_bk", "associationpartner_bk")
    ws = web_bridge.join(membership, ["sdts", "customer_bk"]).select(
        "sdts", "order_bk", "associationpartner_bk", F.lit("ws").alias("rsrc"))
    return rs.unionByName(ws).dropDuplicates(["sdts", "order_bk", "associationpartner_bk"])


def _web_price(preis: Column) -> Column:
    text = F.regexp_replace(F.regexp_replace(preis, "[€\\s]", ""), ",", ".")
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), text.cast("decimal(31,12)"))


# A decimal holds 38 digits, so factors are multiplied in two parts, each exact by itself.
def _product(price: Column, amount: Column) -> Column:
    """``price`` (decimal(31,12)) times ``amount`` (decimal(18,0)), exact."""
    cents = (price % F.lit(1)).cast("decimal(13,12)")
    whole = (price - cents).cast("decimal(19,0)")
    return (whole * amount).cast("decimal(37,12)") + (cents * amount).cast("decimal(37,12)")


def _part_of(total: Column, share: Column) -> Column:
    """``total`` (decimal(38,12)) times ``share`` (decimal(17,14)), rounded half up once, to 12 places."""
    step = F.lit(Decimal(10**8))
    low = (total % step).cast("decimal(20,12)")
    high = ((total - low) / step).cast("decimal(19,0)")
    return (high * share * step).cast("decimal(37,12)") + (low * share).cast("decimal(37,12)")


def sales_line_measures(wh: Warehouse, psv: DataFrame | None = None) -> DataFrame:
    """Quantity, price, discount, gross sales and revenue of every line at every reporting snapshot.

    Roadshow lines take the roadshow's values, others the web shop's.  Prices have up to 19 digits before
    the point and 12 after it, quantities 18 digits, and amounts of money 25 before the point; a larger
    value is an error, never NULL.
    """
    psv = psv if psv is not None else position_snapshot_view(wh)
    orders = _as_of_rows(wh.table("order_ws_sat"), "hk_order_h", wh.snapshots()).select(
        "sdts", "order_bk", F.col("rabatt").alias("_order_rate"))
    lines = psv.withColumn("order_bk", order_of_position(F.col("position_bk"))).join(
        orders, ["sdts", "order_bk"], "left")
    src = F.when(F.col("has_rs_data"), "rs").when(F.col("has_ws_data"), "ws").otherwise("--")
    is_rs = src == "rs"
    amount = F.when(is_rs, F.col("menge_rs")).otherwise(F.col("menge"))
    price = F.when(is_rs, F.col("preis_rs").cast("decimal(31,12)")).otherwise(_web_price(F.col("preis")))
    rate = F.when(is_rs, F.col("rabatt_rs")).when(src == "ws", F.col("_order_rate")).cast("decimal(14,10)")
    out = lines.select("sdts", "position_bk", src.alias("ordersource"), amount.alias("amount"), price.alias("price"),
                       rate.alias("rate"))
    # Roadshow lines are discounted by the rate, and what is left by another 2 %.
    share = (
        F.when(F.col("ordersource") == "rs", (F.col("rate") * F.lit(Decimal("0.0098")) + F.lit(Decimal("0.02"))).cast("decimal(17,14)"))
        .when(F.col("ordersource") == "ws", (F.col("rate") * F.lit(Decimal("0.01"))).cast("decimal(17,14)"))
        .otherwise(F.lit(0).cast("decimal(17,14)"))
    )
    out = out.withColumns({"gross_profit": _product(F.col("price"), F.col("amount").cast("decimal(18,0)")), "share": share})
    left = (F.lit(1) - F.col("share")).cast("decimal(17,14)")
    no_source = F.col("ordersource") == "--"
    return out.select(
        "sdts", "position_bk", "ordersource", F.col("amount").cast("decimal(38,0)").alias("amount"),
        F.col("price").cast("decimal(38,12)").alias("price"), F.col("rate").cast("decimal(38,12)").alias("rate"),
        F.col("gross_profit").cast("decimal(38,12)").alias("gross_profit"),
        F.when(no_source, F.lit(0)).otherwise(_part_of(F.col("gross_profit"), F.col("share"))).cast("decimal(38,12)").alias("discount"),
        _part_of(F.col("gross_profit"), left).cast("decimal(38,12)").alias("revenue"),
    )


def dim_delivery_adherence(wh: Warehouse, das: DataFrame | None = None) -> DataFrame:
    das = das if das is not None else delivery_adherence_snapshot(wh)
    order = F.lit(UNLISTED_BAND_ORDER)
    for label, pos in reversed(list(BAND_SORT_ORDER.items())):
        order = F.when(F.col("category_deliveryadherence_nk") == label, F.lit(pos)).otherwise(order)
    return das.select(
        "sdts", "hk_category_deliveryadherence_d",
        F.col("category_deliveryadherence_nk").alias("rating"), F.col("cdm_name").alias("name"),
        F.col("cdm_count_days_from").alias("number_of_days_from"),
        F.col("cdm_count_days_to").alias("number_of_days_till"),
        F.trim("cdm_count_days_from").try_cast("decimal(38,0)").alias("number_of_days_from_num"),
        F.trim("cdm_count_days_to").try_cast("decimal(38,0)").alias("number_of_days_till_num"),
        order.cast("int").alias("sort_order"),
    )


def sales_line_status(wh: Warehouse, measures: DataFrame | None = None, psv: DataFrame | None = None,
                      bands: DataFrame | None = None) -> DataFrame:
    psv = psv if psv is not None else position_snapshot_view(wh)
    measures = measures if measures is not None else sales_line_measures(wh, psv)
    bands = bands if bands is not None else dim_delivery_adherence(wh)
    snaps = wh.snapshots()
    orders = _as_of_rows(wh.table("order_ws_sat"), "hk_order_h", snaps).select(
        "sdts", "order_bk", "bestelldatum", "wunschdatum")
    shipped = delivery_snapshot(wh).groupBy("sdts", "position_bk").agg(F.max("lieferdatum").alias("delivery_date"))
    kauf = psv.select("sdts", "position_bk", "kaufdatum_rs")
    lines = (
        measures.select("sdts", "position_bk", "ordersource")
        .withColumn("order_bk", order_of_position(F.col("position_bk")))
        .join(kauf, ["sdts", "position_bk"], "left")
        .join(orders, ["sdts", "order_bk"], "left")
        .join(shipped, ["sdts", "position_bk"], "left")
    )
    is_rs = F.col("ordersource") == "rs"
    lines = lines.select(
        "sdts", "position_bk", "order_bk", "ordersource",
        F.when(is_rs, F.col("kaufdatum_rs")).otherwise(F.col("bestelldatum")).alias("sales_date"),
        F.when(is_rs, F.col("kaufdatum_rs")).otherwise(F.col("wunschdatum")).alias("requested_date"),
        F.when(is_rs, F.col("kaufdatum_rs")).otherwise(F.col("delivery_date")).alias("delivery_date"),
    )
    per_order = lines.filter(~is_rs).groupBy("sdts", "order_bk").agg(
        F.max(F.when(F.col("delivery_date").isNull(), 1).otherwise(0)).alias("_open"),
        F.max("delivery_date").alias("_latest"),
    )
    lines = lines.join(per_order, ["sdts", "order_bk"], "left")
    openorder = F.when(is_rs, F.lit(0)).otherwise(F.coalesce(F.col("_open"), F.lit(0)))
    days = F.when(is_rs, F.lit(None)).otherwise(F.datediff(F.col("_latest"), F.col("requested_date")))
    lines = lines.withColumns({"openorder": openorder.cast("int"), "days_late": days.cast("int")})
    b = bands.select("sdts", "rating", "number_of_days_from", "number_of_days_from_num", "number_of_days_till_num",
                     "sort_order")
    ranged = lines.filter(~is_rs & (F.col("openorder") == 0) & F.col("days_late").isNotNull()).join(
        F.broadcast(b),
        ["sdts"],
    ).filter(
        (F.col("number_of_days_from_num") <= F.col("days_late")) & (F.col("days_late") < F.col("number_of_days_till_num"))
    ).groupBy("sdts", "position_bk").agg(F.min(F.struct("sort_order", "rating")).alias("_b"))
    rs_band = b.filter(F.trim("number_of_days_from") == "zzz").groupBy("sdts").agg(
        F.min(F.struct("sort_order", "rating")).alias("_z"))
    out = lines.join(ranged, ["sdts", "position_bk"], "left").join(F.broadcast(rs_band), "sdts", "left")
    rating = F.when(is_rs, F.col("_z.rating")).otherwise(F.col("_b.rating"))
    return out.select("sdts", "position_bk", "sales_date", "requested_date", "delivery_date", "openorder",
                      "days_late", rating.alias("rating"))


def sales_lines(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Measures and status of every line at every reporting snapshot (stored once per run)."""
    m = wh.derived("sales_line_measures", lambda: sales_line_measures(wh))
    s = wh.derived("sales_line_status", lambda: sales_line_status(wh, m))
    return m, s


# ------------------------------------------------------------------ dimensions
def dim_customer(wh: Warehouse, csv: DataFrame | None = None) -> DataFrame:
    csv = csv if csv is not None else customer_snapshot_view(wh)
    return snap.restrict_to_snapshots(csv, wh.snapshots()).filter(F.col("customer_bk").isNotNull()).select(
        "sdts", "hk_customer_d", "customer_bk", "vorname", "name", "geschlecht", "geburtsdatum", "telefon", "mobil",
        "email", "kreditkarte", "gueltigbis", "kkfirma",
    )


def dim_product(wh: Warehouse) -> DataFrame:
    return wh.derived("dim_product", lambda: _dim_product(wh))


def _dim_product(wh: Warehouse) -> DataFrame:
    pit = wh.table("product_pit")
    sat = wh.table("product_ws_sat").withColumnRenamed("ldts", "ldts_product_ws_s").drop("product_bk", "rsrc")
    sts = wh.table("product_ws_status").select("hk_product_h", F.col("ldts").alias("ldts_product_ws_sts"), "cdc")
    v = pit.join(sat, ["hk_product_h", "ldts_product_ws_s"], "left").join(
        sts, ["hk_product_h", "ldts_product_ws_sts"], "left").filter(F.col("cdc").isNull() | (F.col("cdc") != "D"))
    return v.select("sdts", F.col("hk_product_d"), "hk_product_h", "product_bk", "bezeichnung", "umfang", "typ",
                    "preis", "pflanzort", "pflanzabstand")


def dim_product_type(wh: Warehouse) -> DataFrame:
    return wh.table("product_type_ref_sat").select("product_type_nk", "ldts", "rsrc", "bezeichnung")


def dim_associationpartner(wh: Warehouse) -> DataFrame:
    return wh.derived("dim_associationpartner", lambda: _dim_associationpartner(wh))


def _dim_associationpartner(wh: Warehouse) -> DataFrame:
    snaps = wh.snapshots()
    hub = wh.table("associationpartner_hub")
    base = hub.join(F.broadcast(snaps.select("sdts")), F.col("ldts") <= F.col("sdts")).select(
        "sdts", "associationpartner_bk", "hk_associationpartner_h")
    sts = _as_of_rows(wh.table("associationpartner_ws_status"), "hk_associationpartner_h", snaps).select(
        "hk_associationpartner_h", "sdts", "cdc")
    v = base.join(sts, ["hk_associationpartner_h", "sdts"], "left").filter(F.col("cdc").isNull() | (F.col("cdc") != "D"))
    return v.select("sdts", dimension_key(F.col("associationpartner_bk"), F.col("sdts")).alias("hk_associationpartner_d"),
                    "associationpartner_bk")


def dim_productcategory(wh: Warehouse) -> DataFrame:
    return wh.derived("dim_productcategory", lambda: _dim_productcategory(wh))


def _dim_productcategory(wh: Warehouse) -> DataFrame:
    snaps = wh.snapshots()
    names = _as_of_rows(wh.table("productcategory_ws_sat"), "hk_productcategory_h", snaps).select(
        "sdts", F.col("productcategory_bk").alias("bk"), "name")
    links = wh.table("productcategory_hierarchy_link").select("productcategory_bk", "parent_bk", "ldts")
    parent = links.join(F.broadcast(snaps.select("sdts")), F.col("ldts") <= F.col("sdts")).groupBy(
        "sdts", "productcategory_bk").agg(F.max_by("parent_bk", F.struct("ldts", "parent_bk")).alias("parent_bk"))
    lvl3 = names.join(parent.withColumnRenamed("productcategory_bk", "bk"), ["sdts", "bk"]).select(
        "sdts", F.col("bk").alias("id_level3"), F.col("name").alias("name_level3"), F.col("parent_bk").alias("id_level2"))
    lvl2 = names.join(parent.withColumnRenamed("productcategory_bk", "bk"), ["sdts", "bk"]).select(
        "sdts", F.col("bk").alias("id_level2"), F.col("name").alias("name_level2"), F.col("parent_bk").alias("id_level1"))
    lvl1 = names.select("sdts", F.col("bk").alias("id_level1"), F.col("name").alias("name_level1"))
    flat = lvl3.join(lvl2, ["sdts", "id_level2"]).join(lvl1, ["sdts", "id_level1"])
    return flat.select("sdts", dimension_key(F.col("id_level3"), F.col("sdts")).alias("hk_productcategory_d"),
                       "id_level3", "name_level3", "id_level2", "name_level2", "id_level1", "name_level1")


# ------------------------------------------------------------------ facts and reports
def sales_kpis(wh: Warehouse, measures: DataFrame | None = None) -> DataFrame:
    measures = measures if measures is not None else sales_line_measures(wh)
    hubs = wh.table("order_hub").select("order_bk")
    lines = measures.withColumn("order_bk", order_of_position(F.col("position_bk"))).join(hubs, "order_bk", "left_semi")
    return lines.groupBy("ordersource", F.to_date("sdts").alias("reporting_date")).agg(
        F.round(F.sum("gross_profit"), 0).cast("decimal(38,0)").alias("gross_profit"),
        F.round(F.sum("revenue"), 0).cast("decimal(38,0)").alias("revenue"),
    )


def check_sales_totals(kpis: DataFrame, expected: DataFrame) -> DataFrame:
    """Groups whose rounded totals differ from the expectations; a missing side counts as 0."""
    e = expected.select("ordersource", "reporting_date", F.col("gross_profit").alias("expected_gross_profit"),
                        F.col("revenue").alias("expected_revenue"))
    j = kpis.join(e, ["ordersource", "reporting_date"], "full")
    zero = F.lit(0).cast("decimal(38,0)")
    out = j.select(
        "ordersource", "reporting_date",
        F.coalesce("gross_profit", zero).cast("decimal(38,0)").alias("gross_profit"),
        F.coalesce("revenue", zero).cast("decimal(38,0)").alias("revenue"),
        F.coalesce("expected_gross_profit", zero).cast("decimal(38,0)").alias("expected_gross_profit"),
        F.coalesce("expected_revenue", zero).cast("decimal(38,0)").alias("expected_revenue"),
    )
    return out.filter(
        (F.col("gross_profit") != F.col("expected_gross_profit")) | (F.col("revenue") != F.col("expected_revenue"))
    ).orderBy("ordersource", "reporting_date")


def products_of_lines(wh: Warehouse, measures: DataFrame) -> DataFrame:
    """``product_bk`` of every line at every snapshot: a roadshow line's key names it, a web line's link does."""
    linked = in_force(wh.table("position_product_ws_effectivity"), wh.snapshots()).filter(
        F.col("product_bk").isNotNull()).groupBy("sdts", "position_bk").agg(F.max("product_bk").alias("_linked"))
    named = F.regexp_extract(F.col("position_bk"), r"_([^_]*)$", 1)
    return measures.join(linked, ["sdts", "position_bk"], "left").withColumn(
        "product_bk", F.when(F.col("ordersource") == "rs", named).otherwise(F.col("_linked"))).drop("_linked")


def revenue_by_product(wh: Warehouse, measures: DataFrame | None = None) -> DataFrame:
    measures = measures if measures is not None else sales_line_measures(wh)
    return products_of_lines(wh, measures).filter(F.col("product_bk").isNotNull()).groupBy(
        F.to_date("sdts").alias("reporting_date"), "product_bk").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("gross_profit").cast("decimal(38,12)").alias("gross_profit"),
        F.sum("revenue").cast("decimal(38,12)").alias("revenue"),
    )


def top_products(by_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best products by revenue per reporting date (a top-k report)."""
    w = Window.partitionBy("reporting_date").orderBy(F.col("revenue").desc(), F.col("product_bk").asc())
    ranked = by_product.filter(F.col("revenue").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("reporting_date", F.col("rank").cast("int"), "product_bk", "revenue")


def punctuality_distribution(measures: DataFrame, status: DataFrame) -> DataFrame:
    lines = measures.filter(F.col("ordersource") == "ws").select("sdts", "position_bk").join(
        status.select("sdts", "position_bk", "rating"), ["sdts", "position_bk"])
    return lines.groupBy(F.to_date("sdts").alias("reporting_date"), "rating").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct(order_of_position(F.col("position_bk"))).alias("n_orders"),
    )


def open_order_backlog(measures: DataFrame, status: DataFrame) -> DataFrame:
    lines = measures.select("sdts", "position_bk", "gross_profit").join(
        status.filter(F.col("openorder") == 1).select("sdts", "position_bk"), ["sdts", "position_bk"])
    return lines.groupBy(F.to_date("sdts").alias("reporting_date")).agg(
        F.countDistinct(order_of_position(F.col("position_bk"))).alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("gross_profit").cast("decimal(38,12)").alias("gross_value"),
    )


def fact_sales(wh: Warehouse) -> DataFrame:
    return wh.derived("fact_sales", lambda: _fact_sales(wh))


def _fact_sales(wh: Warehouse) -> DataFrame:
    """The sales fact: every live line of a live order at every reporting snapshot.

    Measures and dates come from the line rules; the dimension keys point at the dimension rows valid
    at the snapshot and are the unknown key where there is none.  If an order has several customers or
    partner clubs at a snapshot, the lowest key counts.  The address is the one shipped to, of several
    shipments the last (lowest key on one day); an unshipped line has none.

    Customer and club are looked up per order, category and type per product, so the lines themselves
    are only joined on their own key, their order and their product.
    """
    snaps, line, order, product = wh.snapshots(), ["sdts", "position_bk"], ["sdts", "order_bk"], ["sdts", "product_bk"]
    measures, status = sales_lines(wh)
    bridge = order_customer_bridge(wh)
    customers = bridge.groupBy(*order).agg(F.min("customer_bk").alias("customer_bk")).join(
        customer_snapshot_view(wh).select("sdts", "customer_bk", "hk_customer_d"), ["sdts", "customer_bk"], "left")
    clubs = wh.derived("partner_attribution", lambda: partner_attribution(wh, bridge)).groupBy(*order).agg(
        F.min("associationpartner_bk").alias("associationpartner_bk")).join(
        dim_associationpartner(wh), ["sdts", "associationpartner_bk"], "left")
    orders = order_snapshot_view(wh).select(*order, "hk_order_h").join(customers, order, "left").join(clubs, order, "left")

    category = in_force(wh.table("product_productcategory_ws_effectivity"), snaps).filter(
        F.col("productcategory_bk").isNotNull()).groupBy(*product).agg(F.max("productcategory_bk").alias("id_level3"))
    types = wh.table("product_type_ref_hub").select(F.col("product_type_nk").alias("known_type")).distinct()
    products = (
        dim_product(wh).select(*product, "hk_product_d", F.col("typ").cast("string").alias("typ"))
        .join(category, product, "full")
        .join(dim_productcategory(wh).select("sdts", "id_level3", "hk_productcategory_d"), ["sdts", "id_level3"], "left")
        .join(types, F.col("typ") == F.col("known_type"), "left")
    )
    shipped = delivery_snapshot(wh).groupBy(*line).agg(F.min(F.struct(
        -F.unix_date("lieferdatum"), "deliveryadress_bk")).alias("last")).select(*line, "last.deliveryadress_bk")
    bands = dim_delivery_adherence(wh).select("sdts", "rating", "hk_category_deliveryadherence_d")
    lines = (
        products_of_lines(wh, measures).join(status, line)
        .join(position_snapshot_view(wh).select(*line, "hk_position_h"), line).join(shipped, line, "left")
        .withColumn("order_bk", order_of_position(F.col("position_bk")))
        .join(orders, order).join(products, product, "left").join(F.broadcast(bands), ["sdts", "rating"], "left")
    )

    def known(key: Column | str, name: str) -> Column:
        return F.coalesce(key, F.lit(UNKNOWN_KEY)).alias(name)

    return lines.select(
        F.col("sdts").alias("reporting_date"), "hk_order_h", "hk_position_h",
        known("hk_product_d", "hk_product_d"), known("hk_productcategory_d", "hk_productcategory_d"),
        known(hub_hash(F.col("customer_bk")), "hk_customer_h"), known("hk_customer_d", "hk_customer_d"),
        known(hub_hash(F.col("deliveryadress_bk")), "hk_deliveryadress_h"),
        known("hk_associationpartner_d", "hk_associationpartner_d"),
        known("hk_category_deliveryadherence_d", "hk_category_deliveryadherence_d"), known("known_type", "product_type_nk"),
        "order_bk", "position_bk", "ordersource", "amount", "price", "discount", "gross_profit", "revenue",
        "sales_date", "requested_date", "delivery_date", "openorder",
    )


def revenue_changes(fact: DataFrame, snapshots: DataFrame) -> DataFrame:
    """How revenue moved from each reporting date to the next: lines that are new, gone or changed, per source.

    Each line is counted for its own date as later and for the next date as earlier, so both meet in one grouping.
    """
    line = ["reporting_date", "ordersource", "position_bk"]
    dates = snapshots.select(F.to_date("sdts").alias("reporting_date")).distinct()
    following = dates.withColumn("next", F.lead("reporting_date").over(Window.orderBy("reporting_date"))).where("next is not null")
    rows = fact.select(F.to_date("reporting_date").alias("reporting_date"), "ordersource", "position_bk", "revenue")
    later = rows.select(*line, F.struct("revenue").alias("later"))
    earlier = rows.join(F.broadcast(following), "reporting_date").select(
        F.col("next").alias("reporting_date"), "ordersource", "position_bk", F.struct("revenue").alias("earlier"))
    both = later.unionByName(earlier, allowMissingColumns=True).groupBy(*line).agg(
        F.max("later").alias("later"), F.max("earlier").alias("earlier"))
    change = F.when(F.col("earlier").isNull(), "new").when(F.col("later").isNull(), "gone").when(
        ~F.col("earlier.revenue").eqNullSafe(F.col("later.revenue")), "changed")
    zero = F.lit(0).cast("decimal(38,12)")
    difference = F.sum(F.coalesce("later.revenue", zero)) - F.sum(F.coalesce("earlier.revenue", zero))
    return both.withColumn("change", change).where("change is not null").groupBy("reporting_date", "ordersource", "change").agg(
        F.count("*").alias("n_lines"), difference.cast("decimal(38,12)").alias("revenue_change"))


def sales_dashboard(wh: Warehouse) -> DataFrame:
    """Figures of the sales fact by date, source, club, main category, product type and punctuality."""
    types = wh.table("product_type_ref_sat").groupBy("product_type_nk").agg(F.max_by("bezeichnung", "ldts").alias("product_type"))
    rows = (
        fact_sales(wh)
        .join(dim_associationpartner(wh).select("hk_associationpartner_d", "associationpartner_bk"), "hk_associationpartner_d", "left")
        .join(dim_productcategory(wh).select("hk_productcategory_d", "id_level1", "name_level1"), "hk_productcategory_d", "left")
        .join(types.withColumnRenamed("product_type_nk", "known_type"), F.col("product_type_nk") == F.col("known_type"), "left")
        .join(dim_delivery_adherence(wh).select("hk_category_deliveryadherence_d", "rating"), "hk_category_deliveryadherence_d", "left")
    )
    groups = ["ordersource", "associationpartner_bk", "id_level1", "name_level1", "product_type_nk", "product_type", "rating"]
    sums = [F.sum(c).cast("decimal(38,12)").alias(c) for c in ("gross_profit", "discount", "revenue")]
    return rows.drop("product_type_nk").withColumnRenamed("known_type", "product_type_nk").groupBy(
        F.to_date("reporting_date").alias("reporting_date"), *groups).agg(
        F.count("*").alias("n_lines"), F.countDistinct("order_bk").alias("n_orders"),
        F.countDistinct(F.when(F.col("hk_customer_h") != UNKNOWN_KEY, F.col("hk_customer_h"))).alias("n_customers"), *sums)


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products in one order per snapshot, with how much likelier they are than by chance (``lift``).

    ``lines`` have ``sdts``, ``position_bk`` and ``product_bk``.  Orders hold few products, so pairs are
    made inside each order and counted before they are shuffled.
    """
    orders = lines.where("product_bk is not null").groupBy(
        F.to_date("sdts").alias("reporting_date"), order_of_position(F.col("position_bk")).alias("order_bk")).agg(
        F.array_sort(F.collect_set("product_bk")).alias("products"))
    totals = orders.groupBy("reporting_date").agg(F.count("*").alias("_all"))
    single = orders.select("reporting_date", F.explode("products").alias("product")).groupBy("reporting_date", "product").agg(
        F.count("*").alias("n"))
    pairs = orders.select("reporting_date", "products", F.posexplode("products").alias("at", "product_a")).select(
        "reporting_date", "product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    counted = pairs.groupBy("reporting_date", "product_a", "product_b").agg(F.count("*").alias("n_orders"))
    for side in "ab":
        counted = counted.join(single.select("reporting_date", F.col("product").alias(f"product_{side}"),
                                             F.col("n").alias(f"n_orders_{side}")), ["reporting_date", f"product_{side}"])
    return counted.join(F.broadcast(totals), "reporting_date").select(
        "reporting_date", "product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b",
        (F.col("n_orders") * F.col("_all").cast("double") / (F.col("n_orders_a") * F.col("n_orders_b"))).alias("lift"))


def fact_error(wh: Warehouse) -> DataFrame:
    """Rejected delivery rows with source system, error category, row number, messages and raw row."""
    from vaultline.plans.feeds import FEEDS

    label = {"webshop": "WebShop", "roadshow": "RoadShow", "misc": "Misc"}
    rows = None
    for spec in FEEDS:
        r = wh.load(spec.table_name).filter(~F.col("is_check_ok")).select(
            "rsrc", "row_number", "is_dub_check_ok", "is_key_check_ok", "chk_all_msg", "raw_data",
            F.lit(label[spec.system]).alias("source_system"))
        rows = r if rows is None else rows.unionByName(r)
    etype = (
        F.when(~F.col("is_key_check_ok") & ~F.col("is_dub_check_ok"), "Key-Error/Duplicate")
        .when(~F.col("is_dub_check_ok"), "Duplicate")
        .when(~F.col("is_key_check_ok"), "Key-Error")
        .otherwise("Type-Error")
    )
    return rows.select("rsrc", etype.alias("error_type"), F.col("row_number").alias("error_row_number"),
                       "source_system", "chk_all_msg", F.col("raw_data").alias("error_raw"))


def rejects_by_feed(errors: DataFrame) -> DataFrame:
    return errors.groupBy("source_system", "rsrc", "error_type").agg(F.count(F.lit(1)).alias("n_rows"))

"""Raw vault model of the retail warehouse: which feed columns feed which hub,
link, satellite, status and effectivity table.

Load tables are named ``load_<system>_<entity>``; sources of a hub are listed
in tie-break order (an earlier source wins when two arrive at the same time).
"""

from __future__ import annotations

from dataclasses import dataclass

from vaultline.operators.vault import Role

RS = "load_roadshow_bestellung"
WS_ORDER = "load_webshop_bestellung"
WS_CUSTOMER = "load_webshop_kunde"
WS_ADDRESS = "load_webshop_lieferadresse"
WS_PARTNER = "load_webshop_vereinspartner"
WS_RESIDENCE = "load_webshop_wohnort"
WS_SHIPMENT = "load_webshop_lieferung"
WS_POSITION = "load_webshop_position"
WS_PRODUCT = "load_webshop_produkt"
WS_CATEGORY = "load_webshop_produktkategorie"
WS_TYPE = "load_webshop_ref_produkt_typ"
WS_CARRIER = "load_webshop_lieferdienst"
MISC_BANDS = "load_misc_kategorie_termintreue"


@dataclass(frozen=True)
class HubDef:
    hk: str
    bk: str
    sources: tuple  # ((load table, key columns), ...)


HUBS = {
    "customer_hub": HubDef("hk_customer_h", "customer_bk", (
        (RS, ("kundeid",)), (WS_ORDER, ("kundeid",)), (WS_CUSTOMER, ("kundeid",)), (WS_ADDRESS, ("kundeid",)),
        (WS_PARTNER, ("kundeidverein",)), (WS_RESIDENCE, ("kundeid",)))),
    "associationpartner_hub": HubDef("hk_associationpartner_h", "associationpartner_bk", (
        (RS, ("vereinspartnerid",)), (WS_CUSTOMER, ("vereinspartnerid",)), (WS_PARTNER, ("vereinspartnerid",)))),
    "order_hub": HubDef("hk_order_h", "order_bk", (
        (RS, ("bestellungid",)), (WS_ORDER, ("bestellungid",)), (WS_SHIPMENT, ("bestellungid",)),
        (WS_POSITION, ("bestellungid",)))),
    "position_hub": HubDef("hk_position_h", "position_bk", (
        (RS, ("bestellungid", "produktid")), (WS_SHIPMENT, ("bestellungid", "posid")),
        (WS_POSITION, ("bestellungid", "posid")))),
    "product_hub": HubDef("hk_product_h", "product_bk", (
        (RS, ("produktid",)), (WS_POSITION, ("produktid",)), (WS_PRODUCT, ("produktid",)))),
    "productcategory_hub": HubDef("hk_productcategory_h", "productcategory_bk", (
        (WS_PRODUCT, ("katid",)), (WS_CATEGORY, ("katid",)), (WS_CATEGORY, ("oberkatid",)))),
    "deliveryadress_hub": HubDef("hk_deliveryadress_h", "deliveryadress_bk", (
        (WS_ADDRESS, ("lieferadrid",)), (WS_SHIPMENT, ("lieferadrid",)))),
    "deliveryservice_hub": HubDef("hk_deliveryservice_h", "deliveryservice_bk", (
        (WS_CARRIER, ("lieferdienstid",)), (WS_SHIPMENT, ("lieferdienstid",)))),
}

R_ORDER = Role("order", "hk_order_h", "order_bk")
R_CUSTOMER = Role("customer", "hk_customer_h", "customer_bk")
R_PARTNER = Role("associationpartner", "hk_associationpartner_h", "associationpartner_bk")
R_POSITION = Role("position", "hk_position_h", "position_bk", 2)
R_PRODUCT = Role("product", "hk_product_h", "product_bk")
R_CATEGORY = Role("productcategory", "hk_productcategory_h", "productcategory_bk")
R_PARENT = Role("parent", "hk_parent_h", "parent_bk")
R_ADDRESS = Role("deliveryadress", "hk_deliveryadress_h", "deliveryadress_bk")
R_CARRIER = Role("deliveryservice", "hk_deliveryservice_h", "deliveryservice_bk")


@dataclass(frozen=True)
class LinkDef:
    hk: str
    roles: tuple  # Role, in hash order
    required: str
    sources: tuple  # ((load table, {role: key columns}), ...)


LINKS = {
    "order_customer_link": LinkDef("hk_order_customer_l", (R_ORDER, R_CUSTOMER), "order", (
        (RS, {"order": ("bestellungid",), "customer": ("kundeid",)}),
        (WS_ORDER, {"order": ("bestellungid",), "customer": ("kundeid",)}))),
    "order_associationpartner_link": LinkDef("hk_order_associationpartner_l", (R_ORDER, R_PARTNER), "order", (
        (RS, {"order": ("bestellungid",), "associationpartner": ("vereinspartnerid",)}),)),
    "order_position_link": LinkDef("hk_order_position_l", (R_POSITION, R_ORDER), "position", (
        (RS, {"position": ("bestellungid", "produktid"), "order": ("bestellungid",)}),
        (WS_SHIPMENT, {"position": ("bestellungid", "posid"), "order": ("bestellungid",)}),
        (WS_POSITION, {"position": ("bestellungid", "posid"), "order": ("bestellungid",)}))),
    "position_product_link": LinkDef("hk_position_product_l", (R_PRODUCT, R_POSITION), "position", (
        (RS, {"product": ("produktid",), "position": ("bestellungid", "produktid")}),
        (WS_POSITION, {"product": ("produktid",), "position": ("bestellungid", "posid")}))),
    "product_productcategory_link": LinkDef("hk_product_productcategory_l", (R_CATEGORY, R_PRODUCT), "product", (
        (WS_PRODUCT, {"productcategory": ("katid",), "product": ("produktid",)}),)),
    "productcategory_hierarchy_link": LinkDef("hk_productcategory_hierarchy_l", (R_PARENT, R_CATEGORY),
                                              "productcategory", (
        (WS_CATEGORY, {"parent": ("oberkatid",), "productcategory": ("katid",)}),)),
    "customer_associationpartner_link": LinkDef("hk_customer_associationpartner_l", (R_CUSTOMER, R_PARTNER),
                                                "customer", (
        (WS_CUSTOMER, {"customer": ("kundeid",), "associationpartner": ("vereinspartnerid",)}),)),
    "associationpartner_customer_link": LinkDef("hk_associationpartner_customer_l", (R_CUSTOMER, R_PARTNER),
                                                "associationpartner", (
        (WS_PARTNER, {"customer": ("kundeidverein",), "associationpartner": ("vereinspartnerid",)}),)),
    "deliveryadress_customer_link": LinkDef("hk_deliveryadress_customer_l", (R_ADDRESS, R_CUSTOMER),
                                            "deliveryadress", (
        (WS_ADDRESS, {"deliveryadress": ("lieferadrid",), "customer": ("kundeid",)}),)),
}

DELIVERY_EVENT = dict(
    source=WS_SHIPMENT,
    hk="hk_delivery_l",
    roles=(R_ORDER, R_POSITION, R_ADDRESS, R_CARRIER),
    keys={"order": ("bestellungid",), "position": ("bestellungid", "posid"), "deliveryadress": ("lieferadrid",),
          "deliveryservice": ("lieferdienstid",)},
    payload=("lieferdatum",),
)


@dataclass(frozen=True)
class SatDef:
    source: str
    hub: str  # hub table name, for hk / bk names
    key: tuple
    hd: str
    payload: tuple


SATELLITES = {
    "customer_ws_sat": SatDef(WS_CUSTOMER, "customer_hub", ("kundeid",), "hd_customer_ws_s", (
        "email", "geburtsdatum", "geschlecht", "gueltigbis", "kkfirma", "kreditkarte", "mobil", "name", "telefon",
        "vorname")),
    "associationpartner_ws_sat": SatDef(WS_PARTNER, "associationpartner_hub", ("vereinspartnerid",),
                                        "hd_associationpartner_ws_s", ("kundeidverein", "rabatt1", "rabatt2", "rabatt3")),
    "order_ws_sat": SatDef(WS_ORDER, "order_hub", ("bestellungid",), "hd_order_ws_s", (
        "allglieferadrid", "bestelldatum", "rabatt", "wunschdatum")),
    "position_ws_sat": SatDef(WS_POSITION, "position_hub", ("bestellungid", "posid"), "hd_position_ws_s", (
        "bestellungid", "menge", "posid", "preis", "spezlieferadrid")),
    "position_rs_sat": SatDef(RS, "position_hub", ("bestellungid", "produktid"), "hd_position_rs_s", (
        "bestellungid", "gueltigbis", "kaufdatum", "kkfirma", "kreditkarte", "menge", "preis", "produktid", "rabatt")),
    "product_ws_sat": SatDef(WS_PRODUCT, "product_hub", ("produktid",), "hd_product_ws_s", (
        "bezeichnung", "pflanzabstand", "pflanzort", "preis", "typ", "umfang")),
    "productcategory_ws_sat": SatDef(WS_CATEGORY, "productcategory_hub", ("katid",), "hd_productcategory_ws_s",
                                     ("name",)),
    "deliveryadress_ws_sat": SatDef(WS_ADDRESS, "deliveryadress_hub", ("lieferadrid",), "hd_deliveryadress_ws_s", (
        "adresszusatz", "hausnummer", "land", "ort", "plz", "strasse")),
    "deliveryservice_ws_sat": SatDef(WS_CARRIER, "deliveryservice_hub", ("lieferdienstid",),
                                     "hd_deliveryservice_ws_s", (
        "email", "fax", "hausnummer", "land", "name", "ort", "plz", "strasse", "telefon")),
}

REF_HUBS = {
    "product_type_ref_hub": (WS_TYPE, "typ", "product_type_nk"),
    "delivery_adherence_ref_hub": (MISC_BANDS, "bewertung", "category_deliveryadherence_nk"),
}
REF_SATS = {
    "product_type_ref_sat": (WS_TYPE, "typ", "product_type_nk", "hd_product_type_ref_s", ("bezeichnung",)),
    "delivery_adherence_ref_sat": (MISC_BANDS, "bewertung", "category_deliveryadherence_nk",
                                   "hd_delivery_adherence_ref_s", ("anzahl_tage_von", "anzahl_tage_bis", "bezeichnung")),
}

MA_SATELLITES = {
    "customer_residence_ma_sat": SatDef(WS_RESIDENCE, "customer_hub", ("kundeid",), "hd_customer_ws_la_ms", (
        "von", "bis", "strasse", "hausnummer", "adresszusatz", "plz", "ort", "land")),
}

# Full-extract status of a hub key: (source, hub table, key columns).
STATUS_FULL = {
    "customer_ws_status": (WS_CUSTOMER, "customer_hub", ("kundeid",)),
    "associationpartner_ws_status": (WS_PARTNER, "associationpartner_hub", ("vereinspartnerid",)),
    "order_ws_status": (WS_ORDER, "order_hub", ("bestellungid",)),
    "position_ws_status": (WS_POSITION, "position_hub", ("bestellungid", "posid")),
    "product_ws_status": (WS_PRODUCT, "product_hub", ("produktid",)),
    "deliveryservice_ws_status": (WS_CARRIER, "deliveryservice_hub", ("lieferdienstid",)),
}
STATUS_PARTIAL = {
    "order_rs_status": (RS, "order_hub", ("bestellungid",)),
    "position_rs_status": (RS, "position_hub", ("bestellungid", "produktid")),
}
TRACKING = {
    "order_rs_tracking": (RS, "order_hub", ("bestellungid",)),
}


@dataclass(frozen=True)
class PairDef:
    """A relationship in one source: which columns hold each role's key, and which role must be there.

    ``driver`` is that role.  For intervals it also drives: its next partner ends the one before.
    ``events`` names the table of the pair's appearances and departures, for full extracts.
    """

    source: str
    link: str  # link table name, for the link hash name and role order
    keys: dict  # role -> key columns in the source
    driver: str
    other: str
    events: str | None = None


def _pair(source: str, link: str, driver: str, other: str, events: str | None = None) -> PairDef:
    return PairDef(source, link, dict(LINKS[link].sources)[source], driver, other, events)


# Status of a relationship (link key) in full extracts.
PAIR_STATUS_FULL = {
    "order_position_ws_status": _pair(WS_POSITION, "order_position_link", "position", "order"),
    "order_customer_ws_status": _pair(WS_ORDER, "order_customer_link", "order", "customer"),
    "position_product_ws_status": _pair(WS_POSITION, "position_product_link", "position", "product"),
    "product_productcategory_ws_status": _pair(WS_PRODUCT, "product_productcategory_link", "product", "productcategory"),
    "productcategory_hierarchy_ws_status": _pair(WS_CATEGORY, "productcategory_hierarchy_link", "productcategory", "parent"),
    "customer_associationpartner_ws_status": _pair(WS_CUSTOMER, "customer_associationpartner_link", "customer", "associationpartner"),
    "associationpartner_customer_ws_status": _pair(WS_PARTNER, "associationpartner_customer_link", "associationpartner", "customer"),
    "deliveryadress_customer_ws_status": _pair(WS_ADDRESS, "deliveryadress_customer_link", "deliveryadress", "customer"),
    # The customer drives the intervals of this link, so only pairs with a customer count for them.
    "customer_deliveryadress_ws_events": _pair(WS_ADDRESS, "deliveryadress_customer_link", "customer", "deliveryadress"),
}
# First sighting of a relationship in the roadshow's delta feed.
PAIR_STATUS_PARTIAL = {
    "order_customer_rs_status": _pair(RS, "order_customer_link", "order", "customer"),
    "order_associationpartner_rs_status": _pair(RS, "order_associationpartner_link", "order", "associationpartner"),
    "order_position_rs_status": _pair(RS, "order_position_link", "position", "order"),
    "position_product_rs_status": _pair(RS, "position_product_link", "position", "product"),
}
# A roadshow line's key names its product, so nothing ever ends that relationship.
VALID_FOR_EVER = {
    "position_product_rs_effectivity": PAIR_STATUS_PARTIAL["position_product_rs_status"],
}
EFFECTIVITY_FULL = {
    "order_customer_ws_effectivity": _pair(WS_ORDER, "order_customer_link", "order", "customer", "order_customer_ws_status"),
    "position_product_ws_effectivity": _pair(WS_POSITION, "position_product_link", "position", "product", "position_product_ws_status"),
    "product_productcategory_ws_effectivity": _pair(
        WS_PRODUCT, "product_productcategory_link", "product", "productcategory", "product_productcategory_ws_status"),
    "customer_associationpartner_ws_effectivity": _pair(
        WS_CUSTOMER, "customer_associationpartner_link", "customer", "associationpartner", "customer_associationpartner_ws_status"),
    "associationpartner_customer_ws_effectivity": _pair(
        WS_PARTNER, "associationpartner_customer_link", "associationpartner", "customer", "associationpartner_customer_ws_status"),
    "deliveryadress_customer_ws_effectivity": _pair(
        WS_ADDRESS, "deliveryadress_customer_link", "customer", "deliveryadress", "customer_deliveryadress_ws_events"),
}
EFFECTIVITY_DELTA = {
    "order_customer_rs_effectivity": _pair(RS, "order_customer_link", "order", "customer"),
    "order_associationpartner_rs_effectivity": _pair(RS, "order_associationpartner_link", "order", "associationpartner"),
}
LINK_TRACKING = {
    "order_customer_rs_tracking": _pair(RS, "order_customer_link", "order", "customer"),
}
REF_STATUS_FULL = {
    "delivery_adherence_status": (MISC_BANDS, "bewertung", "category_deliveryadherence_nk"),
}


@dataclass(frozen=True)
class PitDef:
    """A point-in-time table: the hub or link it covers and, per pointer column, the table pointed into."""

    base: str
    hk: str
    bks: tuple
    tables: dict  # name after 'ldts_' -> table
    dimension_key: str | None = None


def _hub_pit(hub: str, dimension_key: str | None = None, **tables: str) -> PitDef:
    return PitDef(hub, HUBS[hub].hk, (HUBS[hub].bk,), tables, dimension_key)


def _link_pit(link: str, **tables: str) -> PitDef:
    return PitDef(link, LINKS[link].hk, tuple(r.bk for r in LINKS[link].roles), tables)


PITS = {
    "customer_pit": _hub_pit("customer_hub", "hk_customer_d", customer_ws_s="customer_ws_sat",
                             customer_ws_la_ms="customer_residence_ma_sat", customer_ws_sts="customer_ws_status"),
    "order_pit": _hub_pit("order_hub", "hk_order_d", order_ws_s="order_ws_sat", order_ws_sts="order_ws_status",
                          order_rs_sts="order_rs_status"),
    "position_pit": _hub_pit("position_hub", "hk_position_d", position_ws_s="position_ws_sat", position_rs_s="position_rs_sat",
                             position_ws_sts="position_ws_status", position_rs_sts="position_rs_status"),
    "product_pit": _hub_pit("product_hub", "hk_product_d", product_ws_s="product_ws_sat", product_ws_sts="product_ws_status"),
}
# Pointers of these are named by kind: satellite, status or effectivity, of web shop or roadshow.
KIND_PITS = {
    "associationpartner_pit": _hub_pit("associationpartner_hub", ws_s="associationpartner_ws_sat", ws_sts="associationpartner_ws_status"),
    "productcategory_pit": _hub_pit("productcategory_hub", ws_s="productcategory_ws_sat"),
    "deliveryadress_pit": _hub_pit("deliveryadress_hub", ws_s="deliveryadress_ws_sat"),
    "deliveryservice_pit": _hub_pit("deliveryservice_hub", ws_s="deliveryservice_ws_sat", ws_sts="deliveryservice_ws_status"),
    "order_customer_pit": _link_pit("order_customer_link", ws_sts="order_customer_ws_status", rs_sts="order_customer_rs_status",
                                    ws_es="order_customer_ws_effectivity", rs_es="order_customer_rs_effectivity"),
    "order_associationpartner_pit": _link_pit("order_associationpartner_link", rs_sts="order_associationpartner_rs_status",
                                              rs_es="order_associationpartner_rs_effectivity"),
    "order_position_pit": _link_pit("order_position_link", ws_sts="order_position_ws_status", rs_sts="order_position_rs_status"),
    "position_product_pit": _link_pit("position_product_link", ws_sts="position_product_ws_status", rs_sts="position_product_rs_status",
                                      ws_es="position_product_ws_effectivity", rs_es="position_product_rs_effectivity"),
    "product_productcategory_pit": _link_pit("product_productcategory_link", ws_sts="product_productcategory_ws_status",
                                             ws_es="product_productcategory_ws_effectivity"),
    "productcategory_hierarchy_pit": _link_pit("productcategory_hierarchy_link", ws_sts="productcategory_hierarchy_ws_status"),
    "customer_associationpartner_pit": _link_pit("customer_associationpartner_link", ws_sts="customer_associationpartner_ws_status",
                                                 ws_es="customer_associationpartner_ws_effectivity"),
    "associationpartner_customer_pit": _link_pit("associationpartner_customer_link", ws_sts="associationpartner_customer_ws_status",
                                                 ws_es="associationpartner_customer_ws_effectivity"),
    "deliveryadress_customer_pit": _link_pit("deliveryadress_customer_link", ws_sts="deliveryadress_customer_ws_status",
                                             ws_es="deliveryadress_customer_ws_effectivity"),
}
ALL_PITS = {**PITS, **KIND_PITS}

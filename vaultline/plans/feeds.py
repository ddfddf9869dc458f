"""The thirteen feeds of the garden-supply web shop, its roadshow and the misc system.

Columns are declared in file order with their types; the required key and
the duplicate key follow the feed's documentation.  Web-shop feeds are full
extracts, the roadshow feed is a delta.
"""

from __future__ import annotations

from vaultline.operators.loading import FeedSpec, Field

T = Field


def D(name: str) -> Field:
    return Field(name, "date")


def N(name: str, p: int = 38, s: int = 0) -> Field:
    return Field(name, "decimal", p, s)


KUNDE = FeedSpec(
    "webshop", "kunde",
    (T("kundeid"), T("vereinspartnerid"), T("vorname"), T("name"), T("geschlecht"), D("geburtsdatum"),
     T("telefon"), T("mobil"), T("email"), T("kreditkarte"), T("gueltigbis"), T("kkfirma")),
    key=("kundeid",), dup_key=("kundeid",), landed_table="kunde",
)
WOHNORT = FeedSpec(
    "webshop", "wohnort",
    (T("kundeid"), D("von"), D("bis"), T("strasse"), T("hausnummer"), T("adresszusatz"), T("plz"), T("ort"), T("land")),
    key=("kundeid", "von"), dup_key=("kundeid", "von"), landed_table="wohnort",
)
LIEFERADRESSE = FeedSpec(
    "webshop", "lieferadresse",
    (T("lieferadrid"), T("kundeid"), T("strasse"), T("hausnummer"), T("adresszusatz"), T("plz"), T("ort"), T("land")),
    key=("lieferadrid",), dup_key=("lieferadrid",), landed_table="lieferadresse",
)
BESTELLUNG = FeedSpec(
    "webshop", "bestellung",
    (T("bestellungid"), T("kundeid"), N("allglieferadrid"), D("bestelldatum"), D("wunschdatum"), N("rabatt", 28, 10)),
    key=("bestellungid",), dup_key=("bestellungid", "kundeid"), landed_table="bestellung",
)
POSITION = FeedSpec(
    "webshop", "position",
    (T("bestellungid"), T("posid"), T("produktid"), N("spezlieferadrid"), N("menge"), T("preis")),
    key=("bestellungid", "posid"), dup_key=("bestellungid", "posid"), landed_table="bestellposition", may_repeat=True,
)
LIEFERUNG = FeedSpec(
    "webshop", "lieferung",
    (T("bestellungid"), T("posid"), T("lieferadrid"), T("lieferdienstid"), D("lieferdatum")),
    key=("bestellungid", "posid"), dup_key=("bestellungid", "posid"), landed_table="lieferung", may_repeat=True,
)
ROADSHOW = FeedSpec(
    "roadshow", "bestellung",
    (T("bestellungid"), T("kundeid"), T("vereinspartnerid"), D("kaufdatum"), T("kreditkarte"), T("gueltigbis"),
     T("kkfirma"), T("produktid"), N("menge"), N("preis", 20, 8), N("rabatt", 20, 8)),
    key=("bestellungid", "produktid"), dup_key=("bestellungid", "produktid"), landed_table="roadshow_bestellung",
    may_repeat=True, full_extract=False,
)
PRODUKT = FeedSpec(
    "webshop", "produkt",
    (T("produktid"), T("katid"), T("bezeichnung"), T("umfang"), N("typ"), N("preis", 28, 10), T("pflanzort"),
     T("pflanzabstand")),
    key=("produktid",), dup_key=("produktid",),
)
PRODUKTKATEGORIE = FeedSpec(
    "webshop", "produktkategorie", (T("katid"), T("oberkatid"), T("name")), key=("katid",), dup_key=("katid",)
)
REF_PRODUKT_TYP = FeedSpec("webshop", "ref_produkt_typ", (T("typ"), T("bezeichnung")), key=("typ",), dup_key=("typ",))
LIEFERDIENST = FeedSpec(
    "webshop", "lieferdienst",
    (T("lieferdienstid"), T("name"), T("telefon"), T("fax"), T("email"), T("strasse"), T("hausnummer"), T("plz"),
     T("ort"), T("land")),
    key=("lieferdienstid",), dup_key=("lieferdienstid",),
)
VEREINSPARTNER = FeedSpec(
    "webshop", "vereinspartner",
    (T("vereinspartnerid"), T("kundeidverein"), N("rabatt1"), N("rabatt2"), N("rabatt3")),
    key=("vereinspartnerid",), dup_key=("vereinspartnerid", "kundeidverein"),
)
KATEGORIE_TERMINTREUE = FeedSpec(
    "misc", "kategorie_termintreue",
    (T("anzahl_tage_von"), T("anzahl_tage_bis"), T("bezeichnung"), T("bewertung")),
    key=("bewertung",), dup_key=("bewertung",),
)

FEEDS: tuple[FeedSpec, ...] = (
    KUNDE, WOHNORT, LIEFERADRESSE, BESTELLUNG, POSITION, LIEFERUNG, ROADSHOW,
    PRODUKT, PRODUKTKATEGORIE, REF_PRODUKT_TYP, LIEFERDIENST, VEREINSPARTNER, KATEGORIE_TERMINTREUE,
)
FEEDS_BY_TABLE = {f.table_name: f for f in FEEDS}
LANDED_TABLES = ("kunde", "wohnort", "lieferadresse", "bestellung", "bestellposition", "lieferung",
                 "roadshow_bestellung", "feed_lines")

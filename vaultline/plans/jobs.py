"""The warehouse's jobs, one function per published table or report.

Each job takes a Spark session and the folder of landed tables and returns a
DataFrame.  Loads, quarantine, vault, snapshot control and PITs are written as
Parquet tables under the session's ``spark.checkpoint.dir``, once per session
and folder: each job makes the tables it needs that no job before has made.
Reporting parameters (calendar start, reporting date) are those of
:class:`~vaultline.plans.warehouse.RunSettings`.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.lineage import load_time
from vaultline.operators import snapshots as snap
from vaultline.operators.loading import accepted
from vaultline.plans import checks as C
from vaultline.plans import dates as D
from vaultline.plans import customers as P
from vaultline.plans import marts as K
from vaultline.plans import model as M
from vaultline.plans import relationships as R
from vaultline.plans.feeds import FEEDS
from vaultline.plans.profiles import delivery_profile as _delivery_profile
from vaultline.plans.warehouse import SYSTEMS, RunSettings, Warehouse
from vaultline.sources.landed import read_landed, scan_delivery_lines as _scan
from vaultline.sources.history import HistoryStore

_BUILT: dict = {}
_LOCK = threading.Lock()

# Expected rounded sales totals to reconcile against (ordersource, reporting date, gross, revenue).
SALES_EXPECTATIONS = [("ws", dt.date(2022, 3, 7), 0, 0)]


def warehouse(spark: SparkSession, sf_dir: str, settings: RunSettings | None = None) -> Warehouse:
    """The session's warehouse of the landed tables in ``sf_dir``; tables are made when they are first read."""
    key = (spark.sparkContext.applicationId, os.path.abspath(sf_dir), settings)
    with _LOCK:
        wh = _BUILT.get(key)
        if wh is None:
            wh = _BUILT[key] = Warehouse.on_demand(spark, sf_dir, settings or RunSettings())
    return wh


#: Stored vault and point-in-time tables that have a job of their own.
STORED_TABLES: list[str] = []


def _table(name: str):
    STORED_TABLES.append(name)

    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return warehouse(spark, sf_dir).table(name)

    job.__name__ = name
    job.__doc__ = f"The stored ``{name}`` table of the warehouse built from ``sf_dir``."
    return job


# ---------------------------------------------------------------------- sources and loads
def scan_delivery_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw delivery lines split into positional fields with their file's header."""
    return _scan(read_landed(spark, sf_dir, "feed_lines"))


#: Load table behind each load job.
LOAD_TABLES: dict[str, str] = {}


def _load_job(name: str, table: str):
    LOAD_TABLES[name] = table

    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return warehouse(spark, sf_dir).load(table)

    job.__name__ = name
    job.__doc__ = f"Typed, checked and lineage-stamped rows of every delivery of ``{table}``."
    return job


load_kunde = _load_job("load_kunde", "load_webshop_kunde")
load_wohnort = _load_job("load_wohnort", "load_webshop_wohnort")
load_lieferadresse = _load_job("load_lieferadresse", "load_webshop_lieferadresse")
load_bestellung = _load_job("load_bestellung", "load_webshop_bestellung")
load_position = _load_job("load_position", "load_webshop_position")
load_lieferung = _load_job("load_lieferung", "load_webshop_lieferung")
load_roadshow_bestellung = _load_job("load_roadshow_bestellung", "load_roadshow_bestellung")
load_produkt = _load_job("load_produkt", "load_webshop_produkt")
load_produktkategorie = _load_job("load_produktkategorie", "load_webshop_produktkategorie")
load_ref_produkt_typ = _load_job("load_ref_produkt_typ", "load_webshop_ref_produkt_typ")
load_lieferdienst = _load_job("load_lieferdienst", "load_webshop_lieferdienst")
load_vereinspartner = _load_job("load_vereinspartner", "load_webshop_vereinspartner")
load_kategorie_termintreue = _load_job("load_kategorie_termintreue", "load_misc_kategorie_termintreue")


def quarantine_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every rejected load row, per source system."""
    names = [f"quarantine_{s}" for s in SYSTEMS]
    wh = warehouse(spark, sf_dir).make(names)
    return reduce(lambda a, b: a.unionByName(b), [wh.table(n) for n in names])


def error_vault(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Error hub keyed by file and row number with the first stored payload of its system's satellite."""
    names = [f"error_{s}_sat" for s in SYSTEMS]
    wh = warehouse(spark, sf_dir).make(["error_hub", *names])
    sats = reduce(lambda a, b: a.unionByName(b), [wh.table(n) for n in names])
    first = sats.groupBy("hk_error").agg(F.min_by(F.struct("raw_data", "chk_all_msg"), "ldts").alias("f"))
    return wh.table("error_hub").join(first, "hk_error", "left").select(
        "hk_error", "error_file", "error_row_number", "ldts", "source_system",
        F.col("f.raw_data").alias("raw_data"), F.col("f.chk_all_msg").alias("chk_all_msg"))


def fact_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The error mart."""
    wh = warehouse(spark, sf_dir)
    return wh.derived("fact_error", lambda: K.fact_error(wh.make(LOAD_TABLES.values())))


def rejects_by_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected rows per source system, delivery file and error category."""
    return K.rejects_by_feed(K.fact_error(warehouse(spark, sf_dir).make(LOAD_TABLES.values())))


def load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted rows per load table and delivery; a feed without any gets one row with NULL and 0."""
    wh = warehouse(spark, sf_dir)
    counts = wh.table("load_audit")
    run = counts.agg(F.max("ldts").alias("_run"))
    names = spark.createDataFrame([(spec.table_name,) for spec in FEEDS], "table_name string")
    return names.join(counts, "table_name", "left").crossJoin(F.broadcast(run)).select(
        "table_name", "file_ldts", F.coalesce("rowcount", F.lit(0)).alias("rowcount"), F.coalesce("ldts", "_run").alias("ldts"))


def load_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days on which any feed delivered at least one accepted row."""
    return warehouse(spark, sf_dir).load_days()


def high_water_marks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest loaded ``ldts`` per load table (latest mark row per feed)."""
    marks = warehouse(spark, sf_dir).table("meta_hwm")
    return marks.groupBy("object_name").agg(F.max_by(F.struct("hwm_ldts", "load_date"), "hwm_ldts").alias("m")) \
        .select("object_name", "m.hwm_ldts", "m.load_date")


def late_delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivery files that landed after a newer delivery of the same feed had been loaded."""
    return warehouse(spark, sf_dir).table("meta_late_deliveries")


# ---------------------------------------------------------------------- raw vault tables
customer_hub = _table("customer_hub")
associationpartner_hub = _table("associationpartner_hub")
order_hub = _table("order_hub")
position_hub = _table("position_hub")
product_hub = _table("product_hub")
productcategory_hub = _table("productcategory_hub")
deliveryadress_hub = _table("deliveryadress_hub")
deliveryservice_hub = _table("deliveryservice_hub")
product_type_ref_hub = _table("product_type_ref_hub")
delivery_adherence_ref_hub = _table("delivery_adherence_ref_hub")
order_customer_link = _table("order_customer_link")
order_associationpartner_link = _table("order_associationpartner_link")
order_position_link = _table("order_position_link")
position_product_link = _table("position_product_link")
product_productcategory_link = _table("product_productcategory_link")
productcategory_hierarchy_link = _table("productcategory_hierarchy_link")
customer_associationpartner_link = _table("customer_associationpartner_link")
associationpartner_customer_link = _table("associationpartner_customer_link")
deliveryadress_customer_link = _table("deliveryadress_customer_link")
delivery_event_link = _table("delivery_event_link")
customer_ws_sat = _table("customer_ws_sat")
associationpartner_ws_sat = _table("associationpartner_ws_sat")
order_ws_sat = _table("order_ws_sat")
position_ws_sat = _table("position_ws_sat")
position_rs_sat = _table("position_rs_sat")
product_ws_sat = _table("product_ws_sat")
productcategory_ws_sat = _table("productcategory_ws_sat")
deliveryadress_ws_sat = _table("deliveryadress_ws_sat")
deliveryservice_ws_sat = _table("deliveryservice_ws_sat")
product_type_ref_sat = _table("product_type_ref_sat")
delivery_adherence_ref_sat = _table("delivery_adherence_ref_sat")
customer_residence_ma_sat = _table("customer_residence_ma_sat")
customer_ws_status = _table("customer_ws_status")
associationpartner_ws_status = _table("associationpartner_ws_status")
order_ws_status = _table("order_ws_status")
position_ws_status = _table("position_ws_status")
product_ws_status = _table("product_ws_status")
deliveryservice_ws_status = _table("deliveryservice_ws_status")
order_position_ws_status = _table("order_position_ws_status")
delivery_adherence_status = _table("delivery_adherence_status")
order_rs_status = _table("order_rs_status")
position_rs_status = _table("position_rs_status")
order_rs_tracking = _table("order_rs_tracking")
order_customer_rs_tracking = _table("order_customer_rs_tracking")
order_customer_ws_effectivity = _table("order_customer_ws_effectivity")
order_customer_rs_effectivity = _table("order_customer_rs_effectivity")
order_associationpartner_rs_effectivity = _table("order_associationpartner_rs_effectivity")
position_product_ws_effectivity = _table("position_product_ws_effectivity")
product_productcategory_ws_effectivity = _table("product_productcategory_ws_effectivity")
customer_associationpartner_ws_effectivity = _table("customer_associationpartner_ws_effectivity")
associationpartner_customer_ws_effectivity = _table("associationpartner_customer_ws_effectivity")
deliveryadress_customer_ws_effectivity = _table("deliveryadress_customer_ws_effectivity")
customer_pit = _table("customer_pit")
order_pit = _table("order_pit")
position_pit = _table("position_pit")
product_pit = _table("product_pit")


def current_customer_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current-state customers: satellite rows upserted delivery by delivery, each step to a new table."""
    from vaultline.operators.upsert import upsert_by_key

    wh = warehouse(spark, sf_dir)
    sat = wh.table("customer_ws_sat").drop("hk_customer_h", "hd_customer_ws_s")
    return upsert_by_key(wh.store, "current_customer", sat, ["customer_bk"], "ldts")


# ---------------------------------------------------------------------- snapshots
def snapshot_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One snapshot per day at 23:59:59 from the calendar start through the later of today and the last load day."""
    wh = warehouse(spark, sf_dir)
    last = wh.latest_landed_day().select(F.col("m").alias("load_date"))
    s = wh.settings
    return snap.snapshot_calendar(spark, s.start, s.today, load_days=last, time_of_day=s.time_of_day)


def snapshot_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which calendar snapshots the retention policy keeps."""
    return snap.snapshot_retention(snapshot_calendar(spark, sf_dir), warehouse(spark, sf_dir).settings.today)


def reporting_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The persisted snapshot control table: one snapshot per load day."""
    return warehouse(spark, sf_dir).snapshots()


def customer_snapshot_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.customer_snapshot_view(warehouse(spark, sf_dir))


def position_snapshot_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.position_snapshot_view(warehouse(spark, sf_dir)).drop("hk_position_h")


def order_snapshot_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Live orders at each reporting snapshot with the attributes valid then."""
    return K.order_snapshot_view(warehouse(spark, sf_dir))


def link_snapshot_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.link_snapshot_views(warehouse(spark, sf_dir))


def link_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.link_status_history(warehouse(spark, sf_dir).make(R.status_tables()))


def roadshow_line_product_validity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validity of each roadshow line's product: from its first sighting on, for ever."""
    return warehouse(spark, sf_dir).table("position_product_rs_effectivity").select(
        "hk_position_product_l", "position_bk", "product_bk", "ldts", "ledts", "is_current", "rsrc")


def point_in_time_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.point_in_time_tables(warehouse(spark, sf_dir).make(M.KIND_PITS))


def order_customer_snapshot_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.order_customer_snapshot_view(warehouse(spark, sf_dir))


def delivery_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.delivery_snapshot(warehouse(spark, sf_dir))


def delivery_adherence_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.delivery_adherence_snapshot(warehouse(spark, sf_dir))


# ---------------------------------------------------------------------- business rules and marts
def card_match_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.card_match_customer(warehouse(spark, sf_dir))


def order_customer_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.order_customer_bridge(warehouse(spark, sf_dir))


def partner_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.partner_attribution(warehouse(spark, sf_dir))


def dim_productcategory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.dim_productcategory(warehouse(spark, sf_dir))


def dim_delivery_adherence(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return wh.derived("dim_delivery_adherence", lambda: K.dim_delivery_adherence(wh))


def dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return wh.derived("dim_customer", lambda: K.dim_customer(wh))


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.dim_product(warehouse(spark, sf_dir))


def dim_product_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return wh.derived("dim_product_type", lambda: K.dim_product_type(wh))


def dim_associationpartner(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.dim_associationpartner(warehouse(spark, sf_dir))


def sales_line_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.sales_lines(warehouse(spark, sf_dir))[0]


def sales_line_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.sales_lines(warehouse(spark, sf_dir))[1]


def fact_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.fact_sales(warehouse(spark, sf_dir))


def sales_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return K.sales_kpis(wh, K.sales_lines(wh)[0])


def check_sales_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    expected = spark.createDataFrame(
        SALES_EXPECTATIONS, "ordersource string, reporting_date date, gross_profit int, revenue int")
    return K.check_sales_totals(sales_kpis(spark, sf_dir), expected)


def revenue_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return K.revenue_changes(K.fact_sales(wh), wh.snapshots())


def sales_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.sales_dashboard(warehouse(spark, sf_dir))


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return K.products_bought_together(K.products_of_lines(wh, K.sales_lines(wh)[0]))


def customer_history_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return wh.derived("customer_history_dimension", lambda: P.customer_history_dimension(wh))


def customer_identities(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return wh.derived("customer_identities", lambda: P.customer_identities(wh))


def delivery_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every column of every delivery, profiled against the delivery before."""
    return _delivery_profile(warehouse(spark, sf_dir))


def revenue_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return K.revenue_by_product(wh, K.sales_lines(wh)[0])


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.top_products(revenue_by_product(spark, sf_dir))


def punctuality_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    m, s = K.sales_lines(warehouse(spark, sf_dir))
    return K.punctuality_distribution(m, s)


def open_order_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    m, s = K.sales_lines(warehouse(spark, sf_dir))
    return K.open_order_backlog(m, s)


# ---------------------------------------------------------------------- calendars
def _last_landed_day(spark: SparkSession, sf_dir: str):
    return warehouse(spark, sf_dir).latest_landed_day().first()["m"]


def fiscal_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = warehouse(spark, sf_dir).settings
    last = _last_landed_day(spark, sf_dir)
    return D.fiscal_calendar(spark, s.start, s.fiscal_end, F.lit(last) if last else None)


def role_date_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return wh.derived("role_date_dimensions", lambda: D.role_date_dimensions(fiscal_calendar(spark, sf_dir)))


def date_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = warehouse(spark, sf_dir).settings
    return D.date_dimension(spark, s.start, s.today, _last_landed_day(spark, sf_dir))


# ---------------------------------------------------------------------- checks
def check_not_null_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.check_not_null_keys(warehouse(spark, sf_dir).make(C.VAULT_KEYS))


def check_unique_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir).make(C.VAULT_KEYS)
    extra = {
        "dim_customer": (K.dim_customer(wh), ["sdts", "customer_bk"]),
        "dim_product": (K.dim_product(wh), ["sdts", "product_bk"]),
        "sales_line_measures": (K.sales_lines(wh)[0], ["sdts", "position_bk"]),
    }
    return C.check_unique_keys(wh, extra)


def check_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.check_relationships(warehouse(spark, sf_dir).make(C.VAULT_KEYS))


def round_trip_kunde(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.round_trip_kunde(warehouse(spark, sf_dir))


def round_trip_roadshow(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.round_trip_roadshow(warehouse(spark, sf_dir))


def round_trip_web_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.round_trip_web_feeds(warehouse(spark, sf_dir))


def check_band_continuity(spark: SparkSession, sf_dir: str) -> DataFrame:
    from vaultline.operators.quality import check_band_continuity as band_check

    return band_check(K.dim_delivery_adherence(warehouse(spark, sf_dir)))


QUALITY_CHECKS = {
    "check_not_null_keys": check_not_null_keys,
    "check_unique_keys": check_unique_keys,
    "check_relationships": check_relationships,
    "round_trip_kunde": round_trip_kunde,
    "round_trip_roadshow": round_trip_roadshow,
    "check_sales_totals": check_sales_totals,
    "check_band_continuity": check_band_continuity,
}


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One pass or fail verdict per check: the check's row count, passed when zero."""
    frames = [
        fn(spark, sf_dir).agg(F.count(F.lit(1)).alias("n_violations")).select(
            F.lit(name).alias("check_name"), "n_violations")
        for name, fn in QUALITY_CHECKS.items()
    ]
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.withColumn("passed", F.col("n_violations") == 0)




# ---------------------------------------------------------------------- whole runs
def warehouse_full_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build everything from the landed deliveries in dependency order and report each table's rows.

    Loads, quarantine, vault, snapshot control and PITs are written by the run;
    dimensions, facts and check results are then published as tables too.
    """
    wh = Warehouse(spark, sf_dir, HistoryStore.fresh(spark, "full-build"), RunSettings())
    wh.run()
    published = {
        "dim_customer": K.dim_customer(wh), "dim_product": K.dim_product(wh),
        "dim_product_type": K.dim_product_type(wh), "dim_associationpartner": K.dim_associationpartner(wh),
        "dim_productcategory": K.dim_productcategory(wh), "dim_delivery_adherence": K.dim_delivery_adherence(wh),
        "order_customer_bridge": K.order_customer_bridge(wh), "fact_sales": K.fact_sales(wh),
        "fact_error": K.fact_error(wh),
    }
    for name, df in published.items():
        wh.store.overwrite(name, df)
    checks = {
        "check_not_null_keys": C.check_not_null_keys(wh), "check_relationships": C.check_relationships(wh),
        "round_trip_kunde": C.round_trip_kunde(wh), "round_trip_roadshow": C.round_trip_roadshow(wh),
    }
    for name, df in checks.items():
        wh.store.overwrite(name, df)
    layer = {}
    for spec in FEEDS:
        layer[spec.table_name] = "load"
    for name in C.VAULT_KEYS:
        layer[name] = "pit" if name.endswith("_pit") else "vault"
    for name in published:
        layer[name] = "mart"
    for name in checks:
        layer[name] = "check"
    frames = [wh.table(n).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(n).alias("table_name"), F.lit(layer[n]).alias("layer"), "n_rows") for n in layer]
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name`` and ``n_rows`` of each table."""
    return reduce(lambda a, b: a.unionByName(b), [
        rows.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, rows in tables.items()])


def warehouse_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the deliveries one load time at a time, as weekly runs would, plus one empty run.

    Returns the row count of every vault, tracking and PIT table after the
    last run; they equal the counts of one full load.
    """
    wh = Warehouse(spark, sf_dir, HistoryStore.fresh(spark, "incremental"), RunSettings())
    times = {load_time(f) for spec in FEEDS for f in wh.source.files(spec)} - {None}
    for t in sorted(times):
        wh.run(upto=t)
    wh.run()
    return _row_counts({name: wh.table(name) for name in STORED_TABLES})


def resume_interrupted_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a run after its load tables, finish it with a second one, and count the rows of every table."""
    store = HistoryStore.fresh(spark, "resumed")
    Warehouse(spark, sf_dir, store, RunSettings()).load_stage()
    wh = Warehouse(spark, sf_dir, HistoryStore(spark, store.root), RunSettings())
    wh.run()
    rejected = reduce(lambda a, b: a.unionByName(b), [wh.table(f"quarantine_{s}") for s in SYSTEMS])
    return _row_counts({
        **{name: wh.load(table) for name, table in LOAD_TABLES.items()}, "quarantine_rejects": rejected,
        "load_days": wh.load_days(), "reporting_snapshots": wh.snapshots(), **{name: wh.table(name) for name in STORED_TABLES}})


# ---------------------------------------------------------------------- streams
def stream_roadshow_to_vault(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roadshow deliveries streamed into the vault; returns the resulting roadshow line satellite."""
    from vaultline.plans.feeds import ROADSHOW
    from vaultline.streaming import stream_feed

    wh = stream_feed(spark, f"{sf_dir.rstrip('/')}/{ROADSHOW.landed_table}.parquet", ROADSHOW)
    return wh.table("position_rs_sat")


def stream_webshop_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full web-shop order extracts streamed into the vault; returns the order status satellite."""
    from vaultline.plans.feeds import BESTELLUNG
    from vaultline.streaming import stream_feed

    wh = stream_feed(spark, f"{sf_dir.rstrip('/')}/{BESTELLUNG.landed_table}.parquet", BESTELLUNG)
    return wh.table("order_ws_status")

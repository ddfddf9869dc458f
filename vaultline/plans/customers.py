"""Customers over time and across their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.keys import end_of_time
from vaultline.operators.groups import connected_groups
from vaultline.plans.marts import _trimmed
from vaultline.plans.warehouse import Warehouse

ATTRIBUTES = ["vorname", "name", "geschlecht", "geburtsdatum", "telefon", "mobil", "email", "kreditkarte", "gueltigbis", "kkfirma"]


def customer_history_dimension(wh: Warehouse) -> DataFrame:
    """One row per customer and period in which attributes, presence and club stay the same.

    The changes of all three histories cut a customer's time; each cut takes the values valid then, and
    neighbouring periods with equal values become one.
    """
    a_moment = F.expr("INTERVAL '0.000001' SECOND")
    versions = wh.table("customer_ws_sat").select("customer_bk", F.col("ldts").alias("at"), F.struct(*ATTRIBUTES).alias("version"))
    presence = wh.table("customer_ws_status").select("customer_bk", F.col("ldts").alias("at"), (F.col("cdc") != "D").alias("live"))
    clubs = wh.table("customer_associationpartner_ws_effectivity").where("associationpartner_bk is not null").select(
        "customer_bk", "associationpartner_bk", "ldts", "ledts")
    cuts = versions.unionByName(presence, allowMissingColumns=True)
    for cut in (F.col("ldts"), F.when(F.col("ledts") < end_of_time(), F.col("ledts") + a_moment)):
        cuts = cuts.unionByName(clubs.select("customer_bk", cut.alias("at")).where("at is not null"), allowMissingColumns=True)
    cuts = cuts.groupBy("customer_bk", "at").agg(F.max("version").alias("version"), F.max("live").alias("live"))

    member = cuts.select("customer_bk", "at").join(clubs, "customer_bk").where("ldts <= at and at <= ledts").groupBy(
        "customer_bk", "at").agg(F.min("associationpartner_bk").alias("associationpartner_bk"))
    by_time = Window.partitionBy("customer_bk").orderBy("at")
    filled = cuts.join(member, ["customer_bk", "at"], "left").select(
        "customer_bk", "at", "associationpartner_bk", F.last("version", ignorenulls=True).over(by_time).alias("version"),
        F.coalesce(F.last("live", ignorenulls=True).over(by_time), F.lit(True)).alias("is_live")).where("version is not null")
    state = F.struct("version", "is_live", "associationpartner_bk")
    changed = filled.withColumn("_before", F.lag(state).over(by_time)).where(~F.col("_before").eqNullSafe(state))
    until = F.coalesce(F.lead("at").over(by_time) - a_moment, end_of_time())
    return changed.select("customer_bk", F.col("at").alias("valid_from"), until.alias("valid_to"), "is_live", "associationpartner_bk",
                          "version.*")


def customer_identities(wh: Warehouse) -> DataFrame:
    """Customers who ever had the same card, or are linked by others who had: the lowest key and size of each group."""
    cards = wh.table("customer_ws_sat").select(
        "customer_bk", _trimmed("kreditkarte").alias("card"), _trimmed("gueltigbis").alias("expiry"), _trimmed("kkfirma").alias("issuer"))
    # A customer always has its own key as a token, so one without a card is a group by itself.
    held = F.when(F.col("card").isNotNull() & F.col("expiry").isNotNull() & F.col("issuer").isNotNull(), F.to_json(F.array("card", "expiry", "issuer")))
    tokens = cards.select(F.col("customer_bk").alias("node"), F.explode(F.array_compact(F.array(
        F.concat(F.lit("key "), "customer_bk"), held))).alias("token"))
    groups = connected_groups(tokens, wh.store)
    sizes = groups.groupBy("root").agg(F.count("*").alias("n_customers"))
    return groups.join(sizes, "root").select(
        F.col("node").alias("customer_bk"), F.col("root").alias("same_as_bk"), "n_customers")

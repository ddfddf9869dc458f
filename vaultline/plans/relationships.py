"""Relationships of the vault over time: status, validity and snapshots of every link."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.plans import model as M
from vaultline.plans.marts import _as_of_rows, in_force
from vaultline.plans.warehouse import Warehouse

#: Business keys of each link, in the order of its name; the hierarchy runs from parent to child.
ENDS = {
    "order_customer": ("order_bk", "customer_bk"),
    "order_associationpartner": ("order_bk", "associationpartner_bk"),
    "order_position": ("order_bk", "position_bk"),
    "position_product": ("position_bk", "product_bk"),
    "product_productcategory": ("product_bk", "productcategory_bk"),
    "productcategory_hierarchy": ("parent_bk", "productcategory_bk"),
    "customer_associationpartner": ("customer_bk", "associationpartner_bk"),
    "associationpartner_customer": ("associationpartner_bk", "customer_bk"),
    "deliveryadress_customer": ("deliveryadress_bk", "customer_bk"),
}
CHANNELS = ("ws", "rs")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _ends(link: str) -> list[Column]:
    return [F.col(bk).alias(side) for bk, side in zip(ENDS[link], ("left_bk", "right_bk"))]


def status_tables() -> dict[str, tuple[str, str]]:
    """Link and channel of each status table of a relationship.

    ``order_position`` in the web shop has a published table of its own and is left out.
    """
    names = {f"{link}_{channel}_status": (link, channel) for link in ENDS for channel in CHANNELS}
    return {n: of for n, of in names.items() if n in {**M.PAIR_STATUS_FULL, **M.PAIR_STATUS_PARTIAL} and n != "order_position_ws_status"}


def link_status_history(wh: Warehouse) -> DataFrame:
    """Appearances (``I``) and departures (``D``) of every relationship, per channel."""
    return _union([wh.table(name).select(F.lit(link).alias("link_name"), F.lit(channel).alias("channel"), *_ends(link), "ldts", "cdc")
                   for name, (link, channel) in status_tables().items()])


def link_snapshot(wh: Warehouse, link: str) -> DataFrame:
    """Relationships of one link in force at each reporting snapshot, with the channels that say so.

    A channel says so by an interval around the snapshot or, where the link has none, by its last status.
    """
    snaps, frames = wh.snapshots(), []
    for channel in CHANNELS:
        if f"{link}_{channel}_effectivity" in {**M.EFFECTIVITY_FULL, **M.EFFECTIVITY_DELTA, **M.VALID_FOR_EVER}:
            rows = in_force(wh.table(f"{link}_{channel}_effectivity"), snaps)
        elif f"{link}_{channel}_status" in {**M.PAIR_STATUS_FULL, **M.PAIR_STATUS_PARTIAL}:
            rows = _as_of_rows(wh.table(f"{link}_{channel}_status"), M.LINKS[f"{link}_link"].hk, snaps).where("cdc = 'I'")
        else:
            continue
        frames.append(rows.select("sdts", *_ends(link), F.lit(channel).alias("channel")))
    told = [F.max(F.col("channel") == c).alias(f"in_{c}") for c in CHANNELS]
    return _union(frames).groupBy("sdts", "left_bk", "right_bk").agg(*told)


def link_snapshot_views(wh: Warehouse) -> DataFrame:
    """The snapshot views of all links but order to customer, which has a view of its own, each stored by itself."""
    frames = []
    for link in ENDS:
        if link != "order_customer":
            view = wh.derived(f"{link}_snapshot_view", lambda link=link: link_snapshot(wh, link))
            frames.append(view.select("sdts", F.lit(link).alias("link_name"), "left_bk", "right_bk", "in_ws", "in_rs"))
    return _union(frames)


def point_in_time_tables(wh: Warehouse) -> DataFrame:
    """Pointers of clubs, categories, addresses, carriers and all links into their histories; NULL where there is none."""
    frames = []
    for name, pit in M.KIND_PITS.items():
        entity = name.removesuffix("_pit")
        left, right = ENDS.get(entity, (pit.bks[0], None))
        kinds = [(F.col(f"ldts_{k}") if k in pit.tables else F.lit(None).cast("timestamp_ntz")).alias(f"ldts_{k}")
                 for k in ("ws_s", "ws_sts", "ws_es", "rs_sts", "rs_es")]
        frames.append(wh.table(name).select(
            F.lit(entity).alias("entity"), "sdts", F.col(left).alias("left_bk"),
            (F.col(right) if right else F.lit(None).cast("string")).alias("right_bk"), *kinds))
    return _union(frames)

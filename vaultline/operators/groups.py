"""Groups of nodes that belong together because they share something, directly or through others."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from vaultline.sources.store import TableStore


def connected_groups(memberships: DataFrame, store: TableStore) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, from rows of ``node`` and what it has (``token``).

    Each round points every root at the smallest root with which it shares a token, and shortens the
    resulting chains by jumping, so rounds grow with the logarithm of a group's longest chain.  A token
    of very many nodes is reduced to its smallest root before it is joined back.  Rounds are written to
    ``store``, so a lost executor repeats one round only.
    """
    work = f"groups-{uuid.uuid4().hex[:12]}"

    def kept(rows: DataFrame, name: str) -> DataFrame:
        store.overwrite(f"{work}-{name}", rows)
        return store.read(f"{work}-{name}")

    memberships = kept(memberships.select("node", "token").distinct(), "memberships")
    roots = kept(memberships.select("node", F.col("node").alias("root")).distinct(), "roots-0")
    turn = 0
    while True:
        turn += 1
        seen = memberships.join(roots, "node").select("token", "root").distinct()
        least = seen.groupBy("token").agg(F.min("root").alias("to"))
        moves = kept(seen.join(least, "token").where("root <> to").groupBy("root").agg(F.min("to").alias("to")), f"moves-{turn}")
        if moves.isEmpty():
            return roots
        jump = 0
        while True:
            further = moves.select(F.col("root").alias("to"), F.col("to").alias("beyond"))
            if moves.join(further, "to", "left_semi").isEmpty():
                break
            jump += 1
            moves = kept(moves.join(further, "to", "left").select("root", F.coalesce("beyond", "to").alias("to")), f"moves-{turn}-{jump}")
        roots = kept(roots.join(moves, "root", "left").select("node", F.coalesce("to", "root").alias("root")), f"roots-{turn}")

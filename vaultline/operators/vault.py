"""Raw vault loaders: hubs, links, event links and satellites.

Every loader takes the accepted load rows of this run (the increment) and
the stored table (``existing``, or None on the first run) and returns only
the rows to append.  Replaying an increment adds nothing, and loading
deliveries one at a time gives the same table as loading them together.

First-arrival choices are ``min(struct(...))`` aggregates, which Spark
combines map-side, so a hot key is reduced before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.keys import (
    business_key,
    hash_diff,
    hub_hash,
    link_hash,
    normalise_key,
)


@dataclass(frozen=True)
class KeySource:
    """One source of a hub or link: its accepted rows and the columns of each key role."""

    rows: DataFrame
    roles: dict  # role name -> tuple of column names (key parts)


def _role_columns(parts: tuple[str, ...], prefix: str) -> tuple[list, list]:
    normed = [normalise_key(F.col(p)) for p in parts]
    complete = None
    for c in normed:
        complete = c.isNotNull() if complete is None else (complete & c.isNotNull())
    # A role with a missing part counts as unknown as a whole.
    kept = [F.when(complete, c) for c in normed]
    return kept, [f"{prefix}_p{i}" for i in range(len(parts))]


def keyed_rows(source: KeySource, rank: int) -> DataFrame:
    """Normalised key parts of every role plus lineage and the source's rank."""
    cols = []
    for role, parts in source.roles.items():
        exprs, names = _role_columns(tuple(parts), role)
        cols += [e.alias(n) for e, n in zip(exprs, names)]
    return source.rows.select(
        *cols,
        "ldts",
        "rsrc",
        F.col("row_number").cast("long").alias("row_number"),
        F.lit(rank).alias("src_rank"),
    )


def _parts(role: str, n: int) -> list[str]:
    return [f"{role}_p{i}" for i in range(n)]


def hub(
    sources: list[KeySource],
    hk: str,
    bk: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """One row per business key over all sources with its first ``ldts`` and ``rsrc``.

    Ties on ``ldts`` go to the earlier source in the list, then the lowest
    row number.  Keys with a NULL or empty part are skipped.
    """
    n = len(next(iter(sources[0].roles.values())))
    frames = []
    for rank, src in enumerate(sources):
        role = next(iter(src.roles))
        rows = keyed_rows(src, rank)
        parts = _parts(role, n)
        frames.append(rows.select(*[F.col(p).alias(f"k{i}") for i, p in enumerate(parts)], "ldts", "rsrc", "row_number", "src_rank"))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    keys = [f"k{i}" for i in range(n)]
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    first = (
        union.filter(complete)
        .withColumn(bk, business_key(*keys))
        .groupBy(bk)
        .agg(F.min(F.struct("ldts", "src_rank", "row_number", "rsrc", *keys)).alias("f"))
    )
    out = first.select(
        hub_hash(*[F.col(f"f.{k}") for k in keys]).alias(hk),
        bk,
        F.col("f.ldts").alias("ldts"),
        F.col("f.rsrc").alias("rsrc"),
    )
    if existing is not None:
        out = out.join(existing.select(bk), bk, "left_anti")
    return out


@dataclass(frozen=True)
class Role:
    """A hub role in a link: output column names and number of key parts."""

    name: str
    hk: str
    bk: str
    n_parts: int = 1


def link(
    sources: list[KeySource],
    roles: list[Role],
    hk: str,
    required: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """One row per distinct combination of role keys ever delivered.

    Rows whose ``required`` role key is missing are skipped; other missing
    role keys stay NULL and their hub hash is the unknown key.  ``ldts`` and
    ``rsrc`` come from the combination's first arrival (source order, then
    row number, on ties).
    """
    frames = []
    for rank, src in enumerate(sources):
        frames.append(keyed_rows(src, rank))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    req = next(r for r in roles if r.name == required)
    union = union.filter(F.col(f"{req.name}_p0").isNotNull())
    all_parts = [p for r in roles for p in _parts(r.name, r.n_parts)]
    # Hashes don't compress, so they are made only of the combinations that are left.
    first = union.groupBy(*all_parts).agg(F.min(F.struct("ldts", "src_rank", "row_number", "rsrc")).alias("f"))
    cols = [link_hash(*all_parts).alias(hk)]
    for r in roles:
        cols.append(hub_hash(*_parts(r.name, r.n_parts)).alias(r.hk))
    for r in roles:
        cols.append(business_key(*_parts(r.name, r.n_parts)).alias(r.bk))
    out = first.select(*cols, F.col("f.ldts").alias("ldts"), F.col("f.rsrc").alias("rsrc"))
    if existing is not None:
        out = out.join(existing.select(hk), hk, "left_anti")
    return out


def nh_link(
    source: KeySource,
    roles: list[Role],
    hk: str,
    payload: list[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Immutable events: one row per distinct event key, payload of the first arrival.

    The first arrival is the earliest ``ldts``, then the lowest row number;
    later deliveries of the same event are ignored.
    """
    keyed = source.rows.select(
        *[
            e.alias(n)
            for role, parts in source.roles.items()
            for e, n in zip([normalise_key(F.col(p)) for p in parts], _parts(role, len(parts)))
        ],
        *payload,
        "ldts",
        "rsrc",
        F.col("row_number").cast("long").alias("row_number"),
    )
    all_parts = [p for r in roles for p in _parts(r.name, r.n_parts)]
    first = keyed.groupBy(*all_parts).agg(F.min(F.struct("ldts", "row_number", "rsrc", *payload)).alias("f"))
    cols = [link_hash(*all_parts).alias(hk)]
    for r in roles:
        cols.append(hub_hash(*_parts(r.name, r.n_parts)).alias(r.hk))
    for r in roles:
        cols.append(business_key(*_parts(r.name, r.n_parts)).alias(r.bk))
    out = first.select(
        *cols, *[F.col(f"f.{p}").alias(p) for p in payload], F.col("f.ldts").alias("ldts"), F.col("f.rsrc").alias("rsrc")
    )
    if existing is not None:
        out = out.join(existing.select(hk), hk, "left_anti")
    return out


def ref_hub(rows: DataFrame, key: str, nk: str, existing: DataFrame | None = None) -> DataFrame:
    """Reference hub on a natural code: trimmed, case-sensitive, never hashed."""
    code = F.trim(F.col(key))
    first = (
        rows.select(F.when(code != "", code).alias(nk), "ldts", "rsrc", F.col("row_number").cast("long"))
        .filter(F.col(nk).isNotNull())
        .groupBy(nk)
        .agg(F.min(F.struct("ldts", "row_number", "rsrc")).alias("f"))
        .select(nk, F.col("f.ldts").alias("ldts"), F.col("f.rsrc").alias("rsrc"))
    )
    if existing is not None:
        first = first.join(existing.select(nk), nk, "left_anti")
    return first


def satellite(
    stage: DataFrame,
    key_cols: list[str],
    hd: str,
    payload: list[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Store a payload version when it differs from the key's previous stored one.

    ``stage`` holds accepted rows with the key columns (``key_cols``, the
    first being the grouping key), ``ldts``, ``rsrc``, ``row_number`` and the
    payload.  Within one ``ldts`` the lowest row number counts.  The key's
    latest stored row seeds the comparison, so A, B, A stores three rows and
    A, A, A one, whether loaded together or one delivery at a time.  Rows at
    or before the key's latest stored ``ldts`` were seen already and are
    skipped, so a replayed increment adds nothing.
    """
    gk = key_cols[0]
    given = hd in stage.columns
    carry = payload + ([hd] if given else [])
    per_delivery = (
        stage.groupBy(*key_cols, "ldts")
        .agg(F.min(F.struct(F.col("row_number").cast("long"), "rsrc", *carry)).alias("f"))
        .select(*key_cols, "ldts", F.col("f.rsrc").alias("rsrc"), *[F.col(f"f.{p}").alias(p) for p in carry])
    )
    if not given:
        per_delivery = per_delivery.withColumn(hd, hash_diff(*payload))
    w = Window.partitionBy(*key_cols).orderBy("ldts")  # as the grouping, so that rows gathered by key stay where they are
    prev = F.lag(hd).over(w)
    if existing is not None:
        last = existing.groupBy(gk).agg(F.max_by(F.struct(hd, "ldts"), "ldts").alias("_l")).select(
            gk, F.col("_l.ldts").alias("_seed_ldts"), F.col(f"_l.{hd}").alias("_seed_hd"))
        per_delivery = per_delivery.join(last, gk, "left").filter(
            F.col("_seed_ldts").isNull() | (F.col("ldts") > F.col("_seed_ldts")))
        prev = F.coalesce(prev, F.col("_seed_hd"))
    changed = per_delivery.withColumn("_prev", prev).filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(hd)))
    return changed.select(*key_cols, "ldts", "rsrc", hd, *payload)


def set_hash(rows: DataFrame, key_cols: list[str], members: list[str]) -> DataFrame:
    """Fingerprint ``_hd`` of each key's whole row set in a delivery, with the set's first ``rsrc``.

    It combines a count and two order-independent sums of 64-bit member hashes, so it is built with
    partial aggregates and never collects a group into one task.
    """
    member = hash_diff(*members)
    sums = [F.sum(F.xxhash64(text).cast("decimal(20,0)")) for text in (member, F.concat(F.lit("#"), member))]
    parts = [c.cast("string") for c in (F.count(F.lit(1)), *sums)]
    return rows.groupBy(*key_cols, "ldts").agg(F.md5(F.concat_ws("|", *parts)).alias("_hd"), F.min("rsrc").alias("rsrc"))


def ma_satellite(
    stage: DataFrame,
    key_cols: list[str],
    hd: str,
    members: list[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Multi-active satellite: the key's whole row set is stored again when any member changes.

    Changed sets are found by the ordinary
    satellite rule on ``(key, ldts, set hash)`` and their members joined back.
    """
    gk = key_cols[0]
    sets = set_hash(stage, key_cols, members).withColumnRenamed("_hd", hd).withColumn("row_number", F.lit(0).cast("long"))
    existing_sets = None
    if existing is not None:
        existing_sets = existing.select(*key_cols, "ldts", "rsrc", hd).dropDuplicates([gk, "ldts"])
    changed = satellite(sets, key_cols, hd, [], existing_sets)
    stored = changed.select(gk, "ldts", hd, "rsrc")
    return stage.drop("rsrc").join(stored, [gk, "ldts"]).select(*key_cols, "ldts", "rsrc", hd, *members)

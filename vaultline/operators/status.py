"""Status tracking, record tracking and effectivity of relationships.

* ``status_full``: change capture from full extracts.  ``I`` when a key
  appears or returns, ``D`` at the first delivery of the feed that lacks it.
* ``status_partial``: delta feeds, ``I`` at first sight; absence never deletes.
* ``record_tracking``: one row per delivery in which a key was seen.
* ``effectivity_full`` / ``effectivity_delta``: validity intervals of a
  relationship with a driving key.

Full-extract logic numbers the feed's deliveries (a small table, one row per
delivery) and finds gaps per key with ``lag`` / ``lead``; it never builds
keys x deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.keys import end_of_time



def delivery_index(deliveries: DataFrame, previous: object | None = None) -> DataFrame:
    """Number the feed's deliveries ``(ldts, any_rsrc)`` in ldts order from 1.

    ``previous`` is the ldts of the last delivery already processed (index 0),
    which seeds keys from their last stored status.  The table has one row per
    delivery, so its global window is tiny.
    """
    d = deliveries.groupBy("ldts").agg(F.min("rsrc").alias("d_rsrc"))
    if previous is not None:
        d = d.filter(F.col("ldts") > F.lit(previous))
    d = d.withColumn("d_idx", F.row_number().over(Window.orderBy("ldts")))
    if previous is not None:
        d = d.unionByName(
            d.sparkSession.createDataFrame([(previous, "", 0)], "ldts timestamp_ntz, d_rsrc string, d_idx int")
        )
    return d


def status_full(
    present: DataFrame,
    deliveries: DataFrame,
    key_cols: list[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Status rows of a full extract.

    ``present``: ``(key_cols..., ldts, rsrc, row_number)`` for accepted rows.
    ``deliveries``: ``(ldts, rsrc)`` of every load row, rejected ones
    included.  ``existing``: stored status rows ``(key_cols..., ldts, cdc)``;
    each key's last stored status seeds this run (an ``I`` means it was
    present in the last processed delivery).
    """
    previous = None
    seed = None
    if existing is not None:
        last = existing.groupBy(*key_cols).agg(F.max_by("cdc", "ldts").alias("cdc"), F.max("ldts").alias("_l"))
        prev_row = existing.agg(F.max("ldts").alias("m")).collect()[0]["m"]
        if prev_row is not None:
            previous = prev_row
            seed = last.filter(F.col("cdc") == "I").select(*key_cols, F.lit(0).alias("d_idx"), F.lit("").alias("k_rsrc"))
    idx = delivery_index(deliveries, previous)
    pres = (
        present.groupBy(*key_cols, "ldts")
        .agg(F.min(F.struct("rsrc", "row_number")).alias("f"))
        .join(F.broadcast(idx.select("ldts", "d_idx")), "ldts")
        .select(*key_cols, "d_idx", F.col("f.rsrc").alias("k_rsrc"))
    )
    if seed is not None:
        pres = pres.unionByName(seed)
    n_max = idx.agg(F.max("d_idx").alias("n"))
    w = Window.partitionBy(*key_cols).orderBy("d_idx")
    ev = pres.withColumns({"_prev": F.lag("d_idx").over(w), "_next": F.lead("d_idx").over(w)}).crossJoin(
        F.broadcast(n_max)
    )
    # Both kinds of event come from one pass, so the keys are shuffled and sorted once.
    appears = F.col("_prev").isNull() | (F.col("_prev") < F.col("d_idx") - 1)
    vanishes = (F.col("_next").isNull() & (F.col("d_idx") < F.col("n"))) | (F.col("_next") > F.col("d_idx") + 1)
    insert = F.struct("d_idx", F.col("k_rsrc").alias("rsrc"), F.lit("I").alias("cdc"))
    delete = F.struct((F.col("d_idx") + 1).alias("d_idx"), F.lit(None).cast("string").alias("rsrc"), F.lit("D").alias("cdc"))
    events = ev.select(
        *key_cols, F.inline(F.array_compact(F.array(F.when(appears, insert), F.when(vanishes, delete))))
    ).filter(F.col("d_idx") > 0)
    return events.join(F.broadcast(idx), "d_idx").select(
        *key_cols, "ldts", F.coalesce("rsrc", "d_rsrc").alias("rsrc"), "cdc"
    )


def status_partial(present: DataFrame, key_cols: list[str], existing: DataFrame | None = None) -> DataFrame:
    """First sighting per key in a delta feed, ``cdc = 'I'``."""
    gk = key_cols[0]
    first = present.groupBy(*key_cols).agg(F.min(F.struct("ldts", "row_number", "rsrc")).alias("f"))
    out = first.select(*key_cols, F.col("f.ldts").alias("ldts"), F.col("f.rsrc").alias("rsrc"), F.lit("I").alias("cdc"))
    if existing is not None:
        out = out.join(existing.select(gk), gk, "left_anti")
    return out


def record_tracking(present: DataFrame, key_cols: list[str], existing: DataFrame | None = None) -> DataFrame:
    """One row per key and delivery in which it was seen."""
    gk = key_cols[0]
    out = (
        present.groupBy(*key_cols, "ldts")
        .agg(F.min(F.struct("row_number", "rsrc")).alias("f"))
        .select(*key_cols, "ldts", F.col("f.rsrc").alias("rsrc"))
    )
    if existing is not None:
        out = out.join(existing.select(gk, "ldts"), [gk, "ldts"], "left_anti")
    return out


def _micros(c):
    return F.unix_micros(F.col(c).cast("timestamp"))


def effectivity_full(pair_status: DataFrame, pair_key: str, driver_cols: list[str], other_cols: list[str]) -> DataFrame:
    """Validity intervals of a relationship from its full-extract status events.

    ``pair_status`` holds ``(pair_key, driver_cols, other_cols, ldts, rsrc, cdc)``
    in the shape of ``status_full``.  Each ``I`` opens an interval; it ends 1
    microsecond before the pair's next ``D`` or before the next strictly
    later opening of the same driving key, whichever is first.  Openings of
    the same driving key at the same instant all stay open.
    """
    drv = driver_cols[0]
    w_pair = Window.partitionBy(pair_key).orderBy("ldts")
    ev = pair_status.withColumns({"_next_t": F.lead("ldts").over(w_pair), "_next_c": F.lead("cdc").over(w_pair)})
    opens = ev.filter(F.col("cdc") == "I")
    w_drv = Window.partitionBy(drv).orderBy(_micros("ldts")).rangeBetween(1, Window.unboundedFollowing)
    opens = opens.withColumn("_next_open", F.min("ldts").over(w_drv))
    end_self = F.when(F.col("_next_c") == "D", F.col("_next_t"))
    end = F.least(end_self, F.col("_next_open"))
    ledts = F.coalesce(end - F.expr("INTERVAL '0.000001' SECOND"), end_of_time())
    return opens.select(
        pair_key,
        *driver_cols,
        *other_cols,
        "ldts",
        ledts.alias("ledts"),
        end.isNull().alias("is_current"),
        "rsrc",
    )


_INTERVAL = "struct<partner:string,ldts:timestamp_ntz,ledts:timestamp_ntz,rsrc:string>"


def _close_before(out, t):
    """Close every interval still open that started before ``t``, 1 microsecond before ``t``."""
    return F.transform(
        out,
        lambda iv: F.when(
            iv["ledts"].isNull() & (iv["ldts"] < t),
            F.struct(
                iv["partner"].alias("partner"),
                iv["ldts"].alias("ldts"),
                (t - F.expr("INTERVAL '0.000001' SECOND")).alias("ledts"),
                iv["rsrc"].alias("rsrc"),
            ),
        ).otherwise(iv),
    )


def _step(acc, x):
    """Fold one sighting (sorted by time) into the driving key's state.

    State: the time being read (``cur_t``), the partners open before it
    (``open_prev``), the partners newly opened at it (``new_cur``) and the
    intervals so far (``out``).  Crossing to a later time with new openings
    closes the older intervals and makes the new partners the open set.
    """
    boundary = acc["cur_t"].isNull() | (x["ldts"] != acc["cur_t"])
    switch = boundary & (F.size(acc["new_cur"]) > 0)
    out = F.when(switch, _close_before(acc["out"], acc["cur_t"])).otherwise(acc["out"])
    open_prev = F.when(switch, acc["new_cur"]).otherwise(acc["open_prev"])
    new_cur = F.when(boundary, F.array().cast("array<string>")).otherwise(acc["new_cur"])
    is_new = ~F.array_contains(open_prev, x["partner"]) & ~F.array_contains(new_cur, x["partner"])
    opened = F.struct(
        x["partner"].alias("partner"), x["ldts"].alias("ldts"),
        F.lit(None).cast("timestamp_ntz").alias("ledts"), x["rsrc"].alias("rsrc"),
    )
    return F.struct(
        x["ldts"].alias("cur_t"),
        open_prev.alias("open_prev"),
        F.when(is_new, F.concat(new_cur, F.array(x["partner"]))).otherwise(new_cur).alias("new_cur"),
        F.when(is_new, F.concat(out, F.array(opened))).otherwise(out).alias("out"),
    )


def _finish(acc):
    return F.when(F.size(acc["new_cur"]) > 0, _close_before(acc["out"], acc["cur_t"])).otherwise(acc["out"])


def effectivity_delta(sightings: DataFrame, driver: str, partner: str) -> DataFrame:
    """Validity intervals of a relationship seen in a delta feed.

    A sighting opens an interval unless one for the pair is open; an interval
    ends 1 microsecond before the first strictly later opening of the same
    driving key with another partner; absence never ends it.  Whether a
    sighting opens depends on earlier openings, so the rule is a fold over
    the driving key's sightings in time order.  It runs JVM-side as an
    ``aggregate`` over the key's distinct ``(ldts, partner)`` sightings,
    which a map-side distinct reduces first: a group holds at most
    deliveries x partners entries whatever the raw volume.
    """
    none = "\u0000"  # stands for the unknown partner inside arrays
    base = (
        sightings.select(
            F.col(driver).alias("driver"),
            F.coalesce(F.col(partner), F.lit(none)).alias("partner"),
            "ldts",
            "rsrc",
            F.col("row_number").cast("long").alias("row_number"),
        )
        .groupBy("driver", "partner", "ldts")
        .agg(F.min(F.struct("row_number", "rsrc")).alias("f"))
        .select("driver", F.struct("ldts", "partner", F.col("f.rsrc").alias("rsrc")).alias("s"))
    )
    init = F.struct(
        F.lit(None).cast("timestamp_ntz").alias("cur_t"),
        F.array().cast("array<string>").alias("open_prev"),
        F.array().cast("array<string>").alias("new_cur"),
        F.array().cast(f"array<{_INTERVAL}>").alias("out"),
    )
    folded = base.groupBy("driver").agg(F.array_sort(F.collect_list("s")).alias("seq")).select(
        "driver", F.explode(F.aggregate("seq", init, _step, _finish)).alias("iv")
    )
    return folded.select(
        F.col("driver").alias(driver),
        F.when(F.col("iv.partner") != F.lit(none), F.col("iv.partner")).alias(partner),
        F.col("iv.ldts").alias("ldts"),
        F.coalesce(F.col("iv.ledts"), end_of_time()).alias("ledts"),
        F.col("iv.ledts").isNull().alias("is_current"),
        F.col("iv.rsrc").alias("rsrc"),
    )

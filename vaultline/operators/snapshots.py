"""Snapshot control and point-in-time (PIT) tables.

The snapshot tables have one row per day, so they are bounded by the length
of the calendar, not by the data; joins against them are broadcast.  A PIT
row points each key, at each reporting snapshot, at the load time of the
version valid then.  Other as-of lookups use a history's validity intervals
(``lead`` over the key's versions) joined to the broadcast snapshots, never
a range self-join of a history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.keys import beginning_of_time, dimension_key


def snapshot_calendar(
    spark: SparkSession,
    start: dt.date,
    today: dt.date,
    last_load_day: Column | None = None,
    load_days: DataFrame | None = None,
    time_of_day: str = "23:59:59",
) -> DataFrame:
    """One ``sdts`` per day at ``time_of_day`` from ``start`` through the later of
    ``today`` and the latest load day; ``replacement_sdts`` is that day's midnight."""
    end = F.lit(today)
    base = spark.range(1).select(F.lit(start).alias("s"), end.alias("e"))
    if load_days is not None:
        last = load_days.agg(F.max("load_date").alias("m"))
        base = base.crossJoin(last).select("s", F.greatest("e", F.coalesce("m", "e")).alias("e"))
    days = base.select(F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.select(
        F.to_timestamp_ntz(F.concat(F.col("d").cast("string"), F.lit(" " + time_of_day))).alias("sdts"),
        F.col("d").cast("timestamp_ntz").alias("replacement_sdts"),
    )


def snapshot_retention(
    calendar: DataFrame,
    today: dt.date,
    daily_days: int = 7,
    weekly_years: int = 0,
    monthly_years: int = 1,
    yearly: bool = True,
) -> DataFrame:
    """Mark retained snapshots: daily for ``daily_days`` days ending today,
    Mondays for ``weekly_years`` years, 1sts of months for ``monthly_years``
    years, and every 1 January."""
    d = F.to_date("sdts")
    t = F.lit(today)
    is_daily = (d <= t) & (d > F.date_sub(t, daily_days))
    is_weekly = (F.dayofweek(d) == 2) & (d <= t) & (d > F.add_months(t, -12 * weekly_years))
    is_monthly = (F.dayofmonth(d) == 1) & (d <= t) & (d >= F.add_months(t, -12 * monthly_years))
    is_yearly = (F.dayofyear(d) == 1) & F.lit(yearly)
    return calendar.select(
        "sdts",
        is_daily.alias("is_daily"),
        is_weekly.alias("is_weekly"),
        is_monthly.alias("is_monthly"),
        is_yearly.alias("is_yearly"),
        (is_daily | is_weekly | is_monthly | is_yearly).alias("is_active"),
    )


def reporting_snapshots(calendar: DataFrame, load_days: DataFrame) -> DataFrame:
    """The calendar snapshot of every load day; all active, the newest flagged latest."""
    days = load_days.select(F.col("load_date").alias("d")).distinct()
    snaps = calendar.join(F.broadcast(days), F.to_date("sdts") == F.col("d"), "left_semi")
    latest = snaps.agg(F.max("sdts").alias("_m"))
    return snaps.crossJoin(F.broadcast(latest)).select(
        "sdts",
        "replacement_sdts",
        F.lit(True).alias("is_active"),
        (F.col("sdts") == F.col("_m")).alias("is_latest"),
    )


def validity(history: DataFrame, key: str) -> DataFrame:
    """Distinct ``(key, ldts)`` versions with the start of the next version (``_to``)."""
    versions = history.select(key, "ldts").distinct()
    w = Window.partitionBy(key).orderBy("ldts")
    return versions.withColumn("_to", F.lead("ldts").over(w))


def as_of(history: DataFrame, key: str, snapshots: DataFrame) -> DataFrame:
    """``(key, sdts, ldts)``: the key's newest version with ``ldts <= sdts`` at each snapshot.

    The snapshots side is one row per reporting day and is broadcast; each
    version meets only the snapshots inside its validity interval.
    """
    v = validity(history, key)
    s = snapshots.select("sdts")
    cond = (F.col("ldts") <= F.col("sdts")) & (F.col("_to").isNull() | (F.col("sdts") < F.col("_to")))
    return v.join(F.broadcast(s), cond).select(key, "sdts", "ldts")


def pit(
    base: DataFrame,
    hk: str,
    bks: list[str],
    histories: dict,
    snapshots: DataFrame,
    dim_key: str | None = None,
) -> DataFrame:
    """Point-in-time table: one row per key of ``base`` and snapshot with the key's ``ldts <= sdts``.

    ``histories`` maps a name to rows with ``hk`` and ``ldts``; ``ldts_<name>`` is the key's newest
    ``ldts <= sdts`` there, else the ghost time.  The key and the load times of all its histories
    meet in one grouping, which holds at most one time per delivery and history; each snapshot then
    looks up its pointers there.  Work thus grows with the versions read and the rows written.
    """
    times = base.select(hk, F.struct(*bks).alias("_key"), F.col("ldts").alias("_born"), F.lit("").alias("_name"), "ldts")
    for name, rows in histories.items():
        times = times.unionByName(rows.select(hk, F.lit(name).alias("_name"), "ldts"), allowMissingColumns=True)
    keys = times.groupBy(hk).agg(
        F.max("_key").alias("_key"), F.min("_born").alias("_born"),
        *[F.collect_set(F.when(F.col("_name") == name, F.col("ldts"))).alias(f"_{name}") for name in histories])
    days = snapshots.agg(F.collect_list("sdts").alias("_days"))
    rows = keys.where(F.col("_born").isNotNull()).crossJoin(F.broadcast(days)).withColumn(
        "sdts", F.explode(F.filter("_days", lambda s: s >= F.col("_born"))))
    dimension = [dimension_key(F.col(f"_key.{bks[0]}"), F.col("sdts")).alias(dim_key)] if dim_key else []
    pointers = [F.coalesce(F.array_max(F.filter(f"_{n}", lambda t: t <= F.col("sdts"))), beginning_of_time()).alias(f"ldts_{n}")
                for n in histories]
    return rows.select("sdts", *[F.col(f"_key.{b}").alias(b) for b in bks], hk, *dimension, *pointers)


def restrict_to_snapshots(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Keep rows whose ``sdts`` is one of the wanted snapshots."""
    return df.join(F.broadcast(snapshots.select("sdts")), "sdts", "left_semi")

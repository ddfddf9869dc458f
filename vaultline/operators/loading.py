"""Typed load of one feed: trimming, typing, checks and lineage.

A load row keeps the typed fields, the lineage (``ldts``, ``edts_in``,
``rsrc``, ``row_number``, ``raw_data``) and the check results
(``is_dub_check_ok``, ``is_key_check_ok``, ``is_check_ok``, ``chk_all_msg``).
Rows that fail a check stay in the load table; the vault reads only accepted
rows and the quarantine only rejected ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.lineage import business_date, business_day, delivery_ldts, load_time
from vaultline.functions.text import blank_to_null, strict_date, to_decimal


@dataclass(frozen=True)
class Field:
    """One delivered column, in file order, with its declared type."""

    name: str
    kind: str = "text"  # text | date | decimal
    precision: int = 38
    scale: int = 0

    @property
    def spark_type(self) -> str:
        if self.kind == "date":
            return "date"
        if self.kind == "decimal":
            return f"decimal({self.precision},{self.scale})"
        return "string"

    def typed(self, text: Column) -> Column:
        if self.kind == "date":
            return strict_date(text)
        if self.kind == "decimal":
            return to_decimal(text, self.precision, self.scale)
        return text


@dataclass(frozen=True)
class FeedSpec:
    """Declared shape of a feed: fields by position, required key and duplicate key."""

    system: str
    entity: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    dup_key: tuple[str, ...]
    landed_table: str | None = None  # landed Parquet table; None for raw-line feeds
    may_repeat: bool = False  # whole rows may be landed twice
    full_extract: bool = True
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def table_name(self) -> str:
        return f"load_{self.system}_{self.entity}"

    @property
    def path_prefix(self) -> str:
        return f"ldts/{self.system}/{self.entity}/"

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


def landed_rows(landed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw rows of a landed table in the common shape.

    Columns: the feed fields as text, ``file_name``, ``row_number`` and
    ``field_count_ok``; :func:`typed_load` renders the landed row as its
    delivery line (``raw_data``).
    Rows landed twice (equal ``file_name`` and ``row_number``) are removed
    by :func:`typed_load`.
    """
    return landed.select(
        *[F.col(n).cast("string").alias(n) for n in spec.names],
        "file_name",
        F.col("row_number").cast("long").alias("row_number"),
        F.lit(True).alias("field_count_ok"),
    )


def line_rows(scanned: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw rows of a line feed from split lines (``file_name, line_no, line, fields``).

    A line whose field count differs from the declared one keeps NULL fields
    and fails the type check.
    """
    n = len(spec.fields)
    ok = F.size("fields") == n
    return scanned.select(
        *[F.when(ok, F.col("fields")[i]).alias(f.name) for i, f in enumerate(spec.fields)],
        "file_name",
        F.col("line_no").cast("long").alias("row_number"),
        F.col("line").alias("raw_data"),
        ok.alias("field_count_ok"),
    )


def stamped(raw: DataFrame, files: list[str]) -> DataFrame:
    """Rows of ``files`` with the times their paths name, ``ldts`` and ``edts_in``.

    A path is read once, not once per row; the list of files is small and broadcast.
    """
    times = raw.sparkSession.createDataFrame([(f, load_time(f), business_day(f)) for f in files],
                                             "file_name string, ldts timestamp_ntz, edts_in date")
    return raw.join(F.broadcast(times), "file_name")


def delivered_line(names) -> Column:
    """The landed row as its delivery line: fields re-escaped and joined by ';', NULL as '\\N'."""
    parts = [
        F.coalesce(F.replace(F.replace(F.col(n), F.lit("\\"), F.lit("\\\\")), F.lit(";"), F.lit("\\;")), F.lit("\\N"))
        for n in names
    ]
    return F.concat_ws(";", *parts)


def _message(check: str, names) -> str:
    return '{"' + check + '": "' + ", ".join(names) + '"}'


def typed_load(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Type and check raw rows of one feed into load rows.

    * every field is trimmed, empty text is NULL; typed fields convert strictly
      and a non-empty value that does not convert fails the type check;
    * the key check fails when a part of the required key is NULL;
    * the duplicate check passes only the lowest ``(rsrc, row_number)`` among
      rows of equal ``ldts`` and duplicate key, NULL equal to NULL;
    * both read the typed values, so a key part that does not convert is missing.

    Times come from columns ``ldts`` and ``edts_in`` if :func:`stamped` has added them.

    Copies of a landed row (equal ``file_name`` and ``row_number``) are equal
    in every column, so they share a duplicate group and sit next to each
    other in its ``(rsrc, row_number)`` order: one window over the group both
    drops the copies and ranks the rows, in a single shuffle.  A group is one
    delivery's rows of one key; window buffers spill, so a very hot key is
    slow but not fatal.
    """
    # Only the window's keys are computed before its shuffle; typing and the
    # raw-row text run after it, spread over the shuffle partitions.
    kinds = {f.name: f for f in spec.fields}
    dup_parts = {f"_d{i}": kinds[k].typed(blank_to_null(F.col(k))) for i, k in enumerate(spec.dup_key)}
    if "ldts" not in raw.columns:
        raw = raw.withColumns({"ldts": delivery_ldts(F.col("file_name")), "edts_in": business_date(F.col("file_name"))})
    keyed = raw.select("*", *[c.alias(n) for n, c in dup_parts.items()])
    w = Window.partitionBy("ldts", *dup_parts).orderBy("file_name", "row_number")
    ranked = keyed.withColumns({
        "_rank": F.dense_rank().over(w),
        "_prev": F.lag(F.struct("file_name", "row_number")).over(w),
    }).filter(
        F.col("_prev").isNull()
        | (F.col("_prev.file_name") != F.col("file_name"))
        | (F.col("_prev.row_number") != F.col("row_number"))
    )
    text = {f.name: blank_to_null(F.col(f.name)) for f in spec.fields}
    typed_cols = [f.typed(text[f.name]).alias(f.name) for f in spec.fields]
    type_failures = [
        F.when(text[f.name].isNotNull() & f.typed(text[f.name]).isNull(), F.lit(f.name))
        for f in spec.fields
        if f.kind != "text"
    ]
    failed_types = F.array_compact(F.array(*type_failures)) if type_failures else F.array().cast("array<string>")
    key_ok = F.lit(True)
    for k in spec.key:
        key_ok = key_ok & kinds[k].typed(text[k]).isNotNull()
    checked = ranked.select(
        *typed_cols,
        "ldts",
        "edts_in",
        F.col("file_name").alias("rsrc"),
        "row_number",
        F.col("raw_data") if "raw_data" in raw.columns else delivered_line(spec.names).alias("raw_data"),
        F.when(F.col("field_count_ok"), failed_types)
        .otherwise(F.array(F.lit("field_count")))
        .alias("_type_failures"),
        "_rank",
        key_ok.alias("_key_ok"),
    )
    checked = checked.withColumns(
        {"is_dub_check_ok": F.col("_rank") == 1, "is_key_check_ok": F.col("_key_ok"),
         "_type_ok": F.size("_type_failures") == 0}
    )
    msgs = F.array_compact(
        F.array(
            F.when(~F.col("is_dub_check_ok"), F.lit(_message("dub_check", ["ldts", *spec.dup_key]))),
            F.when(~F.col("is_key_check_ok"), F.lit(_message("key_check", spec.key))),
            F.when(
                ~F.col("_type_ok"),
                F.concat(F.lit('{"type_check": "'), F.array_join("_type_failures", ", "), F.lit('"}')),
            ),
        )
    )
    return checked.select(
        *spec.names,
        "ldts",
        "edts_in",
        "rsrc",
        "row_number",
        "raw_data",
        "is_dub_check_ok",
        "is_key_check_ok",
        (F.col("is_dub_check_ok") & F.col("is_key_check_ok") & F.col("_type_ok")).alias("is_check_ok"),
        msgs.alias("chk_all_msg"),
    )


def quarantine(load: DataFrame, system: str) -> DataFrame:
    """Rejected rows of one load table with the fields the quarantine keeps."""
    return load.filter(~F.col("is_check_ok")).select(
        F.lit(system).alias("source_system"), "rsrc", "row_number", "ldts", "raw_data", "chk_all_msg"
    )


def accepted(load: DataFrame) -> DataFrame:
    """Rows that passed every check."""
    return load.filter(F.col("is_check_ok"))

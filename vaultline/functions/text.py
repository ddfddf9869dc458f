"""Typing of delivered text and splitting of raw delimited lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every field follows a ';' (one is put in front of the line): a run of
# characters that are neither ';' nor '\', or a backslash escape of any
# character (a lone trailing backslash is kept as text).  The possessive
# quantifiers keep the matcher from recursing, whatever a field's length.
_FIELD_PATTERN = r"(?s);((?:[^;\\]++|\\.|\\\z)*+)"


def blank_to_null(c: Column) -> Column:
    """Trim blanks; empty text becomes NULL."""
    t = F.trim(c)
    return F.when(t != "", t)


def strict_date(c: Column) -> Column:
    """Strict DD.MM.YYYY calendar date; anything else is NULL."""
    return F.when(c.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), F.try_to_date(c, "dd.MM.yyyy"))


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """'.'-decimal text to decimal(p, s), rounded half up to the scale; NULL when it does not convert."""
    return c.try_cast(f"decimal({precision},{scale})")


def split_escaped(line: Column) -> Column:
    r"""Split a raw line at every ';' not escaped by a backslash.

    Inside a field '\;' becomes ';' and '\\\\' becomes '\\', and an escaped line
    break loses its backslash; a field that is exactly '\\N' becomes NULL.  Blanks are kept.  An empty line gives one
    empty field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda x: F.when(x == F.lit("\\N"), F.lit(None).cast("string")).otherwise(
            F.regexp_replace(x, r"\\([;\\\n\r])", "$1")
        ),
    )

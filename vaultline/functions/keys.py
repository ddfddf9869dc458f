"""Business keys, hash keys and hashdiffs.

Hash input encoding: every part is cast to text, wrapped in double quotes
with backslash and double quote escaped, and a NULL part is written as an
unquoted ``~``.  Parts are joined with ``,``.  The encoding is injective, so
two different tuples never share a hash input (a bare ``concat_ws`` would
drop NULLs and collide).  Hub and link keys are upper-cased before hashing
(keys compare case-insensitively); hashdiffs are not (a change of case is a
change).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ghost keys: the hash of an unknown (NULL) business key and of an erroneous one.
UNKNOWN_KEY = "0" * 32
ERROR_KEY = "f" * 32

# Time sentinels: beginning of time (ghost load time) and end of time (open interval end).
BEGINNING_OF_TIME = _dt.datetime(1, 1, 1, 0, 0, 1)
END_OF_TIME = _dt.datetime(8888, 12, 31, 23, 59, 59)


def beginning_of_time() -> Column:
    """Ghost load time as a ``timestamp_ntz`` literal."""
    return F.lit("0001-01-01 00:00:01").cast("timestamp_ntz")


def end_of_time() -> Column:
    """Open interval end as a ``timestamp_ntz`` literal."""
    return F.lit("8888-12-31 23:59:59").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_key(c: Column | str) -> Column:
    """Trimmed, upper-cased key text; empty text becomes NULL."""
    t = F.upper(F.trim(_col(c).cast("string")))
    return F.when(t != "", t)


def _encode(parts: list[Column]) -> Column:
    quoted = []
    for p in parts:
        text = p.cast("string")
        esc = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
        quoted.append(F.coalesce(F.concat(F.lit('"'), esc, F.lit('"')), F.lit("~")))
    return F.concat_ws(",", *quoted)


def hash_key(*parts: Column | str) -> Column:
    """MD5 of already normalised key parts; all parts NULL gives the unknown key."""
    cols = [_col(p) for p in parts]
    all_null = None
    for c in cols:
        all_null = c.isNull() if all_null is None else (all_null & c.isNull())
    return F.when(all_null, F.lit(UNKNOWN_KEY)).otherwise(F.md5(_encode(cols)))


def hub_hash(*parts: Column | str) -> Column:
    """Hash key of a hub row from normalised parts; any NULL part gives the unknown key."""
    cols = [_col(p) for p in parts]
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(any_null, F.lit(UNKNOWN_KEY)).otherwise(F.md5(_encode(cols)))


def business_key(*parts: Column | str) -> Column:
    """Business key text: normalised parts joined by '_'; NULL when any part is NULL."""
    cols = [_col(p) for p in parts]
    if len(cols) == 1:
        return cols[0]
    return F.concat(*[x for i, c in enumerate(cols) for x in ([c] if i == 0 else [F.lit("_"), c])])


def link_hash(*role_parts: Column | str) -> Column:
    """Hash of a key combination over all roles' normalised parts, NULL parts kept as tokens."""
    return F.md5(_encode([_col(p) for p in role_parts]))


def hash_diff(*payload: Column | str) -> Column:
    """Case-sensitive fingerprint of a payload; equal iff all values are equal (NULL equal to NULL)."""
    return F.md5(_encode([_col(p) for p in payload]))


def dimension_key(bk: Column | str, sdts: Column | str) -> Column:
    """Per-snapshot dimension key: hash of the business key and the snapshot time."""
    return F.md5(_encode([_col(bk), F.date_format(_col(sdts), "yyyy-MM-dd HH:mm:ss.SSSSSS")]))


def key_text(*parts: Column | str) -> Column:
    """Exact text encoding of a tuple (NULL kept as a token); usable as a join or group key."""
    return _encode([_col(p) for p in parts])

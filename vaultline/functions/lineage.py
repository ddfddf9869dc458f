"""Lineage taken from a delivery path.

Path shape: ``ldts/<system>/<entity>/<folder>/<entity>_<business yyyyMMdd>_<load yyyyMMdd>_<HHmmss>.csv``.
The first date is the business date of the file, the second date and the
time give the load timestamp.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_STAMP = r"_(\d{8})_(\d{8})_(\d{6})\.csv$"


def delivery_ldts(path: Column) -> Column:
    """Load timestamp (timestamp_ntz) from the second date and time of the file name."""
    text = F.concat(F.regexp_extract(path, _STAMP, 2), F.lit("_"), F.regexp_extract(path, _STAMP, 3))
    return F.try_to_timestamp(text, F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz")


def business_date(path: Column) -> Column:
    """Business date of the delivery, the first date of the file name."""
    return F.try_to_date(F.regexp_extract(path, _STAMP, 1), "yyyyMMdd")


def load_day(path: Column) -> Column:
    """Load date named in the path (second date)."""
    return F.try_to_date(F.regexp_extract(path, _STAMP, 2), "yyyyMMdd")


def feed_of_path(path: Column) -> Column:
    """'<system>/<entity>' part of a delivery path."""
    return F.regexp_extract(path, r"^(?:.*/)?ldts/([^/]+/[^/]+)/", 1)


def system_of_path(path: Column) -> Column:
    """'<system>' part of a delivery path (webshop, roadshow or misc)."""
    return F.regexp_extract(path, r"^(?:.*/)?ldts/([^/]+)/", 1)


def _parsed(path: str, pattern: str, *parts: int) -> dt.datetime | None:
    found = re.search(_STAMP, path)
    try:
        return dt.datetime.strptime("".join(found[p] for p in parts), pattern) if found else None
    except ValueError:
        return None


def load_time(path: str) -> dt.datetime | None:
    """Load timestamp of one path, as :func:`delivery_ldts` gives it for a column."""
    return _parsed(path, "%Y%m%d%H%M%S", 2, 3)


def business_day(path: str) -> dt.date | None:
    """Business date of one path, as :func:`business_date` gives it for a column."""
    day = _parsed(path, "%Y%m%d", 1)
    return day.date() if day else None

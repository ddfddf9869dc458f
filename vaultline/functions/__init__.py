"""Column expressions shared by all jobs: keys, hashes, typing and lineage."""

from vaultline.functions.keys import (
    BEGINNING_OF_TIME,
    END_OF_TIME,
    ERROR_KEY,
    UNKNOWN_KEY,
    business_key,
    dimension_key,
    hash_diff,
    hash_key,
    hub_hash,
    link_hash,
    normalise_key,
)
from vaultline.functions.lineage import delivery_ldts, business_date, feed_of_path, system_of_path
from vaultline.functions.text import blank_to_null, split_escaped, strict_date, to_decimal

__all__ = [
    "BEGINNING_OF_TIME",
    "END_OF_TIME",
    "ERROR_KEY",
    "UNKNOWN_KEY",
    "blank_to_null",
    "business_date",
    "business_key",
    "delivery_ldts",
    "dimension_key",
    "feed_of_path",
    "hash_diff",
    "hash_key",
    "hub_hash",
    "link_hash",
    "normalise_key",
    "split_escaped",
    "strict_date",
    "system_of_path",
    "to_decimal",
]

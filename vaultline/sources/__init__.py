"""Readers for deliveries (landed Parquet tables, raw lines, text files) and the stores of the warehouse's tables."""

from vaultline.sources.landed import read_landed, scan_delivery_lines

__all__ = ["read_landed", "scan_delivery_lines"]

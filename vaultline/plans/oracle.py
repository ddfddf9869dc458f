"""Reference SQL for some jobs, written for DuckDB over the landed tables.

Each ``sql/<job>.sql`` states the job's result independently of the Spark
code, with the landed tables registered as views under their own names.
Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    out = {}
    for f in resources.files("vaultline.plans.sql").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out

"""Each job with reference SQL must return the same rows as DuckDB running that SQL on the landed tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from vaultline.plans import jobs
from vaultline.plans.oracle import reference_sql

LANDED = ("kunde", "wohnort", "lieferadresse", "bestellung", "bestellposition", "lieferung", "roadshow_bestellung",
          "feed_lines")
SQL = reference_sql()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _rows(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("job", sorted(SQL))
def test_job_matches_reference_sql(spark, duck, folder, job):
    df = getattr(jobs, job)(spark, folder)
    columns = df.columns
    expected_rel = duck.execute(SQL[job])
    exp_cols = [d[0] for d in expected_rel.description]
    assert set(exp_cols) == set(columns), (job, exp_cols, columns)
    expected = [dict(zip(exp_cols, r)) for r in expected_rel.fetchall()]
    got = [r.asDict() for r in df.collect()]
    assert len(got) == len(expected), (job, len(got), len(expected))
    g, e = _rows(got, columns), _rows(expected, columns)
    diff = [(a, b) for a, b in zip(g, e) if a != b][:3]
    assert g == e, (job, diff)

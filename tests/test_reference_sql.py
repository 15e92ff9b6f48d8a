"""Each query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import duckdb
import pytest

from kosakata.jobs import lexicon, pages, sentences, streams, text
from kosakata.jobs.reference_sql import reference_sql
from kosakata.sources.tables import TABLES

from compare import assert_same_rows

MODULES = (text, pages, lexicon, sentences, streams)
SQL = reference_sql()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    ref, cols = duckdb_rows(sf001, SQL[name])
    got = job(name)(spark, sf001)
    assert got.columns == cols
    assert_same_rows([r.asDict() for r in got.collect()], ref, cols)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    ref, cols = duckdb_rows(folder, SQL[name])
    got = job(name)(spark, folder)
    assert_same_rows([r.asDict() for r in got.collect()], ref, cols)

"""Queries against their reference SQL on the stored tables."""

from __future__ import annotations

import duckdb

from kosakata.llm import jobs, reference_sql


def test_exact_duplicates(spark, sf001):
    database = duckdb.connect()
    database.sql(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    expected = database.sql(reference_sql.EXACT_DUPLICATES).fetchall()
    assert sorted(tuple(r) for r in jobs.group_exact_duplicates(spark, sf001).collect()) == sorted(expected)

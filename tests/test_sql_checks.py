"""Queries compared with the DuckDB statements kept beside them, and plan checks."""

from __future__ import annotations

from datetime import date

import duckdb
import pytest
from conftest import data_dir

import model
from seriesmill.plans import observations

TABLES = ["series_catalog", "ingest_runs", "api_responses", "raw_snapshots"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.sql(sql).fetchall()


def test_date_range_read_prunes_partitions(spark, scratch):
    from seriesmill.plans.refine import refine

    folder = data_dir("sf0.01")
    result = refine(spark, observations.landings(spark, folder), f"{scratch}/lake")
    df = observations.read_date_range(spark, result.silver_path, date(2025, 1, 1), date(2025, 3, 31))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "ano" in plan.split("PartitionFilters: [")[1].split("]")[0]
    silver = model.unified(model.table(folder, "raw_snapshots"))
    want = [r for r in silver if r[0] is not None and date(2025, 1, 1) <= r[0] <= date(2025, 3, 31)]
    assert model.spark_rows(df) == model.multiset(want)

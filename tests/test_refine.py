from __future__ import annotations

import pytest
from conftest import data_dir

import model
from seriesmill import lake
from seriesmill.plans.refine import read_bronze, read_silver, refine
from seriesmill.sources.landings import raw_file_discovery, read_landings

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_discovery_matches_model(spark, scale):
    folder = data_dir(scale)
    land = read_landings(spark, f"{folder}/raw_snapshots.parquet")
    got = model.spark_rows(raw_file_discovery(land).select("folder", "file_name", "snapshot_id", "written_at", "is_empty"))
    want = model.multiset(
        (r["folder"], r["file_name"], r["snapshot_id"], r["written_at"], r["content"] == "")
        for r in model.discovery(model.table(folder, "raw_snapshots"))
    )
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_refine_bronze_and_unified_match_model(spark, scale):
    folder = data_dir(scale)
    land = read_landings(spark, f"{folder}/raw_snapshots.parquet")
    root = lake.new_run_folder(spark, "test-refine")
    result = refine(spark, land, root)
    rows = model.table(folder, "raw_snapshots")
    for fonte in ("bcb", "ibge", "eia"):
        assert model.spark_rows(read_bronze(spark, root, fonte)) == model.multiset(model.bronze(rows, fonte))
        assert result.counts[fonte] == len(model.bronze(rows, fonte))
    silver = read_silver(spark, result.silver_path)
    assert model.spark_rows(silver) == model.multiset(model.unified(rows))
    assert silver.count() == sum(result.counts.values())


def test_rerun_changes_nothing(spark):
    folder = data_dir("sf0.001")
    land = read_landings(spark, f"{folder}/raw_snapshots.parquet")
    root = lake.new_run_folder(spark, "test-rerun")
    first = model.spark_rows(read_silver(spark, refine(spark, land, root).silver_path))
    second = model.spark_rows(read_silver(spark, refine(spark, land, root).silver_path))
    assert first == second

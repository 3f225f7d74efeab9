from __future__ import annotations

import math
import random
import re
from datetime import date

import pytest
from conftest import data_dir

import model
from seriesmill.operators.observation_reports import fold_versions, value_versions
from seriesmill.operators.records import explode_records
from seriesmill.plans import observations as obs
from seriesmill.specs import LANDINGS_SCHEMA

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    rows = model.table(folder, "raw_snapshots")
    return folder, model.unified(rows), model.versions(rows), model.table(folder, "series_catalog")


def test_duplicates(spark, case):
    folder, u, _, _ = case
    assert model.spark_rows(obs.observation_duplicates(spark, folder)) == model.multiset(model.observation_duplicates(u))


def test_partition_counts(spark, case):
    folder, u, _, _ = case
    assert model.spark_rows(obs.silver_partition_counts(spark, folder)) == model.multiset(model.silver_partition_counts(u))


def test_quality_report(spark, case):
    folder, u, _, _ = case
    assert model.spark_rows(obs.observation_quality_report(spark, folder)) == model.multiset(model.observation_quality_report(u))


def test_unmatched(spark, case):
    folder, u, _, cat = case
    assert model.spark_rows(obs.catalog_unmatched_indicators(spark, folder)) == model.multiset(model.catalog_unmatched(u, cat))


def test_coverage_gaps(spark, case):
    folder, u, _, cat = case
    assert model.spark_rows(obs.series_coverage_gaps(spark, folder)) == model.multiset(model.coverage_gaps(u, cat))


def test_first_seen(spark, case):
    folder, _, vers, _ = case
    assert model.spark_rows(obs.observation_first_seen(spark, folder)) == model.multiset(model.first_seen(vers))


def test_latest(spark, case):
    folder, _, vers, _ = case
    assert model.spark_rows(obs.latest_observations(spark, folder)) == model.multiset(model.latest(vers))


def test_value_history(spark, case):
    folder, _, vers, _ = case
    assert model.spark_rows(obs.observation_value_history(spark, folder)) == model.multiset(model.value_history(vers))


def test_versions_within_and_across_days_take_two_shuffles(spark, scratch, capsys):
    draw = random.Random(5)  # invented landings: few values, many of them on the same day or at the same time
    stamp = lambda: f"2024-01-{draw.randint(1, 9):02d}T{draw.randint(0, 9)}"
    names = [("eia", "oil"), ("eia", None), (None, None)]
    rows = [
        (*draw.choice(names), date(2024, 1, draw.randint(1, 4)), draw.choice([None, 1.0, 2.0]), stamp()) for _ in range(900)
    ]
    columns = "fonte string, indicador string, data_ref date, valor double, data_ingestao string"
    # Folded in two batches, so that some (stamp, value) pairs are there twice.
    halves = [fold_versions(spark.createDataFrame(half, columns)) for half in (rows[:450], rows[450:])]
    halves[0].unionByName(halves[1]).write.parquet(f"{scratch}/folded")
    found = value_versions(spark.read.parquet(f"{scratch}/folded"))
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert model.spark_rows(found) == model.multiset(model.value_history(rows))


def test_raw_files_are_parsed_once_and_before_rows_are_filtered(spark, scratch, capsys):
    content = '[{"valor": 1, "valor": 2, "data_ref": "2024-01-05"}, 7, null, {}]'
    files = [(1, "eia/petroleo", "a.json", None, content), (2, "eia/petroleo", "b.json", None, "[]")]
    spark.createDataFrame(files, LANDINGS_SCHEMA).write.parquet(f"{scratch}/raw")
    records = explode_records(spark.read.parquet(f"{scratch}/raw")).where("record['valor'] > 1 or size(record) = 0")
    assert [(r["item_index"], r["record"]) for r in records.collect()] == [(0, {"valor": "2", "data_ref": "2024-01-05"}), (3, {})]
    capsys.readouterr()
    records.explain()
    assert not re.search(r"Filter .*(from_json|map_from_entries)", capsys.readouterr().out)


def test_quantiles_within_rank_tolerance(spark, case):
    folder, u, _, _ = case
    groups = model.defaultdict(list)
    for _, v, i, f, _, _ in u:
        if v is not None:
            groups[(f, i)].append(v)
    got = {(r["fonte"], r["indicador"]): r for r in obs.value_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        r = got[k]
        n = len(vals)
        assert (r["n"], r["min_valor"], r["max_valor"]) == (n, vals[0], vals[-1])
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n + 1e-9


def test_distinct_estimate_within_five_percent(spark, case):
    folder, u, _, _ = case
    groups = model.defaultdict(set)
    counts = model.Counter()
    for d, _, i, f, a, m in u:
        groups[(f, a, m)].add((i, d))
        counts[(f, a, m)] += 1
    got = {(r["fonte"], r["ano"], r["mes"]): r for r in obs.distinct_observations_approx(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, s in groups.items():
        assert got[k]["n_rows"] == counts[k]
        assert abs(got[k]["approx_distinct"] - len(s)) <= 0.05 * len(s)


def test_monthly_summary(spark, case):
    folder, _, vers, _ = case
    want = model.monthly_summary(model.latest(vers))
    assert model.spark_rows(obs.monthly_indicator_summary(spark, folder)) == model.multiset(want)

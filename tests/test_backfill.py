"""The history backfill: planned windows, one value per date, and a ledger that spares repeated requests."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import model
from seriesmill.plans import backfill
from seriesmill.plans.observations import catalog

UNTIL = date(2026, 12, 31)


def test_windows_follow_one_another(spark):
    series = {r.series_id: r for r in catalog(spark, data_dir("sf0.001")).collect()}
    windows = {}
    for r in backfill.planned_windows(catalog(spark, data_dir("sf0.001")), UNTIL).collect():
        windows.setdefault(r.series_id, []).append((r.window_start, r.window_end))
    assert windows.keys() == series.keys()
    for i, found in windows.items():
        found.sort()
        assert found[0][0] <= series[i].listed_since <= found[0][1] and found[-1][1] == UNTIL
        assert all(a[1] + timedelta(1) == b[0] for a, b in zip(found, found[1:], strict=False))
        assert (found[1][1] - found[1][0]).days < (100 if series[i].frequency == "D" else 366)


def _json(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exchange_rates_match_brute_force(spark, scale):
    folder = data_dir(scale)
    rates = {c["series_id"] for c in model.table(folder, "series_catalog") if c["fonte"] == "bcb"}
    planned = {tuple(r) for r in backfill.planned_windows(catalog(spark, folder), UNTIL).collect()}
    last = {}
    for r in model.table(folder, "history_responses"):
        window = (r["series_id"], r["window_start"], r["window_end"])
        if window in planned and r["series_id"] in rates and r["http_status"] == 200 and _json(r["body"]) is not None:
            last[window] = max(last.get(window, (r["requested_at"], -1, "")), (r["requested_at"], r["response_id"], r["body"]))
    want = {}
    for (series, start, end), (*_, body) in last.items():
        for e in _json(body) if isinstance(_json(body), list) else []:
            day, value = model.dmy(e.get("data")), model.plain_decimal(e.get("valor"))
            if day and value is not None and start <= day <= end:
                want[series, day] = max(value, want.get((series, day), value))
    rows = backfill.history_backfill(spark, folder).collect()
    assert len({(r.series_id, r.data_ref) for r in rows}) == len(rows)
    assert {r.series_id for r in rows} - rates  # the other providers' series too
    assert {(r.series_id, r.data_ref): r.valor for r in rows if r.series_id in rates} == want


def test_a_window_is_asked_for_until_it_is_answered(spark, scratch):
    folder = data_dir("sf0.01")
    series = catalog(spark, folder)
    log = spark.read.parquet(f"{folder}/history_responses.parquet")
    whole = model.spark_rows(backfill.history_backfill(spark, folder))
    job, asked = backfill.Backfill(spark, scratch), []

    def answered(windows):
        asked.append({tuple(r) for r in windows.collect()})
        return backfill.answered_from_history(log)(windows)

    plan = backfill.planned_windows(series, UNTIL)
    job.run(plan.where(F.col("series_id") < 1005), series, answered)  # a first part
    job.run(plan, series, answered)
    assert model.spark_rows(job.observations()) == whole
    job.run(plan, series, answered)
    done = {tuple(r)[:3] for r in job.ledger().collect()}
    assert done and not asked[2] & done and len(done) == job.ledger().count()
    assert model.spark_rows(job.observations()) == whole

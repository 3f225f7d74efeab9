"""Landing a large fetch log: what its tasks hold, write and parse."""

from __future__ import annotations

import glob
import re
from datetime import datetime

from pyspark.sql import functions as F

from seriesmill.operators import payloads
from seriesmill.operators.snapshots import read_snapshot_records, read_snapshots, write_snapshots
from seriesmill.plans import fetches
from seriesmill.sources.landings import default_parallelism
from seriesmill.specs import PROVIDERS


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _land_small_runs(spark, raw_root: str, runs: int) -> None:
    ids = spark.range(runs).select(F.col("id").alias("run_id"))
    clocks = ids.select("run_id", F.lit(datetime(2024, 1, 1)).alias("started_at"))
    write_snapshots(spark, ids, clocks, raw_root, "ibge", F.to_json(F.struct(F.col("run_id").alias("ano"))))


def test_only_copied_responses_are_sorted_to_drop_copies(spark, scratch, capsys):
    rows = [(1, 7, "a"), (2, 7, "b"), (2, 7, "b"), (None, 7, "c"), (None, 7, "c"), (3, 8, None)]
    spark.createDataFrame(rows, "response_id long, series_id long, body string").write.parquet(f"{scratch}/log")
    catalog = spark.createDataFrame([(7, "bcb", "x")], "series_id long, fonte string, indicador string")
    found = payloads.distinct_responses(spark.read.parquet(f"{scratch}/log"), catalog)
    kept = sorted((r["response_id"] or 0, r["body"] or "", r["cat_fonte"] or "") for r in found.collect())
    assert kept == [(0, "c", "bcb"), (1, "a", "bcb"), (2, "b", "bcb"), (3, "", "")]
    assert re.search(r"ShuffledHashJoin .*LeftAnti", _plan(found, capsys))


def test_many_small_snapshots_are_written_by_many_tasks(spark, scratch):
    _land_small_runs(spark, scratch, 60)
    files = glob.glob(f"{scratch}/**/snapshot=*/part-*", recursive=True)
    assert len(files) == 60
    assert len({re.search(r"part-(\d+)", f)[1] for f in files}) > 4


def test_each_landed_line_is_parsed_once(spark, scratch, capsys):
    _land_small_runs(spark, scratch, 3)
    records = read_snapshot_records(spark, scratch)
    assert _plan(records, capsys).count("from_json") == len(PROVIDERS)
    assert sorted(r["record"]["ano"] for r in records.collect()) == ["0", "1", "2"]


def _log_of_rates(spark, scratch: str):
    """Fetched exchange rates: equal times, a date twice in a response, an element that isn't an object."""
    at, later = datetime(2024, 1, 5), datetime(2024, 1, 6)
    rate = '{{"data":"{}","valor":"{}"}}'.format
    a, b = "02/01/2024", "03/01/2024"
    rows = [
        (2, at, f"[{rate(a, '2')},{rate(b, '7')}]"),
        (-1, at, f"[{rate(a, '9')},{rate(a, '1')},{rate(a, 'x')}]"),
        (3, later, f"[{rate(a, '5')},{rate(a, '6')},{rate(a, ' 5 ')},{rate(a, 'x')},3]"),
        (4, later, f"[{rate(b, '7.0')}]"),
        (5, later, f"[{rate(b, '8')}] x"),
    ]
    log = spark.createDataFrame([(i, 7, t, 200, body) for i, t, body in rows],
                                "response_id long, series_id long, requested_at timestamp, http_status int, body string")
    log.write.parquet(f"{scratch}/api_responses.parquet")
    catalog = spark.createDataFrame([(7, "bcb", "rate")], "series_id long, fonte string, indicador string")
    catalog.write.parquet(f"{scratch}/series_catalog.parquet")


def test_latest_fetched_rates_are_found_without_sorting_elements(spark, scratch, capsys):
    _log_of_rates(spark, scratch)
    log = spark.read.parquet(f"{scratch}/api_responses.parquet")
    tagged = log.withColumns({"cat_fonte": F.lit("bcb"), "cat_indicador": F.lit("rate")})
    latest = payloads.bcb_readings(tagged).groupBy("indicador", "data_ref").agg(F.max_by("v", "last_order").alias("v"))
    assert sorted((r["data_ref"].day, r["v"]) for r in latest.collect()) == [(2, 5.0), (3, 7.0)]
    assert "Sort" not in _plan(latest, capsys)


def test_revised_rates_are_found_without_sorting_elements(spark, scratch, capsys):
    _log_of_rates(spark, scratch)
    revised = fetches.observation_revisions(spark, scratch)
    assert [tuple(r)[2:] for r in revised.collect()] == [(5, 9.0, 5.0)]
    assert not re.search(r"SortAggregate\(key=\[series_id", _plan(revised, capsys))


def test_exchange_rate_bodies_are_parsed_once_to_land(spark, scratch, capsys):
    bodies = [
        '[{"data":"02/01/2024","valor":"5.10"},null,{"valor":null}]',
        '[{"data":"03/01/2024","valor":5.10}]',
        '[{"data":"04/01/2024","valor":"a","note":"b"},7]',
        r'[{"data":"05/01/2024","a\"data":"b","valor":"10:30"}]',
    ]
    answers = spark.createDataFrame(
        [(i, "bcb", "rate", 200, True, b) for i, b in enumerate(bodies)],
        "run_id long, cat_fonte string, cat_indicador string, http_status int, body_is_json boolean, body string",
    )
    answers.write.parquet(f"{scratch}/answers")
    stamps = spark.createDataFrame([(i, "2024") for i in range(4)], "run_id long, data_ingestao string")
    rows = payloads.flatten_bcb(spark.read.parquet(f"{scratch}/answers"), stamps, keep_extras=True)
    found = sorted(((r["run_id"], r["data"], r["valor"], r["extras"]) for r in rows.collect()), key=str)
    assert found == [
        (0, "02/01/2024", "5.10", {}), (0, None, None, {}), (1, "03/01/2024", "5.10", {}),
        (2, "04/01/2024", "a", {"note": "b"}), (3, "05/01/2024", "10:30", {'a"data': "b"}),
    ]
    assert not re.search(r"Filter .*from_json", _plan(rows, capsys))


def test_snapshot_folders_are_listed_by_few_tasks(spark, scratch):
    _land_small_runs(spark, scratch, 60)
    spark.sparkContext.setJobGroup(scratch, "reading snapshots")
    try:
        lines = read_snapshots(spark, scratch, "ibge")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= default_parallelism(spark)
    assert lines.count() == 60

"""Streams resumed after a stop, merges repeated, and snapshot sinks read back."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import model
from seriesmill import lake
from seriesmill.plans.refine import refine_raw_root
from seriesmill.sources.landings import read_landings
from seriesmill.streaming import landings_stream, latest_merge, responses_stream
from seriesmill.streaming.latest_merge import LatestTable


def split_landings(spark, scratch, scale="odd"):
    """The landing log of one table folder, split by landing time into two Parquet files."""
    land = read_landings(spark, f"{data_dir(scale)}/raw_snapshots.parquet")
    cut = land.select(F.percentile_approx(F.unix_micros("written_at"), 0.5)).first()[0]
    early = land.where(F.unix_micros("written_at") <= cut)
    late = land.where(F.unix_micros("written_at") > cut)
    return early, late


def test_landing_stream_resumes_without_loss_or_repeat(spark, scratch):
    early, late = split_landings(spark, scratch)
    src = f"{scratch}/source"
    paths = landings_stream.StreamPaths(f"{scratch}/stream")

    def run():
        for q in landings_stream.run_landing_stream(spark, src, paths):
            q.awaitTermination()
        return model.spark_rows(
            landings_stream.read_stream_table(spark, paths).select("data_ref", "valor", "indicador", "fonte", "ano", "mes")
        )

    early.coalesce(1).write.parquet(src)
    first = run()
    late.coalesce(1).write.mode("append").parquet(src)  # more landings arrive; the stream resumes
    second = run()
    third = run()  # a restart with nothing new changes nothing
    landed = model.table(data_dir("odd"), "raw_snapshots")
    want = model.multiset(model.unified(model.counted(landed), listed=False))
    assert sum(first.values()) < sum(want.values())
    assert second == third == want


def test_landing_stream_quarantines_invalid_json(spark, scratch):
    rows = [
        (1, "bcb/cambio", "a.json", datetime(2024, 1, 1, tzinfo=timezone.utc), '[{"data": "02/01/2024", "valor": "1"}]'),
        (2, "bcb/cambio", "b.json", datetime(2024, 1, 2, tzinfo=timezone.utc), '[{"data": "02/01/2024"'),
    ]
    from seriesmill.specs import LANDINGS_SCHEMA

    spark.createDataFrame(rows, LANDINGS_SCHEMA).write.parquet(f"{scratch}/src")
    paths = landings_stream.StreamPaths(f"{scratch}/s")
    for q in landings_stream.run_landing_stream(spark, f"{scratch}/src", paths):
        q.awaitTermination()
    assert landings_stream.read_stream_table(spark, paths).count() == 1
    assert [r["snapshot_id"] for r in spark.read.parquet(paths.quarantine).collect()] == [2]


def test_latest_merge_in_batches_equals_latest_of_all(spark, scratch):
    early, late = split_landings(spark, scratch)
    src = f"{scratch}/src"
    early.coalesce(1).write.parquet(src)
    late.coalesce(1).write.mode("append").parquet(src)
    root = f"{scratch}/latest"
    latest_merge.run_merge_stream(spark, src, root, max_files_per_trigger=1).awaitTermination()
    rows = model.counted(model.table(data_dir("odd"), "raw_snapshots"))
    want = model.multiset(model.latest(model.versions(rows, listed=False)))
    table = LatestTable(spark, root)
    assert model.spark_rows(table.read()) == want
    # Merging the same landings again changes nothing.
    table.merge(early.unionByName(late), batch_id=99)
    assert model.spark_rows(table.read()) == want


def test_responses_stream_dedup_across_restart(spark, scratch):
    resp = spark.read.parquet(f"{data_dir('odd')}/api_responses.parquet")
    src = f"{scratch}/src"
    resp.where(F.col("response_id") % 2 == 0).coalesce(1).write.parquet(src)
    root = f"{scratch}/dedup"

    def run():
        out = responses_stream.unique_responses(responses_stream.read_response_stream(spark, src)).select(
            *responses_stream.DEDUP_COLUMNS, F.length("body").cast("int").alias("body_length")
        )
        return responses_stream._run_to_table(out, root, "responses")

    run()
    # The whole log arrives later, repeating every response already seen.
    resp.coalesce(1).write.mode("append").parquet(src)
    path = run()
    got = spark.read.parquet(path)
    want = {}
    for r in model.table(data_dir("odd"), "api_responses"):
        body = r.pop("body")
        want.setdefault(r["response_id"], (*r.values(), None if body is None else len(body)))
    assert model.spark_rows(got) == model.multiset(want.values())


def test_raw_folder_of_array_files_refines(spark, scratch):
    import json
    import os

    from seriesmill.plans.refine import read_silver, refine_raw_root

    raw = f"{scratch}/raw"
    os.makedirs(f"{raw}/eia/petroleo/sub")
    # Invented raw files: one listed, one ignored by name, one in a subfolder.
    rec = [{"data_ref": "2024-01-05", "valor": 80.5, "fonte": None}]
    for name in ("petroleo_20240301080000.json", "x.txt", "sub/y.json"):
        with open(f"{raw}/eia/petroleo/{name}", "w", encoding="utf-8") as fh:
            json.dump(rec, fh)
    result = refine_raw_root(spark, raw, f"{scratch}/lake")
    rows = read_silver(spark, result.silver_path).collect()
    assert [(r["data_ref"].isoformat(), r["valor"], r["indicador"], r["fonte"]) for r in rows] == [
        ("2024-01-05", 80.5, "brent_spot_usd_bbl", None)
    ]


def test_value_history_merged_in_batches_equals_batch_history(spark, scratch):
    from seriesmill.streaming.history_merge import ValueHistory, run_history_stream

    early, late = split_landings(spark, scratch)
    src = f"{scratch}/src"
    early.coalesce(1).write.parquet(src)
    late.coalesce(1).write.mode("append").parquet(src)
    root = f"{scratch}/history"
    run_history_stream(spark, src, root, max_files_per_trigger=1).awaitTermination()
    rows = model.counted(model.table(data_dir("odd"), "raw_snapshots"))
    want = model.multiset(model.value_history(model.versions(rows, listed=False)))
    history = ValueHistory(spark, root)
    assert model.spark_rows(history.versions()) == want
    stored = history.folded().count()
    history.merge(early.unionByName(late), batch_id=99)  # the same landings again: nothing is added
    assert history.folded().count() == stored
    assert model.spark_rows(history.versions()) == want


def test_replayed_merge_batches_add_nothing_twice(spark, scratch):
    from seriesmill.streaming.history_merge import ValueHistory

    early, late = split_landings(spark, scratch)
    latest = LatestTable(spark, f"{scratch}/latest")
    history = ValueHistory(spark, f"{scratch}/history")
    for table in (latest, history):
        table.merge(early, batch_id=0)
        table.merge(late, batch_id=1)
        table.merge(late, batch_id=1)  # the same batch replayed after a failure
    rows = model.counted(model.table(data_dir("odd"), "raw_snapshots"))
    vers = model.versions(rows, listed=False)
    assert model.spark_rows(latest.read()) == model.multiset(model.latest(vers))
    assert model.spark_rows(history.versions()) == model.multiset(model.value_history(vers))


def test_a_late_landing_splits_a_version_and_leaves_other_observations_alone(spark, scratch):
    import json

    from seriesmill.specs import LANDINGS_SCHEMA
    from seriesmill.streaming.history_merge import ValueHistory

    # Invented landings; the last of them is not valid JSON.
    def landing(i, day, value, stamp):
        record = {"data_ref": day, "valor": value, "indicador": "oil", "data_ingestao": stamp}
        return (i, "eia/petroleo", f"f{i}.json", datetime(2025, 1, i, tzinfo=timezone.utc), json.dumps([record]))

    first = [landing(1, "2024-05-03", 80, "2024-06"), landing(2, "2024-05-03", 80, "2024-08"), landing(3, "2024-05-10", 90, "2024-06")]
    late = [landing(4, "2024-05-03", 81, "2024-07"), (5, "eia/petroleo", "f5.json", datetime(2025, 1, 5, tzinfo=timezone.utc), "[{")]
    history = ValueHistory(spark, scratch)
    batch = lambda rows: spark.createDataFrame(rows, LANDINGS_SCHEMA)
    history.merge(batch(first), batch_id=1)
    found = lambda: {(r.data_ref.day, r.valor, r.valid_from, r.valid_to, r.n_rows) for r in history.versions().collect()}
    other = (10, 90.0, "2024-06", None, 1)
    assert found() == {other, (3, 80.0, "2024-06", None, 2)}
    for _ in range(2):  # the second time as a retry
        history.merge(batch(late), batch_id=2)
        split = {(3, 80.0, "2024-06", "2024-07", 1), (3, 81.0, "2024-07", "2024-08", 1), (3, 80.0, "2024-08", None, 1)}
        assert found() == {other, *split}
    assert [r.snapshot_id for r in history.quarantine().collect()] == [5]
    rewritten = spark.read.parquet(f"{scratch}/value_versions").where("batch_id = 2").select("data_ref").distinct().count()
    assert rewritten == 1


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_history_merged_by_years_equals_brute_force(spark, scale):
    from seriesmill.streaming.history_merge import observation_value_history_merge

    rows = model.counted(model.table(data_dir(scale), "raw_snapshots"))
    want = model.multiset(model.value_history(model.versions(rows, listed=False)))
    assert model.spark_rows(observation_value_history_merge(spark, data_dir(scale))) == want

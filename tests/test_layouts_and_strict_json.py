"""Tables stored as folders of part files, and text that only looks like JSON."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seriesmill.functions.jsontext import is_valid_json
from seriesmill.functions.parsing import parse_plain_decimal
from seriesmill.plans import raw_audits
from seriesmill.plans.refine import refine
from seriesmill.specs import LANDINGS_SCHEMA
from seriesmill.streaming import landings_stream, latest_merge, responses_stream
from tests.conftest import data_dir

TABLES = ("raw_snapshots", "api_responses", "series_catalog", "ingest_runs")


@pytest.mark.parametrize(
    "job",
    [
        landings_stream.macro_indicators_stream,
        latest_merge.latest_observations_merge,
        responses_stream.responses_stream_dedup,
        responses_stream.ingest_responses_stream,
    ],
)
def test_streams_read_files_and_folders_alike(spark, scratch, job):
    for name in TABLES:
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    one_file, parts = job(spark, data_dir("sf0.001")), job(spark, scratch)
    key = lambda df: df.agg(F.count("*"), F.count_distinct(F.xxhash64(*[c for c in df.columns]))).first()
    assert key(one_file)[0] > 0
    assert key(one_file) == key(parts)


def test_only_whole_json_values_are_valid(spark):
    # Made up: deliberately broken texts.
    texts = {
        '[{"a":1}]': True, "null": True, "5": True, '"x"': True, "{}": True, " [] ": True,
        "[1] junk": False, "[1][2]": False, "[1]]": False, "{'a':1}": False, "[NaN]": False, "": False, "[1,": False,
        "1,2": False,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_valid_json(F.col("t")).alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def _landing(spark, *rows):
    full = [(i, folder, f"f{i}.json", None, text) for i, (folder, text) in enumerate(rows)]
    names = ["snapshot_id", "folder", "file_name", "written_at", "content"]
    ddl = "snapshot_id long, folder string, file_name string, written_at timestamp, content string"
    return spark.createDataFrame(full, ddl).select(*[n for n in names if n in LANDINGS_SCHEMA.fieldNames()])


def test_broken_files_elsewhere_stop_nothing(spark, scratch):
    good = '[{"data":"02/01/2024","valor":"4.9","indicador":"x","fonte":"bcb"}]'
    landings = _landing(spark, ("bcb/cambio", good), ("eia/petroleo", "[1] junk"), ("other", "{"))
    assert refine(spark, landings, scratch, sources=("bcb",), write_unified=False).counts["bcb"] == 1
    with pytest.raises(Exception, match="not a valid JSON array"):
        refine(spark, landings, scratch + "/all")


def test_any_white_space_around_numbers_is_ignored(spark):
    row = spark.createDataFrame([(" 5.1 ",)], "t string").select(parse_plain_decimal("t")).first()
    assert row[0] == 5.1


def test_compaction_counts_every_file_it_skips(spark, scratch):
    # Made up: deliberately broken texts next to sound ones.
    texts = ['[{"a":1}]', "[]", '[{"a":1}] junk', "[NaN]", "{}", "[{'a':1}]"]
    landings = _landing(spark, *[("bcb/cambio", t) for t in texts])
    landings.write.parquet(f"{scratch}/raw_snapshots.parquet")
    assert raw_audits.compact_records(spark, scratch).count() == 1
    assert {r["snapshot_id"] for r in raw_audits.skipped_invalid_files(spark, scratch).collect()} == {2, 3, 4, 5}


# Invented files and answers: numbers in place of texts, and arrays that hold more than records.


def _landed(spark, *contents):
    from datetime import datetime

    from seriesmill.specs import LANDINGS_SCHEMA

    rows = [(i, "eia/petroleo", f"f{i}.json", datetime(2025, 1, 1), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, LANDINGS_SCHEMA)


def test_elements_that_are_no_objects_dont_spoil_a_file(spark):
    from seriesmill.operators.records import explode_records

    landed = _landed(spark, '[5, {"valor": 1}, null, "x", [1], {"valor": 2}]', "[5]", "[]", "")
    found = explode_records(landed, on_invalid="fail").orderBy("item_index").collect()
    assert [(r.snapshot_id, r.item_index, r.record) for r in found] == [(0, 1, {"valor": "1"}), (0, 5, {"valor": "2"})]
    assert explode_records(_landed(spark, '{"valor": 1}', "[{]"), on_invalid="skip").count() == 0


def test_distinct_records_are_told_apart_by_type(spark, scratch):
    from seriesmill.plans import raw_audits

    contents = ['[5, "5"]', '[{"a": 5}, {"a": "5"}]', '[{"a": 1, "b": 2}, {"b": 2, "a": 1}]', '[{"a": 1, "a": 2}, {"a": 3}]']
    _landed(spark, *contents).write.parquet(f"{scratch}/raw_snapshots.parquet")
    found = raw_audits.raw_file_integrity(spark, scratch).orderBy("snapshot_id").collect()
    assert [(r.n_records, r.n_distinct_records) for r in found] == [(2, 2), (2, 2), (2, 1), (2, 2)]


def test_rates_sent_as_numbers_keep_their_digits(spark):
    from seriesmill.operators import payloads

    body = r'[{"data": "02/01/2024", "valor": 5.10}, {"valor" : -1E2, "note": "\"valor\": 7.10", "data": null}, 3]'
    answers = spark.createDataFrame([(1, 1, "bcb", "rate", 200, body)], "response_id long, run_id long, cat_fonte string, cat_indicador string, http_status int, body string")
    stamps = spark.createDataFrame([(1, "now")], "run_id long, data_ingestao string")
    rows = payloads.flatten_bcb(answers, stamps, keep_extras=True).collect()
    assert [(r.data, r.valor, r.extras) for r in rows] == [("02/01/2024", "5.10", {}), (None, "-1E2", {"note": '"valor": 7.10'})]

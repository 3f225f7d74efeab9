"""The end-to-end golden case and the edge cases of parsing, typing and the refinement job.

All payloads and raw files here are invented for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest

import model
from seriesmill import lake
from seriesmill.operators import payloads
from seriesmill.plans.refine import read_bronze, read_silver, refine, unified_from_ingested
from seriesmill.specs import LANDINGS_SCHEMA

RUN_CLOCK = datetime(2024, 3, 1, 8, 0, 0, 123456, tzinfo=timezone.utc)
STAMP = "2024-03-01T08:00:00.123456"

BCB_1 = '[{"data": "02/01/2024", "valor": "5.1000"}, {"data": "29/02/2024", "valor": "5.2500"}]'
BCB_10813 = (
    '[{"data": "02/01/2024", "valor": "5.1006"}, {"data": "31/02/2024", "valor": "5.3000"},'
    ' {"data": "03/01/2024", "valor": "5,12"}]'
)
IBGE = (
    '[{"resultados": [{"series": [{"serie": {"202401": "0.40", "202402": "0,75", "202403": "...",'
    ' "202404": null, "202413": "-0.10", "2024": "1.0"}}, {"serie": {"202401": "9.99"}}]}]}]'
)
EIA = (
    '{"response": {"data": [{"period": "2024-01-05", "value": "80.25"}, {"period": "2024-02-02", "value": 81.5},'
    ' {"period": "2024-02-09", "value": null}, {"value": "82.0"}, {"period": null, "value": "83.0"}]}}'
)

GOLDEN_SILVER = [
    (date(2024, 1, 2), 5.1, "dolar_ptax_compra", "bcb", 2024, 1),
    (date(2024, 2, 29), 5.25, "dolar_ptax_compra", "bcb", 2024, 2),
    (date(2024, 1, 2), 5.1006, "dolar_ptax_venda", "bcb", 2024, 1),
    (None, 5.3, "dolar_ptax_venda", "bcb", None, None),
    (date(2024, 1, 3), None, "dolar_ptax_venda", "bcb", 2024, 1),
    (date(2024, 1, 1), 0.4, "ipca_mensal", "ibge", 2024, 1),
    (date(2024, 2, 1), 0.75, "ipca_mensal", "ibge", 2024, 2),
    (None, -0.1, "ipca_mensal", "ibge", None, None),
    (date(2024, 1, 5), 80.25, "brent_spot_usd_bbl", "eia", 2024, 1),
    (date(2024, 2, 2), 81.5, "brent_spot_usd_bbl", "eia", 2024, 2),
    (None, 83.0, "brent_spot_usd_bbl", "eia", None, None),
]


def golden_responses(spark, copies: int = 1):
    rows = []
    rid = 0
    for _ in range(copies):
        for fonte, ind, body in (
            ("bcb", "dolar_ptax_compra", BCB_1),
            ("bcb", "dolar_ptax_venda", BCB_10813),
            ("ibge", "ipca_mensal", IBGE),
            ("eia", "brent_spot_usd_bbl", EIA),
        ):
            rid += 1
            rows.append((rid, 1, 200, fonte, ind, body))
    return spark.createDataFrame(rows, "response_id bigint, run_id bigint, http_status int, cat_fonte string, cat_indicador string, body string")


def golden_runs(spark):
    return spark.createDataFrame([(1, RUN_CLOCK)], "run_id bigint, started_at timestamp")


def test_golden_case_end_to_end(spark):
    rows = payloads.flatten_all(golden_responses(spark), golden_runs(spark))
    assert {r["data_ingestao"] for r in rows.collect()} == {STAMP}
    assert model.spark_rows(unified_from_ingested(rows)) == model.multiset(GOLDEN_SILVER)


def test_golden_case_ingested_twice_keeps_every_row(spark):
    rows = payloads.flatten_all(golden_responses(spark, copies=2), golden_runs(spark))
    assert model.spark_rows(unified_from_ingested(rows)) == model.multiset(GOLDEN_SILVER * 2)


def test_golden_case_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = payloads.flatten_all(golden_responses(spark), golden_runs(spark))
        assert model.spark_rows(unified_from_ingested(rows)) == model.multiset(GOLDEN_SILVER)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def envelope_of(spark, fonte, body, status=200):
    df = spark.createDataFrame(
        [(1, 1, status, fonte, "x", body)],
        "response_id bigint, run_id bigint, http_status int, cat_fonte string, cat_indicador string, body string",
    )
    return payloads.envelope_outcomes(df).select("outcome").first()[0]


@pytest.mark.parametrize(
    "fonte,body,outcome",
    [
        ("ibge", "[]", "rejected"),
        ("ibge", "{}", "rejected"),
        ("ibge", '[{"x": 1}]', "rejected"),
        ("ibge", '[{"resultados": []}]', "rejected"),
        ("ibge", '{"resultados": [{"series": [{"serie": {"202401": "1"}}]}]}', "accepted"),
        ("eia", "{}", "rejected"),
        ("eia", '{"response": {}}', "rejected"),
        ("eia", '{"response": {"data": null}}', "rejected"),
        ("eia", '{"response": {"data": []}}', "accepted"),
        ("bcb", "[]", "accepted"),
        ("bcb", '[{"data": "01/02/2024"', "invalid_json"),
        ("bcb", "<html>oops</html>", "invalid_json"),
        ("bcb", None, "invalid_json"),
    ],
)
def test_envelope_cases(spark, fonte, body, outcome):
    assert envelope_of(spark, fonte, body) == outcome


def test_fetch_error_wins_over_body(spark):
    assert envelope_of(spark, "bcb", "[]", status=500) == "fetch_error"
    assert envelope_of(spark, "bcb", "[]", status=None) == "fetch_error"


def test_ibge_number_value_is_kept(spark):
    body = '{"resultados": [{"series": [{"serie": {"202401": 0.5}}]}]}'
    df = spark.createDataFrame(
        [(1, 1, 200, "ibge", "ipca_mensal", body)],
        "response_id bigint, run_id bigint, http_status int, cat_fonte string, cat_indicador string, body string",
    )
    rows = payloads.flatten_ibge(df, golden_runs(spark)).collect()
    assert [(r["ano"], r["mes"], r["valor"]) for r in rows] == [(2024, 1, 0.5)]


def test_failed_run_lands_nothing(spark):
    df = spark.createDataFrame(
        [(1, 1, 200, "bcb", "a", BCB_1), (2, 1, 500, "bcb", "b", "<html/>"), (3, 2, 200, "bcb", "a", BCB_1)],
        "response_id bigint, run_id bigint, http_status int, cat_fonte string, cat_indicador string, body string",
    )
    runs = spark.createDataFrame([(1, RUN_CLOCK), (2, RUN_CLOCK)], "run_id bigint, started_at timestamp")
    assert {r["run_id"] for r in payloads.flatten_bcb(df, runs).collect()} == {2}


# -- raw files and the refinement job ----------------------------------------------------


def landing(sid, folder, name, content, when=datetime(2024, 3, 1, 9, 0, tzinfo=timezone.utc)):
    return (sid, folder, name, when, content)


def raw_json(records) -> str:
    return json.dumps(records, ensure_ascii=False, indent=2)


def landings_df(spark, rows):
    return spark.createDataFrame(rows, LANDINGS_SCHEMA)


def test_absent_and_null_provenance(spark, scratch):
    recs = [
        {"data": "02/01/2024", "valor": "5.1", "indicador": "dolar_ptax_compra", "data_ingestao": STAMP},
        {"data": "02/01/2024", "valor": "5.1", "indicador": "dolar_ptax_compra", "fonte": None, "data_ingestao": STAMP},
        {"data": "02/01/2024", "valor": "5.1", "fonte": "bcb", "data_ingestao": STAMP, "nota": "câmbio"},
    ]
    ibge = [{"ano": 2024, "mes": None, "periodo": "2024", "valor": 0.5, "data_ingestao": STAMP}]
    land = landings_df(
        spark,
        [landing(1, "bcb/cambio", "cambio_1.json", raw_json(recs)), landing(2, "ibge/ipca", "ipca_1.json", raw_json(ibge))],
    )
    root = f"{scratch}/lake"
    refine(spark, land, root)
    bcb = model.multiset((r["indicador"], r["fonte"]) for r in read_bronze(spark, root, "bcb").collect())
    assert bcb == model.multiset([("dolar_ptax_compra", "bcb"), ("dolar_ptax_compra", None), (None, "bcb")])
    ib = read_bronze(spark, root, "ibge").collect()
    assert [(r["indicador"], r["fonte"], r["data_ref"]) for r in ib] == [("ipca_mensal", "ibge", None)]


def test_ignored_names_empty_files_and_repeats(spark, scratch):
    rec = [{"data_ref": "2024-01-05", "valor": 80.0, "data_ingestao": STAMP}]
    land = landings_df(
        spark,
        [
            landing(1, "eia/petroleo", "x.txt", raw_json(rec)),
            landing(2, "eia/petroleo", "X.JSON", raw_json(rec)),
            landing(3, "eia/petroleo", "sub/y.json", raw_json(rec)),
            landing(4, "eia/petroleo", "empty.json", ""),
            landing(5, "eia/petroleo", "none.json", "[]"),
            landing(6, "eia/petroleo", "a.json", raw_json(rec)),
            landing(7, "eia/petroleo", "b.json", raw_json(rec)),
        ],
    )
    root = f"{scratch}/lake"
    result = refine(spark, land, root)
    assert result.counts == {"bcb": 0, "ibge": 0, "eia": 2}
    assert result.bronze_written == ["eia"]
    assert read_silver(spark, result.silver_path).count() == 2


def test_invalid_listed_file_fails_and_writes_nothing(spark, scratch):
    good = raw_json([{"data": "02/01/2024", "valor": "5.1", "indicador": "a", "data_ingestao": STAMP}])
    land = landings_df(
        spark, [landing(1, "bcb/cambio", "a.json", good), landing(2, "eia/petroleo", "b.json", '[{"data_ref": "2024-')]
    )
    root = f"{scratch}/lake"
    with pytest.raises(Exception, match="not a valid JSON array"):
        refine(spark, land, root)
    assert not lake.path_exists(spark, lake.bronze_path(root, "bcb"))
    assert not lake.path_exists(spark, lake.silver_path(root))


def test_empty_source_keeps_old_bronze_and_all_empty_keeps_silver(spark, scratch):
    root = f"{scratch}/lake"
    bcb = raw_json([{"data": "02/01/2024", "valor": "5.1", "indicador": "a", "data_ingestao": STAMP}])
    eia = raw_json([{"data_ref": "2024-01-05", "valor": 80.0, "data_ingestao": STAMP}])
    refine(spark, landings_df(spark, [landing(1, "bcb/cambio", "a.json", bcb), landing(2, "eia/petroleo", "b.json", eia)]), root)
    second = refine(spark, landings_df(spark, [landing(3, "bcb/cambio", "c.json", bcb)]), root)
    assert second.bronze_written == ["bcb"]
    assert read_bronze(spark, root, "eia").count() == 1
    assert {r["fonte"] for r in read_silver(spark, second.silver_path).collect()} == {"bcb"}
    third = refine(spark, landings_df(spark, [landing(4, "bcb/cambio", "d.json", "[]")]), root)
    assert not third.silver_written
    assert read_silver(spark, third.silver_path).count() == 1


def test_month_gone_from_input_loses_its_partition(spark, scratch):
    root = f"{scratch}/lake"
    jan = {"data": "02/01/2024", "valor": "5.1", "indicador": "a", "data_ingestao": STAMP}
    feb = {"data": "02/02/2024", "valor": "5.2", "indicador": "a", "data_ingestao": STAMP}
    refine(spark, landings_df(spark, [landing(1, "bcb/cambio", "a.json", raw_json([jan, feb]))]), root)
    r = refine(spark, landings_df(spark, [landing(2, "bcb/cambio", "b.json", raw_json([jan]))]), root)
    assert {(x["ano"], x["mes"]) for x in read_silver(spark, r.silver_path).collect()} == {(2024, 1)}


def test_empty_inputs_keep_declared_schemas(spark, scratch):
    root = f"{scratch}/lake"
    for fonte in ("bcb", "ibge", "eia"):
        empty = read_bronze(spark, root, fonte)
        assert empty.count() == 0
    silver = read_silver(spark, lake.silver_path(root))
    assert silver.schema.simpleString() == (
        "struct<data_ref:date,valor:double,indicador:string,fonte:string,ano:int,mes:int>"
    )

from __future__ import annotations

import pytest
from conftest import data_dir

import model
import model_fetch as mf
from seriesmill.plans import fetches, raw_audits

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return data_dir(request.param)


def same(df, rows):
    assert model.spark_rows(df) == model.multiset(rows)


def test_envelope_guard(spark, folder):
    same(fetches.envelope_guard(spark, folder), mf.envelope(folder))


def test_bcb_series_source(spark, folder):
    same(fetches.bcb_series_source(spark, folder), mf.bcb_source(folder))


def test_ibge_aggregate_source(spark, folder):
    same(fetches.ibge_aggregate_source(spark, folder), mf.ibge_source(folder))


def test_eia_spot_source(spark, folder):
    same(fetches.eia_spot_source(spark, folder), mf.eia_source(folder))


def test_ibge_rejects(spark, folder):
    same(fetches.ibge_record_rejects(spark, folder), mf.ibge_rejects(folder))


def test_eia_rejects(spark, folder):
    same(fetches.eia_record_rejects(spark, folder), mf.eia_rejects(folder))


def test_ibge_kept_plus_rejected_equals_all_entries(spark, folder):
    from pyspark.sql import functions as F

    from seriesmill.operators import payloads

    accepted = fetches.outcomes(spark, folder).where((F.col("outcome") == "accepted") & (F.col("cat_fonte") == "ibge"))
    entries = payloads.ibge_entries(accepted).count()
    kept = payloads.flatten_ibge(accepted, fetches.runs(spark, folder), run_gate=False).count()
    rejected = payloads.ibge_rejects(payloads.ibge_entries(accepted)).count()
    assert kept + rejected == entries


def test_revisions(spark, folder):
    same(fetches.observation_revisions(spark, folder), mf.revisions(folder))


def test_value_text_parsing(spark, folder):
    same(fetches.value_text_parsing(spark, folder), mf.value_text_parsing(folder))


def test_fetched_vs_landed(spark, folder):
    same(fetches.fetched_vs_landed(spark, folder), mf.fetched_vs_landed(folder))


def test_run_outcomes(spark, folder):
    same(fetches.run_outcomes(spark, folder), mf.run_outcomes(folder))


def test_fetch_failures(spark, folder):
    same(fetches.fetch_failures(spark, folder), mf.fetch_failures(folder))


def test_series_freshness(spark, folder):
    same(fetches.series_freshness(spark, folder), mf.series_freshness(folder))


def test_raw_file_integrity(spark, folder):
    same(raw_audits.raw_file_integrity(spark, folder), mf.raw_file_integrity(folder))


def test_absent_key_defaults(spark, folder):
    same(raw_audits.absent_key_defaults(spark, folder), mf.absent_key_defaults(folder))


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_late_snapshots(spark, scale):
    f = data_dir(scale)
    same(raw_audits.late_snapshots(spark, f), mf.late_snapshots(f))


def test_raw_key_profile(spark, folder):
    same(raw_audits.raw_key_profile(spark, folder), mf.raw_key_profile(folder))


def test_compaction(spark, folder):
    got = raw_audits.raw_records_compaction(spark, folder)
    rows = [
        (r["snapshot_id"], r["folder"], r["file_name"], r["written_at"], r["item_index"], tuple(sorted(r["record"].items())))
        for r in got.collect()
    ]
    assert model.multiset(rows) == model.multiset(mf.compaction(folder))

"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from seriesmill.functions.parsing import (
    month_start_date,
    parse_decimal_comma,
    parse_dmy_date,
    parse_int_prefix,
    parse_iso_date,
    parse_plain_decimal,
)

TEXTS = [
    "5.1", " 5.1 ", "\t5\n", "5,12", "1.234,56", "1d", "1f", "NaN", "Infinity", "-Infinity", "1e3", "1E-3", ".5",
    "5.", "+5", "-5", "0x10", "1_000", "", "...", "-", "NA", "1e", "e3", "--1", "1.2.3", None,
]


def run(spark, col, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(col(F.col("t"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_plain_and_comma_decimals(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert run(spark, parse_plain_decimal, TEXTS) == [model.plain_decimal(t) for t in TEXTS]
        assert run(spark, parse_decimal_comma, TEXTS) == [model.comma_decimal(t) for t in TEXTS]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.,+-eE dN", max_size=8), min_size=1, max_size=30))
def test_plain_decimal_property(spark, texts):
    assert run(spark, parse_plain_decimal, texts) == [model.plain_decimal(t) for t in texts]


def test_dates(spark):
    dmy = ["29/02/2024", "31/02/2024", "1/2/2024", "01/02/24", " 01/02/2024", "01/13/2024", None]
    iso = ["2024-02-29", "2024-02-31", "2024-13-01", "2024-1-05", "2024-01", "20240105", None]
    assert run(spark, parse_dmy_date, dmy) == [model.dmy(t) for t in dmy]
    assert run(spark, parse_iso_date, iso) == [model.iso(t) for t in iso]


def test_month_start_and_period_parts(spark):
    df = spark.createDataFrame([(2024, 2), (2024, 13), (2024, None), (0, 1), (10000, 1)], "a bigint, m bigint")
    got = [r[0] for r in df.select(month_start_date("a", "m")).collect()]
    assert [d.isoformat() if d else None for d in got] == ["2024-02-01", None, None, None, None]
    keys = ["202401", "2024", "202413", "2024ab", "20241"]
    assert run(spark, lambda c: parse_int_prefix(c, 5, 2), keys) == [1, None, 13, None, 1]

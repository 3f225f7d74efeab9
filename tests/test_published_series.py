"""Published observations and the analyses on them: against DuckDB, and on small invented series."""

from __future__ import annotations

import json
import math
import statistics
from datetime import date, datetime

import pytest
from conftest import data_dir
from test_sql_checks import duck

from seriesmill.operators import series_analysis as analysis
from seriesmill.operators.records import explode_records
from seriesmill.plans import observations, published
from seriesmill.specs import LANDINGS_SCHEMA

CASES = [
    (published.curated_observations, published.CURATED_OBSERVATIONS_SQL),
    (published.monthly_vintages, published.MONTHLY_VINTAGES_SQL),
    (published.real_oil_prices, published.REAL_OIL_PRICES_SQL),
    (published.unusual_moves, published.UNUSUAL_MOVES_SQL),
    (published.lead_lag_correlations, published.LEAD_LAG_CORRELATIONS_SQL),
    (published.accumulated_inflation, published.ACCUMULATED_INFLATION_SQL),
]
OBSERVATION_DDL = "series_id long, indicador string, frequency string, unit string, data_ref date, valor double, n_landed long"


def _same(got, want) -> None:
    """Equal rows in any order; computed numbers may differ in their last digits."""
    order = lambda rows: sorted((tuple(r) for r in rows), key=lambda r: [repr(x) for x in r if not isinstance(x, float) and x is not None])
    got, want = order(got), order(want)
    assert len(got) == len(want)
    for a, b in zip(got, want, strict=True):
        for x, y in zip(a, b, strict=True):
            same = math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6) if isinstance(x, float) and isinstance(y, float) else x == y
            assert same, (a, b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    _same(query(spark, folder).collect(), duck(folder, sql))


def test_every_landed_row_is_published_or_in_quarantine(spark):
    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        found = published.publication(spark, folder)
        n = found.observations.selectExpr("sum(n_landed)").first()[0] + found.quarantine.count()
        assert n == observations.unified(spark, folder).count()
        assert found.quarantine.where("reason is null or reason = ''").count() == 0


def _published(spark, scratch, files):
    rows = [(i, "eia/petroleo", f"f{i}.json", datetime(2025, 1, 1), json.dumps(f)) for i, f in enumerate(files)]
    records = explode_records(spark.createDataFrame(rows, LANDINGS_SCHEMA))
    catalog = spark.createDataFrame(
        [(9, "eia", " Brent ", "W", "USD/bbl"), (7, "eia", "brent", "W", "USD/bbl"), (1, "bcb", "brent", "D", "x")],
        "series_id long, fonte string, indicador string, frequency string, unit string",
    )
    return published.publish(records, catalog, scratch)


def test_names_ties_and_reasons(spark, scratch):
    row = lambda name, day, value, stamp: {"indicador": name, "fonte": "bcb", "data_ref": day, "valor": value, "data_ingestao": stamp}
    files = [
        [row("BRENT\t", "2025-01-03", 70.5, "2025-02"), row(" brent", "2025-01-03", 71.5, "2025-02"), row("brent", "2025-01-03", 99.0, None)],
        [row("brent", "2025-02-30", 1.0, "x"), row("other", None, None, "x"), row(None, "2025-01-03", 1.0, "x"), row("brent", "2025-01-10", None, "x")],
    ]
    found = _published(spark, scratch, files)
    assert [(r.series_id, r.data_ref, r.valor, r.n_landed) for r in found.observations.collect()] == [(7, date(2025, 1, 3), 71.5, 3)]
    reasons = sorted(r.reason for r in found.quarantine.collect())
    assert reasons == ["no date", "no series of that name", "no series of that name, no date, no value", "no value"]


def test_landing_a_copy_changes_the_count_alone(spark, scratch):
    file = [{"indicador": "brent", "data_ref": f"2025-01-{d:02}", "valor": d, "data_ingestao": "2025-02"} for d in range(1, 9)]
    once, twice = (_published(spark, f"{scratch}/{n}", [file] * n).observations.collect() for n in (1, 2))
    assert {(*r[:6], 2 * r.n_landed) for r in once} == {tuple(r) for r in twice}


def _observations(spark, *series):
    rows = [(i, name, f, unit, day, float(v), 1) for i, name, f, unit, values in series for day, v in values]
    return spark.createDataFrame(rows, OBSERVATION_DDL)


def _months(first, values):
    return [(date(first + i // 12, i % 12 + 1, 1), v) for i, v in enumerate(values) if v is not None]


def test_later_landings_leave_earlier_month_ends_alone(spark):
    ddl = "series_id long, data_ref date, valor double, data_ingestao string"
    rows = [(1, date(2025, 1, 1), 1.0, "2025-01-05"), (1, date(2025, 1, 1), 2.0, "2025-01-20"), (2, date(2025, 1, 1), 5.0, "2025-03-01"), (2, date(2025, 1, 1), 6.0, "2025-13")]
    late = [*rows, (1, date(2025, 1, 1), 3.0, "2025-04-01")]
    before, after = ({tuple(r) for r in analysis.monthly_vintages(spark.createDataFrame(x, ddl)).collect()} for x in (rows, late))
    assert {r[0] for r in before} == {date(2025, 1, 31), date(2025, 2, 28), date(2025, 3, 31)}
    assert before == {r for r in after if r[0] < date(2025, 4, 1)}
    assert (date(2025, 2, 28), 1, date(2025, 1, 1), 2.0) in before and (date(2025, 4, 30), 1, date(2025, 1, 1), 3.0) in after


def test_quotes_without_a_rate_or_with_a_gap_stay(spark):
    quotes = [(date(2024, 12, 1), 10), (date(2025, 1, 10), 10), (date(2025, 3, 5), 10), (date(2025, 4, 5), 10), (date(2025, 6, 1), 10)]
    rates = [(date(2025, 1, 3), 5), (date(2025, 3, 31), 6)]
    found = analysis.real_oil_prices(
        _observations(
            spark,
            (1, "brent", "W", "USD/bbl", quotes),
            (2, "dolar_ptax_venda", "D", "BRL/USD", rates),
            (3, "ipca_mensal", "M", "%", _months(2025, [1, None, 2, 10, 5])),
        )
    )
    got = [(r.data_ref.month, r.rate_date, r.valor_brl, r.valor_real and round(r.valor_real, 6)) for r in found.orderBy("data_ref").collect()]
    assert got == [
        (12, None, None, None),
        (1, date(2025, 1, 3), 50.0, None),
        (3, date(2025, 1, 3), 50.0, round(50 * 1.1 * 1.05, 6)),
        (4, date(2025, 3, 31), 60.0, 63.0),
        (6, date(2025, 3, 31), 60.0, None),
    ]


def test_moves_of_even_odd_and_steady_series(spark):
    series = {1: [1, 2, 4, 8, 9], 2: [1, 2, 4, 8], 3: [5, 6, 7, 8], 4: [1], 5: [10, 20, 40, 80, 90]}
    table = _observations(spark, *((i, "s", "M", "x", _months(2025, v)) for i, v in series.items()))
    found = {(r.series_id, r.data_ref.month): r.score for r in analysis.unusual_moves(table).collect()}
    expected = {}
    for i, values in series.items():
        moves = [b - a for a, b in zip(values, values[1:], strict=False)]
        distances = [abs(m - statistics.median(moves)) for m in moves]
        for month, d in enumerate(distances, 2):
            unit = statistics.median(distances)
            expected[i, month] = round(d / unit, 6) if unit else None
    assert found == expected
    assert [found[1, m] for m in range(2, 6)] == [found[5, m] for m in range(2, 6)]


def test_correlations_are_symmetric_at_lag_zero(spark):
    waves = [math.sin(i * i) for i in range(30)]
    table = _observations(
        spark,
        (1, "a", "M", "%", _months(2023, waves)),
        (2, "b", "M", "%", _months(2023, [0.3, 0.1, *waves])),
        (3, "steady", "M", "%", _months(2023, [0.1] * 30)),
        (4, "short", "M", "%", _months(2023, waves[:11])),
        (5, "zeros", "M", "x", _months(2023, [0, 1, 0, 2, None, 3, 6])),
    )
    found = {(r.leader_id, r.follower_id, r.lag_months): r for r in analysis.lead_lag_correlations(table).collect()}
    assert found[1, 2, 2].correlation == pytest.approx(1) and found[1, 2, 2].n_months == 30
    assert all(r.correlation == found[b, a, 0].correlation for (a, b, lag), r in found.items() if lag == 0)
    assert {r.correlation for (a, b, _), r in found.items() if 3 in (a, b) or 4 in (a, b) or 5 in (a, b)} == {None}
    assert found[5, 1, 0].n_months == 2  # the others follow a level of zero or none at all


def test_compounded_months_and_gaps(spark):
    values = [0.5, 1, 2, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 3, None, 1]
    found = {r.data_ref: r for r in analysis.accumulated_inflation(_observations(spark, (1, "i", "M", "%", _months(2024, values)))).collect()}
    december, january, march = (found[date(*d, 1)] for d in ((2024, 12), (2025, 1), (2025, 3)))
    assert december.acum_ano == december.acum_12m == pytest.approx(100 * (math.prod(1 + v / 100 for v in values[:12]) - 1))
    assert january.acum_ano == 3 and january.acum_12m == pytest.approx(100 * (math.prod(1 + v / 100 for v in values[1:13]) - 1))
    assert (march.acum_ano, march.acum_12m, found[date(2024, 11, 1)].acum_12m) == (None, None, None)

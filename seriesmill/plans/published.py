"""The published observations and what is computed from them, over one folder of tables.

``publish`` is the job: it parses the raw files once, writes the published
observations and sets aside, with reasons, the rows that can't be placed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seriesmill import lake
from seriesmill.operators import series_analysis as analysis
from seriesmill.operators.curated import placed_rows, published
from seriesmill.plans import observations as obs


@dataclass(frozen=True)
class Publication:
    """The tables of one publication: ``observations``, ``quarantine`` and all ``placed`` rows."""

    observations: DataFrame
    quarantine: DataFrame
    placed: DataFrame


def publish(records: DataFrame, catalog: DataFrame, root: str) -> Publication:
    """Write the published observations and the quarantine of these raw records under ``root``.

    Every typed row is either counted in an observation's ``n_landed`` or lies in the
    quarantine with its ``reason``.
    """
    root = root.rstrip("/")
    placed = lake.checkpointed(placed_rows(records, catalog), f"{root}/placed")
    quarantine = lake.checkpointed(placed.where("reason is not null"), f"{root}/quarantine")
    observations = published(placed, catalog).hint("rebalance", "series_id")
    return Publication(lake.checkpointed(observations, f"{root}/observations"), quarantine, placed)


def publication(spark: SparkSession, tables: str) -> Publication:
    """Publish the raw files of a table folder into a fresh run folder."""
    return publish(obs.records(spark, tables), obs.catalog(spark, tables), lake.new_run_folder(spark, "published"))


def curated_observations(spark: SparkSession, tables: str) -> DataFrame:
    """One trusted value per catalog series and date, with its unit."""
    return publication(spark, tables).observations


def monthly_vintages(spark: SparkSession, tables: str) -> DataFrame:
    """What was known at the end of each month."""
    return analysis.monthly_vintages(publication(spark, tables).placed.where("reason is null"))


def real_oil_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Dollar oil quotes in reais, nominal and in constant prices."""
    return analysis.real_oil_prices(publication(spark, tables).observations)


def unusual_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Every step of every series, scored by how unusual it is for that series."""
    return analysis.unusual_moves(publication(spark, tables).observations)


def lead_lag_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Which series' monthly changes go ahead of which."""
    return analysis.lead_lag_correlations(publication(spark, tables).observations)


def accumulated_inflation(spark: SparkSession, tables: str) -> DataFrame:
    """Inflation of the year so far and of the last twelve months."""
    return analysis.accumulated_inflation(publication(spark, tables).observations)


# -- DuckDB statements ------------------------------------------------------------------

PLACED_ROWS_CTE = (
    obs.UNIFIED_ROWS_CTE
    + """,
names AS (
  SELECT fonte, lower(trim(indicador)) AS name, min(series_id) AS series_id FROM series_catalog GROUP BY ALL
),
placed AS (
  SELECT n.series_id, u.data_ref, u.valor, u.data_ingestao
  FROM unified u JOIN names n ON n.fonte = split_part(u.folder, '/', 1) AND n.name = lower(trim(u.indicador))
  WHERE u.data_ref IS NOT NULL AND u.valor IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY series_id, data_ref) AS n_landed
  FROM placed WINDOW w AS (PARTITION BY series_id, data_ref ORDER BY data_ingestao DESC NULLS LAST, valor DESC)
),
curated AS (
  SELECT c.series_id, c.indicador, c.frequency, c.unit, r.data_ref, r.valor, r.n_landed
  FROM ranked r JOIN series_catalog c USING (series_id) WHERE rn = 1
)"""
)

CURATED_OBSERVATIONS_SQL = "WITH" + PLACED_ROWS_CTE + "\nSELECT * FROM curated"

MONTHLY_VINTAGES_SQL = "WITH" + PLACED_ROWS_CTE + """,
landed AS (
  SELECT *, CAST(substr(data_ingestao, 1, 7) || '-01' AS DATE) AS landed_month FROM placed
  WHERE regexp_matches(data_ingestao, '^[0-9]{4}-(0[1-9]|1[0-2])')
),
cutoffs AS (
  SELECT CAST(unnest(generate_series(min(landed_month), max(landed_month), INTERVAL 1 MONTH)) AS DATE) AS m FROM landed
)
SELECT last_day(m) AS cutoff, series_id, data_ref, arg_max(valor, (data_ingestao, valor)) AS valor
FROM cutoffs JOIN landed ON landed_month <= m
GROUP BY m, series_id, data_ref
"""

REAL_OIL_PRICES_SQL = "WITH" + PLACED_ROWS_CTE + """,
rates AS (SELECT data_ref AS rate_date, valor AS rate FROM curated WHERE indicador = 'dolar_ptax_venda'),
inflation AS (SELECT data_ref AS m, valor AS percent FROM curated WHERE indicador = 'ipca_mensal'),
latest AS (SELECT max(m) AS l FROM inflation),
quotes AS (SELECT series_id, data_ref, valor AS valor_usd FROM curated WHERE starts_with(unit, 'USD/')),
rated AS (SELECT q.*, r.rate_date, q.valor_usd * r.rate AS valor_brl FROM quotes q ASOF LEFT JOIN rates r ON q.data_ref >= r.rate_date),
chained AS (
  SELECT q.series_id, q.data_ref, count(i.m) AS n, coalesce(product(1 + i.percent / 100), 1) AS factor
  FROM quotes q LEFT JOIN inflation i ON i.m > q.data_ref GROUP BY ALL
)
SELECT r.series_id, r.data_ref, valor_usd, rate_date, valor_brl,
       CASE WHEN date_trunc('month', r.data_ref) <= l AND n = date_diff('month', date_trunc('month', r.data_ref), l)
            THEN valor_brl * factor END AS valor_real
FROM rated r JOIN chained USING (series_id, data_ref) CROSS JOIN latest
"""

UNUSUAL_MOVES_SQL = "WITH" + PLACED_ROWS_CTE + """,
moves AS (
  SELECT series_id, data_ref, lag(data_ref) OVER w AS previous_date, valor - lag(valor) OVER w AS move
  FROM curated WINDOW w AS (PARTITION BY series_id ORDER BY data_ref)
),
middle AS (SELECT series_id, median(move) AS m FROM moves WHERE previous_date IS NOT NULL GROUP BY series_id),
distances AS (SELECT moves.*, abs(move - m) AS d FROM moves JOIN middle USING (series_id) WHERE previous_date IS NOT NULL),
units AS (SELECT series_id, median(d) AS s FROM distances GROUP BY series_id)
SELECT series_id, data_ref, previous_date, move, CASE WHEN s <> 0 THEN round(d / s, 6) END AS score
FROM distances JOIN units USING (series_id)
"""

LEAD_LAG_CORRELATIONS_SQL = "WITH" + PLACED_ROWS_CTE + """,
levels AS (
  SELECT series_id, unit, year(data_ref) * 12 + month(data_ref) AS m, avg(valor) AS level FROM curated GROUP BY ALL
),
changes AS (
  SELECT a.series_id, a.m, CASE WHEN a.unit = '%' THEN a.level WHEN b.level <> 0 THEN a.level / b.level - 1 END AS change
  FROM levels a LEFT JOIN levels b ON b.series_id = a.series_id AND b.m = a.m - 1
)
SELECT x.series_id AS leader_id, y.series_id AS follower_id, CAST(y.m - x.m AS INTEGER) AS lag_months, count(*) AS n_months,
       CASE WHEN count(*) >= 12 AND min(x.change) < max(x.change) AND min(y.change) < max(y.change)
            THEN corr(x.change, y.change) END AS correlation
FROM changes x JOIN changes y ON y.m BETWEEN x.m AND x.m + 12 AND x.series_id <> y.series_id
WHERE x.change IS NOT NULL AND y.change IS NOT NULL
GROUP BY ALL
"""

ACCUMULATED_INFLATION_SQL = "WITH" + PLACED_ROWS_CTE + """,
monthly AS (SELECT * FROM curated WHERE frequency = 'M' AND unit = '%')
SELECT a.series_id, a.indicador, a.data_ref, a.valor,
       CASE WHEN count(*) FILTER (WHERE year(b.data_ref) = year(a.data_ref)) = month(a.data_ref)
            THEN 100 * (product(1 + b.valor / 100) FILTER (WHERE year(b.data_ref) = year(a.data_ref)) - 1) END AS acum_ano,
       CASE WHEN count(*) = 12 THEN 100 * (product(1 + b.valor / 100) - 1) END AS acum_12m
FROM monthly a JOIN monthly b
  ON b.series_id = a.series_id AND b.data_ref BETWEEN a.data_ref - INTERVAL 11 MONTH AND a.data_ref
GROUP BY a.series_id, a.indicador, a.data_ref, a.valor
"""

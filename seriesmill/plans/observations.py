"""Lake queries over one folder of tables (``raw_snapshots``, ``series_catalog``...).

Each function takes the session and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame. Functions whose purpose is a
written table (the refinement, the latest-value table) write it under a fresh
run folder in the shared work root and return it read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill import lake
from seriesmill.operators import observation_reports as reports
from seriesmill.operators.bronze import bronze
from seriesmill.operators.observations import observation_versions, unified_from_bronze
from seriesmill.operators.records import explode_records
from seriesmill.plans.refine import read_bronze, read_silver, refine, source_row_counts
from seriesmill.sources.landings import listed_landings, raw_file_discovery, read_landings
from seriesmill.specs import SILVER_COLUMNS


def landings(spark: SparkSession, tables: str) -> DataFrame:
    return read_landings(spark, f"{tables}/raw_snapshots.parquet")


def catalog(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/series_catalog.parquet")


def records(spark: SparkSession, tables: str) -> DataFrame:
    return explode_records(listed_landings(landings(spark, tables)), on_invalid="fail")


def unified(spark: SparkSession, tables: str) -> DataFrame:
    """The unified observation rows of all listed raw files, as a lazy plan."""
    r = records(spark, tables)
    return unified_from_bronze(bronze(r, "bcb"), bronze(r, "ibge"), bronze(r, "eia"))


def versions(spark: SparkSession, tables: str) -> DataFrame:
    r = records(spark, tables)
    return observation_versions(bronze(r, "bcb"), bronze(r, "ibge"), bronze(r, "eia"))


# -- the refinement job and its tables --------------------------------------------


def macro_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Run the refinement into a fresh lake and return the unified table it wrote."""
    root = lake.new_run_folder(spark, "macro_indicators")
    result = refine(spark, landings(spark, tables), root)
    return read_silver(spark, result.silver_path)


def _bronze_table(spark: SparkSession, tables: str, fonte: str) -> DataFrame:
    root = lake.new_run_folder(spark, f"bronze_{fonte}")
    refine(spark, landings(spark, tables), root, sources=(fonte,), write_unified=False)
    return read_bronze(spark, root, fonte)


def bronze_bcb(spark: SparkSession, tables: str) -> DataFrame:
    return _bronze_table(spark, tables, "bcb")


def bronze_ibge(spark: SparkSession, tables: str) -> DataFrame:
    return _bronze_table(spark, tables, "ibge")


def bronze_eia(spark: SparkSession, tables: str) -> DataFrame:
    return _bronze_table(spark, tables, "eia")


# DuckDB statement of raw_files: latest landing of every .json name directly in its folder.
LATEST_LANDING_PER_FILE_SQL = """
SELECT folder, file_name, snapshot_id, written_at, content = '' AS is_empty
FROM (
  SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY written_at DESC, snapshot_id DESC) AS rn
  FROM raw_snapshots
  WHERE suffix(file_name, '.json') AND position('/' IN file_name) = 0
)
WHERE rn = 1
"""


def raw_files(spark: SparkSession, tables: str) -> DataFrame:
    return raw_file_discovery(landings(spark, tables)).select(
        "folder", "file_name", "snapshot_id", "written_at", "is_empty"
    )


def source_counts(spark: SparkSession, tables: str) -> DataFrame:
    return source_row_counts(records(spark, tables))


def read_date_range(spark: SparkSession, silver: str, first: date, last: date) -> DataFrame:
    """Unified rows with ``first <= data_ref <= last`` from the stored table.

    The bound on ``ano * 100 + mes`` involves only partition columns, so Spark
    prunes folders before reading; the ``data_ref`` bound is pushed into the
    Parquet scan of the folders that remain.
    """
    lo = first.year * 100 + first.month
    hi = last.year * 100 + last.month
    ym = F.col("ano") * 100 + F.col("mes")
    return (
        read_silver(spark, silver)
        .where(ym.between(lo, hi))
        .where(F.col("data_ref").between(F.lit(first), F.lit(last)))
        .select(*SILVER_COLUMNS)
    )


def silver_date_range(spark: SparkSession, tables: str, first: date = date(2025, 1, 1), last: date = date(2025, 3, 31)) -> DataFrame:
    root = lake.new_run_folder(spark, "silver_date_range_read")
    result = refine(spark, landings(spark, tables), root)
    return read_date_range(spark, result.silver_path, first, last)


# -- reports -------------------------------------------------------------------------


def observation_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return reports.observation_duplicates(unified(spark, tables))


def silver_partition_counts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.silver_partition_counts(unified(spark, tables))


def observation_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.observation_quality_report(unified(spark, tables))


def value_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    return reports.value_quantiles_approx(unified(spark, tables))


def distinct_observations_approx(spark: SparkSession, tables: str) -> DataFrame:
    return reports.distinct_observations_approx(unified(spark, tables))


def catalog_unmatched_indicators(spark: SparkSession, tables: str) -> DataFrame:
    return reports.catalog_unmatched_indicators(unified(spark, tables), catalog(spark, tables))


def series_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return reports.series_coverage_gaps(unified(spark, tables), catalog(spark, tables))


def observation_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    return reports.observation_first_seen(versions(spark, tables))


def observation_value_history(spark: SparkSession, tables: str) -> DataFrame:
    """Value versions of every observation; the raw files are parsed once, into counted rows."""
    folded = reports.fold_versions(versions(spark, tables))
    return reports.value_versions(lake.checkpointed(folded, lake.new_run_folder(spark, "folded-landings")))


def latest_observations(spark: SparkSession, tables: str) -> DataFrame:
    """Build the latest-value table, write it partitioned by ano and mes, return it read back."""
    folder = lake.new_run_folder(spark, "latest_observations")
    latest = reports.latest_observations(versions(spark, tables))
    latest.hint("rebalance", "ano", "mes").write.partitionBy("ano", "mes").parquet(folder)
    return spark.read.schema(latest.schema).parquet(folder).select(*latest.columns)


def bronze_rows(spark: SparkSession, tables: str, fonte: str) -> DataFrame:
    """One provider's bronze rows as a lazy plan (no table written)."""
    return bronze(records(spark, tables), fonte)


def monthly_indicator_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly count, mean, range and closing value of every series, from deduplicated observations."""
    return reports.monthly_indicator_summary(reports.latest_observations(versions(spark, tables)))

# -- DuckDB statements of the unified table and the reports over it ---------------------
#
# ``unified`` below states the refinement in SQL: the latest landing of each
# .json name, one row per record, each provider's typing and absent-key
# defaults, and year and month of the observation date.

_PLAIN_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
UNIFIED_ROWS_CTE = f"""
listed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY written_at DESC, snapshot_id DESC) AS rn
    FROM raw_snapshots
    WHERE suffix(file_name, '.json') AND position('/' IN file_name) = 0
  ) WHERE rn = 1
),
recs AS (
  SELECT folder, unnest(json_extract(content, '$[*]')) AS r FROM listed WHERE content <> ''
),
typed AS (
  SELECT folder,
    json_extract_string(r, '$.indicador') AS ind_text, json_extract(r, '$.indicador') IS NULL AS ind_absent,
    json_extract_string(r, '$.fonte') AS fonte_text, json_extract(r, '$.fonte') IS NULL AS fonte_absent,
    json_extract_string(r, '$.data') AS data_text, json_extract_string(r, '$.data_ref') AS data_ref_text,
    json_extract_string(r, '$.data_ingestao') AS data_ingestao,
    regexp_replace(json_extract_string(r, '$.valor'), '^\\s+|\\s+$', '', 'g') AS valor_text,
    TRY_CAST(json_extract_string(r, '$.ano') AS BIGINT) AS ano, TRY_CAST(json_extract_string(r, '$.mes') AS BIGINT) AS mes
  FROM recs WHERE json_type(r) = 'OBJECT'
),
unified_rows AS (
  SELECT
    CASE WHEN folder = 'bcb/cambio' THEN
           CASE WHEN regexp_full_match(data_text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime(data_text, '%d/%m/%Y') AS DATE) END
         WHEN folder = 'ibge/ipca' THEN
           CASE WHEN ano BETWEEN 1 AND 9999 AND mes BETWEEN 1 AND 12 THEN make_date(CAST(ano AS INTEGER), CAST(mes AS INTEGER), 1) END
         ELSE
           CASE WHEN regexp_full_match(data_ref_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(data_ref_text, '%Y-%m-%d') AS DATE) END
    END AS data_ref,
    CASE WHEN regexp_full_match(valor_text, '{_PLAIN_DECIMAL}') THEN TRY_CAST(valor_text AS DOUBLE) END AS valor,
    CASE WHEN ind_absent AND folder = 'ibge/ipca' THEN 'ipca_mensal'
         WHEN ind_absent AND folder = 'eia/petroleo' THEN 'brent_spot_usd_bbl'
         ELSE ind_text END AS indicador,
    CASE WHEN fonte_absent THEN split_part(folder, '/', 1) ELSE fonte_text END AS fonte,
    data_ingestao, folder
  FROM typed WHERE folder IN ('bcb/cambio', 'ibge/ipca', 'eia/petroleo')
),
unified AS (
  SELECT data_ref, valor, indicador, fonte, CAST(year(data_ref) AS INTEGER) AS ano, CAST(month(data_ref) AS INTEGER) AS mes,
         data_ingestao, folder
  FROM unified_rows
)"""

MACRO_INDICATORS_SQL = "WITH" + UNIFIED_ROWS_CTE + """
SELECT data_ref, valor, indicador, fonte, ano, mes FROM unified
"""

ROWS_PER_SOURCE_SQL = "WITH" + UNIFIED_ROWS_CTE + """,
p(fonte, folder) AS (VALUES ('bcb', 'bcb/cambio'), ('ibge', 'ibge/ipca'), ('eia', 'eia/petroleo'))
SELECT p.fonte, count(u.folder) AS n_rows FROM p LEFT JOIN unified u ON u.folder = p.folder GROUP BY p.fonte
"""

ROWS_PER_PARTITION_SQL = "WITH" + UNIFIED_ROWS_CTE + """
SELECT ano, mes, count(*) AS n_rows, count(*) FILTER (WHERE valor IS NULL) AS n_null_valor,
       count(DISTINCT indicador) AS n_indicators
FROM unified GROUP BY ano, mes
"""

FIRST_QUARTER_2025_SQL = "WITH" + UNIFIED_ROWS_CTE + """
SELECT data_ref, valor, indicador, fonte, ano, mes FROM unified
WHERE data_ref BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
"""

REPEATED_OBSERVATIONS_SQL = "WITH" + UNIFIED_ROWS_CTE + """
SELECT fonte, indicador, data_ref, count(*) AS n_rows, count(DISTINCT valor) AS n_values,
       min(valor) AS min_valor, max(valor) AS max_valor
FROM unified WHERE data_ref IS NOT NULL
GROUP BY fonte, indicador, data_ref HAVING count(*) > 1
"""

SERIES_QUALITY_SQL = "WITH" + UNIFIED_ROWS_CTE + """
SELECT fonte, indicador, count(*) AS n_rows, count(*) FILTER (WHERE data_ref IS NULL) AS n_null_date,
       count(*) FILTER (WHERE valor IS NULL) AS n_null_valor, count(DISTINCT data_ref) AS n_dates,
       min(data_ref) AS first_date, max(data_ref) AS last_date
FROM unified GROUP BY fonte, indicador
"""

UNCONFIGURED_SERIES_SQL = "WITH" + UNIFIED_ROWS_CTE + """
SELECT fonte, indicador, count(*) AS n_rows FROM unified u
WHERE NOT EXISTS (SELECT 1 FROM series_catalog c WHERE c.fonte = u.fonte AND c.indicador = u.indicador)
GROUP BY fonte, indicador
"""

MISSING_DATES_SQL = "WITH" + UNIFIED_ROWS_CTE + """,
dated AS (
  SELECT c.series_id, c.frequency, u.data_ref
  FROM unified u JOIN series_catalog c ON c.fonte = u.fonte AND c.indicador = u.indicador
  WHERE u.data_ref IS NOT NULL
),
spans AS (SELECT series_id, any_value(frequency) AS frequency, min(data_ref) AS s, max(data_ref) AS e FROM dated GROUP BY series_id),
days AS (SELECT series_id, frequency, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d FROM spans),
expected AS (
  SELECT series_id, d FROM days
  WHERE (frequency = 'D' AND isodow(d) <= 5) OR (frequency = 'W' AND isodow(d) = 5) OR (frequency = 'M' AND day(d) = 1)
)
SELECT series_id, d AS missing_date FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM dated x WHERE x.series_id = e.series_id AND x.data_ref = e.d)
"""

LATEST_VALUES_SQL = "WITH" + UNIFIED_ROWS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY fonte, indicador, data_ref ORDER BY data_ingestao DESC NULLS LAST, valor DESC NULLS LAST) AS rn
  FROM unified WHERE data_ref IS NOT NULL
)
SELECT fonte, indicador, data_ref, valor, data_ingestao, ano, mes FROM ranked WHERE rn = 1
UNION ALL
SELECT fonte, indicador, data_ref, valor, data_ingestao, ano, mes FROM unified WHERE data_ref IS NULL
"""

FIRST_LANDINGS_SQL = "WITH" + UNIFIED_ROWS_CTE + """
SELECT fonte, indicador, data_ref, min(data_ingestao) AS first_ingestao,
       CAST(date_diff('day', data_ref, TRY_CAST(substr(min(data_ingestao), 1, 10) AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS n_landings
FROM unified WHERE data_ref IS NOT NULL AND data_ingestao IS NOT NULL
GROUP BY fonte, indicador, data_ref
"""

VALUE_VERSIONS_SQL = "WITH" + UNIFIED_ROWS_CTE + """,
folded AS (
  SELECT fonte, indicador, data_ref, data_ingestao, valor, count(*) AS n
  FROM unified WHERE data_ref IS NOT NULL AND data_ingestao IS NOT NULL
  GROUP BY fonte, indicador, data_ref, data_ingestao, valor
),
starts AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR valor IS DISTINCT FROM lag(valor) OVER w THEN 1 ELSE 0 END AS s
  FROM folded
  WINDOW w AS (PARTITION BY fonte, indicador, data_ref ORDER BY data_ingestao, valor NULLS FIRST)
),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY fonte, indicador, data_ref ORDER BY data_ingestao, valor NULLS FIRST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM starts
),
versions AS (
  SELECT fonte, indicador, data_ref, version, max(valor) AS valor, min(data_ingestao) AS valid_from, sum(n) AS n_rows
  FROM numbered GROUP BY fonte, indicador, data_ref, version
)
SELECT fonte, indicador, data_ref, valor, valid_from,
       lead(valid_from) OVER (PARTITION BY fonte, indicador, data_ref ORDER BY version) AS valid_to,
       CAST(n_rows AS BIGINT) AS n_rows
FROM versions
"""

MONTHLY_SUMMARY_SQL = (
    "WITH latest AS (" + LATEST_VALUES_SQL + """)
SELECT fonte, indicador, ano, mes, count(*) AS n_obs, avg(valor) AS avg_valor, min(valor) AS min_valor,
       max(valor) AS max_valor, max(data_ref) AS last_data_ref, arg_max(valor, data_ref) AS last_valor
FROM latest WHERE data_ref IS NOT NULL AND valor IS NOT NULL
GROUP BY fonte, indicador, ano, mes
"""
)

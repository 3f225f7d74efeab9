"""Queries over the fetch log (``api_responses``) and the ingestion runs.

Each function takes the session and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from seriesmill import lake
from seriesmill.functions.parsing import parse_decimal_comma, parse_plain_decimal
from seriesmill.functions.timefmt import utc_date
from seriesmill.operators import observation_reports as reports
from seriesmill.operators import payloads
from seriesmill.plans import observations as obs


def responses(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/api_responses.parquet")


def runs(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/ingest_runs.parquet")


def distinct_responses(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.distinct_responses(responses(spark, tables), obs.catalog(spark, tables))


def outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.envelope_outcomes(distinct_responses(spark, tables))


# DuckDB statement of envelope_guard: each distinct response's outcome.
RESPONSE_OUTCOMES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (a.response_id) a.response_id, c.fonte, a.http_status, a.body, a.requested_at, a.logged_at
  FROM api_responses a LEFT JOIN series_catalog c USING (series_id)
),
k AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS kind FROM r
)
SELECT response_id, fonte,
  CASE
    WHEN http_status IS NULL OR http_status <> 200 THEN 'fetch_error'
    WHEN kind IS NULL THEN 'invalid_json'
    WHEN fonte = 'bcb' AND kind = 'ARRAY' THEN 'accepted'
    WHEN fonte = 'ibge' AND coalesce(json_type(json_extract(body,
           CASE WHEN kind = 'ARRAY' THEN '$[0].resultados[0].series[0].serie'
                ELSE '$.resultados[0].series[0].serie' END)) = 'OBJECT', false) THEN 'accepted'
    WHEN fonte = 'eia' AND kind = 'OBJECT'
         AND coalesce(json_type(json_extract(body, '$.response.data')) = 'ARRAY', false) THEN 'accepted'
    ELSE 'rejected'
  END AS outcome
FROM k
"""

# DuckDB statement of fetch_failures, over the outcomes above.
DAILY_FETCH_OUTCOMES_SQL = (
    "WITH o AS ("
    + RESPONSE_OUTCOMES_SQL.replace("SELECT response_id, fonte,", "SELECT response_id, fonte, requested_at, logged_at,", 1)
    + """)
SELECT fonte, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS request_day,
       count(*) AS n_responses,
       count(*) FILTER (WHERE outcome = 'fetch_error') AS n_fetch_error,
       count(*) FILTER (WHERE outcome = 'invalid_json') AS n_invalid_json,
       count(*) FILTER (WHERE outcome = 'rejected') AS n_rejected,
       count(*) FILTER (WHERE outcome = 'accepted') AS n_accepted,
       count(*) FILTER (WHERE logged_at > requested_at + INTERVAL 1 HOUR) AS n_late
FROM o GROUP BY 1, 2
"""
)


def envelope_guard(spark: SparkSession, tables: str) -> DataFrame:
    return outcomes(spark, tables).select("response_id", F.col("cat_fonte").alias("fonte"), "outcome")


def fetch_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Daily responses per provider by outcome, and how many were logged over an hour late."""
    o = outcomes(spark, tables)

    def n(outcome: str):
        return F.count(F.when(F.col("outcome") == outcome, F.lit(1))).cast("bigint")

    late = F.col("logged_at") > F.col("requested_at") + F.expr("INTERVAL 1 HOUR")
    return o.groupBy(F.col("cat_fonte").alias("fonte"), utc_date("requested_at").alias("request_day")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        n("fetch_error").alias("n_fetch_error"),
        n("invalid_json").alias("n_invalid_json"),
        n("rejected").alias("n_rejected"),
        n("accepted").alias("n_accepted"),
        F.count(F.when(late, F.lit(1))).cast("bigint").alias("n_late"),
    )


def staged_responses(spark: SparkSession, tables: str) -> DataFrame:
    """The deduplicated fetch log written once to the shared work root and read back.

    For jobs that read the log several times (outcomes plus every provider's
    flattening): the bodies are shuffled once instead of once per use.
    """
    return lake.checkpointed(distinct_responses(spark, tables), lake.new_run_folder(spark, "responses"))


def ingested_rows_per_run(spark: SparkSession, tables: str, d: DataFrame | None = None) -> DataFrame:
    """(run_id, fonte, n_rows) landed by each provider's ingestion."""
    d = d if d is not None else distinct_responses(spark, tables)
    r = runs(spark, tables)
    parts = [
        payloads.flatten_bcb(d, r).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("fonte", F.lit("bcb")),
        payloads.flatten_ibge(d, r).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("fonte", F.lit("ibge")),
        payloads.flatten_eia(d, r).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("fonte", F.lit("eia")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Per ingestion run: responses, failed fetches, whether it landed and the records it landed."""
    d = staged_responses(spark, tables)
    o = payloads.envelope_outcomes(d)
    per_run = o.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(F.col("outcome").isin("fetch_error", "invalid_json"), F.lit(1))).alias("n_failed"),
    )
    rows = ingested_rows_per_run(spark, tables, d)
    landed = (F.col("n_responses") > 0) & (F.col("n_failed") == 0)
    return (
        runs(spark, tables)
        .select("run_id", "fonte", "status")
        .join(per_run, "run_id", "left")
        .join(rows, ["run_id", "fonte"], "left")
        .select(
            "run_id",
            "fonte",
            "status",
            F.coalesce("n_responses", F.lit(0)).cast("bigint").alias("n_responses"),
            F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
            F.coalesce(landed, F.lit(False)).alias("landed"),
            F.when(F.coalesce(landed, F.lit(False)), F.coalesce("n_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )


# DuckDB statement of refetch_amplification, by brute force: every requested day is listed.
REQUESTED_VS_COVERED_DAYS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (response_id) response_id, series_id, window_start AS s,
         coalesce(window_end, CAST(requested_at AT TIME ZONE 'UTC' AS DATE)) AS e
  FROM api_responses
  WHERE series_id IN (SELECT series_id FROM series_catalog)
),
t AS (
  SELECT series_id, count(*) AS n_responses,
         sum(CASE WHEN e >= s THEN date_diff('day', s, e) + 1 ELSE 0 END) AS requested_days
  FROM r GROUP BY series_id
),
d AS (
  SELECT series_id, count(DISTINCT dd) AS covered
  FROM (SELECT series_id, unnest(generate_series(s, e, INTERVAL 1 DAY)) AS dd FROM r WHERE e >= s)
  GROUP BY series_id
)
SELECT t.series_id, t.n_responses, CAST(t.requested_days AS BIGINT) AS requested_days,
       CAST(coalesce(d.covered, 0) AS BIGINT) AS covered_days,
       CASE WHEN coalesce(d.covered, 0) > 0 THEN t.requested_days / d.covered END AS amplification
FROM t LEFT JOIN d USING (series_id)
"""


def refetch_amplification(spark: SparkSession, tables: str) -> DataFrame:
    """Per series: requested days against distinct days covered by the union of its request windows.

    Windows are first reduced to distinct (series, start, end) with a count,
    an aggregation whose size is bounded by the calendar rather than by the
    number of requests; the union of intervals is then merged per series in
    start order (running maximum of the end).
    """
    d = distinct_responses(spark, tables).where(F.col("cat_fonte").isNotNull())
    start = F.col("window_start")
    end = F.coalesce(F.col("window_end"), utc_date("requested_at"))
    intervals = (
        d.select("series_id", start.alias("s"), end.alias("e"))
        .groupBy("series_id", "s", "e")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    days = F.when(F.col("e") >= F.col("s"), F.datediff("e", "s") + 1).otherwise(F.lit(0))
    totals = intervals.groupBy("series_id").agg(
        F.sum("n").cast("bigint").alias("n_responses"), F.sum(days * F.col("n")).cast("bigint").alias("requested_days")
    )
    valid = intervals.where(F.col("e") >= F.col("s"))
    w = Window.partitionBy("series_id").orderBy("s", "e")
    reach = F.max(F.col("e")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = (
        valid.withColumn("reach", reach)
        .withColumn("new", F.col("reach").isNull() | (F.col("s") > F.col("reach")))
        .withColumn("island", F.sum(F.col("new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("series_id", "island")
        .agg((F.datediff(F.max("e"), F.min("s")) + 1).alias("span"))
    )
    covered = islands.groupBy("series_id").agg(F.sum("span").cast("bigint").alias("covered_days"))
    return totals.join(covered, "series_id", "left").select(
        "series_id",
        "n_responses",
        "requested_days",
        F.coalesce("covered_days", F.lit(0)).cast("bigint").alias("covered_days"),
        F.when(F.coalesce("covered_days", F.lit(0)) > 0, F.col("requested_days") / F.col("covered_days")).alias(
            "amplification"
        ),
    )


def bcb_series_source(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.bcb_elements(distinct_responses(spark, tables)).select(
        "response_id", "series_id", "item_index", "data", "valor", "n_keys"
    )


def ibge_aggregate_source(spark: SparkSession, tables: str) -> DataFrame:
    e = payloads.ibge_entries(distinct_responses(spark, tables))
    return e.select(
        "response_id", "series_id", "periodo", "value_text", (F.col("value_kind") == "number").alias("value_is_number")
    )


def eia_spot_source(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.eia_elements(distinct_responses(spark, tables)).select(
        "response_id", "series_id", "item_index", "has_period", "period", "value_text"
    )


def _accepted(spark: SparkSession, tables: str, fonte: str) -> DataFrame:
    return outcomes(spark, tables).where((F.col("outcome") == "accepted") & (F.col("cat_fonte") == fonte))


def ibge_record_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.ibge_rejects(payloads.ibge_entries(_accepted(spark, tables, "ibge")))


def eia_record_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.eia_rejects(payloads.eia_elements(_accepted(spark, tables, "eia")))


def observation_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Exchange-rate observations fetched with more than one value, with the first and last value seen."""
    return (
        payloads.bcb_readings(distinct_responses(spark, tables))
        .groupBy("series_id", "data_ref")
        .agg(
            F.countDistinct("v").alias("n_values"),
            F.min_by("v", "first_order").alias("first_valor"),
            F.max_by("v", "last_order").alias("last_valor"),
        )
        .where(F.col("n_values") > 1)
    )


def value_text_parsing(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct exchange-rate value text, read under the plain and the decimal-comma rules."""
    fetched = payloads.bcb_elements(distinct_responses(spark, tables)).select(F.col("valor").alias("value_text"))
    landed = obs.bronze_rows(spark, tables, "bcb").select(F.col("valor").alias("value_text"))
    texts = fetched.unionByName(landed).where(F.col("value_text").isNotNull())
    return texts.groupBy("value_text").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "value_text",
        parse_plain_decimal(F.col("value_text")).alias("plain"),
        parse_decimal_comma(F.col("value_text")).alias("comma"),
        "n_rows",
    )


def fetched_vs_landed(spark: SparkSession, tables: str) -> DataFrame:
    """Exchange-rate observations whose latest fetched and latest landed values disagree or are one-sided."""
    fetched = (
        payloads.bcb_readings(distinct_responses(spark, tables))
        .groupBy("indicador", "data_ref")
        .agg(F.max_by("v", "last_order").alias("fetched_valor"))
    )
    landed = (
        reports.latest_observations(obs.versions(spark, tables))
        .where(
            (F.col("fonte") == "bcb")
            & F.col("indicador").isNotNull()
            & F.col("data_ref").isNotNull()
            & F.col("valor").isNotNull()
        )
        .select("indicador", "data_ref", F.col("valor").alias("landed_valor"))
    )
    both = fetched.join(landed, ["indicador", "data_ref"], "full_outer")
    differs = (
        F.col("fetched_valor").isNull() | F.col("landed_valor").isNull() | (F.col("fetched_valor") != F.col("landed_valor"))
    )
    return both.where(differs).select("indicador", "data_ref", "fetched_valor", "landed_valor")


def series_freshness(spark: SparkSession, tables: str) -> DataFrame:
    accepted = outcomes(spark, tables).where(F.col("outcome") == "accepted").select("series_id", "requested_at")
    return reports.series_freshness(
        obs.catalog(spark, tables), obs.unified(spark, tables), obs.versions(spark, tables), accepted
    )


# -- DuckDB statements over fetched exchange-rate elements ------------------------------

_BCB_ELEMENTS_CTE = r"""
resp AS (
  SELECT DISTINCT ON (a.response_id) a.response_id, a.series_id, a.requested_at, a.http_status, a.body,
         c.fonte AS cat_fonte, c.indicador AS cat_indicador
  FROM api_responses a LEFT JOIN series_catalog c USING (series_id)
),
arr AS (
  SELECT response_id, series_id, requested_at, cat_indicador, json_extract(body, '$[*]') AS els
  FROM resp
  WHERE cat_fonte = 'bcb' AND http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
),
el AS (
  SELECT response_id, series_id, requested_at, cat_indicador,
         unnest(els) AS e, unnest(generate_series(0, len(els) - 1)) AS item_index
  FROM arr
),
txt AS (
  SELECT response_id, series_id, requested_at, cat_indicador, item_index,
         json_extract_string(e, '$.data') AS d_text,
         regexp_replace(json_extract_string(e, '$.valor'), '^\s+|\s+$', '', 'g') AS v_text
  FROM el WHERE json_type(e) = 'OBJECT'
),
readable AS (
  SELECT response_id, series_id, requested_at, cat_indicador, item_index,
    CASE WHEN regexp_full_match(d_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(d_text, '%d/%m/%Y') AS DATE) END AS data_ref,
    CASE WHEN regexp_full_match(v_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v_text AS DOUBLE) END AS v
  FROM txt
)"""

# DuckDB statement of observation_revisions.
REVISED_RATES_SQL = "WITH" + _BCB_ELEMENTS_CTE + """
SELECT series_id, data_ref, count(DISTINCT v) AS n_values,
       arg_min(v, (requested_at, response_id, item_index)) AS first_valor,
       arg_max(v, (requested_at, response_id, item_index)) AS last_valor
FROM readable WHERE data_ref IS NOT NULL AND v IS NOT NULL
GROUP BY series_id, data_ref HAVING count(DISTINCT v) > 1
"""

# DuckDB statement of fetched_vs_landed, reusing the latest values of the unified table.
FETCHED_AGAINST_LANDED_SQL = "WITH" + _BCB_ELEMENTS_CTE + """,
fetched AS (
  SELECT cat_indicador AS indicador, data_ref, arg_max(v, (requested_at, response_id, item_index)) AS fetched_valor
  FROM readable WHERE data_ref IS NOT NULL AND v IS NOT NULL
  GROUP BY cat_indicador, data_ref
),
landed AS (
  SELECT indicador, data_ref, valor AS landed_valor FROM (""" + obs.LATEST_VALUES_SQL + """)
  WHERE fonte = 'bcb' AND indicador IS NOT NULL AND data_ref IS NOT NULL AND valor IS NOT NULL
)
SELECT coalesce(f.indicador, l.indicador) AS indicador, coalesce(f.data_ref, l.data_ref) AS data_ref,
       f.fetched_valor, l.landed_valor
FROM fetched f FULL OUTER JOIN landed l ON f.indicador = l.indicador AND f.data_ref = l.data_ref
WHERE f.fetched_valor IS NULL OR l.landed_valor IS NULL OR f.fetched_valor <> l.landed_valor
"""

# DuckDB statement of series_freshness.
SERIES_FRESHNESS_SQL = "WITH" + obs.UNIFIED_ROWS_CTE + """,
outcomes AS (""" + RESPONSE_OUTCOMES_SQL + """)
SELECT c.series_id, c.indicador,
  (SELECT count(*) FROM unified u WHERE u.fonte = c.fonte AND u.indicador = c.indicador) AS n_rows,
  (SELECT max(data_ref) FROM unified u WHERE u.fonte = c.fonte AND u.indicador = c.indicador) AS last_data_ref,
  (SELECT max(data_ingestao) FROM unified u WHERE u.fonte = c.fonte AND u.indicador = c.indicador) AS last_ingestao,
  (SELECT max(a.requested_at) FROM api_responses a JOIN outcomes o USING (response_id)
    WHERE a.series_id = c.series_id AND o.outcome = 'accepted') AS last_success_at
FROM series_catalog c
"""

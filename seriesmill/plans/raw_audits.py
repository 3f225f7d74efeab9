"""Audits of the raw layer: what each landing is, what its records hold.

Each function takes the session and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill import lake
from seriesmill.functions.jsontext import RECORDS_SCHEMA, is_valid_json, json_kind_native, map_has, map_last
from seriesmill.functions.timefmt import utc_instant_from_digits
from seriesmill.operators import jsonscan
from seriesmill.operators.records import explode_records
from seriesmill.plans import observations as obs
from seriesmill.sources.landings import candidate_name, latest_landing_ids, listed_landings, raw_file_discovery, spread

LATE_THRESHOLD_SECONDS = 3600


# DuckDB statement of raw_file_integrity: every landing's fate and record counts.
RAW_FILE_OUTCOMES_SQL = """
WITH ranked AS (
  SELECT *, suffix(file_name, '.json') AND position('/' IN file_name) = 0 AS candidate,
         row_number() OVER (PARTITION BY folder, file_name ORDER BY written_at DESC, snapshot_id DESC) AS rn
  FROM raw_snapshots
),
o AS (
  SELECT snapshot_id, folder, file_name, content,
    CASE
      WHEN NOT candidate THEN 'ignored_name'
      WHEN rn > 1 THEN 'replaced'
      WHEN content = '' THEN 'empty'
      WHEN NOT json_valid(content) OR json_type(content) <> 'ARRAY' THEN 'invalid_json'
      ELSE 'ok'
    END AS outcome
  FROM ranked
)
SELECT snapshot_id, folder, file_name, outcome,
       CASE WHEN outcome = 'ok' THEN CAST(json_array_length(content) AS INTEGER) END AS n_records,
       CASE WHEN outcome = 'ok' THEN CAST(length(list_distinct(json_extract(content, '$[*]'))) AS INTEGER) END
         AS n_distinct_records
FROM o
"""


def raw_file_integrity(spark: SparkSession, tables: str) -> DataFrame:
    """Every landing's fate: ignored_name, replaced, empty, invalid_json or ok with its record counts."""
    land = obs.landings(spark, tables)
    winners = latest_landing_ids(land).select("snapshot_id", F.lit(True).alias("listed"))
    df = spread(land, "snapshot_id").join(winners, "snapshot_id", "left")
    as_text = F.from_json("content", "array<string>")
    as_maps = F.from_json("content", RECORDS_SCHEMA)
    entries = F.transform(as_maps, lambda m: F.array_sort(F.map_entries(m)))
    # A variant keeps 5 apart from "5" and puts keys in order. It can't hold a key twice; maps can.
    values = F.try_variant_get(F.try_parse_json("content"), "$", "array<variant>")
    by_value = F.transform(values, lambda v: F.to_json(v))
    distinct_n = F.coalesce(*(F.size(F.array_distinct(x)) for x in (by_value, entries, as_text)))
    outcome = (
        F.when(~candidate_name(F.col("file_name")), "ignored_name")
        .when(F.col("listed").isNull(), "replaced")
        .when(F.length("content") == 0, "empty")
        .when(as_text.isNull() | ~is_valid_json(F.col("content")), "invalid_json")
        .otherwise("ok")
    )
    return df.select(
        "snapshot_id",
        "folder",
        "file_name",
        outcome.alias("outcome"),
        F.when(outcome == "ok", F.size(as_text)).alias("n_records"),
        F.when(outcome == "ok", distinct_n).alias("n_distinct_records"),
    )


LISTED_FILES_CTE = """
listed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY written_at DESC, snapshot_id DESC) AS rn
    FROM raw_snapshots
    WHERE suffix(file_name, '.json') AND position('/' IN file_name) = 0
  ) WHERE rn = 1
)"""

# DuckDB statement of absent_key_defaults: absent versus explicitly null provenance keys per folder.
PROVENANCE_KEYS_SQL = (
    "WITH"
    + LISTED_FILES_CTE
    + """,
folders AS (SELECT DISTINCT folder FROM listed),
recs AS (
  SELECT folder, unnest(json_extract(content, '$[*]')) AS r FROM listed WHERE content <> ''
),
c AS (
  SELECT folder, count(*) AS n_records,
    count(*) FILTER (WHERE json_extract(r, '$.fonte') IS NULL) AS n_fonte_absent,
    count(*) FILTER (WHERE json_type(json_extract(r, '$.fonte')) = 'NULL') AS n_fonte_null,
    count(*) FILTER (WHERE json_extract(r, '$.indicador') IS NULL) AS n_indicador_absent,
    count(*) FILTER (WHERE json_type(json_extract(r, '$.indicador')) = 'NULL') AS n_indicador_null
  FROM recs GROUP BY folder
)
SELECT folder, coalesce(n_records, 0) AS n_records, coalesce(n_fonte_absent, 0) AS n_fonte_absent,
       coalesce(n_fonte_null, 0) AS n_fonte_null, coalesce(n_indicador_absent, 0) AS n_indicador_absent,
       coalesce(n_indicador_null, 0) AS n_indicador_null
FROM folders LEFT JOIN c USING (folder)
"""
)

# DuckDB statement of late_snapshots with the default threshold of 3600 seconds.
LATE_LANDINGS_SQL = (
    "WITH"
    + LISTED_FILES_CTE
    + """,
n AS (
  SELECT *, regexp_extract(file_name, '^(.*)_([0-9]{14})\\.json$', 1) AS prefix,
            regexp_extract(file_name, '^(.*)_([0-9]{14})\\.json$', 2) AS digits
  FROM listed
),
t AS (
  SELECT *, try_strptime(digits || '+0000', '%Y%m%d%H%M%S%z') AS name_time
  FROM n WHERE digits <> '' AND prefix = split_part(folder, '/', 2)
)
SELECT snapshot_id, folder, file_name, name_time, written_at,
       CAST(floor((epoch_us(written_at) - epoch_us(name_time)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM t
WHERE name_time IS NOT NULL AND floor((epoch_us(written_at) - epoch_us(name_time)) / 1000000.0) > 3600
"""
)


def absent_key_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Per folder with listed files: records whose fonte / indicador keys are absent versus explicitly null."""
    land = obs.landings(spark, tables)
    folders = raw_file_discovery(land, flag_empty=False).select("folder").distinct()
    r = explode_records(listed_landings(land), on_invalid="fail")
    rec = F.col("record")

    def absent(k):
        return F.count(F.when(~map_has(rec, k), F.lit(1)))

    def null(k):
        return F.count(F.when(map_has(rec, k) & map_last(rec, k).isNull(), F.lit(1)))

    counts = r.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_records"),
        absent("fonte").alias("n_fonte_absent"),
        null("fonte").alias("n_fonte_null"),
        absent("indicador").alias("n_indicador_absent"),
        null("indicador").alias("n_indicador_null"),
    )
    cols = ["n_records", "n_fonte_absent", "n_fonte_null", "n_indicador_absent", "n_indicador_null"]
    return folders.join(counts, "folder", "left").select(
        "folder", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def late_snapshots(spark: SparkSession, tables: str, threshold_seconds: int = LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Listed files named ``<dataset>_<yyyyMMddHHmmss>.json`` that landed over the threshold after that time."""
    listed = raw_file_discovery(obs.landings(spark, tables), flag_empty=False)
    dataset = F.substring_index("folder", "/", -1)
    name_re = r"^(.*)_([0-9]{14})\.json$"
    prefix = F.regexp_extract(F.col("file_name"), name_re, 1)
    digits = F.regexp_extract(F.col("file_name"), name_re, 2)
    named = listed.where((digits != "") & (prefix == dataset)).select(
        "snapshot_id", "folder", "file_name", utc_instant_from_digits(digits).alias("name_time"), "written_at"
    )
    lag = F.floor((F.unix_micros("written_at") - F.unix_micros("name_time")) / F.lit(1_000_000)).cast("bigint")
    return (
        named.where(F.col("name_time").isNotNull())
        .withColumn("lag_seconds", lag)
        .where(F.col("lag_seconds") > threshold_seconds)
        .select("snapshot_id", "folder", "file_name", "name_time", "written_at", "lag_seconds")
    )


def _listed_nonempty(spark: SparkSession, tables: str) -> DataFrame:
    """Listed landings with content, spread by ``snapshot_id`` for parsing."""
    return listed_landings(obs.landings(spark, tables)).where(F.length("content") > 0)


def raw_key_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per folder and key: records having it, and how many of those hold null, a string or a number."""
    keys = jsonscan.element_keys(_listed_nonempty(spark, tables), "content", carry=("snapshot_id", "folder"))
    totals = keys.groupBy("folder").agg(F.count_distinct("snapshot_id", "item_index").alias("n_records"))

    def kind(k):
        return F.count(F.when(F.col("kind") == k, F.lit(1)))

    per_key = (
        keys.where(F.col("key").isNotNull())
        .groupBy("folder", F.col("key").alias("key_name"))
        .agg(
            F.count(F.lit(1)).alias("n_with_key"), kind("null").alias("n_null"), kind("string").alias("n_string"),
            kind("number").alias("n_number"),
        )
    )
    return per_key.join(totals, "folder").select(
        "folder", "key_name", "n_records", "n_with_key", "n_null", "n_string", "n_number"
    )


# DuckDB statement of duplicate_snapshot_files: listed non-empty files grouped by exact content.
DUPLICATE_CONTENT_FILES_SQL = """
WITH listed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY written_at DESC, snapshot_id DESC) AS rn
    FROM raw_snapshots
    WHERE suffix(file_name, '.json') AND position('/' IN file_name) = 0
  ) WHERE rn = 1 AND content <> ''
),
g AS (
  SELECT content, min(snapshot_id) AS first_snapshot_id, count(*) AS n_files
  FROM listed GROUP BY content HAVING count(*) >= 2
)
SELECT l.snapshot_id, l.folder, l.file_name, g.first_snapshot_id, g.n_files
FROM listed l JOIN g USING (content)
"""


def duplicate_snapshot_files(spark: SparkSession, tables: str) -> DataFrame:
    """Listed non-empty files whose whole content equals another file's.

    Files are grouped by a SHA-256 digest plus the length of their content, so
    only 40 bytes per file are shuffled, never the content itself.
    """
    listed = listed_landings(obs.landings(spark, tables)).where(F.length("content") > 0)
    keyed = listed.select(
        "snapshot_id", "folder", "file_name", F.sha2("content", 256).alias("digest"), F.length("content").alias("len")
    )
    groups = keyed.groupBy("digest", "len").agg(
        F.min("snapshot_id").alias("first_snapshot_id"), F.count(F.lit(1)).alias("n_files")
    ).where(F.col("n_files") >= 2)
    return keyed.join(groups, ["digest", "len"]).select(
        "snapshot_id", "folder", "file_name", "first_snapshot_id", "n_files"
    )


def compact_records(spark: SparkSession, tables: str) -> DataFrame:
    """One row per array element of each listed file, with the element as a key -> text map."""
    return jsonscan.element_records(
        _listed_nonempty(spark, tables), "content", carry=("snapshot_id", "folder", "file_name", "written_at")
    ).select("snapshot_id", "folder", "file_name", "written_at", "item_index", "record")


def raw_records_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Write the compacted record table as Parquet and return it read back.

    Listed files that are not a JSON array are skipped; they are written, with
    their count, to ``_skipped`` beside the table.
    """
    folder = lake.new_run_folder(spark, "raw_records_compaction")
    df = compact_records(spark, tables)
    df.write.parquet(f"{folder}/records")
    skipped_invalid_files(spark, tables).write.parquet(f"{folder}/_skipped")
    return spark.read.schema(df.schema).parquet(f"{folder}/records")


def skipped_invalid_files(spark: SparkSession, tables: str) -> DataFrame:
    """Listed non-empty files that compaction skips because they are not a JSON array."""
    array = is_valid_json(F.col("content")) & (json_kind_native(F.col("content")) == "array")
    return _listed_nonempty(spark, tables).where(~array).select("snapshot_id", "folder", "file_name")

"""Refinement: raw snapshot files -> typed bronze per provider -> unified table.

The job parses every listed raw file once, into a staged record table; only
when every file parsed does it write anything. Then, per provider with rows,
it replaces that provider's bronze table (a provider with no rows keeps its
old table, and is left out of this run's unified table). The unified table is
built from the bronze just written and replaces the old one whole,
partitioned by year and month; when every provider is empty it is left as is.
Nothing is deduplicated: an observation landed n times gives n rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill import lake
from seriesmill.operators.bronze import bronze
from seriesmill.operators.observations import unified_from_bronze
from seriesmill.operators.records import explode_records
from seriesmill.sources.landings import listed_landings
from seriesmill.functions.parsing import parse_int_prefix
from seriesmill.specs import BRONZE_DDL, PROVIDER_BY_FONTE, PROVIDERS, SILVER_COLUMNS, SILVER_DDL


@dataclass
class RefineResult:
    lake_root: str
    counts: dict[str, int]
    bronze_written: list[str] = field(default_factory=list)
    silver_written: bool = False

    @property
    def silver_path(self) -> str:
        return lake.silver_path(self.lake_root)


def stage_records(landings: DataFrame, staging_folder: str, extra_records: DataFrame | None = None) -> DataFrame:
    """Parse the listed raw files into one record table written at ``staging_folder``.

    Fails, before anything else is written, if a listed file is not a valid
    JSON array. ``extra_records`` (already parsed, such as the records of the
    sink's JSON Lines snapshots) are staged with them. Returns the staged
    table read back (lineage cut).
    """
    records = explode_records(listed_landings(landings), on_invalid="fail")
    if extra_records is not None:
        records = records.unionByName(extra_records.select(*records.columns))
    return lake.checkpointed(records, staging_folder)


def source_row_counts(records: DataFrame) -> DataFrame:
    """Rows per provider folder as ``(fonte, n_rows)``, zero for a provider without rows."""
    spark = records.sparkSession
    folders = spark.createDataFrame([(p.fonte, p.folder) for p in PROVIDERS], "fonte string, folder string")
    # At most one row per provider folder, so broadcasting it is bounded.
    counts = (
        records.where(F.col("folder").isin([p.folder for p in PROVIDERS]))
        .groupBy("folder")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return folders.join(F.broadcast(counts), "folder", "left").select(
        "fonte", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")
    )


def empty_bronze(spark: SparkSession, fonte: str) -> DataFrame:
    return spark.createDataFrame([], BRONZE_DDL[fonte])


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The stored unified table, typed the same with or without rows."""
    if not lake.path_exists(spark, path):
        return spark.createDataFrame([], SILVER_DDL)
    return spark.read.schema(SILVER_DDL).parquet(path).select(*SILVER_COLUMNS)


def write_silver(unified: DataFrame, path: str) -> None:
    """Replace the whole unified table, one folder per (ano, mes).

    ``rebalance`` lets adaptive execution split an oversized month across
    writers and merge small ones, so file sizes stay even under skew.
    """
    (
        unified.hint("rebalance", "ano", "mes")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("ano", "mes")
        .parquet(path)
    )


def refine(
    spark: SparkSession,
    landings: DataFrame,
    lake_root: str,
    sources: tuple[str, ...] = ("bcb", "ibge", "eia"),
    write_unified: bool = True,
    extra_records: DataFrame | None = None,
) -> RefineResult:
    """Run raw -> bronze -> unified over ``landings`` (and ``extra_records``) into ``lake_root``.

    Only the folders of ``sources`` are read: a broken file elsewhere stops nothing.
    """
    landings = landings.where(F.col("folder").isin([p.folder for p in PROVIDERS if p.fonte in sources]))
    staging = lake.new_run_folder(spark, "refine-staging")
    records = stage_records(landings, staging, extra_records)
    counts = {r["fonte"]: int(r["n_rows"]) for r in source_row_counts(records).collect()}
    result = RefineResult(lake_root=lake_root, counts=counts)
    written: dict[str, DataFrame] = {}
    for fonte in sources:
        if counts.get(fonte, 0) == 0:
            continue
        path = lake.bronze_path(lake_root, fonte)
        bronze(records, fonte).write.mode("overwrite").parquet(path)
        written[fonte] = spark.read.schema(BRONZE_DDL[fonte]).parquet(path)
        result.bronze_written.append(fonte)
    if write_unified and written:
        frames = {f: written.get(f, empty_bronze(spark, f)) for f in ("bcb", "ibge", "eia")}
        write_silver(unified_from_bronze(frames["bcb"], frames["ibge"], frames["eia"]), result.silver_path)
        result.silver_written = True
    return result


def read_bronze(spark: SparkSession, lake_root: str, fonte: str) -> DataFrame:
    path = lake.bronze_path(lake_root, fonte)
    if not lake.path_exists(spark, path):
        return empty_bronze(spark, fonte)
    return spark.read.schema(BRONZE_DDL[fonte]).parquet(path)


def refine_raw_root(spark: SparkSession, raw_root: str, lake_root: str) -> RefineResult:
    """Refine everything in a raw folder: array files and the sink's JSON Lines snapshots."""
    from seriesmill.operators.snapshots import read_snapshot_records
    from seriesmill.sources.landings import read_raw_folder

    return refine(spark, read_raw_folder(spark, raw_root), lake_root, extra_records=read_snapshot_records(spark, raw_root))


def _record_from_long_form(fonte: str):
    """The raw-record map a long-form ingested row lands as, in its provider's shape."""
    common = [F.lit("indicador"), F.col("indicador"), F.lit("fonte"), F.col("fonte"),
              F.lit("data_ingestao"), F.col("data_ingestao")]
    if fonte == "bcb":
        return F.create_map(F.lit("data"), F.col("data_text"), F.lit("valor"), F.col("valor_text"), *common)
    valor = F.col("valor").cast("string")
    if fonte == "ibge":
        return F.create_map(
            F.lit("ano"), parse_int_prefix(F.col("data_text"), 1, 4).cast("string"),
            F.lit("mes"), parse_int_prefix(F.col("data_text"), 5, 2).cast("string"),
            F.lit("periodo"), F.col("data_text"), F.lit("valor"), valor, *common,
        )
    return F.create_map(F.lit("data_ref"), F.col("data_text"), F.lit("valor"), valor, *common)


def unified_from_ingested(rows: DataFrame) -> DataFrame:
    """Unified rows of freshly ingested long-form rows, typed exactly as landed raw records are."""
    parts = []
    for fonte, p in PROVIDER_BY_FONTE.items():
        parts.append(
            rows.where(F.col("fonte") == fonte).select(
                F.lit(p.folder).alias("folder"), _record_from_long_form(fonte).alias("record")
            )
        )
    records = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return unified_from_bronze(bronze(records, "bcb"), bronze(records, "ibge"), bronze(records, "eia"))

"""Keep the unified table current from a stream of raw landings.

The landing log is read as a file stream (new Parquet files of landings as
they accrue). Every counted landing adds its records, parsed exactly as the
batch refinement parses them; a later landing with the same name adds its
own rows and retracts nothing. Rows go to Spark's Parquet file sink,
partitioned by ``ano`` and ``mes``: its commit log and the query checkpoint
make each landing count exactly once across stops and restarts. Landings
whose content is not valid JSON go to a quarantine table instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill import lake
from seriesmill.operators.bronze import bronze
from seriesmill.operators.observations import unified_from_bronze
from seriesmill.operators.records import explode_records, parsed_records
from seriesmill.sources.landings import candidate_name
from seriesmill.specs import LANDINGS_SCHEMA, PROVIDERS, SILVER_DDL


@dataclass(frozen=True)
class StreamPaths:
    """Where one stream keeps its table, quarantine and progress."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/silver/macro_indicadores"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/raw_landings"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def counted_landings(landings: DataFrame) -> DataFrame:
    """Landings that count: ``.json`` names directly in one of the provider folders."""
    folders = [p.folder for p in PROVIDERS]
    return landings.where(candidate_name(F.col("file_name")) & F.col("folder").isin(folders))


def landing_rows(landings: DataFrame) -> DataFrame:
    """Unified rows of a batch or stream of landings (invalid content adds nothing)."""
    records = explode_records(counted_landings(landings), on_invalid="skip")
    return unified_from_bronze(bronze(records, "bcb"), bronze(records, "ibge"), bronze(records, "eia"))


def invalid_landings(landings: DataFrame) -> DataFrame:
    return (
        parsed_records(counted_landings(landings))
        .where(~F.col("is_valid"))
        .select("snapshot_id", "folder", "file_name", "written_at")
    )


def read_landing_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landing-log files appearing in ``folder`` (names matching ``file_glob``), oldest first."""
    reader = spark.readStream.schema(LANDINGS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*LANDINGS_SCHEMA.fieldNames())


def run_landing_stream(
    spark: SparkSession, folder: str, paths: StreamPaths, file_glob: str = "*.parquet", available_now: bool = True
):
    """Start (or resume) the two streaming queries; with ``available_now`` they stop when caught up."""
    stream = read_landing_stream(spark, folder, file_glob)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    rows = (
        landing_rows(stream)
        .writeStream.format("parquet")
        .partitionBy("ano", "mes")
        .option("checkpointLocation", paths.checkpoint("rows"))
        .trigger(**trigger)
        .start(paths.table)
    )
    bad = (
        invalid_landings(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint("quarantine"))
        .trigger(**trigger)
        .start(paths.quarantine)
    )
    return rows, bad


def read_stream_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The table as committed by the file sink (uncommitted files are never seen)."""
    if not lake.path_exists(spark, paths.table):
        return spark.createDataFrame([], SILVER_DDL)
    return spark.read.schema(SILVER_DDL).parquet(paths.table)


def macro_indicators_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the landing log into a fresh unified table and return the table once caught up."""
    paths = StreamPaths(lake.new_run_folder(spark, "macro_indicators_stream"))
    queries = run_landing_stream(spark, lake.table_as_source(tables, "raw_snapshots"), paths)
    for q in queries:
        q.awaitTermination()
    return read_stream_table(spark, paths).select("data_ref", "valor", "indicador", "fonte", "ano", "mes")

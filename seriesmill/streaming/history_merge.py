"""A value history that is merged, batch by batch, and never rebuilt from all files.

Two tables are kept. ``observation_landings`` holds every batch's landings folded to
(fonte, indicador, data_ref, data_ingestao, valor, n). ``value_versions`` holds the
versions with their validity intervals. A merge adds its landings and computes the
versions of the observations it touches anew, from the stored landings of their
months; a late landing can thereby split a version or move its bounds. Those versions
are added under the batch's number and replace the observation's earlier ones when
read, so nothing that the batch doesn't touch is read or written.

A log of merged landings makes merging the same ones again a no-op, and a retried
batch (same ``batch_id``, after a failure at any point) replaces only its own
partitions. Batches must be numbered in the order they are merged. Landings that are
not valid JSON are set aside in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill import lake
from seriesmill.operators.bronze import bronze
from seriesmill.operators.observation_reports import OBS_KEY, fold_versions, value_versions
from seriesmill.operators.observations import observation_versions
from seriesmill.operators.records import explode_records
from seriesmill.streaming.landings_stream import counted_landings, invalid_landings, read_landing_stream

FOLDED_DDL = "fonte string, indicador string, data_ref date, data_ingestao string, valor double, n bigint, mes bigint, batch_id bigint"
VERSIONS_DDL = (
    "fonte string, indicador string, data_ref date, valor double, valid_from string, valid_to string, n_rows bigint, batch_id bigint"
)
MERGE_LOG_DDL = "snapshot_id bigint, batch_id bigint"
QUARANTINE_DDL = "snapshot_id bigint, folder string, file_name string, written_at timestamp, batch_id bigint"
VERSION_COLUMNS = [*OBS_KEY, "valor", "valid_from", "valid_to", "n_rows"]


def _touched(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of the observations in ``keys``; null names are equal to each other."""
    named = keys.select(*(F.col(k).alias(f"touched_{k}") for k in OBS_KEY))
    same = [F.col(k).eqNullSafe(F.col(f"touched_{k}")) for k in OBS_KEY]
    return table.join(named, same, "left_semi")


class ValueHistory:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, ddl: str) -> DataFrame:
        if not lake.path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(f"{self.root}/{name}")

    def _replace(self, rows: DataFrame, name: str, *partitions: str) -> None:
        """Write a batch's rows in place of what an earlier try of the same batch wrote."""
        written = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        written.partitionBy(*partitions).parquet(f"{self.root}/{name}")

    def folded(self) -> DataFrame:
        return self._read("observation_landings", FOLDED_DDL)

    def merged(self) -> DataFrame:
        return self._read("_merged_landings", MERGE_LOG_DDL)

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_DDL)

    def merge(self, landings: DataFrame, batch_id: int) -> None:
        """Add one batch of landings, without those that another batch has merged."""
        number = F.lit(batch_id).cast("bigint").alias("batch_id")
        earlier = self.merged().where(F.col("batch_id") != batch_id).select("snapshot_id")
        fresh = counted_landings(landings).join(earlier, "snapshot_id", "left_anti")
        records = explode_records(fresh, on_invalid="skip")
        rows = observation_versions(bronze(records, "bcb"), bronze(records, "ibge"), bronze(records, "eia"))
        month = (F.year("data_ref") * 100 + F.month("data_ref")).cast("bigint").alias("mes")
        self._replace(fold_versions(rows).select("*", month, number), "observation_landings", "mes", "batch_id")
        added = self.folded().where(F.col("batch_id") == batch_id)
        # At most one row for each calendar month; it keeps the scan below to the months touched.
        months = [r["mes"] for r in added.select("mes").distinct().collect()]
        if months:
            stored = self.folded().where(F.col("mes").isin(months))
            versions = value_versions(_touched(stored, added.select(*OBS_KEY).distinct()))
            self._replace(versions.select(*VERSION_COLUMNS, number), "value_versions", "batch_id")
        self._replace(invalid_landings(fresh).select("*", number), "quarantine", "batch_id")
        self._replace(fresh.select("snapshot_id", number), "_merged_landings", "batch_id")

    def versions(self) -> DataFrame:
        """Value versions of every observation merged so far: those of the last batch that touched it."""
        stored = self._read("value_versions", VERSIONS_DDL)
        last = stored.groupBy(*(F.col(k).alias(f"last_{k}") for k in OBS_KEY)).agg(F.max("batch_id").alias("last_batch"))
        same = [F.col(k).eqNullSafe(F.col(f"last_{k}")) for k in OBS_KEY]
        return stored.join(last, [*same, F.col("batch_id") == F.col("last_batch")], "left_semi").select(*VERSION_COLUMNS)


def run_history_stream(
    spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
):
    """Merge a landing stream into the value history, one micro-batch at a time, until caught up."""
    history = ValueHistory(spark, root)
    stream = read_landing_stream(spark, folder, file_glob, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: history.merge(df, batch_id))
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoints/history_merge")
        .trigger(availableNow=True)
        .start()
    )


def observation_value_history_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all landings of a table folder, one batch for each year they were written in, and return the versions."""
    landings = spark.read.parquet(f"{tables}/raw_snapshots.parquet")
    history = ValueHistory(spark, lake.new_run_folder(spark, "observation_value_history_merge"))
    year = F.year(F.col("written_at"))
    for row in landings.select(year.alias("year")).distinct().orderBy("year").collect():
        history.merge(landings.where(year.eqNullSafe(F.lit(row["year"]))), batch_id=row["year"] or 0)
    return history.versions()

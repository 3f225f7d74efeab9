"""Maintain the latest-value table by merging batches of new landings.

Each micro-batch of landings is merged into the table instead of rebuilding
it from all history:

1. landings already merged by another batch (by ``snapshot_id``, from the
   merge log) are dropped, so merging a batch twice changes nothing;
2. the batch's records become (fonte, indicador, data_ref, valor,
   data_ingestao) rows;
3. the (ano, mes) partitions the batch touches are read, unioned with the
   batch rows and reduced to the latest row per observation (undated rows
   pass through, so they are appended once);
4. those partitions alone are replaced (dynamic partition overwrite) from a
   staged copy, and the batch's landings are added to the merge log.

Rows outside the touched partitions are never rewritten. Dated rows are
idempotent (the latest of a set does not change when the set is merged
again), and undated rows keep the landing id and position they came from
(internal columns), so a batch replayed after a failure at any point adds
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill import lake
from seriesmill.operators.bronze import bronze
from seriesmill.operators.observation_reports import latest_observations
from seriesmill.operators.records import explode_records
from seriesmill.streaming.landings_stream import counted_landings, read_landing_stream

LATEST_DDL = (
    "fonte string, indicador string, data_ref date, valor double, data_ingestao string, "
    "snapshot_id bigint, item_index int, ano int, mes int"
)
LATEST_COLUMNS = ["fonte", "indicador", "data_ref", "valor", "data_ingestao", "ano", "mes"]
MERGE_LOG_DDL = "snapshot_id bigint, batch_id bigint"


class LatestTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def table(self) -> str:
        return f"{self.root}/latest_observations"

    @property
    def merge_log(self) -> str:
        return f"{self.root}/_merged_landings"

    def stored(self) -> DataFrame:
        """The table with its internal provenance columns."""
        if not lake.path_exists(self.spark, self.table):
            return self.spark.createDataFrame([], LATEST_DDL)
        return self.spark.read.schema(LATEST_DDL).parquet(self.table)

    def read(self) -> DataFrame:
        return self.stored().select(*LATEST_COLUMNS)

    def merged(self) -> DataFrame:
        if not lake.path_exists(self.spark, self.merge_log):
            return self.spark.createDataFrame([], MERGE_LOG_DDL)
        return self.spark.read.schema(MERGE_LOG_DDL).parquet(self.merge_log)

    def merge(self, landings: DataFrame, batch_id: int) -> None:
        """Merge one batch of landings into the table (idempotent, safe to replay)."""
        spark = self.spark
        earlier = self.merged().where(F.col("batch_id") != batch_id).select("snapshot_id")
        fresh = counted_landings(landings).join(earlier, "snapshot_id", "left_anti")
        # The batch's typed rows are staged (far smaller than the landings'
        # content), so the content is parsed once.
        rows = lake.checkpointed(self._rows(explode_records(fresh, on_invalid="skip")), lake.new_run_folder(spark, "latest-merge-rows"))
        # At most one row for each calendar month; as a filter on the partition columns it keeps the scan to those folders.
        touched = rows.select("ano", "mes").distinct().collect()
        months = [r["ano"] * 100 + r["mes"] for r in touched if r["ano"] is not None]
        in_touched = (F.col("ano") * 100 + F.col("mes")).isin(months)
        if len(months) < len(touched):
            in_touched |= F.col("ano").isNull()
        both = self.stored().where(in_touched).unionByName(rows)
        dated = latest_observations(both.where(F.col("data_ref").isNotNull()).select(*LATEST_COLUMNS[:5])).select(
            *LATEST_COLUMNS[:5], F.lit(None).cast("bigint").alias("snapshot_id"), F.lit(None).cast("int").alias("item_index")
        )
        undated = both.where(F.col("data_ref").isNull()).dropDuplicates(["snapshot_id", "item_index"])
        merged = dated.unionByName(undated.drop("ano", "mes")).withColumn("ano", F.year("data_ref")).withColumn(
            "mes", F.month("data_ref")
        )
        staged = lake.checkpointed(merged, lake.new_run_folder(spark, "latest-merge-staged"))
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ano", "mes")
            .parquet(self.table)
        )
        fresh.select("snapshot_id", F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode("append").parquet(
            self.merge_log
        )

    @staticmethod
    def _rows(records: DataFrame) -> DataFrame:
        """Bronze rows of a batch as table rows, with the landing id and position they came from."""
        extra = ("snapshot_id", "item_index")
        cols = ["fonte", "indicador", "data_ref", "valor", "data_ingestao", *extra]
        bcb = bronze(records, "bcb", *extra).withColumn("valor", F.col("valor_num"))
        parts = [bcb.select(*cols), bronze(records, "ibge", *extra).select(*cols), bronze(records, "eia", *extra).select(*cols)]
        out = parts[0].unionByName(parts[1]).unionByName(parts[2])
        return out.withColumn("ano", F.year("data_ref")).withColumn("mes", F.month("data_ref"))


def run_merge_stream(
    spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
):
    """Merge a landing stream into the latest-value table, one micro-batch at a time, until caught up."""
    table = LatestTable(spark, root)
    stream = read_landing_stream(spark, folder, file_glob, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: table.merge(df, batch_id))
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoints/latest_merge")
        .trigger(availableNow=True)
        .start()
    )


def latest_observations_merge(spark: SparkSession, tables: str) -> DataFrame:
    root = lake.new_run_folder(spark, "latest_observations_merge")
    q = run_merge_stream(spark, lake.table_as_source(tables, "raw_snapshots"), root)
    q.awaitTermination()
    return LatestTable(spark, root).read()

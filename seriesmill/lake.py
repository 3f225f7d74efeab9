"""Where jobs write: table paths under one root URI, and fresh run folders.

Jobs take the lake root as an argument. Reports that need a written table but
have no lake of their own write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (conf or context)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors "
            "(for example an object-store or HDFS path)"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the shared work root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_work_root(spark)}/seriesmill/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def bronze_path(lake_root: str, fonte: str) -> str:
    return f"{lake_root.rstrip('/')}/bronze/{fonte}"


def silver_path(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/silver/macro_indicadores"


def raw_root(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/raw"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def table_as_source(tables: str, name: str) -> str:
    """A path pattern for streaming a table, be it one Parquet file or a folder of part files.

    A stream can't start from a single file; a pattern makes either layout a listing.
    """
    return f"{tables.rstrip('/')}/{name}.parque[t]"


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def checkpointed(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` and read it back, cutting its lineage.

    A lost executor then costs a re-read of the written files, not a recompute
    of the whole upstream plan.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

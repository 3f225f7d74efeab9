"""The raw layer as a table of landings.

A landing is one file written into the raw layer: ``folder`` (``bcb/cambio``),
``file_name`` relative to the folder, ``written_at`` and the file ``content``.
The lake keeps the landing log as a table; :func:`read_raw_folder` builds the
same shape from a real raw directory, so every job runs on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.specs import LANDINGS_SCHEMA, PROVIDERS


def read_landings(spark: SparkSession, path: str) -> DataFrame:
    """Landing log stored as Parquet."""
    return spark.read.parquet(path).select(*LANDINGS_SCHEMA.fieldNames())


def read_raw_folder(spark: SparkSession, raw_root: str) -> DataFrame:
    """Landings of a raw directory laid out as ``<root>/<fonte>/<dataset>/<name>``.

    Each file is read whole. ``written_at`` is the file's modification time and
    ``snapshot_id`` a stable hash of its path. Only the provider folders are
    scanned; a missing folder contributes nothing.
    """
    frames = []
    jvm_fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in PROVIDERS:
        folder_uri = f"{raw_root.rstrip('/')}/{p.folder}"
        path = jvm_fs.Path(folder_uri)
        if not path.getFileSystem(hconf).exists(path):
            continue
        df = (
            spark.read.option("recursiveFileLookup", "true")
            .text(folder_uri, wholetext=True)
            .select(
                F.col("value").alias("content"),
                F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.file_modification_time").alias("written_at"),
            )
        )
        frames.append(
            df.select(
                F.xxhash64("file_path").alias("snapshot_id"),
                F.lit(p.folder).alias("folder"),
                _relative_name(F.col("file_path"), p.folder).alias("file_name"),
                "written_at",
                "content",
            )
        )
    if not frames:
        return spark.createDataFrame([], LANDINGS_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _relative_name(file_path: Column, folder: str) -> Column:
    """Part of a file URI after ``/<folder>/`` (the last occurrence)."""
    return F.substring_index(file_path, f"/{folder}/", -1)


def candidate_name(file_name: Column) -> Column:
    """A raw file is read only when its name ends in ``.json`` exactly and sits directly in its folder."""
    return file_name.endswith(".json") & ~file_name.contains("/")


def raw_file_discovery(landings: DataFrame, flag_empty: bool = True) -> DataFrame:
    """The raw files a refinement run reads.

    Candidates are lower-case ``.json`` names directly in their folder. A name
    that landed more than once exists only as its latest landing (latest
    ``written_at``, then larger ``snapshot_id``). This is a plain aggregation on
    (folder, file_name) with map-side partial aggregation, so a hot name never
    lands in one task. The content is read only to flag empty files, and not
    at all with ``flag_empty=False`` (then ``is_empty`` is left out).
    """
    fields = [F.col("written_at"), F.col("snapshot_id")]
    if flag_empty:
        fields.append((F.length("content") == 0).alias("is_empty"))
    latest = (
        landings.where(candidate_name(F.col("file_name")))
        .groupBy("folder", "file_name")
        .agg(F.max(F.struct(*fields)).alias("w"))
    )
    return latest.select(
        "folder",
        "file_name",
        F.col("w.snapshot_id").alias("snapshot_id"),
        F.col("w.written_at").alias("written_at"),
        *([F.col("w.is_empty").alias("is_empty")] if flag_empty else []),
    )


def latest_landing_ids(landings: DataFrame) -> DataFrame:
    """``snapshot_id`` of every file :func:`raw_file_discovery` lists, reading no content."""
    return (
        landings.where(candidate_name(F.col("file_name")))
        .groupBy("folder", "file_name")
        .agg(F.max(F.struct("written_at", "snapshot_id")).alias("w"))
        .select(F.col("w.snapshot_id").alias("snapshot_id"))
    )


def listed_landings(landings: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Landings (with content) of the files :func:`raw_file_discovery` lists.

    The listing holds one id per file and is computed without reading the
    content column; the planner joins it by broadcast when it is small and by
    a shuffle on ``snapshot_id`` otherwise. The costly JSON parse that follows
    then runs file by file across the cluster (see :func:`spread`).
    """
    listing = latest_landing_ids(landings)
    return spread(landings, "snapshot_id", parallelism).join(listing, "snapshot_id", "left_semi")


def spread(df: DataFrame, key: str, parallelism: int | None = None) -> DataFrame:
    """``df`` hash-partitioned on ``key``, so that per-row work is even whatever files it came in."""
    return df.repartition(parallelism or default_parallelism(df.sparkSession), key)


def default_parallelism(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))

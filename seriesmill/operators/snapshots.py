"""Writing landed records as raw snapshots, and reading them back.

A snapshot is one run's records for one provider, named
``<dataset>_<yyyyMMddHHmmss>.json`` from the run clock in UTC. A JSON array
file cannot be written in parallel, so the sink writes each snapshot as a
folder of JSON Lines parts, all snapshots of a landing in one Spark job:
``<raw>/<fonte>/<dataset>/_snapshots/landing=<id>/snapshot=<name>/``. The
``_snapshots`` folder is hidden from readers of the array files next to it.
Records are rendered with ``to_json``: UTF-8, non-ASCII unescaped, explicit
nulls kept.

A manifest (``_landed``) says which runs have landed, under which name and in
which landing. It is written last and readers follow it, so what a failed
landing left behind is never read, and landing again writes each run once.

Names are never reused. A run whose name is already taken (by an earlier
landing or by another run of the batch in the same second) gets
``<dataset>_<stamp>_<run_id>.json``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from seriesmill import lake
from seriesmill.functions.timefmt import snapshot_stamp
from seriesmill.sources.landings import default_parallelism
from seriesmill.specs import PROVIDER_BY_FONTE

ROWS_AT_ONCE = 500_000  # most records that one task should write, and one file should hold

MANIFEST_DDL = "run_id bigint, fonte string, snapshot string, landing string"


def manifest_path(raw_root: str) -> str:
    return f"{raw_root.rstrip('/')}/_landed"


def read_manifest(spark: SparkSession, raw_root: str) -> DataFrame:
    path = manifest_path(raw_root)
    if not lake.path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_DDL)
    return spark.read.schema(MANIFEST_DDL).parquet(path)


def mark_landed(names: DataFrame, raw_root: str, fonte: str, landing: str) -> None:
    """Add the runs of a finished landing to the manifest, which makes their snapshots visible."""
    entries = names.select("run_id", F.lit(fonte).alias("fonte"), "snapshot", F.lit(landing).alias("landing"))
    entries.write.mode("append").parquet(manifest_path(raw_root))


def snapshots_path(raw_root: str, fonte: str) -> str:
    return f"{raw_root.rstrip('/')}/{PROVIDER_BY_FONTE[fonte].folder}/_snapshots"


def array_file_names(spark: SparkSession, raw_root: str, fonte: str) -> DataFrame:
    """``name`` of each array file directly in a provider folder (landed by other writers); no content is read."""
    folder = f"{raw_root.rstrip('/')}/{PROVIDER_BY_FONTE[fonte].folder}"
    if not lake.path_exists(spark, folder):
        return spark.createDataFrame([], "name string")
    return spark.read.format("binaryFile").load(folder).select(F.substring_index("path", "/", -1).alias("name"))


def snapshot_names(spark: SparkSession, runs: DataFrame, raw_root: str, fonte: str) -> DataFrame:
    """(run_id, snapshot) for every run in ``runs``: its clock's name, unless that is taken.

    A name is taken by an array file in the folder, by a snapshot in the
    manifest, or by an earlier run (smaller ``run_id``) with the same name in
    this batch; such a run gets ``<dataset>_<stamp>_<run_id>.json``. A run
    without a clock has no stamp in its name.
    """
    base = F.concat_ws("_", F.lit(PROVIDER_BY_FONTE[fonte].dataset), snapshot_stamp("started_at"))
    named = runs.select("run_id", base.alias("base"))
    landed = read_manifest(spark, raw_root).where(F.col("fonte") == fonte).select(F.col("snapshot").alias("name"))
    taken = array_file_names(spark, raw_root, fonte).unionByName(landed).distinct().withColumn("taken", F.lit(True))
    rank = F.row_number().over(Window.partitionBy("base").orderBy("run_id"))
    named = named.withColumn("rank", rank).withColumn("name", F.concat("base", F.lit(".json"))).join(taken, "name", "left")
    unique = (F.col("rank") == 1) & F.col("taken").isNull()
    return named.select(
        "run_id",
        F.when(unique, F.col("name"))
        .otherwise(F.concat("base", F.lit("_"), F.col("run_id").cast("string"), F.lit(".json")))
        .alias("snapshot"),
    )


def write_snapshots(
    spark: SparkSession, records: DataFrame, runs: DataFrame, raw_root: str, fonte: str, record: Column
) -> DataFrame:
    """Land ``records`` (rows with ``run_id``) as one snapshot per run of ``fonte``.

    ``runs`` gives the run clocks (``run_id``, ``started_at``); ``record`` is
    the JSON text written as each line. Runs already in the manifest are
    skipped. Returns the (run_id, snapshot) pairs that this landing wrote.
    ``records`` should be staged (read from files), as it is read twice.
    """
    landed_runs = read_manifest(spark, raw_root).where(F.col("fonte") == fonte).select("run_id")
    clocks = runs.groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    new_runs = records.select("run_id").distinct().join(landed_runs, "run_id", "left_anti").join(clocks, "run_id", "left")
    names = lake.checkpointed(
        snapshot_names(spark, new_runs, raw_root, fonte), lake.new_run_folder(spark, "snapshot-names")
    )
    _write_named(records, names, raw_root, fonte, record, uuid.uuid4().hex)
    return names


def write_delivery(
    spark: SparkSession, records: DataFrame, runs: DataFrame, raw_root: str, fonte: str, record: Column, delivery: str
) -> None:
    """Land what has arrived of some runs so far, each run's records as one more snapshot.

    A run may come in any number of deliveries; its snapshots are named
    ``<dataset>_<stamp>_<run_id>_<delivery>.json``. A delivery that is in the
    manifest has landed whole and isn't written again.
    """
    landed = read_manifest(spark, raw_root).where((F.col("fonte") == fonte) & F.col("landing").startswith(f"{delivery}-"))
    if not landed.isEmpty():
        return
    clocks = runs.groupBy("run_id").agg(snapshot_stamp(F.min("started_at")).alias("stamp"))
    dataset, ending = F.lit(PROVIDER_BY_FONTE[fonte].dataset), F.lit(f"{delivery}.json")
    name = F.concat_ws("_", dataset, "stamp", F.col("run_id").cast("string"), ending)
    names = records.select("run_id").distinct().join(clocks, "run_id", "left").select("run_id", name.alias("snapshot"))
    # A delivery that was stopped left its files behind: this one gets a folder of its own.
    _write_named(records, names, raw_root, fonte, record, f"{delivery}-{uuid.uuid4().hex}")


def _write_named(records: DataFrame, names: DataFrame, raw_root: str, fonte: str, record: Column, landing: str) -> None:
    """Write the records of the named runs, then list them in the manifest.

    Creating a file takes longer than filling it, so snapshots are dealt to all
    tasks evenly, however small they are together. A snapshot is one file,
    unless it is too large for one task.
    """
    tasks = max(default_parallelism(records.sparkSession), records.count() // ROWS_AT_ONCE + 1)
    files = records.groupBy("run_id").agg(F.ceil(F.count(F.lit(1)) / ROWS_AT_ONCE).alias("files"))
    lines = records.join(names.join(files, "run_id"), "run_id").select("snapshot", "files", record.alias("value"))
    # Tasks put their files in place themselves (version 2) instead of leaving that to the
    # driver, one by one. Nothing reads them before the manifest lists them.
    (
        lines.repartition(tasks, "snapshot", F.pmod(F.xxhash64("value"), F.col("files")))
        .select("snapshot", "value")
        .write.partitionBy("snapshot")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .text(f"{snapshots_path(raw_root, fonte)}/landing={landing}")
    )
    mark_landed(names, raw_root, fonte, landing)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _open_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files under ``folder``, listed by a few tasks: by default every snapshot's folder gets a task of its own."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, default_parallelism(spark))
    try:
        return spark.read.option("recursiveFileLookup", "true").text(folder)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_snapshots(spark: SparkSession, raw_root: str, fonte: str) -> DataFrame:
    """Lines of every landed snapshot of a provider as (run_id, snapshot, line, written_at)."""
    target = snapshots_path(raw_root, fonte)
    if not lake.path_exists(spark, target):
        return spark.createDataFrame([], "run_id bigint, snapshot string, line string, written_at timestamp")
    # Landing and snapshot are folders of each part file (their names use only
    # letters, digits, '_' and '.', so no path escaping applies).
    path = F.col("_metadata.file_path")
    lines = _open_lines(spark, target).select(
        F.substring_index(F.substring_index(F.substring_index(path, "/", -3), "/", 1), "landing=", -1).alias("landing"),
        F.substring_index(F.substring_index(F.substring_index(path, "/", -2), "/", 1), "snapshot=", -1).alias("snapshot"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("written_at"),
    )
    landed = read_manifest(spark, raw_root).where(F.col("fonte") == fonte).drop("fonte")
    return lines.join(landed, ["landing", "snapshot"]).select("run_id", "snapshot", "line", "written_at")


def read_snapshot_records(spark: SparkSession, raw_root: str) -> DataFrame:
    """Records of every sink snapshot, shaped like the refinement's parsed raw records.

    Columns as ``explode_records`` gives them: ``snapshot_id`` (a hash of the
    provider folder and snapshot name), ``folder``, ``file_name`` (the snapshot
    name), ``written_at``, ``item_index`` (null: lines carry no order) and
    ``record``, the line's JSON object as a map with repeated keys collapsed.
    """
    from seriesmill.functions.jsontext import dedup_last

    frames = []
    for fonte, p in PROVIDER_BY_FONTE.items():
        # Each line is parsed in a generator, once; a filter on a parsed column would parse it again.
        record = F.explode(F.array_compact(F.array(F.from_json("line", "map<string,string>")))).alias("record")
        lines = read_snapshots(spark, raw_root, fonte).select("snapshot", "written_at", record)
        frames.append(
            lines.select(
                F.xxhash64(F.lit(p.folder), "snapshot").alias("snapshot_id"),
                F.lit(p.folder).alias("folder"),
                F.col("snapshot").alias("file_name"),
                "written_at",
                F.lit(None).cast("int").alias("item_index"),
                dedup_last(F.col("record")).alias("record"),
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])

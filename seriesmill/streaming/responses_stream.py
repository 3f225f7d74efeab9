"""The fetch log as a stream.

Log rows arrive in ``logged_at`` order and a copy of a response may arrive
any time later, so deduplication keeps every ``response_id`` seen in the
streaming state store (no watermark: a watermark would let a late copy
through). That state grows with the log, so it is kept on disk (RocksDB) and
not in executor memory. Output is exactly-once across stops and restarts: the
file sink has its commit log, and the raw layer's manifest lists each batch that
has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seriesmill import lake
from seriesmill.operators import payloads
from seriesmill.operators.snapshots import write_delivery
from seriesmill.plans import ingest
from seriesmill.specs import PROVIDER_BY_FONTE

RESPONSE_DDL = (
    "response_id bigint, run_id bigint, series_id bigint, fonte string, window_start date, window_end date, "
    "requested_at timestamp, logged_at timestamp, http_status int, elapsed_ms int, body string"
)
DEDUP_COLUMNS = [
    "response_id", "run_id", "series_id", "fonte", "window_start", "window_end", "requested_at", "logged_at",
    "http_status", "elapsed_ms",
]


def read_response_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """Fetch-log files appearing in ``folder`` (names matching ``file_glob``)."""
    return spark.readStream.schema(RESPONSE_DDL).option("pathGlobFilter", file_glob).parquet(folder)


def unique_responses(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["response_id"])


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer: DataStreamWriter, spark: SparkSession, checkpoint: str, path: str | None = None) -> None:
    """Run a stream until it has caught up with its source, with its state on disk."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)  # a query takes its settings over when it starts
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path)
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    q.awaitTermination()


def _run_to_table(df: DataFrame, root: str, name: str) -> str:
    path = f"{root}/{name}"
    _run(df.writeStream.format("parquet"), df.sparkSession, f"{root}/_checkpoints/{name}", path)
    return path


def responses_stream_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Each response once, without its body but with the body's length."""
    root = lake.new_run_folder(spark, "responses_stream_dedup")
    # The length replaces the body before rows are shuffled.
    measured = read_response_stream(spark, lake.table_as_source(tables, "api_responses")).select(
        *DEDUP_COLUMNS, F.length("body").cast("int").alias("body_length")
    )
    out = unique_responses(measured)
    path = _run_to_table(out, root, "responses")
    return spark.read.schema(out.schema).parquet(path)


def land_batch(responses: DataFrame, batch_id: int, catalog: DataFrame, runs: DataFrame, raw_root: str) -> None:
    """Land one batch of distinct responses as raw snapshots; a batch that is replayed lands once.

    Every fetched, valid response lands as it is logged: it doesn't wait for
    its run, and another response's failure doesn't hold it back.
    """
    spark = responses.sparkSession
    # Staged, as each provider reads the batch and a stream's rows should be computed once.
    staged = lake.checkpointed(responses, lake.new_run_folder(spark, "streamed-responses"))
    rows = payloads.flatten_all(payloads.distinct_responses(staged, catalog), runs, run_gate=False, keep_extras=True)
    rows = lake.checkpointed(rows, lake.new_run_folder(spark, "streamed-records"))
    for fonte in PROVIDER_BY_FONTE:
        mine = rows.where(F.col("fonte") == fonte)
        write_delivery(spark, mine, runs, raw_root, fonte, ingest.raw_record(fonte), f"batch{batch_id}")


def run_landing_stream(stream: DataFrame, catalog: DataFrame, runs: DataFrame, raw_root: str) -> None:
    """Land a stream of fetch-log rows under ``raw_root`` until it has caught up.

    Progress is kept next to what landed (``_stream``), so a later call goes on
    where this one ended. A raw folder takes one such stream.
    """
    writer = unique_responses(stream).writeStream.foreachBatch(
        lambda batch, batch_id: land_batch(batch, batch_id, catalog, runs, raw_root)
    )
    _run(writer, stream.sparkSession, f"{raw_root.rstrip('/')}/_stream")


def ingest_responses_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Land raw snapshots response by response as the log streams in; return the rows read back from them."""
    raw_root = lake.raw_root(lake.new_run_folder(spark, "ingest_responses_stream"))
    catalog = spark.read.parquet(f"{tables}/series_catalog.parquet")
    runs = spark.read.parquet(f"{tables}/ingest_runs.parquet")
    log = read_response_stream(spark, lake.table_as_source(tables, "api_responses"))
    run_landing_stream(log, catalog, runs, raw_root)
    return ingest.read_landed_rows(spark, raw_root)

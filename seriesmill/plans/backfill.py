"""Fetch the full history of every series in windows that don't overlap, each of them once.

Providers limit how much one request may span, so a daily series is asked for by
calendar quarters and the others by calendar years, from the period they were listed
in. A ledger says which windows have been answered. It is written last: a run that
stopped is simply repeated, and asks only for what is missing. Windows that only
failed stay open for the next run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill import lake
from seriesmill.functions.timefmt import ingestion_stamp
from seriesmill.operators import payloads
from seriesmill.plans import observations as obs

WINDOW = ["series_id", "window_start", "window_end"]
LEDGER_DDL = "series_id bigint, window_start date, window_end date, batch string"
HISTORY_DDL = "series_id bigint, window_start date, window_end date, data_ref date, valor double, data_ingestao string, batch string"
WINDOW_MONTHS = {"D": 3}  # by frequency; a year for the others


def planned_windows(catalog: DataFrame, until: date) -> DataFrame:
    """The windows of every series, active or not, up to the one that holds ``until``."""
    windows = []
    for months, of in ((WINDOW_MONTHS["D"], F.col("frequency").eqNullSafe("D")), (12, ~F.col("frequency").eqNullSafe("D"))):
        first = F.trunc("listed_since", "quarter" if months == 3 else "year")
        starts = F.sequence(first, F.greatest(first, F.lit(until)), F.expr(f"interval {months} months"))
        begun = catalog.where(of).select("series_id", F.explode(starts).alias("window_start"))
        windows.append(begun.withColumn("window_end", F.date_sub(F.add_months("window_start", months), 1)))
    return windows[0].unionByName(windows[1])


def usable_answers(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """The last answer to each window that arrived whole: fetched, and valid JSON."""
    distinct = payloads.with_validity(payloads.distinct_responses(answers, catalog))
    usable = distinct.where(payloads.fetch_ok(distinct) & payloads.body_valid(distinct))
    last = usable.groupBy(*WINDOW).agg(F.max(F.struct("requested_at", "response_id")).alias("last"))
    return usable.join(last.select("last.response_id"), "response_id", "left_semi")


def observations_in_windows(answers: DataFrame) -> DataFrame:
    """One value per series and date of these answers; dates outside the window asked for are left to their own.

    If an answer holds a date more than once, the greatest value counts.
    """
    named = answers.withColumn("run_id", F.col("response_id"))
    stamps = named.select("run_id", ingestion_stamp("requested_at").alias("data_ingestao"))
    rows = payloads.flatten_all(named, stamps, run_gate=False, carry=tuple(WINDOW))
    dated = rows.select(*WINDOW, *payloads.observation_of_long_form(), "data_ingestao")
    inside = dated.where(F.col("data_ref").between(F.col("window_start"), F.col("window_end")) & F.col("valor").isNotNull())
    return inside.groupBy(*WINDOW, "data_ref").agg(F.max("valor").alias("valor"), F.max("data_ingestao").alias("data_ingestao"))


class Backfill:
    """A history table and the ledger of its windows under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def ledger(self) -> DataFrame:
        path = f"{self.root}/_windows"
        if not lake.path_exists(self.spark, path):
            return self.spark.createDataFrame([], LEDGER_DDL)
        return self.spark.read.schema(LEDGER_DDL).parquet(path)

    def observations(self) -> DataFrame:
        """All landed observations; what a stopped run left behind isn't in the ledger and isn't read."""
        path = f"{self.root}/history"
        if not lake.path_exists(self.spark, path):
            return self.spark.createDataFrame([], HISTORY_DDL).drop("batch")
        landed = self.ledger().select("batch").distinct()
        return self.spark.read.schema(HISTORY_DDL).parquet(path).join(landed, "batch", "left_semi").drop("batch")

    def run(self, plan: DataFrame, catalog: DataFrame, answered: Callable[[DataFrame], DataFrame]) -> None:
        """Ask for the windows of ``plan`` that aren't in the ledger, and land the answers.

        ``answered`` turns windows into fetch-log rows. They are staged first, so each
        window is asked for once.
        """
        missing = plan.join(self.ledger(), WINDOW, "left_anti")
        answers = usable_answers(answered(missing), catalog)
        answers = lake.checkpointed(answers, lake.new_run_folder(self.spark, "backfill-answers"))
        batch = F.lit(uuid.uuid4().hex).alias("batch")
        found = observations_in_windows(answers).select("*", batch)
        found.hint("rebalance", "series_id").write.mode("append").partitionBy("batch").parquet(f"{self.root}/history")
        answers.select(*WINDOW, batch).write.mode("append").parquet(f"{self.root}/_windows")


def answered_from_history(log: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A stored log of window answers in the providers' place; answers to other windows are never used."""
    return lambda windows: log.join(windows, WINDOW, "left_semi")


def history_backfill(spark: SparkSession, tables: str, until: date = date(2026, 12, 31)) -> DataFrame:
    """Every series' history up to ``until``, one row per date, with the window it was fetched in."""
    backfill = Backfill(spark, lake.new_run_folder(spark, "history_backfill"))
    catalog = obs.catalog(spark, tables)
    log = spark.read.parquet(f"{tables}/history_responses.parquet")
    backfill.run(planned_windows(catalog, until), catalog, answered_from_history(log))
    return backfill.observations()

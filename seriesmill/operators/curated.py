"""One trusted value per catalog series and date, out of everything that was landed.

Landed rows name their series in free text (other letter case, stray spaces) and
repeat with every refetch. Here each row is placed on a series of the catalog, the
latest landed value of every date is published, and rows that can't be placed are
set aside with the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.operators.bronze import bronze
from seriesmill.specs import PROVIDERS

PLACED_COLUMNS = ["provider", "series_id", "indicador", "fonte", "data_ref", "valor", "data_ingestao", "reason"]


def series_name(indicador: Column) -> Column:
    """A series name without surrounding white space and letter case."""
    return F.lower(F.regexp_replace(indicador, r"(?U)^\s+|\s+$", ""))


def placed_rows(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every typed row with the ``series_id`` it belongs to, and the ``reason`` if it can't be published.

    The series is looked up among those of the provider whose folder the record
    came from (``provider``), not by the record's own ``fonte``. If several match,
    the lowest id counts. ``reason`` lists what is missing, null for a row in order.
    """
    typed = [
        bronze(records, p.fonte).select(
            F.lit(p.fonte).alias("provider"),
            "indicador",
            "fonte",
            "data_ref",
            F.col("valor_num" if p.fonte == "bcb" else "valor").alias("valor"),
            "data_ingestao",
        )
        for p in PROVIDERS
    ]
    # The catalog is configuration: a few rows, whatever is landed.
    series = catalog.groupBy(F.col("fonte").alias("provider"), series_name(F.col("indicador")).alias("name")).agg(
        F.min("series_id").alias("series_id")
    )
    rows = reduce(DataFrame.unionByName, typed).withColumn("name", series_name(F.col("indicador")))
    missing = F.concat_ws(
        ", ",
        F.when(F.col("series_id").isNull(), "no series of that name"),
        F.when(F.col("data_ref").isNull(), "no date"),
        F.when(F.col("valor").isNull(), "no value"),
    )
    placed = rows.join(F.broadcast(series), ["provider", "name"], "left")
    return placed.withColumn("reason", F.nullif(missing, F.lit(""))).select(*PLACED_COLUMNS)


def published(placed: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per series and date: the value with the greatest ingestion stamp, then the greatest value.

    ``n_landed`` counts all rows behind it. Partial aggregation reduces a date that
    was landed very often before anything is shuffled.
    """
    latest = F.max(F.struct("data_ingestao", "valor"))
    values = (
        placed.where("reason is null")
        .groupBy("series_id", "data_ref")
        .agg(latest.alias("latest"), F.count(F.lit(1)).alias("n_landed"))
    )
    named = catalog.select("series_id", "indicador", "frequency", "unit")
    return values.join(F.broadcast(named), "series_id").select(
        "series_id", "indicador", "frequency", "unit", "data_ref", F.col("latest.valor").alias("valor"), "n_landed"
    )

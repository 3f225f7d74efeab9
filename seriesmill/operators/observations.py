"""The unified observation table: every provider's bronze in one long form.

Series of different frequencies share the table; they are stacked, never
resampled. ``ano`` and ``mes`` (year and month of ``data_ref``) are the
partition columns of the stored table, null for undated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.specs import SILVER_COLUMNS


def conform_bcb(bcb: DataFrame) -> DataFrame:
    return bcb.select("data_ref", F.col("valor_num").alias("valor"), "indicador", "fonte")


def conform_ibge(ibge: DataFrame) -> DataFrame:
    return ibge.select("data_ref", "valor", "indicador", "fonte")


def conform_eia(eia: DataFrame) -> DataFrame:
    return eia.select("data_ref", "valor", "indicador", "fonte")


def with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("ano", F.year("data_ref")).withColumn("mes", F.month("data_ref"))


def unify(*conformed: DataFrame) -> DataFrame:
    """Stack conformed provider frames by column name and add ``ano``/``mes``."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), conformed)
    return with_year_month(stacked).select(*SILVER_COLUMNS)


def unified_from_bronze(bcb: DataFrame, ibge: DataFrame, eia: DataFrame) -> DataFrame:
    return unify(conform_bcb(bcb), conform_ibge(ibge), conform_eia(eia))


def observation_versions(bcb: DataFrame, ibge: DataFrame, eia: DataFrame) -> DataFrame:
    """Every bronze row as (fonte, indicador, data_ref, valor, data_ingestao); bcb's valor is its number."""
    cols = ["fonte", "indicador", "data_ref", "valor", "data_ingestao"]
    return (
        bcb.select("fonte", "indicador", "data_ref", F.col("valor_num").alias("valor"), "data_ingestao")
        .unionByName(ibge.select(*cols))
        .unionByName(eia.select(*cols))
    )

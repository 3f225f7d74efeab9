"""Typing raw records into one bronze table per provider.

Bad dates and values become null and the row is kept. Provenance defaults
apply only when a key is absent from the record: an explicit JSON null stays
null. The same declared schema comes out whether or not there are rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.jsontext import map_has, map_last
from seriesmill.functions.parsing import (
    month_start_date,
    parse_dmy_date,
    parse_iso_date,
    parse_plain_decimal,
)
from seriesmill.specs import BCB, EIA, IBGE, Provider


def with_default(record: Column, key: str, default: str | None) -> Column:
    """The record's value for ``key``; ``default`` only when the key is absent."""
    value = map_last(record, key)
    if default is None:
        return value
    return F.when(map_has(record, key), value).otherwise(F.lit(default))


def _of(records: DataFrame, p: Provider) -> DataFrame:
    return records.where(F.col("folder") == p.folder)


def bronze_bcb_columns(r: Column) -> list[Column]:
    valor = map_last(r, "valor")
    return [
        valor.alias("valor"),
        with_default(r, "indicador", BCB.default_indicador).alias("indicador"),
        with_default(r, "fonte", BCB.fonte).alias("fonte"),
        map_last(r, "data_ingestao").alias("data_ingestao"),
        parse_dmy_date(map_last(r, "data")).alias("data_ref"),
        parse_plain_decimal(valor).alias("valor_num"),
    ]


def bronze_ibge_columns(r: Column) -> list[Column]:
    ano = map_last(r, "ano").try_cast("bigint")
    mes = map_last(r, "mes").try_cast("bigint")
    return [
        ano.alias("ano"),
        mes.alias("mes"),
        map_last(r, "periodo").alias("periodo"),
        parse_plain_decimal(map_last(r, "valor")).alias("valor"),
        with_default(r, "indicador", IBGE.default_indicador).alias("indicador"),
        with_default(r, "fonte", IBGE.fonte).alias("fonte"),
        map_last(r, "data_ingestao").alias("data_ingestao"),
        month_start_date(ano, mes).alias("data_ref"),
    ]


def bronze_eia_columns(r: Column) -> list[Column]:
    return [
        parse_iso_date(map_last(r, "data_ref")).alias("data_ref"),
        parse_plain_decimal(map_last(r, "valor")).alias("valor"),
        with_default(r, "indicador", EIA.default_indicador).alias("indicador"),
        with_default(r, "fonte", EIA.fonte).alias("fonte"),
        map_last(r, "data_ingestao").alias("data_ingestao"),
    ]


BRONZE_COLUMNS = {"bcb": bronze_bcb_columns, "ibge": bronze_ibge_columns, "eia": bronze_eia_columns}


def bronze(records: DataFrame, fonte: str, *extra: str) -> DataFrame:
    """Bronze rows of one provider from exploded raw records (see ``explode_records``).

    ``extra`` names record-level columns (``snapshot_id``, ``written_at``...)
    to carry in front of the bronze columns.
    """
    p = {"bcb": BCB, "ibge": IBGE, "eia": EIA}[fonte]
    return _of(records, p).select(*extra, *BRONZE_COLUMNS[fonte](F.col("record")))


def bronze_bcb(records: DataFrame) -> DataFrame:
    return bronze(records, "bcb")


def bronze_ibge(records: DataFrame) -> DataFrame:
    return bronze(records, "ibge")


def bronze_eia(records: DataFrame) -> DataFrame:
    return bronze(records, "eia")

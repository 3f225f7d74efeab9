"""Providers, their raw-layer folders and the declared table schemas.

Every provider lands one JSON array file per run under ``<fonte>/<dataset>/``.
The column names are Portuguese because they are the on-disk names of the
lake (``valor`` value, ``indicador`` series name, ``fonte`` provider,
``data_ingestao`` ingestion stamp, ``ano``/``mes`` year and month).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Provider:
    fonte: str
    dataset: str
    # Series name filled into a raw record that has no "indicador" key at all;
    # None means no default (the column stays null).
    default_indicador: str | None

    @property
    def folder(self) -> str:
        return f"{self.fonte}/{self.dataset}"


# The three providers, their landing dataset names and default series names,
# as the raw layer has always used them.
BCB = Provider("bcb", "cambio", None)
IBGE = Provider("ibge", "ipca", "ipca_mensal")
EIA = Provider("eia", "petroleo", "brent_spot_usd_bbl")
PROVIDERS = (BCB, IBGE, EIA)
PROVIDER_BY_FONTE = {p.fonte: p for p in PROVIDERS}

LANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

BRONZE_BCB_DDL = (
    "valor string, indicador string, fonte string, data_ingestao string, data_ref date, valor_num double"
)
BRONZE_IBGE_DDL = (
    "ano bigint, mes bigint, periodo string, valor double, indicador string, fonte string, "
    "data_ingestao string, data_ref date"
)
BRONZE_EIA_DDL = "data_ref date, valor double, indicador string, fonte string, data_ingestao string"
BRONZE_DDL = {"bcb": BRONZE_BCB_DDL, "ibge": BRONZE_IBGE_DDL, "eia": BRONZE_EIA_DDL}

SILVER_DDL = "data_ref date, valor double, indicador string, fonte string, ano int, mes int"
SILVER_COLUMNS = ["data_ref", "valor", "indicador", "fonte", "ano", "mes"]

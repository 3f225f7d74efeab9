"""Raw snapshot files into one row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.jsontext import (
    RECORDS_SCHEMA,
    dedup_last,
    element_maps,
    is_valid_json,
    json_kind_native,
)

RECORD_COLUMNS = ["snapshot_id", "folder", "file_name", "written_at", "item_index", "record"]


def parsed_records(landings: DataFrame) -> DataFrame:
    """Landings with ``records`` (the parsed array of record maps) and ``is_valid``.

    Empty content is a valid file with no records. Anything that is not a JSON
    array has ``is_valid`` false and null ``records``. Elements of an array that are
    not objects are no records: they are null, and the objects beside them count.
    """
    content = F.col("content")
    is_array = is_valid_json(content) & (json_kind_native(content) == "array")
    parsed = F.when(is_array, F.coalesce(F.from_json(content, RECORDS_SCHEMA), element_maps(content)))
    empty = F.length("content") == 0
    return landings.select(
        "snapshot_id",
        "folder",
        "file_name",
        "written_at",
        F.when(empty, F.array().cast(RECORDS_SCHEMA)).otherwise(parsed).alias("records"),
    ).withColumn("is_valid", F.col("records").isNotNull())


def explode_records(landings: DataFrame, on_invalid: str = "fail") -> DataFrame:
    """One row per record of each landing, with ``item_index`` (0-based) and the ``record`` map.

    A key repeated inside a record keeps its last value.

    ``on_invalid`` is ``"fail"`` (a file that is not a JSON array stops the job
    with an error naming it) or ``"skip"`` (such a file gives no rows).
    An array element that is not an object gives no row.
    """
    p = parsed_records(landings)
    if on_invalid == "fail":
        records = F.when(F.col("is_valid"), F.col("records")).otherwise(
            F.raise_error(
                F.concat(F.lit("raw file is not a valid JSON array: "), F.col("folder"), F.lit("/"), F.col("file_name"))
            )
        )
    elif on_invalid == "skip":
        records = F.col("records")
    else:
        raise ValueError(f"on_invalid must be 'fail' or 'skip', not {on_invalid!r}")
    # Repeated keys are settled before the rows are made: Spark copies a later step into every filter that
    # reads the record. Without "outer", it would look for empty arrays first and parse every file twice.
    items = F.posexplode_outer(F.transform(records, dedup_last)).alias("item_index", "record")
    return p.select("snapshot_id", "folder", "file_name", "written_at", items).where(F.col("record").isNotNull())

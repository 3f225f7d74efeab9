"""Exact-text JSON scans as Arrow-batched operators.

Spark's JSON functions re-render numbers ("0.50" comes back as "0.5") and
cannot say whether a value was a string or a number. The audit and source
views need both, so these operators parse with Python's C decoder inside
``mapInArrow``: each task receives Arrow batches of its partition and emits
flat, already-exploded Arrow batches, so no nested Python objects cross the
Arrow boundary. Documents are parsed one at a time and rows leave a few
thousand at a time, so a task's memory depends on neither the number of
documents nor that of their elements. The input must already be spread over the cluster (the
callers' inputs are hash-partitioned by their id after deduplication).

Value texts follow one rule everywhere: a string's content, a number's text
as written, "true"/"false", null for JSON null, and compact JSON text for a
nested array or object.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from seriesmill.functions import jsontext
from seriesmill.functions.jsontext import FIRST_IF_ARRAY, load_json, value_kind, value_text

# Ship this module's code, and the JSON helpers it calls, inside the pickled
# functions, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(jsontext)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_AT_ONCE = 5_000  # of a scan's output

_MISSING = object()


def _at(doc, path):
    """The value at ``path`` in a parsed document, or _MISSING."""
    v = doc
    for step in path:
        if step == FIRST_IF_ARRAY:
            if isinstance(v, list):
                if not v:
                    return _MISSING
                v = v[0]
        elif isinstance(step, int):
            if not isinstance(v, list) or step >= len(v):
                return _MISSING
            v = v[step]
        else:
            if not isinstance(v, dict) or step not in v:
                return _MISSING
            v = v[step]
    return v


def _parse(text):
    if text is None:
        return _MISSING
    try:
        return load_json(text)
    except (ValueError, RecursionError):
        return _MISSING


def _carry_fields(df: DataFrame, carry: tuple[str, ...]) -> list[T.StructField]:
    return [df.schema[c] for c in carry]


def _scanned(
    df: DataFrame, text: str, carry: tuple[str, ...], fields: list[T.StructField], rows_of: Callable[[object], Iterator[tuple]]
) -> DataFrame:
    """``carry`` and ``fields`` for every row that ``rows_of`` finds in the parsed document of column ``text``."""
    schema = T.StructType(_carry_fields(df, carry) + fields)
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            texts, kept = batch.column(text), [batch.column(c) for c in carry]
            for i in range(batch.num_rows):
                carried = tuple(c[i].as_py() for c in kept)
                for found in rows_of(_parse(texts[i].as_py())):
                    rows.append(carried + found)
                    if len(rows) == ROWS_AT_ONCE:
                        yield _batch(rows, arrow_schema)
                        rows = []
        if rows:
            yield _batch(rows, arrow_schema)

    return df.select(text, *carry).mapInArrow(run, schema)


def array_elements(
    df: DataFrame, text: str, path: tuple, fields: tuple[str, ...], carry: tuple[str, ...]
) -> DataFrame:
    """One row per element of the JSON array at ``path`` in column ``text``.

    Columns: ``carry``, ``item_index`` (0-based), ``element_kind``, ``n_keys``
    (distinct keys of an object element, else null) and, for every name in
    ``fields``, ``<name>_present``, ``<name>_kind`` and ``<name>_text`` (a
    repeated key counts by its last value). Text that is not valid JSON, or
    has no array at ``path``, gives no rows.
    """
    out_fields = [
        T.StructField("item_index", T.IntegerType()),
        T.StructField("element_kind", T.StringType()),
        T.StructField("n_keys", T.IntegerType()),
    ]
    for f in fields:
        out_fields += [
            T.StructField(f"{f}_present", T.BooleanType()),
            T.StructField(f"{f}_kind", T.StringType()),
            T.StructField(f"{f}_text", T.StringType()),
        ]

    def elements(doc) -> Iterator[tuple]:
        arr = _at(doc, path)
        for i, e in enumerate(arr if isinstance(arr, list) else ()):
            is_obj = isinstance(e, dict)
            row = [i, value_kind(e), len(e) if is_obj else None]
            for f in fields:
                row += (True, value_kind(e[f]), value_text(e[f])) if is_obj and f in e else (False, None, None)
            yield tuple(row)

    return _scanned(df, text, carry, out_fields, elements)


def object_members(df: DataFrame, text: str, path: tuple, carry: tuple[str, ...]) -> DataFrame:
    """One row per key of the JSON object at ``path``: ``carry``, ``pos``, ``key``, ``kind``, ``text``.

    A repeated key keeps its last value at its first position. Text that is not
    valid JSON, or has no object at ``path``, gives no rows.
    """
    out_fields = [
        T.StructField("pos", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
    ]

    def members(doc) -> Iterator[tuple]:
        obj = _at(doc, path)
        for i, (k, v) in enumerate(obj.items() if isinstance(obj, dict) else ()):
            yield i, k, value_kind(v), value_text(v)

    return _scanned(df, text, carry, out_fields, members)


def element_records(df: DataFrame, text: str, carry: tuple[str, ...]) -> DataFrame:
    """One row per element of a JSON array document, with the element as a key -> text map.

    Columns: ``carry``, ``item_index``, ``record`` (keys present in the
    element; a JSON null is a null value under a present key; a non-object
    element has an empty map). Invalid JSON or a non-array gives no rows.
    """
    out_fields = [
        T.StructField("item_index", T.IntegerType()),
        T.StructField("record", T.MapType(T.StringType(), T.StringType())),
    ]

    def records(doc) -> Iterator[tuple]:
        for i, e in enumerate(doc if isinstance(doc, list) else ()):
            yield i, [(k, value_text(v)) for k, v in e.items()] if isinstance(e, dict) else []

    return _scanned(df, text, carry, out_fields, records)


def element_keys(df: DataFrame, text: str, carry: tuple[str, ...]) -> DataFrame:
    """One row per key of every object element of a JSON array document.

    Columns: ``carry``, ``item_index``, ``key`` and ``kind``. Elements with no
    keys give one row with a null key, so every element is counted.
    """
    out_fields = [
        T.StructField("item_index", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]

    def keys(doc) -> Iterator[tuple]:
        for i, e in enumerate(doc if isinstance(doc, list) else ()):
            if isinstance(e, dict) and e:
                for k, v in e.items():
                    yield i, k, value_kind(v)
            else:
                yield i, None, None

    return _scanned(df, text, carry, out_fields, keys)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])


def _batch(rows: list[tuple], arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(values, type=f.type) for values, f in zip(zip(*rows), arrow_schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.BooleanType):
        return pa.bool_()
    if isinstance(t, T.DoubleType):
        return pa.float64()
    if isinstance(t, T.DateType):
        return pa.date32()
    if isinstance(t, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(t, T.MapType):
        return pa.map_(_arrow_type(t.keyType), _arrow_type(t.valueType))
    raise TypeError(f"no Arrow type for {t}")

"""JSON helpers.

Two ways to read JSON text live here:

* Native maps (``from_json`` into ``map<string,string>``) for the typed
  pipeline. A map keeps an absent key apart from an explicit null, which a
  struct schema would merge. Numbers come back re-rendered by the JSON library
  ("0.50" as "0.5"), which is harmless once they are parsed as numbers.
* :func:`load_json`, :func:`value_kind` and :func:`value_text`, used by the
  Arrow-batched scans in ``seriesmill.operators.jsonscan`` for the audit and
  source reports that must show a value's type and its text exactly as sent.
  Python's C JSON decoder hands each number's source text to a hook, so
  numbers keep their text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORDS_SCHEMA = "array<map<string,string>>"

# Path step meaning "the first element when the value is an array, else the value itself".
FIRST_IF_ARRAY = "*first-if-array*"


def dedup_last(m: Column) -> Column:
    """The map with every repeated key reduced to its last entry.

    Maps parsed from JSON keep every entry of a repeated key; JSON readers
    conventionally let the last one win. The check for repeats is a cheap
    size comparison, so the costlier rebuild runs only for maps that need it.
    """
    entries = F.map_entries(m)
    n = F.size(entries)
    later = lambda e, i: F.slice(entries, i + 2, F.greatest(n - i - 1, F.lit(0)))  # entries after position i
    keep = F.filter(entries, lambda e, i: ~F.exists(later(e, i), lambda x: x["key"] == e["key"]))
    return F.when(F.size(F.array_distinct(F.map_keys(m))) == n, m).otherwise(F.map_from_entries(keep))


def map_has(m: Column, key: str) -> Column:
    """True when the map holds ``key`` (even with a null value)."""
    return F.map_contains_key(m, F.lit(key))


def map_last(m: Column, key: str) -> Column:
    """Value for ``key``, null when absent; ``m`` must have no repeated keys (see :func:`dedup_last`)."""
    return F.try_element_at(m, F.lit(key))


def is_valid_json(text: Column) -> Column:
    """True when the whole text is one JSON value.

    Spark's parser stops after the first value. Put into an array before an
    empty one, a text with anything else in it breaks the array or its length.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",[]]")), "array<string>", strict)
    return F.coalesce(F.size(pair) == 2, F.lit(False))


def json_kind_native(text: Column) -> Column:
    """Rough kind of a JSON document from its first character (after white space)."""
    first = F.regexp_extract(text, r"^\s*(.)", 1)
    return (
        F.when(first == "[", "array")
        .when(first == "{", "object")
        .when(first == '"', "string")
        .otherwise("scalar")
    )


def with_valid_array(df: DataFrame, text: str, fields: str, name: str) -> DataFrame:
    """Adds the elements of the JSON array in column ``text`` as structs of ``fields``, checked and parsed in one go.

    Null for a text that isn't one valid JSON array of objects and nulls. A key
    repeated in an element counts by its last value.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # As in is_valid_json, anything after the first value breaks the pair.
    pair = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(",[]]")), f"array<array<struct<{fields}>>>", strict)
    return df.withColumn(name, pair).withColumn(name, F.when(F.size(name) == 2, F.get(name, F.lit(0))))


def element_maps(array_text: Column) -> Column:
    """The elements of a JSON array text as maps, parsed one by one; null for those that are not objects."""
    return F.transform(F.from_json(array_text, "array<string>"), lambda e: F.from_json(e, "map<string,string>"))


def numbers_as_sent(text: Column, *keys: str) -> Column:
    """JSON text in which the numbers under these keys are strings, so that parsing keeps their digits ("5.10").

    A key inside a string value stands between escaped quotes and doesn't match.
    """
    return F.regexp_replace(text, rf'("(?:{"|".join(keys)})"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')


class Num(str):
    """A JSON number, kept as the exact text it was written as."""


def _reject_constant(name: str):
    raise ValueError(name)


def load_json(s: str):
    """Parse JSON with numbers kept as their source text (NaN and Infinity are not JSON)."""
    return json.loads(s, parse_float=Num, parse_int=Num, parse_constant=_reject_constant)


def value_kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, Num):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def _dump(v) -> str:
    """Compact JSON text of a parsed value, numbers written as they were sent."""
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, list):
        return "[" + ",".join(_dump(x) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(x) for k, x in v.items()) + "}"
    return json.dumps(v, ensure_ascii=False)


def value_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str(v)
    return _dump(v)

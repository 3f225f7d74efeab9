"""Scans of JSON documents hand their rows on in batches of bounded size."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from seriesmill.operators import jsonscan


class _Documents:
    """Stands in for a DataFrame and gives back the function that would run on its batches."""

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])

    def select(self, *columns):
        return self

    def mapInArrow(self, run, schema):
        return run


SCANS = {
    "element_keys": lambda d: jsonscan.element_keys(d, "text", ("id",)),
    "element_records": lambda d: jsonscan.element_records(d, "text", ("id",)),
    "array_elements": lambda d: jsonscan.array_elements(d, "text", (), ("a",), ("id",)),
    "object_members": lambda d: jsonscan.object_members(d, "text", (jsonscan.FIRST_IF_ARRAY, "all"), ("id",)),
}


@pytest.mark.parametrize("scan", SCANS)
def test_a_batch_of_many_documents_leaves_in_small_batches(scan):
    members = {"all": {str(i): i for i in range(700)}}
    text = json.dumps([members] + [{"a": i} for i in range(699)])
    documents = pa.RecordBatch.from_pydict({"id": list(range(30)), "text": [text] * 30})
    found = list(SCANS[scan](_Documents())(iter([documents])))
    assert sum(b.num_rows for b in found) == 30 * 700
    assert max(b.num_rows for b in found) <= jsonscan.ROWS_AT_ONCE
    ids = [i for b in found for i in b.column("id").to_pylist()]
    assert ids == [i for i in range(30) for _ in range(700)]

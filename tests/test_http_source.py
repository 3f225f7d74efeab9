"""Fetching a request plan on executors through an injected transport.

The recorded bodies below are made up for the test.
"""

from __future__ import annotations

import pytest

import model
from seriesmill.sources.http import (
    MissingCredential,
    answered_from_log,
    require_credential,
)


def test_missing_key_raises_before_fetching():
    with pytest.raises(MissingCredential):
        require_credential({"eia", "bcb"}, {"eia"}, {})
    require_credential({"bcb"}, {"eia"}, {})
    require_credential({"eia"}, {"eia"}, {"eia": ("api_key", "k")})


def test_a_repeated_attempt_replaces_the_earlier_one(spark):
    plan = spark.createDataFrame([(1, 10), (1, 11), (2, 10)], "run_id long, series_id long")
    log = spark.createDataFrame(
        [(1, 1, 10, 5), (2, 1, 10, 7), (3, 1, 10, 7), (3, 1, 10, 7), (4, 2, 10, 1), (5, 3, 10, 9)],
        "response_id long, run_id long, series_id long, requested_at int",
    )
    assert sorted(r.response_id for r in answered_from_log(plan, log).distinct().collect()) == [3, 4]

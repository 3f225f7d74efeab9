"""Scanners on texts of a million characters, and on short random ones against plain versions.

All texts are made up, the addresses and keys among them too.
"""

from __future__ import annotations

import base64
import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmill.llm import licences, pii, secret_scan

MILLION = 1_000_000
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
ANCHOR = re.compile(r"\S*[0-9@]\S*|\b[Dd][Oo][Tt]\b")


def test_scans_from_a_run_start_find_what_plain_patterns_find():
    rng = np.random.RandomState(7)
    for _ in range(3000):
        text = "".join(rng.choice(list("a1.@ _dot-é2"), rng.randint(1, 40)))
        assert list(pii.addresses(text)) == [m.span() for m in EMAIL.finditer(text)]
        assert [m.span() for m in pii.IP.finditer(text)] == [m.span() for m in IP.finditer(text)]
        assert [m.span() for m in pii.ANCHOR.finditer(text)] == [m.span() for m in ANCHOR.finditer(text)]


def _texts():
    noise = np.random.RandomState(8).bytes(MILLION)
    return {
        "base64": base64.b64encode(noise).decode()[:MILLION],
        "digits": "7" * MILLION,
        "letters": "汉" * MILLION,
        "at-signs": "a@" * (MILLION // 2),
        "licence lines": "Licensed under the MIT License.\n" * (MILLION // 32),
    }


@pytest.mark.parametrize("kind", _texts())
def test_a_million_characters_take_seconds(spark, kind):
    text = _texts()[kind]
    start = time.monotonic()
    found = licences.recognise(text)
    assert len(found) == (MILLION // 32 if kind == "licence lines" else 0)
    assert pii.fixed_forms(text) == []
    assert len(pii._stretches(text)) == (kind in ("base64", "digits", "at-signs"))
    row = spark.createDataFrame([(text,)], "text string").withColumn("known", secret_scan.known_secrets(F.col("text")))
    spans = row.select(secret_scan.random_strings(F.col("text"), F.col("known")).alias("s")).first()["s"]
    assert [(s["start"], s["end"]) for s in spans] == ([(0, MILLION)] if kind == "base64" else [])
    assert time.monotonic() - start < 60


def test_entropy_of_long_strings_matches_brute_force(spark):
    rng = np.random.RandomState(9)
    strings = ["".join(rng.choice(list("aab"), n)) + "xyz" for n in (497, 498, 500, 517, 1200)]
    strings += ["".join(rng.choice(list("abcdefgh12"), n)) for n in (1, 20, 21, 499, 500, 501, 519, 520, 1001)]

    def entropy(window):
        return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())

    w = secret_scan.WINDOW
    expected = [max(entropy(s[i : i + w]) for i in range(max(1, len(s) - w + 1))) for s in strings]
    rows = spark.createDataFrame(list(enumerate(strings)), "i int, s string")
    found = rows.select("i", secret_scan.highest_entropy(F.col("s")).alias("e")).orderBy("i").collect()
    assert [r.e for r in found] == pytest.approx(expected)


def test_sentences_of_a_rule_stand_together():
    grant, notice = licences.SENTENCES["mit-grant"], licences.SENTENCES["mit-notice"]
    names = lambda text: [x[0] for x in licences.recognise(text)]
    assert names(f"{grant}:\n\n{notice}.") == ["MIT"]
    assert names(f"{grant}:\n\n{'Other words. ' * 400}\n{notice}.") == []
    assert names("// SPDX-License-Identifier: Apache-2.0\n") == ["Apache-2.0"]
    assert names("/* SPDX-License-Identifier: MIT */\nMIT\n") == ["MIT"]
    assert names("MIT. Apache-2.0") == []
    assert names("Licensed under Apache 2.0") == ["Apache-2.0"]



"""Importance resampling: checksums, features and draws against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from seriesmill.llm import importance

LETTERS = "aZ9é東 .,\n\0-"
WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _plain_features(text: str | None) -> list[int]:
    words = WORDS.findall((text or "").encode().lower())
    both = [a + b" " + b for a, b in zip(words, words[1:], strict=False)]
    return [zlib.crc32(f) % importance.BUCKETS for f in [*words, *both]]


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 511, 512, 513, 5000, 100_001])
def test_long_checksums(length):
    span = np.random.RandomState(length).randint(0, 256, length).astype(np.uint8)
    assert importance.long_checksum(span) == zlib.crc32(span.tobytes())


@pytest.mark.parametrize("together", [1, 40, 1 << 19])
def test_features_of_odd_texts(monkeypatch, together):
    monkeypatch.setattr(importance, "TOGETHER", together)
    rng = np.random.RandomState(3)
    texts = [None, "", " . ", "one", "x" * 700, "ab " * 300, "y" * 250 + " " + "z" * 250 + " end"]
    texts += ["".join(rng.choice(list(LETTERS), rng.randint(1, 400))) for _ in range(60)]
    found = [Counter() for _ in texts]
    for _, of, buckets in importance.features(texts):
        for i, b in zip(of.tolist(), buckets.tolist(), strict=True):
            found[i][b] += 1
    assert found == [Counter(_plain_features(t)) for t in texts]


def test_draws_match_a_plain_version(spark):
    rng = np.random.RandomState(4)
    pool = [f"w{i}" for i in range(50)] + ["Größe", "東京"]
    texts = [" ".join(rng.choice(pool, rng.randint(0, 60))) for _ in range(200)] + [None, ""]
    target = [" ".join(rng.choice(pool[:10], 30)) for _ in range(5)] + [None]
    docs = [(i, t, "clash") for i, t in enumerate(texts)] + [(7, texts[7], "clash")]
    got = importance.resampled(
        spark.createDataFrame(docs, "doc_id long, text string, score string"),
        spark.createDataFrame([(t,) for t in target], "text string"),
    ).collect()
    s, t = Counter(), Counter()
    for _, text, _ in docs:
        s.update(_plain_features(text))
    for text in target:
        t.update(_plain_features(text))
    total_s, total_t, size = sum(s.values()), sum(t.values()), importance.BUCKETS
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + size) / ((s[b] + 1) * (total_t + size))))
    rows = []
    for doc_id, text, _ in docs:
        own = _plain_features(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(own), weight, score, len(WORDS.findall((text or "").encode().lower())) >= 20))
    long_enough = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = dict(enumerate(long_enough[: 25 * len(long_enough) // 100], 1))
    expected = Counter((*r[:4], n) for n, r in rank.items())
    expected.update((*r[:4], None) for r in (Counter(rows) - Counter(rank.values())).elements())
    assert Counter(map(tuple, got)) == expected
    assert [r.rank for r in got if r.rank] and max(r.rank for r in got if r.rank) == len(rank)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resampled(none, none.select("text")).count() == 0

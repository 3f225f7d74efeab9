"""Near-duplicate detection: words and their hashes, and what a run leaves on disk. All texts are made up."""

from __future__ import annotations

from pathlib import Path

import numpy as np

from seriesmill.lake import shared_work_root
from seriesmill.llm import near_dedup


def test_word_hashes_tell_words_apart_wherever_they_stand():
    rng = np.random.RandomState(3)
    texts = ["".join(rng.choice(list("ab\0\t\v é"), n)).encode() for n in rng.randint(0, 60, 500)]
    texts += [b"x" * 50_000 + b" y " + b"z b a " * 20_000, b" " * 40_000 + b"b"]
    known = {}
    for text in texts:
        words, hashes = text.split(), near_dedup.word_hashes(text).tolist()
        assert len(words) == len(hashes)
        assert all(known.setdefault(w, h) == h for w, h in zip(words, hashes, strict=True))
    assert len(set(known.values())) == len(known)


def test_near_copies_leave_less_on_disk_than_half_their_texts(spark):
    rng = np.random.RandomState(4)
    base = [f"word{i}" for i in rng.randint(0, 9999, 1500)]
    texts = [" ".join([*base[:i], "other", *base[i + 1 :]]) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    root = Path(shared_work_root(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in root.rglob("*.parquet"))
    before = size()
    found = near_dedup.near_duplicates(docs).collect()
    assert {r.component_id for r in found} == {0}
    assert size() - before < sum(map(len, texts)) / 2

"""SimHash fingerprints and their groups against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from seriesmill.llm import simhash


def _plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _plain_roots(marks: list[int]) -> dict[int, int]:
    marks = sorted(set(marks))
    root = {m: m for m in marks}
    for i, a in enumerate(marks):
        for b in marks[:i]:
            if (a ^ b).bit_count() <= 2 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {m: low if r == high else r for m, r in root.items()}
    return root


def test_fingerprints_of_odd_texts(monkeypatch):
    monkeypatch.setattr(simhash, "HASHED_TOGETHER", 7)
    texts = [None, "", " \n", "One", "one two", "a b c", "Größe 東京 😀 it's", "w " * 100, " ".join(map(str, range(50)))]
    assert [simhash.fingerprint_of(t) for t in texts] == [_plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("small", [4, 64])
def test_groups_match_brute_force(spark, monkeypatch, small):
    monkeypatch.setattr(simhash, "SMALL_BUCKET", small)
    rng = np.random.RandomState(5)
    marks = [int(x) for x in rng.randint(0, 2**62, 40)] + [0, 3, 2**64 - 1, 2**63]
    for _ in range(260):  # chains of flipped bits, dense and sparse
        of = marks[rng.randint(len(marks))]
        for bit in rng.randint(0, 64, rng.randint(1, 5)):
            of ^= 1 << int(bit)
        marks.append(of)
    signed = np.array(marks, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(m,) for m in set(signed)], "mark long")
    root = {m: m for m in signed}
    for a, b in simhash.close_fingerprints(frame).collect():
        low, high = sorted((root[a], root[b]))
        root = {m: low if r == high else r for m, r in root.items()}
    expected = _plain_roots(marks)
    groups = lambda roots: {frozenset(m for m in roots if roots[m] == r) for r in set(roots.values())}
    unsigned = {m % 2**64: r % 2**64 for m, r in root.items()}
    assert groups(unsigned) == groups(expected)


def test_component_ids(spark):
    text = " ".join(map(str, range(501)))
    rows = [(5, text, "x"), (3, text + " today", "x"), (9, "quite another text", "x"), (8, None, "x"), (2, "", "x"), (None, text, "x"), (5, text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string")
    found = simhash.near_duplicates(docs).collect()
    marks = {r[0]: _plain_fingerprint(r[1]) for r in rows}
    assert len(found) == len(rows)
    assert (marks[5] ^ marks[3]).bit_count() <= 2
    assert sorted((r.doc_id or -1, r.component_id) for r in found) == [(-1, 3), (2, 2), (3, 3), (5, 3), (5, 3), (8, 2), (9, 9)]
    assert all(r.mark % 2**64 == marks[r.doc_id] for r in found)


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Benchmark passages with words inserted, changed or moved, against brute force."""

from __future__ import annotations

import numpy as np

from seriesmill.llm.decontamination import REACH, WINDOW, contamination


def _near(text: list[str], item: list[str]) -> bool:
    """Whether a window's words, but one of a full window, stand around a place that holds one of its two rarest."""
    for i in range(max(1, len(item) - WINDOW + 1)):
        window = item[i : i + WINDOW]
        full = len(window) == WINDOW
        anchors = sorted(set(window), key=lambda w: (COUNTS.get(w, 0), w))[: 1 + full]
        for p, word in enumerate(text):
            if word in anchors and len(set(window) - set(text[max(0, p - REACH) : p + REACH + 1])) <= full:
                return True
    return False


COUNTS: dict[str, int] = {}


def test_near_passages_match_brute_force(spark):
    rng = np.random.RandomState(3)
    draw = lambda n: [f"w{i}" for i in rng.randint(0, 150, n)]
    items = [draw(n) for n in (30, 25, 12, 10, 4, 1)]
    changed = [w if i % WINDOW else f"new{i}" for i, w in enumerate(items[0])]
    inserted = [x for i, w in enumerate(items[1]) for x in ([w, "more"] if i % 5 == 4 else [w])]
    texts = [draw(40) + changed + draw(40), inserted, items[2][::-1], items[3], *(draw(60) for _ in range(40))]
    COUNTS.clear()
    for word in (w for t in texts for w in t):
        COUNTS[word] = COUNTS.get(word, 0) + 1
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {r.doc_id: r for r in contamination(docs, benchmark, near=True).collect()}
    for i, text in enumerate(texts):
        assert found[i].near_items == [str(k) for k, item in enumerate(items) if _near(text, item)]
    assert all(str(i) in found[i].near_items for i in range(4))
    assert [str(i) in found[i]["items"] for i in range(4)] == [False, False, False, True]
    exact = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, benchmark).collect()}
    assert exact == {i: (r.n_words, r.n_hit, r["items"]) for i, r in found.items()}

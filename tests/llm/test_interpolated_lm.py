"""Scores of the bigram model against one that counts in plain dictionaries."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from seriesmill.llm import interpolated_lm
from seriesmill.llm.interpolated_lm import BUCKETS, ROUNDS


def _expected(texts: dict[int, str], learned: set[int]) -> dict[int, float]:
    """log10 probabilities; as in the model, weights are learned from estimates rounded to quarter powers of two."""
    pairs = {i: list(zip([None, *t.split()], [*t.split(), None], strict=True)) for i, t in texts.items()}
    bigrams = Counter(p for i in learned for p in pairs[i])
    words = Counter(w for i in learned for _, w in pairs[i])
    total, uniform = sum(words.values()), 1 / (len(words) + 1)

    def bucket(context: int) -> int:
        return min(math.ceil(math.log2(context + 1)), BUCKETS - 1)

    def estimates(pair: tuple, without: int) -> tuple[float, float, float]:
        bigram = max(bigrams[pair] - without, 0) / max(words[pair[0]] - without, 1)
        return bigram, max(words[pair[1]] - without, 0) / (total - without), uniform

    def rounded(value: float) -> float:
        return 2 ** (round(4 * math.log2(value + 1e-12)) / 4)

    weights = defaultdict(lambda: (0.3, 0.6, 0.1))
    for _ in range(ROUNDS):
        sums = defaultdict(lambda: [0.01, 0.1, 0.1])
        for pair, n in bigrams.items():
            at, (bigram, word, _) = bucket(words[pair[0]] - 1), estimates(pair, 1)
            values = rounded(bigram), rounded(word), uniform
            parts = [w * v for w, v in zip(weights[at], values, strict=True)]
            sums[at] = [s + n * p / sum(parts) for s, p in zip(sums[at], parts, strict=True)]
        weights.update({at: tuple(x / sum(s) for x in s) for at, s in sums.items()})
    mixed = lambda p: sum(w * v for w, v in zip(weights[bucket(words[p[0]])], estimates(p, 0), strict=True))
    return {i: sum(math.log10(mixed(p)) for p in found) for i, found in pairs.items()}


@pytest.mark.parametrize("block_characters", [3000, 8 << 20])
def test_scores_match_plain_counts(spark, monkeypatch, block_characters):
    monkeypatch.setattr(interpolated_lm, "BLOCK_CHARACTERS", block_characters)
    rng = random.Random(5)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 300}"
    texts = {i: " ".join(word() for _ in range(rng.randrange(0, 120))) for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = interpolated_lm.log_probabilities(docs, F.col("doc_id") % 5 != 1).collect()
    expected = _expected(texts, {i for i in texts if i % 5 != 1})
    assert {r.doc_id for r in found} == set(texts)
    for row in found:
        assert row.score == pytest.approx(expected[row.doc_id], rel=1e-6)

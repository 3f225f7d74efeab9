"""Language identification with bit-sliced Bloom filters of letter n-grams.

One table of cells serves all languages: each cell is a bitmask with one bit
per language, so ANDing the cells of an n-gram's hashes returns every language
whose filter holds it. A text's hits are counted per language, corrected by
the rate at which that language's filter answers yes by chance, and the
language with the largest share of hits wins.

Null texts and texts without a letter are ``und`` with score 0. Ties go to the
language first in order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.letters import letter_codes, window_keys

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
NGRAM = 4
CELL_BITS = 20  # 2 ** 20 cells for each word of 64 languages
MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: An n-gram enters a language's filter if its rate there is at least this share of its highest rate.
RATE_SHARE = 0.3
PIECE = 1 << 20  # letters handled at a time, so that a very long text needs no more memory than this


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    cells: np.ndarray  # shape (words of 64 languages, cells)
    chance: np.ndarray  # false-positive rate of each language's filter


def _cells(keys: np.ndarray) -> list[np.ndarray]:
    return [(keys * np.uint64(m)) >> np.uint64(64 - CELL_BITS) for m in MIXERS]


def train(labelled: pd.DataFrame) -> LanguageModel:
    """Fill the filters from a bounded table of ``text`` and ``lang``."""
    languages = tuple(sorted(set(labelled["lang"])))
    rates = []
    for language in languages:
        found = [window_keys(letter_codes(t), NGRAM) for t in labelled.loc[labelled["lang"] == language, "text"] if has_letter(t)]
        keys, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64),) * 2
        rates.append(pd.Series(counts / max(1, counts.sum()), index=keys))
    table = pd.concat(rates, axis=1).fillna(0.0) if rates else pd.DataFrame()
    cells = np.zeros((max(1, -(-len(languages) // 64)), 1 << CELL_BITS), np.uint64)
    chance = np.zeros(len(languages))
    if len(table):
        keys, rate = table.index.to_numpy(np.uint64), table.to_numpy()
        holds = rate >= RATE_SHARE * rate.max(axis=1, keepdims=True)
        for i in range(len(languages)):
            bit = np.uint64(1) << np.uint64(i % 64)
            for at in _cells(keys[holds[:, i]]):
                cells[i // 64][at] |= bit
            chance[i] = np.mean((cells[i // 64] & bit) > 0) ** len(MIXERS)
    return LanguageModel(languages, cells, chance)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _hits(model: LanguageModel, text: str) -> np.ndarray:
    """Per language, the share of the text's n-grams its filter holds, less those expected by chance."""
    hits, total = np.zeros(len(model.languages)), 0
    for start in range(0, len(text), PIECE):
        first, second = _cells(window_keys(letter_codes(text[start : start + PIECE]), NGRAM))
        total += len(first)
        for word in range(len(model.cells)):
            masks = model.cells[word][first] & model.cells[word][second]
            for i in range(64 * word, min(64 * word + 64, len(hits))):
                hits[i] += np.count_nonzero(masks & (np.uint64(1) << np.uint64(i % 64)))
    return np.clip((hits / max(1, total) - model.chance) / np.maximum(1e-9, 1 - model.chance), 0, 1)


def identify(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The language of a whole text, and its share of the corrected hits."""
    if not has_letter(text) or not model.languages:
        return UNDETERMINED, 0.0
    hits = _hits(model, text)
    best = int(np.argmax(hits))
    return model.languages[best], float(hits[best] / hits.sum()) if hits.sum() > 0 else 0.0


def labelled_sample(docs: DataFrame, learn_from: Column, per_language: int) -> pd.DataFrame:
    """At most ``per_language`` texts of each language, picked by a hash of doc_id."""
    usable = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & learn_from
    )
    picked = [
        usable.where(F.col("lang") == row.lang).orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(per_language)
        for row in usable.select("lang").distinct().orderBy("lang").collect()
    ]
    frames = [p.select("text", "lang").toPandas() for p in picked]
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame({"text": [], "lang": []})


def language(model: LanguageModel) -> Column:
    """A function of a text column: a struct of ``lang`` and ``score`` (0 to 1)."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([identify(model, t) for t in texts], columns=["lang", "score"])

    return predict

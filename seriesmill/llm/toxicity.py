"""Toxicity by compression distance: which of two dictionaries shortens a text's windows more.

A zstandard dictionary is made from the windows that mark toxic texts and
another from the commonest windows of ordinary texts. Windows are five
characters wide, slide over every word and take in the blanks around it; every
character is written four times, so that a match weighs more than zstandard's
fixed cost per match and one differing character shows. Every window of a text is compressed, and
the one that the toxic dictionary shortens most, and more than the ordinary
dictionary does, decides the text's score.

Null texts score like empty ones: they hold no window and get the lowest score.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.letters import BLANK, letter_codes, window_keys
from seriesmill.llm.workers import released

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTH = 5  # characters of a window
LONGEST_EVIDENCE = 16  # compressed bytes; more means that a dictionary holds a window only in pieces
TOGETHER = 1 << 18  # characters of text handled at a time
KEPT_WINDOWS = 2_000_000  # whose evidence is kept between texts
#: A window belongs in the toxic dictionary when its share of toxic texts is well over that many times its share
#: of ordinary ones, and stronger windows leave this share of toxic texts for it to explain.
TOXIC_LIFT, TOXIC_SHARE = 30.0, 0.005
ORDINARY_WINDOWS = 4000


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, and a score for each compressed length of the deciding window."""

    toxic: bytes
    ordinary: bytes
    score_by_length: np.ndarray


def _windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters at every place of these texts, the places where a window begins, and the text of each window.

    A window lies within a word and the blanks around it.
    """
    codes = [letter_codes(t) for t in texts]
    joined = np.concatenate([*codes, np.full(WIDTH, BLANK, np.uint32)])
    slid = np.lib.stride_tricks.sliding_window_view(joined, WIDTH)
    inside = joined != BLANK
    at = np.flatnonzero(np.logical_and.reduce([inside[i : i + len(slid)] for i in range(1, WIDTH - 1)]))
    text_of = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    return slid, at, text_of[at]


def _keys(slid: np.ndarray) -> np.ndarray:
    """The key of every window; the last windows reach into the padding."""
    return window_keys(np.concatenate([slid[:, 0], slid[-1, 1:]]), WIDTH)


def _widened(characters: np.ndarray) -> bytes:
    """Four equal bytes for each character of the Latin alphabets, four telling bytes for any other."""
    return (characters.astype(np.uint32) * np.uint32(0x01010101)).tobytes()


def _dictionary(windows: np.ndarray) -> bytes:
    """Windows one after another, set apart so that no window matches across two of them."""
    return b"\0" * 4 + _widened(np.pad(windows.reshape(-1, WIDTH), ((0, 0), (0, 1)))) + b"\0" * 8


def _compressed_lengths(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    """Compressed bytes of each window under one dictionary."""
    if not len(windows):
        return np.zeros(0, np.int64)
    # A greedy search through the whole dictionary: the longest match is found, not the last one.
    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        search_log=6,
        min_match=4,
        hash_log=14,
        chain_log=16,
        window_log=18,
        write_content_size=0,
        write_checksum=0,
        write_dict_id=0,
    )
    raw = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(dict_data=raw, compression_params=settings)
    size = 4 * WIDTH
    segments = np.stack([np.arange(len(windows)) * size, np.full(len(windows), size)], 1).astype(np.uint64)
    packed = compressor.multi_compress_to_buffer(
        zstandard.BufferWithSegments(_widened(windows), segments.tobytes()), threads=0
    )
    return np.fromiter((len(packed[i]) for i in range(len(packed))), np.int64, len(packed))


class _Scorer:
    """Scores texts; a window is compressed once and its evidence kept."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.keys, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _learn(self, keys: np.ndarray, windows: np.ndarray) -> None:
        none = len(self.model.score_by_length) - 1
        lengths = _compressed_lengths(windows, self.model.toxic)
        short = np.flatnonzero(lengths < none)
        longer = lengths[short] >= _compressed_lengths(windows[short], self.model.ordinary)
        lengths = np.minimum(lengths, none)
        lengths[short[longer]] = none
        if len(self.keys) > KEPT_WINDOWS:
            telling = self.lengths < none
            self.keys, self.lengths = self.keys[telling], self.lengths[telling]
        at = np.searchsorted(self.keys, keys)
        self.keys, self.lengths = np.insert(self.keys, at, keys), np.insert(self.lengths, at, lengths)

    def _evidence(self, texts: list[str | None]) -> np.ndarray:
        none = len(self.model.score_by_length) - 1
        slid, at, text_of = _windows(texts)
        keys = _keys(slid)[at] if len(at) else np.zeros(0, np.uint64)
        distinct, first = np.unique(keys, return_index=True)
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        if new.any():
            self._learn(distinct[new], slid[at[first[new]]])
        found = np.full(len(texts), none)
        telling = self.lengths < none
        # Few windows are evidence: look for those alone among all positions.
        hits = np.flatnonzero(np.isin(keys, self.keys[telling]))
        np.minimum.at(found, text_of[hits], self.lengths[np.searchsorted(self.keys, keys[hits])])
        return found

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Per text, the shortest toxic-dictionary length among windows that dictionary shortens more."""
        found, start, size = [np.zeros(0, np.int64)], 0, 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= TOGETHER or i == len(texts) - 1:
                found.append(self._evidence(texts[start : i + 1]))
                start, size = i + 1, 0
        return np.concatenate(found)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return self.model.score_by_length[self.evidence(texts)]


def _telling_windows(toxic_texts: np.ndarray, keys: np.ndarray, weight: dict[int, float], n_toxic: int) -> list[int]:
    """Keys of the windows that mark toxic texts, the strongest last.

    A window only counts if it explains toxic texts that stronger ones leave
    over, so passages copied between toxic texts don't enter.
    """
    least = max(2.0, TOXIC_SHARE * n_toxic)
    strong = {k: w for k, w in weight.items() if w >= least}
    holders: dict[int, set[int]] = {k: set() for k in strong}
    among = np.isin(keys, np.fromiter(strong, np.uint64, len(strong)))
    for key, text in zip(keys[among].tolist(), toxic_texts[among].tolist(), strict=True):
        holders[key].add(text)
    kept, explained = [], set()
    for key in sorted(strong, key=lambda k: (-strong[k], k)):
        if len(holders[key] - explained) >= least:
            kept.append(key)
            explained |= holders[key]
    return kept[::-1]


def train(labelled: pd.DataFrame) -> ToxicityModel:
    """Dictionaries and calibrated scores from a bounded table of ``text`` and ``toxic`` (0 or 1)."""
    is_toxic, lengths = labelled["toxic"].to_numpy(dtype=bool), LONGEST_EVIDENCE + 1
    in_text, keys, examples = [], [], {}
    for i, text in enumerate(labelled["text"]):
        slid, at, _ = _windows([text])
        found, first = np.unique(_keys(slid)[at], return_index=True)
        in_text.append(np.full(len(found), i))
        keys.append(found)
        for key, place in zip(found.tolist(), at[first].tolist(), strict=True):
            if key not in examples:
                examples[key] = slid[place].copy()
    in_text = np.concatenate([*in_text, np.zeros(0, int)]).astype(np.int64)
    keys = np.concatenate([*keys, np.zeros(0, np.uint64)]).astype(np.uint64)
    toxic = is_toxic[in_text]
    n_toxic, n_ordinary = int(is_toxic.sum()), int((~is_toxic).sum())
    ordinary = dict(zip(*(a.tolist() for a in np.unique(keys[~toxic], return_counts=True)), strict=True))
    scale = TOXIC_LIFT * n_toxic / max(1, n_ordinary)
    counted = zip(*(a.tolist() for a in np.unique(keys[toxic], return_counts=True)), strict=True)
    weight = {k: n - scale * ordinary.get(k, 0) for k, n in counted}
    telling = _telling_windows(in_text[toxic], keys[toxic], weight, n_toxic)
    common = sorted(ordinary, key=lambda k: (-ordinary[k], k))[:ORDINARY_WINDOWS][::-1]
    of = lambda ks: _dictionary(np.array([examples[k] for k in ks], np.uint32))
    model = ToxicityModel(of(telling), of(common), np.zeros(lengths))
    found = _Scorer(model).evidence(list(labelled["text"]))
    all_at, toxic_at = np.bincount(found, minlength=lengths), np.bincount(found[is_toxic], minlength=lengths)
    # The share of toxic texts up to each length: a shorter result never scores lower than a longer one.
    seen = np.maximum(np.cumsum(all_at), 1)
    share = np.where(np.cumsum(all_at) > 0, np.cumsum(toxic_at) / (seen + 0.2), 1.0)
    share[-1] = toxic_at[-1] / (all_at[-1] + 1.0)
    return ToxicityModel(model.toxic, model.ordinary, np.minimum.accumulate(share))


def labelled_sample(docs: DataFrame, labels: DataFrame, learn_from: Column, max_rows: int) -> pd.DataFrame:
    """At most ``max_rows`` labelled texts, picked by a hash of doc_id; ``learn_from`` says which ids may be used."""
    ids = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & learn_from)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(ids), "doc_id").orderBy("doc_id", "text").select("text", "toxic").toPandas()


def toxicity_score(model: ToxicityModel) -> Column:
    """A function of a text column: how likely its text is toxic, from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _Scorer(model)
        yield from released(pd.Series(scorer.scores(list(texts)), dtype="float64") for texts in batches)

    return score

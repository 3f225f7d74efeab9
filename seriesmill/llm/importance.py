"""Resampling of documents towards a target: features commoner in the target weigh more.

Features are words and pairs of neighbouring words, counted in buckets by their
CRC-32. A checksum is linear, so that of a whole text's features comes from one
table: the contribution of a byte depends on its value and its distance from the
feature's end only. Contributions are looked up for all bytes at once and combined
with one exclusive-or over each feature's span; a constant for the feature's length
completes it. Spans longer than the table are folded block by block.

Texts are lower-cased in A-Z. Words are runs of letters, digits and anything
outside ASCII. Null and empty texts have no features and weigh nothing.
"""

from __future__ import annotations

import math
import re
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seriesmill.lake import checkpointed, new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 10_000
BLOCK = 256  # bytes of the longest span that the table covers
TOGETHER = 1 << 19  # bytes of text handled at a time
SEPARATOR = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")  # after lower-casing
IS_WORD = np.array([not SEPARATOR.match(bytes([c])) for c in range(256)])
ONES = 0xFFFFFFFF


def _byte_table() -> np.ndarray:
    """By distance from the end and byte value: what a byte adds to a checksum."""
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    table = np.zeros((BLOCK, 256), np.uint32)
    table[0] = step
    for distance in range(1, BLOCK):
        before = table[distance - 1]
        table[distance] = step[before & 255] ^ (before >> 8)  # one more zero byte follows
    return table


BYTES = _byte_table()
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)  # checksums of zero bytes


def _followed(state: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """States after as many zero bytes as ``shift`` stands for: its rows are the images of the 32 bits."""
    bits = (state[:, None] >> np.arange(32, dtype=np.uint32)) & 1
    return np.bitwise_xor.reduce(np.where(bits == 1, shift, 0).astype(np.uint32), axis=1)


def _block_shift() -> np.ndarray:
    shift = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(BLOCK):
        shift = BYTES[0][shift & 255] ^ (shift >> 8)
    return shift


SHIFT = _block_shift()


def long_checksum(span: np.ndarray) -> int:
    """The CRC-32 of a span of any length: blocks are summed up alone, then folded in pairs."""
    n_blocks = max(1, -(-len(span) // BLOCK))
    padded = np.concatenate([np.zeros(n_blocks * BLOCK - len(span), np.uint8), span])  # zeros in front add nothing
    distance = np.arange(BLOCK)[::-1]
    blocks = np.bitwise_xor.reduce(BYTES[distance, padded.reshape(-1, BLOCK)], axis=1)
    # The length's constant: the start value, followed by as many zero bytes.
    start, left, shift = np.array([LENGTHS[len(span) % BLOCK] ^ ONES], np.uint32), len(span) // BLOCK, SHIFT
    while len(blocks) > 1 or left:
        if left & 1:
            start = _followed(start, shift)
        left >>= 1
        if len(blocks) > 1:
            blocks = np.concatenate([np.zeros(len(blocks) % 2, np.uint32), blocks])
            blocks = _followed(blocks[::2], shift) ^ blocks[1::2]
        shift = _followed(shift, shift)
    return int(blocks[0] ^ start[0]) ^ ONES


def checksums(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of these bytes start and end, and the checksums of each word and of it, a space and the next word."""
    inside = IS_WORD[text]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    lengths = ends - starts
    following = np.append(lengths[1:], 0) + 1  # bytes between a word's end and the end of its pair
    letters, first = text[inside], np.cumsum(lengths) - lengths
    distance = np.repeat(first + lengths, lengths) - 1 - np.arange(len(letters))
    summed = lambda d: np.bitwise_xor.reduceat(BYTES.ravel()[np.minimum(d, BLOCK - 1) * 256 + letters], first)
    alone = summed(distance)
    pair = summed(distance + np.repeat(following, lengths)) ^ BYTES[np.minimum(following - 1, BLOCK - 1), 32]
    pair ^= np.append(alone[1:], np.uint32(0))
    both = lengths + following
    words = alone ^ LENGTHS[np.minimum(lengths, BLOCK)]
    pairs = pair ^ LENGTHS[np.minimum(both, BLOCK)]
    for i in np.flatnonzero(lengths > BLOCK):
        words[i] = long_checksum(text[starts[i] : ends[i]])
    for i in np.flatnonzero(both[:-1] > BLOCK):
        span = [text[starts[i] : ends[i]], np.array([32], np.uint8), text[starts[i + 1] : ends[i + 1]]]
        pairs[i] = long_checksum(np.concatenate(span))
    return starts, ends, words, pairs


def _features(numbers: list[int], parts: list[bytes], repeated: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Of some parts of texts: each word's text, each feature's text and bucket, and the last word.

    ``repeated`` says that the first word has been counted with the part before.
    """
    joined = np.frombuffer(b"\0".join(parts), np.uint8)
    starts, ends, words, pairs = checksums(joined)
    part_starts = np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
    text_of = np.array(numbers)[np.searchsorted(part_starts, starts, "right") - 1]
    within = np.flatnonzero(text_of[1:] == text_of[:-1])
    own = slice(int(repeated), None)
    last = joined[starts[-1] : ends[-1]].tobytes() if len(starts) else b""
    buckets = np.concatenate([words[own], pairs[within]]) % BUCKETS
    return text_of[own], np.concatenate([text_of[own], text_of[within]]), buckets, last


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each word's text, and each feature's text and bucket, in portions of bounded size.

    A long text is cut between words; its next part begins with the last word before the cut.
    """
    numbers, parts, size, repeated = [], [], 0, False
    for i, text in enumerate(texts):
        whole, at, carried = (text or "").encode().lower(), 0, b""
        while True:
            cut = SEPARATOR.search(whole, at + TOGETHER) if len(whole) - at > TOGETHER else None
            numbers.append(i)
            parts.append(carried + whole[at : cut.start() if cut else None])
            size += len(parts[-1])
            if cut or size >= TOGETHER:
                *found, carried = _features(numbers, parts, repeated)
                yield tuple(found)
                numbers, parts, size = [], [], 0
                repeated = bool(cut and carried)
            if not cut:
                break
            at = cut.start()
    if parts:
        yield _features(numbers, parts, repeated)[:3]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of a table's one text column fall in each bucket; each task sends one list of counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets in features(batch.iloc[:, 0].to_list()):
                total += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    counted = texts.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS, np.int64)
    total[counted["bucket"]] = counted["n"]
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much commoner it is in the target."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratio = lambda s, t: (t + 1.0) * all_source / ((s + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def weight(gain: np.ndarray) -> Column:
    """A function of a text column: ``n_words``, ``n_features`` and ``weight``, the floored mean of its features' gains."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def apply(texts: pd.Series) -> pd.DataFrame:
        n_words, n_features, total = np.zeros((3, len(texts)), np.int64)
        for word_text, feature_text, buckets in features(texts.to_list()):
            n_words += np.bincount(word_text, minlength=len(texts))
            n_features += np.bincount(feature_text, minlength=len(texts))
            total += np.bincount(feature_text, weights=gain[buckets], minlength=len(texts)).astype(np.int64)
        return pd.DataFrame({"n_words": n_words, "n_features": n_features, "weight": total // np.maximum(n_features, 1)})

    return apply


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and ``doc_id`` (a null id counts as an empty text)."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def resampled(docs: DataFrame, target: DataFrame, seed: int = 7, percent: int = 25, least_words: int = 20) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and, for those drawn, ``rank``.

    Draws ``percent`` of the documents with at least ``least_words`` words, without
    replacement and in proportion to their weight: those with the highest scores,
    weight plus noise. Equal scores go by doc_id.
    """
    spark = docs.sparkSession
    gain = gains(bucket_counts(docs.select("text")), bucket_counts(target.select("text")))
    scored = docs.select("doc_id", weight(gain)("text").alias("w"), noise(seed).alias("noise"))
    scored = scored.select("doc_id", "w.*", (F.col("w.weight") + F.col("noise")).alias("score"))
    scored = scored.withColumn("long_enough", F.col("n_words") >= least_words)
    scored = checkpointed(scored, new_run_folder(spark, "importance-scores"))
    # Scores are whole thousandths between fixed bounds, so this table stays small at any number of documents.
    per_score = scored.where("long_enough").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = per_score.select(
        "score",
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    among = Window.partitionBy("score", "long_enough").orderBy(F.col("doc_id").asc_nulls_last())
    place = F.col("above") + F.row_number().over(among)
    placed = scored.join(F.broadcast(above), "score", "left")
    rank = F.when(F.col("long_enough") & (place <= F.col("drawn")), place)
    return placed.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"))

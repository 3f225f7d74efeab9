"""A word bigram model with deleted interpolation, counted over the whole corpus.

The probability of a word after another mixes the maximum-likelihood estimates
of the bigram, the word and a uniform choice. The mixture weights depend on how
often the context occurs (its frequency bucket). They are learned by
expectation-maximisation on held-out counts: every occurrence is judged by the
counts without itself.

The count table grows with the corpus, so it is never sent whole to a task:

1. Documents are packed into blocks of word codes, which later steps read
   instead of the texts. A block lists its distinct words and bigrams as sorted
   keys, with their counts in training documents, and cuts the list into ranges.
2. All lists of one range meet in one task, which adds up the counts and answers
   every block with the totals of its entries. There are as many ranges as keep
   a task's work the same at any corpus size, and a block sends no empty lists,
   so never more of them than it has entries.
3. A block and its answers meet once. The weights and the scores are then found
   block by block.

Texts are lower-cased in A-Z, words are separated by ASCII white space, and an
end follows the last word. It counts as a word and is the first word's context.
Null texts are empty: their only word is the end.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.lake import checkpointed, new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CHARACTERS = 8 << 20
BLOCKS_PER_RANGE = 4
KEY_BITS = 56
END = b""  # no word is empty
BUCKETS = 20  # of context frequency, by powers of two
ROUNDS = 30
BLOCK_DDL = "block string, ids array<long>, learned array<boolean>, lengths array<int>, codes binary"


@dataclass(frozen=True)
class Mixture:
    """Training words, distinct training words, and per frequency bucket the weights of bigram, word and uniform choice."""

    total: int
    distinct: int
    weights: np.ndarray


class _Codes(dict):
    """Numbers of a block's words, in order of first appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def tokens(text: str | None) -> list[bytes]:
    """A text's words, and the end."""
    return [*(text or "").encode().lower().split(), END]


def _squeezed(numbers: np.ndarray) -> bytes:
    """Non-negative numbers, compressed with their bytes sorted by weight: the upper ones are mostly zero."""
    weights = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(weights.tobytes())


def _restored(data: bytes) -> np.ndarray:
    weights = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(weights.T).view(np.int64).ravel()


def _word_keys(words: Iterable[bytes]) -> np.ndarray:
    """Even hashes of words."""
    digests = b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in words)
    return np.frombuffer(digests, np.uint64) >> np.uint64(64 - KEY_BITS) & ~np.uint64(1)


def _bigram_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Odd hashes of word pairs, from the keys of both words."""
    key = (before * np.uint64(0xC2B2AE3D27D4EB4F)) ^ words
    key = (key ^ (key >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (key ^ (key >> np.uint64(32))) >> np.uint64(64 - KEY_BITS) | np.uint64(1)


def _bigrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct bigrams as codes of both words, and the place of every word's bigram among them.

    Texts follow one another: each begins after the end of the one before, the first after the last one's.
    """
    n_words = codes.max() + 1
    found, place = np.unique(np.roll(codes, 1) * n_words + codes, return_inverse=True)
    return found // n_words, found % n_words, place


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents as blocks of bounded size, one row each, with the word codes of all texts in a row."""

    def block(rows: list, words: _Codes) -> pd.DataFrame:
        ids, learned, found = zip(*rows, strict=True)
        return pd.DataFrame(
            {
                "block": [uuid.uuid4().hex],
                "ids": [list(ids)],
                "learned": [list(learned)],
                "lengths": [[len(codes) for codes in found]],
                "codes": [_squeezed(np.concatenate(found))],
                "words": [_word_keys(words).tobytes()],
            }
        )

    rows, size, words = [], 0, _Codes()
    for batch in batches:
        for doc_id, learned, text in batch.itertuples(index=False, name=None):
            found = tokens(text)
            codes = np.fromiter(map(words.__getitem__, found), np.uint32, len(found))
            rows.append((None if pd.isna(doc_id) else int(doc_id), bool(learned), codes))
            size += len(text or "") + 16
            if size >= BLOCK_CHARACTERS:
                yield block(rows, words)
                rows, size, words = [], 0, _Codes()
    if rows:
        yield block(rows, words)


def _entries(codes: np.ndarray, words: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a block's words, then of its bigrams, and the place of every word's bigram among the latter."""
    keys = np.frombuffer(words, np.uint64)
    before, after, place = _bigrams(codes)
    return np.concatenate([keys, _bigram_keys(keys[before], keys[after])]), place


def _lister(ranges: int):
    starts = np.array([(i << KEY_BITS) // ranges for i in range(ranges)], np.uint64)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                codes = _restored(row.codes)
                keys, place = _entries(codes, row.words)
                learned = np.repeat(np.asarray(row.learned, bool), row.lengths)
                n_words = len(row.words) // 8
                counts = np.concatenate(
                    [
                        np.bincount(codes[learned], minlength=n_words),
                        np.bincount(place[learned], minlength=len(keys) - n_words),
                    ]
                )
                order = np.argsort(keys, kind="stable")
                keys, counts = keys[order], counts[order]
                cuts = np.append(np.searchsorted(keys, starts), len(keys))
                used = np.flatnonzero(np.diff(cuts))
                yield pd.DataFrame(
                    {
                        "range": used,
                        "block": row.block,
                        "steps": [_squeezed(np.diff(keys[cuts[i] : cuts[i + 1]], prepend=np.uint64(0))) for i in used],
                        "counts": [_squeezed(counts[cuts[i] : cuts[i + 1]]) for i in used],
                    }
                )

    return listed


def _answered(lists: pd.DataFrame) -> pd.DataFrame:
    """Totals of one range's entries, for each block in the order of its list."""
    keys = [np.cumsum(_restored(steps)) for steps in lists["steps"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_restored(c) for c in lists["counts"]])
    totals = np.bincount(place, weights=counts).astype(np.int64)  # exact up to 2^53
    of_words = totals[distinct % 2 == 0]
    each = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    return pd.DataFrame(
        {
            "range": lists["range"],
            "block": lists["block"],
            "totals": [_squeezed(t) for t in each],
            "distinct": int((of_words > 0).sum()),
            "total": int(of_words.sum()),
        }
    )


def _completed(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """A block with the totals of its words, then of its bigrams."""
    row = blocks.iloc[0]
    keys, _ = _entries(_restored(row["codes"]), row["words"])
    totals = np.empty(len(keys), np.int64)
    totals[np.argsort(keys, kind="stable")] = np.concatenate(
        [_restored(t) for t in answers.sort_values("range")["totals"]]
    )
    return blocks.drop(columns="words").assign(totals=[_squeezed(totals)])


def _counted(codes: bytes, totals: bytes) -> tuple[np.ndarray, ...]:
    """The training counts of a block's words, their contexts and their bigrams."""
    found, counts = _restored(codes), _restored(totals).astype(np.float64)
    own = counts[found]
    return own, np.roll(own, 1), counts[found.max() + 1 + _bigrams(found)[2]]


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(context + 1)), BUCKETS - 1).astype(int)


def _estimates(mixture: Mixture, own: np.ndarray, context: np.ndarray, pair: np.ndarray, without: int = 0) -> np.ndarray:
    """The three estimates of each word, from counts without so many occurrences."""
    bigram = np.maximum(pair - without, 0) / np.maximum(context - without, 1)
    word = np.maximum(own - without, 0) / max(1, mixture.total - without)
    return np.stack([bigram, word, np.full(len(own), 1 / (mixture.distinct + 1))])


def _learned_weights(mixture: Mixture, blocks: DataFrame) -> np.ndarray:
    """Expectation-maximisation; estimates are rounded to a grid, so its table stays small at any corpus size."""

    def tallied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                learned = np.repeat(np.asarray(row.learned, bool), row.lengths)
                own, context, pair = (c[learned] for c in _counted(row.codes, row.totals))
                grid = np.round(-4 * np.log2(_estimates(mixture, own, context, pair, 1)[:2] + 1e-12)).astype(int)
                # Each grid value is below 256, so that one number holds all three.
                n = np.bincount((_bucket(context - 1) << 16) + (grid[0] << 8) + grid[1])
                at = np.flatnonzero(n)
                yield pd.DataFrame({"bucket": at >> 16, "bigram": -(at >> 8 & 255), "word": -(at & 255), "size": n[at]})

    tally = blocks.mapInPandas(tallied, "bucket int, bigram int, word int, size long")
    rows = tally.groupBy("bucket", "bigram", "word").agg(F.sum("size").alias("n")).toPandas()
    weights = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    if len(rows):
        values = 2.0 ** (rows[["bigram", "word"]].to_numpy() / 4)
        values = np.column_stack([values, np.full(len(rows), 1 / (mixture.distinct + 1))])
        bucket, n = rows["bucket"].to_numpy(), rows["n"].to_numpy(dtype=float)
        for _ in range(ROUNDS):
            share = weights[bucket] * values
            share *= (n / share.sum(axis=1))[:, None]
            sums = np.stack([np.bincount(bucket, weights=s, minlength=BUCKETS) for s in share.T], axis=1) + [0.01, 0.1, 0.1]
            weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def log_probabilities(docs: DataFrame, learned: Column) -> DataFrame:
    """One row per document: counts of its words and two log10 probabilities of its text.

    ``learned`` says which documents to learn from. Columns: ``doc_id``,
    ``n_tokens``, ``n_known`` (words seen in training), ``train_tokens``,
    ``base_score`` (words alone, with half a count added) and ``score``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learned, F.lit(False)).alias("learned"), "text")
    packed = rows.mapInPandas(_packed, f"{BLOCK_DDL}, words binary")
    blocks = checkpointed(packed, new_run_folder(spark, "word-blocks"))
    ranges = max(1, blocks.count() // BLOCKS_PER_RANGE)
    lists = blocks.drop("ids").mapInPandas(_lister(ranges), "range int, block string, steps binary, counts binary")
    answers = lists.groupBy("range").applyInPandas(
        _answered, "range int, block string, totals binary, distinct long, total long"
    )
    answers = checkpointed(answers, new_run_folder(spark, "ngram-totals"))
    sizes = answers.groupBy("range").agg(F.max("distinct").alias("d"), F.max("total").alias("t"))
    known = sizes.agg(F.sum("d"), F.sum("t")).first()
    mixture = Mixture(int(known[1] or 0), int(known[0] or 0), np.zeros(0))
    whole = blocks.groupBy("block").cogroup(answers.select("block", "range", "totals").groupBy("block"))
    whole = whole.applyInPandas(_completed, f"{BLOCK_DDL}, totals binary")
    whole = checkpointed(whole, new_run_folder(spark, "counted-blocks"))
    mixture = Mixture(mixture.total, mixture.distinct, _learned_weights(mixture, whole))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                own, context, pair = _counted(row.codes, row.totals)
                mixed = (mixture.weights[_bucket(context)].T * _estimates(mixture, own, context, pair)).sum(axis=0)
                base = np.log10((own + 0.5) / (mixture.total + 0.5 * (mixture.distinct + 1)))
                starts = np.cumsum(row.lengths) - row.lengths
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.ids], "Int64"),
                        "n_tokens": row.lengths,
                        "n_known": np.add.reduceat((own > 0).astype(int), starts),
                        "train_tokens": mixture.total,
                        "base_score": np.add.reduceat(base, starts),
                        "score": np.add.reduceat(np.log10(mixed), starts),
                    }
                )

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return whole.select("ids", "lengths", "codes", "totals").mapInPandas(scored, schema)

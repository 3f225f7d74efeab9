"""Near-duplicate documents by SimHash fingerprints that differ in two bits at most.

1. Every text becomes a 64-bit fingerprint: each bit is the majority of that bit
   over the hashes of its word shingles. Equal fingerprints go on as one.
2. A fingerprint is split into six blocks. Two that differ in two bits at most
   agree in four blocks or more (pigeonhole), so they meet in one of the fifteen
   joins on four blocks.
3. What meets is verified by its Hamming distance. All members of a join's bucket
   agree in 42 bits or more, so no bucket holds over 2^22 fingerprints, however
   many documents there are. In a large bucket, each fingerprint looks up those
   that are one or two flipped bits away instead of being compared with all.
4. A bucket reports a tie from each fingerprint to the first of its group, not all
   pairs, and the ties' connected components are the groups of near duplicates.

Texts without words (null, empty, blank) have the fingerprint zero and are linked
like any others. Repeated rows are documents of their own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.lake import checkpointed, new_run_folder
from seriesmill.llm.components import least_reachable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 3
SEED = 42
DISTANCE = 2
#: First bit and width of the blocks that a fingerprint is split into.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: For each join, the bits of the blocks that it leaves out: as many blocks as two differing bits can touch.
FREE_BITS = [
    [bit for first, width in left_out for bit in range(first, first + width)] for left_out in combinations(BLOCKS, DISTANCE)
]
HASHED_TOGETHER = 1 << 16  # shingles whose bits are counted at a time
SMALL_BUCKET = 64  # fingerprints; larger buckets look up flipped bits


def fingerprint_of(text: str | None) -> int:
    """The fingerprint of one text, unsigned."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1 if words else 0
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHED_TOGETHER):
        stop = min(n, start + HASHED_TOGETHER)
        shingles = map(b" ".join, zip(*(words[start + i : stop + i] for i in range(width)), strict=True))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.dtype("<u8"), stop - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > n).tolist())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column, as the signed number with the same bits."""

    @F.pandas_udf("long")
    def mark(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t) for t in texts], np.uint64).view(np.int64))

    return mark(text)


def as_hex(marks: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(marks), 16, "0"))


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots (each item's least) of a forest after linking items a and b."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _small_links(marks: np.ndarray, bucket: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs of small buckets: each row is compared with the next ones of its bucket."""
    size = np.bincount(bucket)
    at = np.flatnonzero((size[bucket] > 1) & (size[bucket] <= SMALL_BUCKET))
    for step in range(1, SMALL_BUCKET):
        at = at[at + step < len(marks)]
        at = at[bucket[at + step] == bucket[at]]
        if not len(at):
            return
        close = at[np.bitwise_count(marks[at] ^ marks[at + step]) <= DISTANCE]
        yield close, close + step


def _flipped_links(marks: np.ndarray, table: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs of one bucket, whose fingerprints are sorted and differ in the table's free bits alone."""
    single = [1 << bit for bit in FREE_BITS[table]]
    for flips in [*single, *(a | b for a, b in combinations(single, DISTANCE))]:
        sought = marks ^ np.uint64(flips)
        place = np.minimum(np.searchsorted(marks, sought), len(marks) - 1)
        found = np.flatnonzero(marks[place] == sought)
        yield found, place[found]


def _ties(rows: pd.DataFrame) -> pd.DataFrame:
    """Each fingerprint of these whole buckets and the first of those that it hangs together with."""
    table = rows["table"].to_numpy()
    marks = np.ascontiguousarray(rows["mark"].to_numpy(np.int64)).view(np.uint64)
    shared = rows["shared"].to_numpy()
    bucket = np.concatenate([[0], np.cumsum((table[1:] != table[:-1]) | (shared[1:] != shared[:-1]))])
    root = np.arange(len(marks))
    for a, b in _small_links(marks, bucket):
        root = _joined(root, a, b)
    for big in np.flatnonzero(np.bincount(bucket) > SMALL_BUCKET):
        first, end = np.searchsorted(bucket, [big, big + 1])
        order = first + np.argsort(marks[first:end])
        for a, b in _flipped_links(marks[order], table[first]):
            root = _joined(root, order[a], order[b])
    tied = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"a": marks[tied].view(np.int64), "b": marks[root[tied]].view(np.int64)})


def _whole_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows, cut anew so that no bucket is divided."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        last = (batch["table"] == batch["table"].iloc[-1]) & (batch["shared"] == batch["shared"].iloc[-1])
        first = int(last.to_numpy().argmax())
        before = waiting[-1].iloc[-1] if waiting else None
        goes_on = before is None or (before["table"], before["shared"]) == (batch["table"].iloc[0], batch["shared"].iloc[0])
        if first == 0 and goes_on:
            waiting.append(batch)
        else:
            yield pd.concat([*waiting, batch.iloc[:first]], ignore_index=True)
            waiting = [batch.iloc[first:]]
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def close_fingerprints(marks: DataFrame) -> DataFrame:
    """Ties ``a``, ``b`` that connect what links of two differing bits or fewer connect; ``marks`` has distinct ``mark``."""
    free = np.array([sum(1 << bit for bit in bits) for bits in FREE_BITS], np.uint64)
    shared = [F.col("mark").bitwiseAND(F.lit(mask)) for mask in (~free).view(np.int64).tolist()]
    joins = F.array(*(F.struct(F.lit(i).alias("table"), s.alias("shared")) for i, s in enumerate(shared)))
    posted = marks.select("mark", F.explode(joins).alias("j")).select("j.table", "j.shared", "mark")
    dealt = posted.repartition("table", "shared").sortWithinPartitions("table", "shared")
    return dealt.mapInPandas(lambda batches: map(_ties, _whole_buckets(b for b in batches if len(b))), "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``mark`` (fingerprint) and ``component_id``.

    ``component_id`` is the least doc_id that links reach. It is null only where
    no document of the group has an id.
    """
    spark = docs.sparkSession
    marked = checkpointed(docs.select("doc_id", fingerprint(F.col("text")).alias("mark")), new_run_folder(spark, "fingerprints"))
    marks = marked.groupBy("mark").agg(F.min("doc_id").alias("least"))
    roots = least_reachable(close_fingerprints(marks.select("mark")), "fingerprint-groups")
    rooted = marks.join(roots.withColumnRenamed("node", "mark"), "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = checkpointed(rooted.join(groups, "root").select("mark", "component_id"), new_run_folder(spark, "fingerprint-ids"))
    return marked.join(named, "mark").select("doc_id", "mark", "component_id")

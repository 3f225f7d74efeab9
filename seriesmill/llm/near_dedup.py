"""Near-duplicate documents by an inverted join on the coordinates of MinHash signatures.

1. Every text becomes its set of word shingles and a signature of 64 minima.
   Texts with equal sets form one class and go on as one.
2. Classes are posted under each coordinate and its value. Two sets that are
   alike enough agree in at least m coordinates (``least_matches``), so they share
   one of their rarest 64 - m + 1 postings (the prefix); common passages fill the
   long lists, which only few prefixes reach.
3. The members of a prefix list are tied to its first member, not to each other.
   What hangs together is a block, and no two alike classes lie in different ones.
4. Within a block, collisions are counted pair by pair in tasks of bounded size.
   Pairs that already hang together are skipped, and those above the match
   threshold are confirmed on their full shingle sets.

A group of n alike texts thus gives n links and not n * n, and a group too large
for one task is dealt to several.

Texts without words (null, empty, blank) have an empty set and are linked with
nothing. Repeated rows are documents of their own.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.lake import checkpointed, new_run_folder
from seriesmill.llm.components import least_reachable
from seriesmill.llm.workers import released

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COORDINATES = 64
BLOCK_SHINGLES = 250_000  # of one side of a comparing task
AT_ONCE = 128  # shingles of a text that are multiplied at a time
MULTIPLIERS = np.random.RandomState(20).randint(1, 2**62, COORDINATES, dtype=np.int64).astype(np.uint64) * np.uint64(
    2
) + np.uint64(1)


def least_matches(least_percent: int) -> int:
    """The match threshold: pairs at the least similarity fall below it about once in ten million."""
    p = least_percent / 100
    return int(COORDINATES * p - 5.5 * (COORDINATES * p * (1 - p)) ** 0.5)


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a number, from the zeroth, modulo 2**64."""
    return np.cumprod(np.array([1, *[base] * (n - 1)], np.uint64))


STRETCH = 1 << 14  # bytes of a text whose words are hashed at a time, but for words longer than that
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 2**64)
POWERS, INVERSES = _powers(BASE, 2 * STRETCH), _powers(INVERSE, 2 * STRETCH)
WHITE_SPACE = bytes(c in b"\t\n\v\f\r " for c in range(256))  # a translation to ones and zeros
GAP = re.compile(rb"[\t-\r ]")


def _hashed_words(data: bytes) -> np.ndarray:
    """64-bit hashes of the words between white space, in order: polynomials of their bytes, from one running sum."""
    codes = np.frombuffer(data, np.uint8)
    n = len(codes)
    powers, inverses = (POWERS, INVERSES) if n <= len(POWERS) else (_powers(BASE, n), _powers(INVERSE, n))
    white = np.frombuffer(b"\1" + data.translate(WHITE_SPACE) + b"\1", bool)
    edges = np.flatnonzero(white[1:] != white[:-1])
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers[:n], out=sums[1:])
    starts, ends = edges[::2], edges[1::2]
    h = (sums[ends] - sums[starts]) * inverses[starts]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_hashes(data: bytes) -> np.ndarray:
    """Hashes of all words of a text, taken a stretch at a time."""
    found, start = [], 0
    while start < len(data):
        gap = GAP.search(data, start + STRETCH)
        end = gap.start() if gap else len(data)
        found.append(_hashed_words(data[start:end]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; one shingle if it has fewer words than the width."""
    h = word_hashes((text or "").encode().lower())  # bytes: only A-Z and ASCII white space count
    if not len(h):
        return h
    width = min(width, len(h))
    mixed = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ h[i : len(h) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def _signed(shingles: np.ndarray) -> np.ndarray:
    """The least product of a set's shingles with each multiplier."""
    starts = range(0, len(shingles), AT_ONCE)
    return np.min([(MULTIPLIERS[:, None] * shingles[i : i + AT_ONCE]).min(axis=1) for i in starts], axis=0)


def has_words(text: Column) -> Column:
    """Whether a text has any shingle."""
    return F.coalesce(text.rlike(r"[^\x09-\x0D\x20]"), F.lit(False))


def _signatures(width: int) -> Column:
    """Of a text column: the class (a digest of the shingle set), the set's size and its signature."""

    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = shingle_set(text, width)
                if len(found):
                    name = hashlib.blake2b(found.tobytes(), digest_size=16).hexdigest()
                    rows.append((name, len(found), _signed(found).view(np.int64)))
                else:
                    rows.append((None, 0, None))
            yield pd.DataFrame(rows, columns=["set_id", "n_shingles", "signature"])

    @F.pandas_udf("set_id string, n_shingles long, signature array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return released(signed(batches))

    return sign


def _node(set_id: str) -> Column:
    """A class's number in postings and ties. Classes that share one come into the same block, so no link is lost."""
    return F.xxhash64(set_id)


def _prefix_ties(classes: DataFrame, matches: int) -> DataFrame:
    """Ties between members of a prefix posting list and its least member, by their numbers."""
    posted = classes.select(_node("set_id").alias("node"), F.posexplode("signature").alias("coordinate", "value"))
    # Dealt by list once, for the count and for the join with it.
    posted = posted.select("node", F.xxhash64("coordinate", "value").alias("list")).repartition("list")
    frequent = posted.groupBy("list").agg(F.count("*").alias("n"), F.min("node").alias("first"))
    # A value held once matches nothing, but takes up a place in the prefix.
    shared = posted.join(frequent.where("n > 1"), "list")
    rarest = F.array_sort(F.collect_list(F.struct("n", "list", "first")))
    per_class = shared.groupBy("node").agg(rarest.alias("lists"))
    reach = F.size("lists") - (matches - 1)
    prefix = F.slice("lists", 1, F.greatest(F.lit(0), reach))
    return per_class.select(F.col("node").alias("a"), F.explode(F.array_distinct(F.transform(prefix, lambda p: p["first"]))).alias("b"))


def _confirmed(first: pd.DataFrame, second: pd.DataFrame | None, width: int, least_percent: int) -> list[tuple[str, str]]:
    """Links that join what isn't joined yet, among one part of a block or between two."""
    rows = first if second is None else pd.concat([first, second], ignore_index=True)
    ids = rows["set_id"].tolist()
    sets = [shingle_set(t, width) for t in rows["text"]]
    signatures = np.stack([_signed(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    split, matches = len(first), least_matches(least_percent)
    root = np.arange(len(ids))
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    held, links = np.zeros(codes.max() + 1, bool), []
    for i in range(len(ids) if second is None else split):
        later = np.arange(i + 1, len(ids)) if second is None else np.arange(split, len(ids))
        later = later[root[later] != root[i]]
        later = later[(signatures[later] == signatures[i]).sum(axis=1) >= matches]
        if not len(later):
            continue
        own = codes[starts[i] : starts[i + 1]]
        held[own] = True
        for j in later.tolist():
            if root[j] == root[i]:
                continue
            common = int(held[codes[starts[j] : starts[j + 1]]].sum())
            if 100 * common >= least_percent * (sizes[i] + sizes[j] - common):
                links.append((ids[i], ids[j]))
                root[root == root[j]] = root[i]
        held[own] = False
    return links


def _dealt(classes: DataFrame) -> DataFrame:
    """Classes with their ``part`` of the block and ``n_parts``, from ``block``, ``set_id`` and ``n_shingles``."""
    n_parts = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int")
    # Only blocks above the size of a part are listed, so the list is short.
    parts = classes.groupBy("block").agg(n_parts.alias("n_parts")).where("n_parts > 1")
    dealt = classes.join(parts, "block", "left").withColumn("n_parts", F.coalesce("n_parts", F.lit(1)))
    return dealt.withColumn("part", F.pmod(F.xxhash64("set_id"), "n_parts").cast("int"))


def _links(texts: DataFrame, width: int, least_percent: int) -> DataFrame:
    """Confirmed links between classes of the same block; ``texts`` has block, part, n_parts, set_id and text.

    Texts are shorter than their shingles, which are therefore made where they are compared.
    """
    others = F.sequence(F.lit(0), F.col("n_parts") - 1)
    dealt = texts.withColumn("other", F.explode(others)).select(
        "block",
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
        "part",
        "set_id",
        "text",
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        first = rows[rows["part"] == low].reset_index(drop=True)
        second = None if low == high else rows[rows["part"] == high].reset_index(drop=True)
        found = [] if len(rows) < 2 or not len(first) else _confirmed(first, second, width, least_percent)
        return pd.DataFrame(found, columns=["a", "b"])

    return dealt.groupBy("block", "low", "high").applyInPandas(compare, "a string, b string")


def near_duplicates(docs: DataFrame, width: int = 5, least_percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (hash of the text), ``n_shingles``, ``root``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets share ``least_percent`` or more
    of their union. ``component_id`` is the least doc_id that links reach, and the
    document with that id is kept. ``root`` names the group itself, also where ids
    are null or repeated; it is null for texts without words.
    """
    spark = docs.sparkSession
    signed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _signatures(width)("text").alias("s"))
    signed = checkpointed(signed.select("doc_id", "text_key", "s.*"), new_run_folder(spark, "signatures"))
    worded = signed.where("set_id is not null").groupBy("set_id")
    ties = _prefix_ties(worded.agg(F.first("signature").alias("signature")), least_matches(least_percent))
    tied = least_reachable(ties, "blocks")
    blocks = tied.union(tied.select(F.col("root"), "root").distinct()).toDF("node", "block")
    one = F.min(F.struct("doc_id", "text_key")).alias("one")
    classes = worded.agg(one, F.first("n_shingles").alias("n_shingles")).withColumn("node", _node("set_id"))
    wanted = _dealt(blocks.join(classes, "node")).select("block", "part", "n_parts", "set_id", "one.*")
    same = F.col("w.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("w.text_key") == F.col("d.text_key"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").alias("d")
    found = texts.join(wanted.alias("w"), same).select("block", "part", "n_parts", "set_id", "text").dropDuplicates(["set_id"])
    roots = least_reachable(_links(found, width, least_percent), "components")
    rooted = signed.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    least = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rooted.join(least, "root", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        "root",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"),
        F.when(F.col("root").isNull(), True).otherwise(F.col("doc_id").eqNullSafe(F.col("least"))).alias("kept"),
    )

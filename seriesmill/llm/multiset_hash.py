"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

Every paragraph (a line, or a sentence of one) is hashed to a wide vector, and
a fingerprint is the sum of these vectors, each lane modulo 2 ** 32. So the
order of paragraphs doesn't matter, equal multisets have equal fingerprints,
and a paragraph can be added to or taken from a document by adding or
subtracting its vector. Lanes are even around zero, so the cosine of two
fingerprints estimates how much of their paragraphs two texts share.

Null texts count as empty; an empty text has the zero vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES = 64
HALF, FULL = 1 << 31, 1 << 32
PARAGRAPH_ENDS = r"\n|(?<=[.!?])\x20"


def _wrapped(lane: Column) -> Column:
    """A lane modulo 2 ** 32, between -2 ** 31 and 2 ** 31."""
    return F.pmod(lane + F.lit(HALF), F.lit(FULL)) - F.lit(HALF)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of lanes."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_ENDS), "")
    hashes = F.transform(paragraphs, lambda p: F.xxhash64(p))
    lanes = F.sequence(F.lit(0), F.lit(LANES - 1))
    share = lambda h, lane: F.xxhash64(h, lane).bitwiseAND(F.lit(0xFFFF)) - F.lit(0x8000)
    total = lambda hs, lane: _wrapped(F.aggregate(hs, F.lit(0).cast("long"), lambda s, h: s + share(h, lane)))
    # One element holds all hashes, so that a text is split once and not for each lane.
    return F.transform(F.array(hashes), lambda hs: F.transform(lanes, lambda lane: total(hs, lane)))[0]


def added(one: Column, other: Column) -> Column:
    """The fingerprint of a document after inserting the paragraphs of another."""
    return F.zip_with(one, other, lambda a, b: _wrapped(a + b))


def removed(whole: Column, part: Column) -> Column:
    """The fingerprint of a document after deleting the paragraphs of a part."""
    return F.zip_with(whole, part, lambda a, b: _wrapped(a - b))


def likeness(one: Column, other: Column) -> Column:
    """Equal fingerprints give 1; others the cosine of their lanes, at least 0."""
    dot = lambda a, b: F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x
    )
    norms = F.sqrt(dot(one, one) * dot(other, other))
    cosine = F.when(norms > 0, dot(one, other) / norms).otherwise(0.0)
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def as_text(lanes: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each lane."""
    digits = F.transform(lanes, lambda lane: F.lpad(F.lower(F.hex(F.pmod(lane, F.lit(FULL)))), 8, "0"))
    return F.concat_ws("", digits)


def with_next(docs: DataFrame, columns: list[str], to: str) -> DataFrame:
    """Each row with a struct ``to`` of the next row's ``columns``, in descending doc_id; the last is followed by the first.

    Rows are dealt to ranges of doc_id, so no task orders the whole table. Each
    range also gets a copy of the row that follows its last one. Rows with equal
    doc_id follow one another by the hash of their text.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<long>")
    ranged = docs.withColumns(
        {
            "_range": F.coalesce(F.size(F.filter(cuts, lambda c: c < F.col("doc_id"))), F.lit(0)),
            "_tie": F.xxhash64("text"),
            "_copy": F.lit(False),
        }
    )
    # One row for each range, so at most as many as there are ranges.
    heads = ranged.groupBy("_range").agg(F.max(F.struct("doc_id", "_tie")).alias("head")).orderBy("_range").collect()
    follows = [(h["head"]["doc_id"], h["head"]["_tie"], heads[(i + 1) % len(heads)]["_range"]) for i, h in enumerate(heads)]
    schema = "_head_id long, _head_tie long, _before int"
    starts = F.broadcast(spark.createDataFrame(follows, schema).dropDuplicates())
    copies = (
        ranged.join(starts, F.col("doc_id").eqNullSafe(F.col("_head_id")) & (F.col("_tie") == F.col("_head_tie")))
        .withColumns({"_range": F.col("_before"), "_copy": F.lit(True)})
        .select(ranged.columns)
    )
    order = Window.partitionBy("_range").orderBy("_copy", F.col("doc_id").desc_nulls_last(), F.col("_tie").desc())
    follower = F.lead(F.struct(*columns)).over(order)
    return ranged.union(copies).withColumn(to, follower).where(~F.col("_copy")).drop("_range", "_tie", "_copy")

"""Benchmark decontamination over a positional inverted index of the training words.

Benchmark texts are cut into windows of consecutive words. Each window is
looked up from its rarest word in the corpus: the index stores that word's
postings (document and position) with the words around each position, so the
offset-adjusted lists of the window's other words are intersected in place
instead of shuffling the long lists of common words. What is left are exact
phrase matches.

Passages with words inserted, moved or changed are found by proximity: the words
of a window stand close by in any order, and one of a full window may be missing.
For that, windows are also posted under their second rarest word, as the rarest
may be the one that was changed.

Texts are lower-cased in A-Z; words are runs of letters a-z, digits and
characters beyond ASCII. Null texts have no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.lake import checkpointed, new_run_folder

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW = 10  # words
REACH = 2 * WINDOW  # words on both sides of a posting that count as close by
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _small(table: DataFrame) -> DataFrame:
    """Broadcast a table that a count proves small; leave a larger one to a shuffled join."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The distinct windows of each item: ``item_id`` and ``window``. A shorter item is one window."""
    item = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (WINDOW - 1)))
    return item.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, WINDOW))).alias("window")).distinct()


def document_words(docs: DataFrame) -> DataFrame:
    """The forward side of the index: each distinct text once, as words, written to the shared work folder."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    staged = keyed.withColumn("n_words", F.size("words").cast("long"))
    return checkpointed(staged, new_run_folder(docs.sparkSession, "document-words"))


def anchored(windows: DataFrame, corpus: DataFrame, near: bool = False) -> DataFrame:
    """Each window under its rarest word: ``word`` and the list ``windows`` of item, offset, words and ``rarest``.

    Windows with a word that the corpus lacks can't occur and are left out. With
    ``near``, full windows also stand under their second rarest word (``rarest`` is
    false), and may lack one word.
    """
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = (
        corpus.select(F.explode("words").alias("word")).join(_small(vocabulary), "word").groupBy("word").count()
    )
    placed = windows.select("item_id", "window", F.explode(F.array_distinct("window")).alias("word"))
    n_anchors = F.when(F.size("window") == WINDOW, 2 if near else 1).otherwise(1)
    by_count = F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word")))
    anchors = (
        placed.join(counts, "word", "left")
        .groupBy("item_id", "window")
        .agg(by_count.alias("by_count"))
        .select("item_id", "window", F.posexplode(F.slice("by_count", F.lit(1), n_anchors)).alias("rank", "anchor"))
        .where("anchor.count > 0")
    )
    offset = (F.array_position("window", F.col("anchor.word")) - 1).cast("int")
    return anchors.groupBy(F.col("anchor.word").alias("word")).agg(
        F.collect_list(
            F.struct("item_id", offset.alias("offset"), "window", (F.col("rank") == 0).alias("rarest"))
        ).alias("windows")
    )


def postings(corpus: DataFrame, anchors: DataFrame, reach: int) -> DataFrame:
    """The index entries of the anchor words: document, position (from 1) and the words within ``reach``."""
    at = corpus.select("doc_id", "text_key", "words", F.posexplode("words").alias("p", "word"))
    begin = F.greatest(F.lit(1), F.col("p") + 1 - reach)
    return at.join(_small(anchors), "word").select(
        "doc_id",
        "text_key",
        (F.col("p") + 1).alias("position"),
        begin.alias("begin"),
        F.slice("words", begin, F.col("p") + 1 - begin + 1 + reach).alias("around"),
        "windows",
    )


def stored_postings(corpus: DataFrame, windows: DataFrame, near: bool = False) -> DataFrame:
    """The postings that the windows need, written to the shared work folder."""
    spark = corpus.sparkSession
    anchors = checkpointed(anchored(windows, corpus, near), new_run_folder(spark, "anchors"))
    return checkpointed(postings(corpus, anchors, REACH if near else WINDOW), new_run_folder(spark, "postings"))


def phrase_matches() -> Column:
    """Of a posting: exact occurrences of its windows, as a list of item, first and last word."""
    first = lambda w: F.col("position") - w["offset"]
    inside = lambda w: w["rarest"] & (first(w) >= F.col("begin"))
    same = lambda w: F.slice("around", F.greatest(F.lit(1), first(w) - F.col("begin") + 1), F.size(w["window"])) == w["window"]
    return F.transform(
        F.filter("windows", lambda w: inside(w) & same(w)),
        lambda w: F.struct(
            w["item_id"].alias("item_id"), first(w).alias("first"), (first(w) + F.size(w["window"]) - 1).alias("last")
        ),
    )


def proximity_matches() -> Column:
    """Of a posting: items with a window whose words all stand close by, in any order; a full window may lack one."""
    missing = lambda w: F.size(F.array_except(w["window"], F.col("around")))
    close = F.filter("windows", lambda w: missing(w) <= (F.size(w["window"]) == WINDOW).cast("int"))
    return F.array_distinct(F.transform(close, lambda w: w["item_id"]))


def contamination(docs: DataFrame, benchmark: DataFrame, near: bool = False) -> DataFrame:
    """One row per document: its words, those inside any occurring window, and the items found.

    Columns: ``doc_id``, ``text_key`` (hash of the text), ``n_words``, ``n_hit``, ``items`` (sorted as text).
    With ``near`` also ``near_items``: those found by proximity, exact passages among them.
    """
    corpus = document_words(docs)
    found = stored_postings(corpus, benchmark_windows(benchmark), near).select(
        "doc_id",
        "text_key",
        phrase_matches().alias("matches"),
        *([proximity_matches().alias("near")] if near else []),
    )
    matches = found.where((F.size("matches") > 0) | (F.size("near") > 0) if near else F.size("matches") > 0)
    covered = F.flatten(F.transform("matches", lambda m: F.sequence(m["first"], m["last"])))
    listed = lambda sets: F.array_sort(F.array_distinct(F.transform(F.flatten(sets), lambda i: i.cast("string"))))
    columns = ["items", "near_items"] if near else ["items"]
    per_document = (
        matches.withColumns({"hit": F.array_distinct(covered), "items": F.col("matches.item_id")})
        .withColumnsRenamed({"near": "near_items"})
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("hit").alias("hit"), *(F.collect_set(c).alias(c) for c in columns))
        .select(
            F.col("doc_id").alias("_id"),
            F.col("text_key").alias("_key"),
            F.size(F.array_distinct(F.flatten("hit"))).cast("long").alias("n_hit"),
            *(listed(F.col(c)).alias(c) for c in columns),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return corpus.select("doc_id", "text_key", "n_words").join(per_document, same, "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        *(F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in columns),
    )

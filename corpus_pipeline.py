"""From raw documents to training tokens: five stages, each over what the one before kept.

Toxic documents, all but one of near-duplicate documents and documents with
benchmark passages go; secrets in the rest are blotted out; what is left is
encoded. Each stage returns the columns of ``documents``; the last adds the
token ids. Columns that a stage doesn't know pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.lake import checkpointed, new_run_folder
from seriesmill.llm import bpe_chunks, decontamination, near_dedup, queries, secret_scan, toxicity


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _matching(docs: DataFrame, decided: DataFrame, how: str) -> DataFrame:
    """Documents that a table of doc_id and text_key names (left_semi), or the others (left_anti)."""
    named = decided.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = docs["doc_id"].eqNullSafe(named["_id"]) & (F.xxhash64(docs["text"]) == named["_key"])
    return docs.join(named, same, how)


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score below the toxicity limit."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    score = toxicity.toxicity_score(queries.toxicity_model(docs, labels))
    return docs.where(score("text") < queries.TOXIC_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least doc_id, and all texts without words."""
    worded = near_dedup.has_words(F.col("text"))
    found = near_dedup.near_duplicates(docs, width=5, least_percent=80).where("root is not null")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))  # null ids come last
    one = found.groupBy("root").agg(first.alias("one")).select("one.*")
    key = _unused(docs, "key")
    kept = _matching(docs.where(worded), one, "left_semi").withColumn(key, F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", key]).drop(key).union(docs.where(~worded))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = decontamination.contamination(docs, benchmark).where("n_hit > 0")
    return _matching(docs, found, "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew."""
    text = F.col("text")
    known, every = _unused(docs, "known"), _unused(docs, "every")
    spans = docs.withColumn(known, secret_scan.known_secrets(text))
    spans = spans.withColumn(every, F.array_sort(F.concat(known, secret_scan.random_strings(text, F.col(known)))))
    clean = spans.withColumn("text", secret_scan.redacted(text, F.col(every))).drop(known, every)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def with_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with their token ids (little-endian unsigned 32-bit) and the text decoded from them.

    The new columns are ``token_ids`` and ``decoded``, with an underscore in front where documents have such a column.
    """
    bpe = _unused(docs, "bpe")
    coded = docs.withColumn(bpe, bpe_chunks.bpe(queries.tokenizer_json())("text"))
    return coded.withColumns({_unused(docs, name): F.col(f"{bpe}.{name}") for name in ("token_ids", "decoded")}).drop(bpe)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", with_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables), new_run_folder(spark, name.replace(" ", "-")))
    return docs

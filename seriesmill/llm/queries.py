"""The operators applied to a folder of tables; each query takes (spark, tables) and returns one row per document.

Which rows a model may learn from is fixed by the remainder of crc32(doc_id),
so that held-out rows can measure it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm import (
    bpe_chunks,
    decontamination,
    importance,
    interpolated_lm,
    language_id,
    licences,
    multiset_hash,
    near_dedup,
    pii,
    secret_scan,
    simhash,
    toxicity,
    whitening,
)

TOXIC_FROM = 0.7
TOXICITY_SAMPLE = 5000  # labelled texts
LANGUAGE_SAMPLE = 500  # texts of each language
WHITENED_COMPONENTS = 8


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _remainder(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def _held_out(modulus: int, remainder: int) -> Column:
    return F.coalesce(_remainder(modulus) == remainder, F.lit(False)).alias("held_out")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def tokenizer_json() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from labels outside the held-out third."""
    return toxicity.train(toxicity.labelled_sample(docs, labels, _remainder(3) != 1, TOXICITY_SAMPLE))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic each document is, from 0 to 1."""
    docs = _table(spark, tables, "documents")
    score = toxicity.toxicity_score(toxicity_model(docs, _table(spark, tables, "labels")))
    scored = docs.select("doc_id", _held_out(3, 1), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document."""
    docs = _table(spark, tables, "documents")
    model = language_id.train(language_id.labelled_sample(docs, _remainder(5) != 0, LANGUAGE_SAMPLE))
    found = docs.select("doc_id", _held_out(5, 0), language_id.language(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def bpe_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = _table(spark, tables, "documents")
    coded = docs.select("doc_id", bpe_chunks.bpe(tokenizer_json())("text").alias("bpe"))
    return coded.select(
        "doc_id",
        (F.octet_length("bpe.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("bpe.token_ids", 256).alias("ids_sha256"),
        _sha256(F.col("bpe.decoded")).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of known forms in each document, and all secrets found."""
    docs = _table(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = docs.withColumn("known", secret_scan.known_secrets(F.col("text")))
    spans = known.withColumn("random", secret_scan.random_strings(F.col("text"), F.col("known")))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        _sha256(secret_scan.as_text(F.col("known"))).alias("base_sha256"),
        secret_scan.as_text(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item, and items whose words stand close together."""
    docs, benchmark = _table(spark, tables, "documents"), _table(spark, tables, "benchmark")
    found = decontamination.contamination(docs, benchmark, near=True)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.concat_ws(",", "items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.concat_ws(",", "near_items").alias("near_items"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each document and of an edited text, whose last third comes from the next document."""
    docs = _table(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = docs.withColumn("lanes", multiset_hash.fingerprint(F.col("text")))
    paired = multiset_hash.with_next(marked, ["text", "lanes"], "next").withColumn("n_chars", F.char_length("text"))
    replaced = F.floor(F.col("n_chars") / 3).cast("int")
    kept = F.col("text").substr(F.lit(1), F.col("n_chars") - replaced)
    edited = paired.withColumn("edited", F.concat(kept, F.col("next.text").substr(F.lit(1), replaced)))
    edited = edited.withColumn("edited_lanes", multiset_hash.fingerprint(F.col("edited")))
    return edited.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        _sha256(F.col("edited")).alias("edited_sha256"),
        multiset_hash.as_text(F.col("lanes")).alias("fingerprint"),
        multiset_hash.as_text(F.col("edited_lanes")).alias("edited_fingerprint"),
        multiset_hash.likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
        multiset_hash.likeness(F.col("lanes"), F.col("next.lanes")).alias("near_next"),
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have 85 % or more in common."""
    found = near_dedup.near_duplicates(_table(spark, tables, "documents"), width=3, least_percent=85)
    return found.drop("text_key", "root")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that each document states, and where."""
    found = _table(spark, tables, "documents").select("doc_id", licences.licences(F.col("text")).alias("found"))
    place = lambda x: F.concat_ws(":", x["licence"], x["start"].cast("string"), x["end"].cast("string"))
    return found.select(
        "doc_id",
        F.size("found").cast("long").alias("n_statements"),
        F.concat_ws(",", F.array_sort(F.array_distinct("found.licence"))).alias("licences"),
        F.concat_ws(",", F.transform("found", place)).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of fixed forms in each document, and all that was found."""
    docs = _table(spark, tables, "documents")
    found = docs.select("doc_id", pii.personal_data(pii.train())("text").alias("f")).select("doc_id", "f.*")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, pii.KINDS),
        _sha256(secret_scan.as_text(F.col("known"))).alias("base_sha256"),
        secret_scan.as_text(F.array_sort(F.concat("known", "free"))).alias("spans"),
    )


def document_log_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document's text is under a word model of the corpus."""
    docs = _table(spark, tables, "documents")
    found = interpolated_lm.log_probabilities(docs, _remainder(5) != 1)
    return found.select("doc_id", _held_out(5, 1), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first whitened components of each embedding, one row for each component."""
    rows = whitening.gridded(_table(spark, tables, "embeddings").select("vec_id", "embedding"), "embedding")
    model = whitening.fit(rows.select("embedding"))
    error = whitening.identity_error(rows.select("embedding"), model, WHITENED_COMPONENTS)
    found = rows.select("vec_id", whitening.whiten(model, WHITENED_COMPONENTS)("embedding").alias("w"))
    explained = F.array(*map(F.lit, model.explained(WHITENED_COMPONENTS))).cast("array<double>")
    each = found.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def fingerprint_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"))
    return found.select("doc_id", simhash.as_hex(F.col("mark")).alias("fingerprint"), "component_id")


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble those of the benchmark."""
    return importance.resampled(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))

"""Corpus jobs ``(spark, folder) -> DataFrame`` over ``<folder>/documents.parquet``.

They apply the operators with production settings to all documents and report digests instead of long
values, so that runs can be compared cheaply.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotbreak.llm import contamination, licenses, minhash, mixing, pieces, pseudonyms, quality, repeats, secrets, simhash
from slotbreak.llm import token_counts as counts

MODEL = "piece_bpe_32k.model"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(path: str | None) -> str:
    """The given model file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(documents(spark, folder), shingle_words=4, max_distance=4)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Each license notice found, with its place."""
    return licenses.find_licenses(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context limit."""
    out = counts.token_counts(documents(spark, folder), tokenizer(model_path))
    return out.withColumn("over_limit", F.col("n_tokens") > limit)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from each document."""
    return mixing.mix_sources(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "source")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets by kind in each document, and where they are."""
    found = secrets.find_secrets(documents(spark, folder))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(joined(known), 256).alias("base_sha256"), joined("spans").alias("spans"),
                        count("random"))


def encoded_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    out = pieces.encode_documents(documents(spark, folder), tokenizer(model_path))
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, with estimated likeness."""
    return minhash.compare_with_edits(documents(spark, folder))


def pseudonymized_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Each document with pseudonyms in place of personal data.

    The secret key is given or read from the environment variable PSEUDONYM_KEY. Without either a new one is made
    and forgotten: equal values are then linked within this run only, and nobody can undo the pseudonyms.
    """
    return pseudonyms.pseudonymized(documents(spark, folder), key or os.environ.get("PSEUDONYM_KEY") or token_hex(32))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because an earlier passage has them, and the digest of the rest."""
    return repeats.remove_repeats(documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    out = quality.quality_verdicts(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return out.select("doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines", "measures.n_repeat_words", "base_failed", "kept")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that benchmark items have too, and a digest of the items found."""
    found = contamination.benchmark_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))

"""From raw documents to token ids: filter, remove near duplicates, mask secrets, mix sources, encode.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored as Parquet and read again
as the documents of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotbreak.llm import mixing, pieces, quality, secrets, simhash
from slotbreak.llm.common import stored
from slotbreak.llm.jobs import tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, whose cut-offs are certified on the labelled documents."""
    return quality.accepted(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id; documents without an id stay."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    named = docs.filter("doc_id IS NOT NULL").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter("doc_id IS NULL")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secrets.redacted(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, wholly or in part; those it doesn't take go."""
    times = F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_times")
    taken = mixing.mix_sources(docs).filter("taken > 0").groupBy(F.col("doc_id").alias("_taken_id")).agg(times)
    copies = docs.join(taken, F.expr("doc_id <=> _taken_id")).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times")))
    return copies.select(*[F.col(f"`{c}`") for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return pieces.encode_documents(docs, tokenizer(None)).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_of_each_group), ("secrets", mask_secrets),
          ("source mix", mix), ("token ids", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

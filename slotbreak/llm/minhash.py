"""Compact document fingerprints whose agreement estimates the likeness of texts."""

from __future__ import annotations

import hashlib
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.llm.common import map_batches, mixed, text_of, word_hashes, window_hashes

BINS, BITS, WORDS = 512, 4, 5
EMPTY = np.uint64(2 ** 64 - 1)


@lru_cache(maxsize=64)
def _probes(step: int) -> np.ndarray:
    """The bins that each bin asks at 64 successive attempts: a fixed random function of bin and attempt."""
    attempts = np.arange(step * 64, step * 64 + 64, dtype=np.uint64)
    return (mixed(attempts[:, None] * np.uint64(BINS) + np.arange(BINS, dtype=np.uint64) + np.uint64(1)) % np.uint64(BINS)).astype(np.int64)


def sketch(text: bytes) -> np.ndarray:
    """Low-order bits of the least hash in each bin; every word shingle is hashed once.

    An empty bin copies the first filled bin along its own random sequence of bins. Texts of fewer than
    five words are one shingle; a text without words gives zeros.
    """
    words = word_hashes(text.split())
    if not len(words):
        return np.zeros(BINS, np.uint8)
    hashes = window_hashes(words, min(WORDS, len(words)))
    bins = np.full(BINS, EMPTY)
    np.minimum.at(bins, (hashes >> np.uint64(55)).astype(np.int64), hashes)
    filled, open_bins, step = bins != EMPTY, np.flatnonzero(bins == EMPTY), 0
    while len(open_bins):
        asked = _probes(step)[:, open_bins]
        hits = filled[asked]
        first = hits.argmax(axis=0)
        found = hits[first, np.arange(len(open_bins))]
        bins[open_bins[found]] = bins[asked[first[found], np.flatnonzero(found)]]
        open_bins, step = open_bins[~found], step + 1
    # The bin takes part, so that copies of one value in many bins don't agree by one chance.
    return (mixed(bins ^ mixed(np.arange(BINS, dtype=np.uint64))) & np.uint64(2 ** BITS - 1)).astype(np.uint8)


def packed(values: np.ndarray) -> str:
    """A sketch as hexadecimal digits, one for each bin."""
    return (values[0::2] << 4 | values[1::2]).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles: agreement beyond what equal low-order bits give by chance."""
    chance = 2.0 ** -BITS
    return float(max(0.0, ((a == b).mean() - chance) / (1 - chance)))


def _compared(batches):
    """Rows sorted by part and id, in each part first the row before it; the next document is the row before."""
    last = (None, None, None)
    for batch in batches:
        out = []
        for part, context, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            own = sketch(text.encode())
            if not context:
                before, following = (last[1], last[2]) if last[0] == part else (text, own)
                n = len(text)
                edited = text[:n - n // 3] + before[:n // 3]
                other = sketch(edited.encode()) if n // 3 else own
                out.append((doc_id, n, hashlib.sha256(edited.encode()).hexdigest(), packed(own), packed(other), likeness(own, other), likeness(own, following)))
            last = part, text, own
        kinds = [batch.schema.field(2).type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.record_batch([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)],
                              ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and estimate how alike they are.

    The edited text has its last third replaced by the start of the next document in descending order of
    doc_id; after the last comes the first. Documents are dealt out by ranges of doc_id, and each range also
    gets the document before it, so texts move once. Null texts count as empty. Rows without a doc_id come
    last; rows with equal doc_id follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.select(F.col("doc_id").cast("double").alias("d")).approxQuantile("d", [i / n_parts for i in range(1, n_parts)], 0.1 / n_parts)))
    edges = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<double>")
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(edges, lambda b: b <= F.col("doc_id"))) + 1)
    last = {r.part: r.last for r in docs.select("doc_id", part.alias("part")).groupBy("part").agg(F.max("doc_id").alias("last")).collect()}
    order = sorted(last)
    # The row before a range is the last of the range before it; the first range follows the last one.
    follows = {last[order[i - 1]]: order[i] for i in range(len(order))}
    targets = spark.createDataFrame([(k, v) for k, v in follows.items()], f"last {docs.schema['doc_id'].dataType.simpleString()}, target int")
    before = texts.join(F.broadcast(targets), F.expr("doc_id <=> last")).select(F.col("target").alias("part"), F.lit(True).alias("context"), "doc_id", "text")
    rows = texts.select(part.alias("part"), F.lit(False).alias("context"), "doc_id", "text").union(before)
    dealt = rows.repartitionById(n_parts + 1, "part").sortWithinPartitions("part", F.desc("context"), "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(dealt, _compared, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")

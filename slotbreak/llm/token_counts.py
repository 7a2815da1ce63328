"""Token counts of documents without their token ids."""

from __future__ import annotations

from collections import Counter
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.llm.common import map_batches, stored, text_of, text_slices
from slotbreak.llm.pieces import model_of, pre_tokens, read_model

#: Bytes of text whose documents share a list of distinct pre-tokens.
CHUNK_BYTES = 16 << 20
#: Frequencies above this take several entries, so that one has 8 bits for it and 24 for the place of the pre-token.
MOST = 255


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values)


def _packed(places: np.ndarray, times: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each place with its frequency in one number, and the document of each."""
    entries = -(-times // MOST)
    last = np.cumsum(entries) - 1
    counts = np.full(int(entries.sum()), MOST, np.uint32)
    counts[last] = times - MOST * (entries - 1)
    return (np.repeat(places, entries).astype(np.uint32) << np.uint32(8) | counts).view(np.int32), np.repeat(doc, entries)


def _sampled(batches):
    for batch in text_slices(batches):
        counts = Counter(w for t in batch.column(1).to_pylist() for w in pre_tokens(t))
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def common_words(texts: DataFrame, most: int, sample_rows: int) -> list[str]:
    """The most frequent pre-tokens of a sample of (doc_id, text) rows: ``most`` at most, which occur twice and have up to 64 bytes."""
    share = min(1.0, sample_rows / max(1, texts.count()))
    counts = map_batches(texts if share == 1 else texts.sample(False, share, 11), _sampled, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counts.where((F.col("n") > 1) & (F.octet_length("word") <= 64)).orderBy(F.desc("n"), "word").limit(most).collect()]


def _frequencies(common, batches):
    """One row per chunk: its distinct rare pre-tokens and, for each document, which of them it has how often.

    The pieces of common ones are added up at once.
    """
    known = common.value
    for number, batch in enumerate(text_slices(batches, CHUNK_BYTES)):
        texts, numbers = batch.column(1).to_pylist(), {}
        counts, n_common = [], []
        for tokens in map(pre_tokens, texts):
            found = list(map(known.get, tokens))
            counts.append(Counter(t for t, n in zip(tokens, found) if n is None) if None in found else {})
            n_common.append(sum(filter(None, found)))
        places = np.fromiter((numbers.setdefault(w, len(numbers)) for w in chain.from_iterable(counts)), np.int64)
        times = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int64)
        packed, doc = _packed(places, times, np.repeat(np.arange(len(texts)), [len(c) for c in counts]))
        docs = pa.StructArray.from_arrays([batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(n_common, pa.int64()),
                                           _lists(np.bincount(doc, minlength=len(texts)), pa.array(packed))], ["doc_id", "n_bytes", "n_common", "entries"])
        yield pa.record_batch([pa.array([TaskContext.get().partitionId() << 20 | number], pa.int64()), _lists([len(numbers)], pa.array(list(numbers), pa.string())),
                               _lists([len(texts)], docs)], ["chunk", "words", "docs"])


def _counted(model, batches):
    """Replace words, which come in order, by their number of pieces; each distinct one is encoded once."""
    last = None, 0
    for batch in batches:
        words = batch.column(2).to_pylist()
        fresh = [w for w in dict.fromkeys(words) if w != last[0]]
        pieces = dict([last]) | dict(zip(fresh, (len(x) // 4 for x in model_of(model.value).encode_words(fresh))))
        last = words[-1], pieces[words[-1]]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array([pieces[w] for w in words], pa.int32())], ["chunk", "place", "pieces"])


def piece_counts(listed: DataFrame, model) -> DataFrame:
    """(chunk, place, pieces) for the pre-tokens of ``listed`` (chunk long, place int, word), with a broadcast model."""
    dealt = listed.select("chunk", "place", "word").repartition("word").sortWithinPartitions("word")
    return map_batches(dealt, partial(_counted, model), "chunk long, place int, pieces int")


def token_counts(docs: DataFrame, model_path: str, most_common: int = 100_000, sample_rows: int = 20_000) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text).

    Each distinct pre-token is encoded once. Those that are common in a sample are counted first and sent to all tasks,
    6 MB at most. The frequencies of all others are stored by chunks of documents, each with a list of its distinct
    pre-tokens; the lists are brought together by word, counted and joined back to the frequencies. A document has the sum
    of frequency times pieces. The sample decides which way a word goes, not the result.

    Null texts have no bytes and no tokens; repeated rows come back repeated.
    """
    context, texts = docs.sparkSession.sparkContext, docs.select("doc_id", text_of(docs).alias("text"))
    model, words = context.broadcast(read_model(model_path)), common_words(texts, most_common, sample_rows)
    common = context.broadcast(dict(zip(words, (len(x) // 4 for x in model_of(model.value).encode_words(words)))) if words else {})
    of_doc = f"doc_id:{docs.schema['doc_id'].dataType.simpleString()},n_bytes:long,n_common:long,entries:array<int>"
    chunks = stored(map_batches(texts, partial(_frequencies, common), f"chunk long, words array<string>, docs array<struct<{of_doc}>>"), "frequencies", "zstd")
    pieces = piece_counts(chunks.select("chunk", F.posexplode("words").alias("place", "word")), model)
    # Place and pieces in one number, which sorts by place.
    by_chunk = pieces.groupBy("chunk").agg(F.sort_array(F.collect_list(F.shiftleft(F.col("place").cast("long"), 32) + F.col("pieces"))).alias("pieces"))
    priced = lambda total, x: total + F.get("pieces", F.shiftrightunsigned(x, 8)).bitwiseAND((1 << 32) - 1) * x.bitwiseAND(MOST)
    tokens = F.transform("docs", lambda d: F.struct(d["doc_id"].alias("doc_id"), d["n_bytes"].alias("n_bytes"),
                                                    F.aggregate(d["entries"], d["n_common"], priced).alias("n_tokens")))
    return chunks.select("chunk", "docs").join(by_chunk, "chunk", "left").select(F.inline(tokens))

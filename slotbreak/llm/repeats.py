"""Removal of word passages that already occur earlier in the corpus."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.llm.common import text_of, window_hashes, word_hashes
from slotbreak.session import ship_package

#: Bytes of text to a chunk and to a bucket of hashes, on average. A task holds a few of either.
CHUNK_BYTES, BUCKET_BYTES = 4 << 20, 12 << 20
LOW = np.uint64(32)


class Chunk:
    """The documents of one chunk in order, with the hashes of their words one after another."""

    def __init__(self, table: pa.Table):
        ids, texts = table.column("doc_id").to_pylist(), table.column("text").to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, texts[i]))
        self.ids = [ids[i] for i in order]
        self.words = [texts[i].split() for i in order]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.hashes = np.concatenate([np.empty(0, np.uint64), *map(word_hashes, self.words)])
        self.doc = np.repeat(np.arange(len(order)), self.lengths)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and place of each run of ``width`` words within one document."""
        hashes = window_hashes(self.hashes, width)
        places = np.flatnonzero(self.doc[:len(hashes)] == self.doc[width - 1:]) if len(hashes) else np.empty(0, np.int64)
        return hashes[places], places


def _planes(values: np.ndarray) -> bytes:
    """Sorted 32-bit values byte plane by byte plane, which compresses well."""
    return np.ascontiguousarray(values.astype(">u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _values(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(">u4").ravel().astype(np.uint64)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> LOW) % np.uint64(buckets)


def _blocks(block, buckets, key, table):
    """For each bucket: the hashes of all rolling windows, of the reference blocks, and those found twice in the chunk."""
    hashes, places = (chunk := Chunk(table)).windows(block)
    values, first, counts = np.unique((_bucket(hashes, buckets) << LOW) | (hashes & np.uint64(2 ** 32 - 1)), return_index=True, return_counts=True)
    aligned = (places - chunk.starts[chunk.doc[places]]) % block == 0
    references = np.isin(values, ((_bucket(hashes, buckets) << LOW) | (hashes & np.uint64(2 ** 32 - 1)))[aligned])
    edges = np.searchsorted(values >> LOW, np.arange(buckets + 1, dtype=np.uint64))
    rows = [(b, _planes(values[i:j]), np.packbits(references[i:j]).tobytes(), np.packbits(counts[i:j] > 1).tobytes())
            for b, (i, j) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if j > i]
    return pa.table({"chunk": pa.array([key[0].as_py()] * len(rows), pa.int64()), "bucket": pa.array([r[0] for r in rows], pa.int64()),
                     **{n: pa.array([r[i] for r in rows], pa.binary()) for i, n in ((1, "probes"), (2, "references"), (3, "twice"))}})


def _hits(table):
    """Probes that meet a reference block which has another occurrence."""
    chunks, probes = table.column("chunk").to_pylist(), [_values(x) for x in table.column("probes").to_pylist()]
    flags = [[np.unpackbits(np.frombuffer(x, np.uint8), count=len(p)).astype(bool) for x, p in zip(table.column(n).to_pylist(), probes)] for n in ("references", "twice")]
    everything = np.concatenate(probes)
    order = np.argsort(everything, kind="stable")
    ordered = everything[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    counts = np.diff(np.append(starts, len(ordered)))
    reference = np.logical_or.reduceat(np.concatenate(flags[0])[order], starts)
    repeated = np.logical_or.reduceat(np.concatenate(flags[1])[order], starts) | (counts > 1)
    hit = np.empty(len(everything), bool)
    hit[order] = np.repeat(reference & repeated, counts)
    parts = np.split(hit, np.cumsum([len(p) for p in probes])[:-1])
    bucket = table.column("bucket")[0].as_py()
    out = [(c, _planes(p[h])) for c, p, h in zip(chunks, probes, parts) if h.any()]
    return pa.table({"chunk": pa.array([r[0] for r in out], pa.int64()), "bucket": pa.array([bucket] * len(out), pa.int64()), "hits": pa.array([r[1] for r in out], pa.binary())})


def _extended(block, window, buckets, docs, hits):
    """Windows around the hits, each distinct one once at its first place in the chunk, with the documents they start in."""
    chunk = Chunk(docs)
    hashes, places = chunk.windows(block)
    found = [np.uint64(b << 32) | _values(x) for b, x in zip(hits.column("bucket").to_pylist(), hits.column("hits").to_pylist())]
    marked = np.zeros(len(chunk.hashes) + 1, np.int64)
    marked[places + 1] = np.isin((_bucket(hashes, buckets) << LOW) | (hashes & np.uint64(2 ** 32 - 1)), np.concatenate([np.empty(0, np.uint64), *found]))
    marked = np.cumsum(marked)
    hashes, places = chunk.windows(window)
    near = marked[places + window - block + 1] > marked[places]
    values, first = np.unique(hashes[near], return_index=True)
    first = np.sort(first)
    hashes, places = hashes[near][first], places[near][first]
    order = np.argsort(_bucket(hashes, buckets), kind="stable")
    hashes, places = hashes[order], places[order]
    edges = np.searchsorted(_bucket(hashes, buckets), np.arange(buckets + 1, dtype=np.uint64)).tolist()
    rows = []
    for b, (i, j) in enumerate(zip(edges[:-1], edges[1:])):
        if j > i:
            doc, counts = np.unique(chunk.doc[places[i:j]], return_counts=True)
            rows.append((b, hashes[i:j].tobytes(), [chunk.ids[d] for d in doc], counts.tolist()))
    key = docs.column("chunk")[0].as_py() if len(docs) else None
    return pa.table({"chunk": pa.array([key] * len(rows), pa.int64()), "bucket": pa.array([r[0] for r in rows], pa.int64()), "windows": pa.array([r[1] for r in rows], pa.binary()),
                     "ids": pa.array([r[2] for r in rows], pa.list_(pa.int64())), "counts": pa.array([r[3] for r in rows], pa.list_(pa.int32()))})


def _later(table):
    """Of each chunk, the windows that start in an earlier document of another chunk."""
    hashes = [np.frombuffer(x, np.uint64) for x in table.column("windows").to_pylist()]
    ids = [np.repeat(np.array([-2 ** 63 if i is None else i for i in d], np.int64), n) for d, n in zip(table.column("ids").to_pylist(), table.column("counts").to_pylist())]
    everything, starts_in = np.concatenate(hashes), np.concatenate(ids)
    order = np.lexsort((starts_in, everything))
    later = np.empty(len(everything), bool)
    later[order] = np.append(False, everything[order][1:] == everything[order][:-1])
    parts = np.split(later, np.cumsum([len(h) for h in hashes])[:-1])
    out = [(c, h[x].tobytes()) for c, h, x in zip(table.column("chunk").to_pylist(), hashes, parts) if x.any()]
    return pa.table({"chunk": pa.array([r[0] for r in out], pa.int64()), "later": pa.array([r[1] for r in out], pa.binary())})


def _kept(window, id_type, docs, later):
    """Each document without the words that repeated windows cover."""
    chunk = Chunk(docs)
    hashes, places = chunk.windows(window)
    repeated = np.ones(len(hashes), bool)
    repeated[np.unique(hashes, return_index=True)[1]] = False
    repeated |= np.isin(hashes, np.concatenate([np.empty(0, np.uint64), *[np.frombuffer(x, np.uint64) for x in later.column("later").to_pylist()]]))
    change = np.zeros(len(chunk.hashes) + 1, np.int64)
    np.add.at(change, places[repeated], 1)
    np.add.at(change, places[repeated] + window, -1)
    keep = np.cumsum(change)[:-1] == 0
    rows = []
    for i, words in enumerate(chunk.words):
        own = keep[chunk.starts[i]:chunk.starts[i] + len(words)]
        text = b" ".join(words if own.all() else [words[k] for k in np.flatnonzero(own)])
        rows.append((len(words), int(len(words) - own.sum()), text))
    return pa.table({"doc_id": pa.array(chunk.ids, id_type), "n_words": pa.array([r[0] for r in rows], pa.int64()),
                     "n_removed": pa.array([r[1] for r in rows], pa.int64()), "kept": pa.array([r[2].decode("utf-8", "replace") for r in rows], pa.string())})


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return (doc_id, n_words, n_removed, kept) for every row of ``docs`` (integer doc_id, text).

    A word goes if it lies in a window of ``window`` consecutive words that also starts earlier: in a
    document with a smaller id, or earlier in the same one. ``kept`` has the other words, joined by a space.

    Every window of that length contains a whole block of half its length that starts at a multiple of
    this length. Such reference blocks are indexed by their hashes and probed with every rolling window of
    the corpus. Around each hit on a block that occurs again, the windows are compared by their full
    64-bit hashes, which extends the hits to the longest exact repeats. Documents are dealt to chunks of
    a few megabytes by a hash of doc_id; a chunk sends each distinct hash once, so a passage that a third of all documents share
    costs one value per chunk. Texts are shuffled once and read three times.

    Null texts have no words. Rows with the same doc_id count as documents in the order of their texts, and
    a null doc_id comes before all others.
    """
    ship_package(docs.sparkSession)
    block, n_bytes = window // 2, docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, n_bytes // CHUNK_BYTES)
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // BUCKET_BYTES)
    texts = docs.select("doc_id", text_of(docs).cast("binary").alias("text"), F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"))
    by_chunk = texts.groupBy("chunk")
    id_name = docs.schema["doc_id"].dataType.simpleString()
    id_type = {"int": pa.int32(), "bigint": pa.int64()}[id_name]

    def blocks(key, table):
        return _blocks(block, buckets, key, table)

    def extended(docs_of_chunk, hits_of_chunk):
        return _extended(block, window, buckets, docs_of_chunk, hits_of_chunk)

    def kept(docs_of_chunk, later_of_chunk):
        return _kept(window, id_type, docs_of_chunk, later_of_chunk)

    probes = by_chunk.applyInArrow(blocks, "chunk long, bucket long, probes binary, references binary, twice binary")
    hits = probes.groupBy("bucket").applyInArrow(_hits, "chunk long, bucket long, hits binary")
    around = by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(extended, "chunk long, bucket long, windows binary, ids array<long>, counts array<int>")
    later = around.groupBy("bucket").applyInArrow(_later, "chunk long, later binary")
    return by_chunk.cogroup(later.groupBy("chunk")).applyInArrow(kept, f"doc_id {id_name}, n_words long, n_removed long, kept string")

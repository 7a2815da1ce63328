"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.llm.common import map_batches, stored, text_of, text_slices
from slotbreak.llm.components import connected_components

BYTES = 8
#: Fingerprints to a block of a long posting list.
LIST_BLOCK = 4096
#: Which bits a byte value sets, highest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, width: int) -> int:
    """The 64-bit SimHash of the text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:max(1, len(words) - width + 1)].tolist()
    ends = ends[min(width, len(words)) - 1:].tolist()
    ones = np.zeros((BYTES, 8), np.int64)
    for i in range(0, len(starts), 1 << 16):
        part = map(joined.__getitem__, map(slice, starts[i:i + (1 << 16)], ends[i:i + (1 << 16)]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(42)), np.uint64)
        places = hashes.astype(">u8").view(np.uint8).reshape(-1, BYTES) + np.arange(0, 256 * BYTES, 256)
        ones += np.bincount(places.ravel(), minlength=256 * BYTES).reshape(BYTES, 256) @ BITS
    return int.from_bytes(np.packbits(ones.ravel() * 2 > len(starts)).tobytes(), "big", signed=True)


def _fingerprint_batches(width, batches):
    for batch in text_slices(batches):
        values = [fingerprint(t, width) for t in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) of every row; null texts count as empty."""
    return map_batches(docs.select("doc_id", text_of(docs).cast("binary").alias("text")),
                       partial(_fingerprint_batches, shingle_words), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def posting_keys(max_distance: int) -> list[tuple[int, ...]]:
    """Byte positions whose joint values index the fingerprints.

    Fingerprints within the distance share at least ``8 - max_distance`` positional bytes. The lists of
    single bytes would hold a 256th of all fingerprints each, so their intersections over up to three
    positions are indexed; every set of that many shared positions contains one of the combinations.
    With four or more shared bytes, 20 of the 56 triples do: positions in three parts, a triple within
    one part or two of a part and one of the next.
    """
    shared = BYTES - max_distance
    if not 0 < shared <= BYTES:
        raise ValueError("max_distance must be between 0 and 7")
    if shared < 4:
        return list(combinations(range(BYTES), shared))
    part = [0, 0, 0, 1, 1, 1, 2, 2]
    wanted = {(i, i, i) for i in range(3)} | {tuple(sorted((i, i, (i + 1) % 3))) for i in range(3)}
    return [c for c in combinations(range(BYTES), 3) if tuple(part[i] for i in c) in wanted]


def _linked_postings(max_distance, batches):
    """Links within posting lists (rows sorted by key); a link that closes a circle of earlier links is left out."""
    parent: dict[int, int] = {}

    def root(x):
        while (p := parent.get(x, x)) != x:
            parent[x] = x = parent.get(p, p)
        return x

    def links(keys, fps):
        out, shared = [], np.arange(len(keys))
        for step in range(1, len(keys)):
            shared = shared[:np.searchsorted(shared, len(keys) - step)]
            shared = shared[keys[shared] == keys[shared + step]]
            if not len(shared):
                break
            differ = fps[shared] ^ fps[shared + step]
            # Tally the bytes in which the two agree, keep pairs with the guaranteed number, then verify the bits.
            tally = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = (tally >= BYTES - max_distance) & (np.bitwise_count(differ) <= max_distance)
            for a, b in zip(fps[shared[near]].view(np.int64).tolist(), fps[shared[near] + step].view(np.int64).tolist()):
                if (x := root(a)) != (y := root(b)):
                    parent[max(x, y)] = min(x, y)
                    out.append((a, b))
        return pa.record_batch([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], ["a", "b"])

    keys, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        fps = np.concatenate([fps, batch.column(1).to_numpy().view(np.uint64)])
        whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        yield links(keys[:whole], fps[:whole])
        keys, fps = keys[whole:], fps[whole:]
    yield links(keys, fps)


def _dealt(postings: DataFrame, block: int) -> DataFrame:
    """Cut posting lists beyond ``block`` fingerprints into blocks; each pair of blocks becomes a list of its own.

    No task then compares more than about two blocks at a time, and every pair of the long list is in one of them.
    """
    n_blocks = F.ceil(F.col("count") / F.lit(block)).cast("long").alias("blocks")
    long_lists = stored(postings.groupBy("key").count().filter(F.col("count") > block).select("key", n_blocks), "long-lists")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("own"))
    pairs = F.transform(others, lambda b: F.least(b, "own") * F.col("blocks") + F.greatest(b, "own"))
    # The key of a whole list fills the lower 32 bits.
    keys = F.when(F.col("blocks").isNull(), F.array("key")).otherwise(F.transform(pairs, lambda p: F.col("key") + F.shiftleft(p, 32)))
    return postings.join(long_lists, "key", "left").withColumn("own", own).select(F.explode(keys).alias("key"), "fp")


def linked_fingerprints(fps: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fps.fp`` within the distance, not every pair."""
    places = posting_keys(max_distance)
    byte = [F.shiftrightunsigned("fp", 8 * i).bitwiseAND(F.lit(255)) for i in range(BYTES)]
    keys = [sum((byte[i] * F.lit(256 ** k) for k, i in enumerate(c)), F.lit(n << 24).cast("long")) for n, c in enumerate(places)]
    postings = fps.select("fp").distinct().select(F.explode(F.array(*keys)).alias("key"), "fp")
    return map_batches(_dealt(postings, LIST_BLOCK).repartition("key").sortWithinPartitions("key"), partial(_linked_postings, max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable over links of at most ``max_distance`` differing
    bits. Equal fingerprints are one node, so copies cost one row before anything is shuffled by key.
    Null and wordless texts have fingerprint zero and link like any other; repeated rows come back
    repeated; a null doc_id stays null and never names a component that has another id.
    """
    fps = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = fps.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(linked_fingerprints(fps, max_distance)).withColumnRenamed("node", "fp")
    named = nodes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = named.join(least, "root").select("fp", "component_id")
    return fps.join(names, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

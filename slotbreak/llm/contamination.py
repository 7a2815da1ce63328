"""Passages of benchmark items in documents, so that models aren't tested on what they were trained on."""

from __future__ import annotations

import pickle
import re
from functools import lru_cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.llm.common import map_batches, stored, text_of, text_slices

#: Bytes of item windows in one automaton (about 100 MB of memory), 16 added for each. So few windows hold
#: fewer distinct words than there are characters to stand for them.
AUTOMATON_BYTES = 7_000_000
#: A word: digits, letters and everything beyond ASCII. On bytes, upper case becomes lower and the rest spaces.
WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")
NORMALISED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def normalised_words(text: str) -> list[bytes]:
    """The words of a text with A-Z in lower case."""
    return text.encode().translate(NORMALISED).split()


def _windows(width, batches):
    """Each run of ``width`` words of an item, or all of its words if there are fewer."""
    for batch in text_slices(batches):
        ids, windows = [], []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = normalised_words(text)
            found = {b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} - {b""}
            ids += [item] * len(found)
            windows += found
        yield pa.record_batch([pa.array(ids, batch.schema.field(0).type), pa.array(windows, pa.binary())], ["item_id", "window"])


@lru_cache(maxsize=1)
def _automaton(data: bytes) -> tuple[dict[bytes, str], ahocorasick.Automaton | None]:
    """The automaton of pickled (window, item ids) pairs, over texts whose words are replaced by one character each."""
    letters: dict[bytes, str] = {}
    automaton = ahocorasick.Automaton()
    for window, items in pickle.loads(data):
        words = window.split(b" ")
        for w in words:
            letters.setdefault(w, chr(len(letters) + 1 + 0x800 * (len(letters) + 1 >= 0xD800)))
        automaton.add_word("".join(map(letters.__getitem__, words)), (len(words), items))
    automaton.make_automaton()
    return letters, automaton if letters else None


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges (first, end) without overlaps."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _places(text: str, ranges: list[tuple[int, int]]) -> list[dict]:
    """Where ranges of words lie in the original text."""
    spans = np.fromiter(chain.from_iterable(m.span() for m in WORD.finditer(text)), np.int64).reshape(-1, 2)
    return [{"start": int(spans[first, 0]), "end": int(spans[end - 1, 1])} for first, end in ranges]


def _scanned(patterns, last, batches):
    """Add the hits of one automaton; with the last one, texts go and the places are looked up."""
    letters, automaton = _automaton(patterns.value)
    for batch in text_slices(batches):
        texts, columns = batch.column("text").to_pylist(), {"n_words": [], "ranges": [], "item_ids": [], "passages": []}
        for text, ranges, items in zip(texts, batch.column("ranges").to_pylist(), batch.column("item_ids").to_pylist()):
            words = normalised_words(text)
            hits = list(automaton.iter("".join([letters.get(w, "\0") for w in words]))) if automaton and words else []
            ranges = [(r["first"], r["end"]) for r in ranges]
            if hits:
                ranges = _joined(ranges + list({(end + 1 - n, end + 1) for end, (n, _) in hits}))
                items = sorted({i for _, (_, found) in hits for i in found}.union(items))
            columns["n_words"].append(len(words))
            columns["ranges"].append([{"first": a, "end": b} for a, b in ranges])
            columns["item_ids"].append(items)
            columns["passages"].append(_places(text, ranges) if last and ranges else [])
        texts = pa.nulls(len(texts), pa.string()) if last else batch.column("text")
        yield pa.record_batch([batch.column("doc_id"), texts, *[pa.array(v, batch.schema.field(k).type) for k, v in columns.items()]],
                              ["doc_id", "text", *columns])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, passages) for every row of ``docs`` (doc_id, text).

    Texts and items (item_id, text) are compared by their words: runs of digits, letters and characters beyond
    ASCII, with A-Z in lower case. A document word is hit if it lies in ``window`` consecutive words that an item
    has too, or in all words of a shorter item. ``item_ids`` are the items found, in order; ``passages`` are the
    places (start, end) of the words hit, in characters of the original text.

    All windows of the items make up one automaton, which reads each text once. Items of more than
    ``automaton_bytes`` are dealt to several automata, which read the texts one after another.

    Null and empty texts have no words, and such items are never found; the words of an item without an id are
    hit, but it isn't listed. Rows of one item_id are one item; repeated documents come back repeated.
    """
    windows = stored(map_batches(benchmark.select("item_id", text_of(benchmark).alias("text")), partial(_windows, window),
                                 f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, window binary").distinct(), "benchmark-windows")
    blocks = int(windows.agg(F.sum(F.octet_length("window") + 16)).first()[0] or 0) // automaton_bytes + 1
    item_type = windows.schema["item_id"].dataType.simpleString()
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, ranges array<struct<first:long,end:long>>, "
              f"item_ids array<{item_type}>, passages array<struct<start:long,end:long>>")
    empty = [F.array().cast(kind).alias(name) for name, kind in (("ranges", "array<struct<first:long,end:long>>"), ("item_ids", f"array<{item_type}>"),
                                                                 ("passages", "array<struct<start:long,end:long>>"))]
    rows = docs.select("doc_id", text_of(docs).alias("text"), F.lit(0).cast("long").alias("n_words"), *empty)
    for block in range(blocks):
        part = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).groupBy("window").agg(F.collect_list("item_id"))
        patterns = docs.sparkSession.sparkContext.broadcast(pickle.dumps([(bytes(w), tuple(items)) for w, items in part.collect()]))
        rows = map_batches(rows, partial(_scanned, patterns, block == blocks - 1), schema)
        if block < blocks - 1:
            rows = stored(rows, "passages")
    hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return rows.select("doc_id", "n_words", hit.alias("n_hit"), "item_ids", "passages")

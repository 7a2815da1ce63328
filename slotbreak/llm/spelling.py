"""Spelling variants: words of a corpus that differ by one letter, grouped under the most frequent form."""

from __future__ import annotations

import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.llm.common import map_batches, mixed, stored, text_of, text_slices

#: A word: letters of Western European languages, with A-Z in lower case.
LETTERS = re.compile("[a-zÀ-ÿ]+")


def _counted(batches):
    for batch in text_slices(batches, 16 << 20):
        counts: Counter = Counter()
        for text in batch.column(0).to_pylist():
            counts.update(LETTERS.findall(text.encode().lower().decode()))
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in the texts of ``docs``; null texts have none."""
    return map_batches(docs.select(text_of(docs).alias("text")), _counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letter_parts(words: list[str], parts: int) -> np.ndarray:
    """For each word and part, the sum of the hashes of the word's letters that fall into the part.

    A word is the set of its letters, each with its number among equal letters of the word.
    """
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    order = np.lexsort((points, word))
    points, word = points[order], word[order]
    fresh = np.append(True, (points[1:] != points[:-1]) | (word[1:] != word[:-1]))[:len(points)]
    places = np.arange(len(points))
    number = (places - np.maximum.accumulate(np.where(fresh, places, 0))).astype(np.uint64)
    sums = np.zeros((len(words), parts), np.uint64)
    np.add.at(sums, (word, ((points + number) % np.uint64(parts)).astype(np.int64)), mixed(points << np.uint64(32) | number))
    return sums


def _signatures(parts, batches):
    """(word, n, key, longer): each word once for every two parts left out, either end and either place in a pair.

    Of a pair, the longer word (or both, if equal) has its own length in the key, the shorter one more. Without the
    letter that differs, one half of both words is the same, so it is part of the key too.
    """
    for batch in batches:
        for piece in (batch.slice(start, 20_000) for start in range(0, batch.num_rows, 20_000)):
            words, keys = piece.column(0).to_pylist(), []
            sums = _letter_parts(words, parts)
            rest = [mixed(sums.sum(axis=1) - sums[:, i] - sums[:, j] + np.uint64(i * parts + j)) for i in range(parts) for j in range(i)]
            for longest in ([len(w) for w in words], [len(w) + 1 for w in words]):
                starts = [f"{m}>{w[:(m - 1) // 2]}" for m, w in zip(longest, words)]
                ends = [f"{m}<{w[len(w) - (m - 1) // 2:]}" for m, w in zip(longest, words)]
                keys += [r ^ half for half in (_hashes(starts), _hashes(ends)) for r in rest]
            times, longer = len(keys), np.arange(len(keys)) < len(keys) // 2
            yield pa.record_batch([pa.concat_arrays([piece.column(0)] * times), pa.concat_arrays([piece.column(1)] * times),
                                   pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(longer, len(words)))], ["word", "n", "key", "longer"])


def _hashes(texts: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))


def near_words(words: DataFrame, parts: int = 4) -> DataFrame:
    """(word, n, other, other_n) for all pairs of ``words`` (word, n) one letter apart, in both directions.

    One letter more, less or replaced changes the set of a word's letters in two elements at most. The elements
    are dealt to ``parts`` parts, so two such words agree in all but two parts. Words that share such a signature
    are joined and their edit distance is computed. More parts give fewer, more selective candidates per signature.
    """
    keys = map_batches(words.select("word", F.col("n").cast("long")), partial(_signatures, parts), "word string, n long, key long, longer boolean")
    other = keys.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("longer").alias("as_long"))
    # Spark sizes the signatures like the words they come from and would send all of them to every task.
    pairs = keys.filter("longer").join(other.hint("merge"), "key").filter("(NOT as_long OR word < other) AND levenshtein(word, other, 1) = 1")
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    return pairs.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("back")).selectExpr(
        "if(back, other, word) AS word", "if(back, other_n, n) AS n", "if(back, word, other) AS other", "if(back, n, other_n) AS other_n")


def _ends(steps: DataFrame) -> DataFrame:
    """Follow (word, root) links to their ends, twice as far each time."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.select("word", "root").join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not steps.filter("moved").limit(1).count():
            return steps.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2, parts: int = 4) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for every word of the texts that is long and frequent enough.

    Of the ``n_near`` words one letter apart, the most frequent is the word's ``form`` if it occurs at least
    ``ratio`` times as often (of equally frequent ones, the first in code-point order). ``root`` is where the
    forms lead to in the end, the word itself if it has none. Null and empty texts have no words.
    """
    words = stored(word_counts(docs).filter((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    best = near_words(words, parts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("m"), "other")).alias("best"))
    known = F.col("n") * ratio <= -F.col("best.m")
    forms = stored(words.join(best.hint("merge"), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                           F.when(known, F.col("best.other")).alias("form"), F.when(known, -F.col("best.m")).alias("form_n")), "forms")
    roots = _ends(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

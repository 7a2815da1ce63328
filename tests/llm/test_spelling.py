"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from slotbreak.llm.spelling import near_words, spelling_variants


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in words if one_apart(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: x if x and words[x] >= 2 * words[w] else None for w, x in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("parts", [2, 4, 7])
def test_variants_equal_a_comparison_of_all_pairs(spark, parts):
    rng = random.Random(parts)
    stems = ["".join(rng.choices("abcÉéßz", k=rng.randint(4, 9))) for _ in range(40)]
    words = []
    for stem in stems:
        for _ in range(12):
            i = rng.randrange(len(stem))
            stem = rng.choice([stem[:i] + stem[i + 1:] or "b", stem[:i] + rng.choice("abé") + stem[i:], stem[:i] + rng.choice("abé") + stem[i + 1:], stem])
            words += [stem] * rng.choice([1, 3, 4, 9, 40])
    words += ["abcde"] * 3 + ["abcdef"] * 6 + ["abcdefg"] * 12 + ["abcdefgh"] * 24 + ["abcdefghi"] * 48 + ["abcdefghij"] * 96 + ["anbcd", "ABCDE"]
    rng.shuffle(words)
    texts = [", ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "12 34", "aaaaa " * 20_000]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    assert {tuple(r) for r in spelling_variants(docs, parts=parts).collect()} == variants(texts)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("ab",)], "text string")).collect() == []


def test_signatures_are_not_sent_to_every_task(spark, tmp_path):
    spark.createDataFrame([("horse", 9), ("hose", 4)], "word string, n long").write.parquet(str(tmp_path / "words"))
    pairs = near_words(spark.read.parquet(str(tmp_path / "words")))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in pairs.collect()} == {("horse", 9, "hose", 4), ("hose", 4, "horse", 9)}

"""Benchmark passages against a plain search, on texts made up here."""

import random
import re

import pytest

from slotbreak.llm.contamination import benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def found(text, items, width=10):
    """(number of words, places of the words hit, items found) by comparing every window with every item."""
    spans = [m.span() for m in WORD.finditer(text or "")]
    words, hit, seen = [lower(text[a:b]) for a, b in spans], set(), set()
    for item, item_text in items:
        own = [lower(w) for w in WORD.findall(item_text or "")]
        for i in range(max(1, len(own) - width + 1)) if own else ():
            window = own[i:i + width]
            for k in range(len(words) - len(window) + 1):
                if words[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    seen.update({item} - {None})
    return len(words), [spans[k] for k in sorted(hit)], sorted(seen)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abÉß9xyz", k=rng.randint(1, 4))) for _ in range(60)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 40]))) for i in range(30)]
    items += [(3, items[5][1]), (31, "Short one"), (32, None), (33, ""), (34, "?!"), (None, text(15)), (31, "Short one")]
    docs = [text(rng.randint(1, 200)) for _ in range(60)]
    docs += [t[:100] + " " + rng.choice(items)[1].upper() + "; " + t[100:] if i % 2 else t for i, t in enumerate(docs) if items[i % 30][1]][:50]
    docs += ["a short ONE here", "ashort one", "shortone", None, "", "...", "x " * 30_000 + items[8][1], items[35][1], items[35][1]]
    return [(i, t) for i, t in enumerate(docs)], [i for i in items if i[1] is None or len(i[1]) != 1]


@pytest.mark.parametrize("automaton_bytes", [7_000_000, 3000])
def test_passages_equal_a_plain_search(spark, tables, automaton_bytes):
    rows, items = tables
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, item_id string, n_words int").repartition(3)
    benchmark = spark.createDataFrame([(t, i, 5) for i, t in items], "text string, item_id long, doc_id int")
    got = {r.doc_id: r for r in benchmark_passages(docs, benchmark, automaton_bytes=automaton_bytes).collect()}
    assert len(got) == len(rows)
    for d, text in rows:
        n_words, places, seen = found(text, items)
        assert (got[d].n_words, got[d].n_hit, got[d].item_ids) == (n_words, len(places), seen)
        covered = [p for p in [m.span() for m in WORD.finditer(text or "")] if any(r.start <= p[0] and p[1] <= r.end for r in got[d].passages)]
        assert covered == places


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert [tuple(r) for r in benchmark_passages(docs, items.limit(0)).collect()] == [(1, 2, 0, [], [])]
    assert benchmark_passages(docs.limit(0), items).collect() == []

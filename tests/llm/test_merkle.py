"""Merkle proofs against a plain tree, for trees of many sizes."""

import hashlib

import pytest
from pyspark.sql import functions as F

from slotbreak.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root of the nodes, and for each the digests beside it, level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for m in members[i]:
                    paths[m].append(("".join(nodes[k] for k in run if k < i), "".join(nodes[k] for k in run if k > i)))
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 3, "": 1, "a": 8, "b": 9, "de": 64, "en": 4200, "é": 65, "z": 513, **{f"l{i:02}": 2 for i in range(12)}}
    out = [(lang, 7919 * i % 10_007, f"text {i}") for lang, n in sizes.items() for i in range(n)]
    return out + [("a", None, None), ("b", 0, "text 0"), ("b", 0, "text 0")]


def test_proofs_equal_those_of_a_plain_tree(spark, rows):
    columns = [F.col("doc_id"), F.col("text")]
    docs = spark.createDataFrame(rows, "lang string, doc_id long, text string").repartition(7).withColumn("leaf", merkle.row_digest(columns)).withColumn("tree", F.lit(1))
    got = merkle.proofs(docs, "lang", "doc_id", "leaf").withColumns({"folded": merkle.folded(F.col("leaf"), F.col("path")), "wrong": merkle.folded(F.md5("leaf"), F.col("path")),
                                                                     "proof": merkle.proof_digest(F.col("path"))}).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_lang = {}
    for lang, doc_id, text in rows:
        by_lang.setdefault(lang, []).append((doc_id is not None, doc_id or 0, sha(field(doc_id) + field(text)), doc_id))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([leaf for _, _, leaf, _ in sorted(by_lang[lang], key=lambda r: r[:3])]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    want = []
    for lang, up in zip(langs, above):
        subroot, paths = trees[lang]
        for (_, _, leaf, doc_id), path in zip(sorted(by_lang[lang], key=lambda r: r[:3]), paths):
            want.append((lang or "", doc_id or -1, leaf, subroot, root, path + up))
    assert sorted((r.lang or "", r.doc_id or -1, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got) == sorted(want)
    assert all(r.folded == r.root != r.wrong for r in got)
    assert {r.proof for r in got} == {sha("".join(a + b for a, b in w[5])) for w in want}


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "en", "x")], "doc_id long, lang string, leaf string")
    assert [tuple(r) for r in merkle.proofs(docs, "lang", "doc_id", "leaf").collect()] == [(1, "en", "x", "x", "x", [])]
    assert merkle.proofs(docs.limit(0), "lang", "doc_id", "leaf").collect() == []

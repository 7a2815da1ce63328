"""License texts and headers, and where exactly notices lie."""

from slotbreak.llm import licenses


def found(spark, texts):
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return sorted((r.doc_id, r.first_word, r.end_word, r.license, r.containment) for r in rows)


def test_standard_texts_of_common_licenses(spark):
    got = found(spark, [f"some words before it {text} and some after" for _, text in licenses.TEXTS])
    assert [(d, name) for d, _, _, name, _ in got] == [(i, name) for i, (name, _) in enumerate(licenses.TEXTS)]


def test_notices_are_reported_whole_wherever_they_start(spark):
    notice = licenses.NOTICES["GPL-3.0"]
    n = len(notice.split())
    texts = [" ".join([*[f"w{i}" for i in range(before)], notice, notice, "end"]) for before in range(40)]
    assert found(spark, texts) == [(i, at, at + n, "GPL-3.0", 1.0) for i in range(40) for at in (i, i + n)]


def test_notices_in_comments_of_source_code(spark):
    lines = [licenses.TEXTS[0][1].split("\n"), licenses._GNU.format("", "3").split("\n")]
    texts = ["\n".join(["int x = 1;", *[mark + line for line in text], "int y = 2;"]) for text in lines for mark in ("# ", " * ", "// ", "-- ", "")]
    got = found(spark, texts)
    assert [(d, name, share) for d, _, _, name, share in got] == [(i, ("MIT", "GPL-3.0-or-later")[i // 5], 1.0) for i in range(10)]
    for doc, first, end, _, _ in got:
        words = texts[doc].split()
        assert words[first] in ("Permission", "This") and words[end - 1] in ("conditions:", "details.")

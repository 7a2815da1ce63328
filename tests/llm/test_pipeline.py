"""The whole way from documents to token ids, on documents made up here."""

import os
import random
from collections import Counter

import corpus_pipeline
import sentencepiece

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_decisions_of_every_stage_take_effect(spark, tmp_path):
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefghio", k=rng.randint(2, 8))) for _ in range(n))
    texts = {i: words(80) for i in range(1, 31)}
    texts |= {40: texts[7], 41: texts[7], 42: "too short", 43: None, 44: words(60) + " password = abcdef123456 " + words(20)}  # a made-up password
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in texts], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    # One source takes one and a half times its words: every document once, some twice.
    times = Counter(r.doc_id for r in rows)
    assert set(times) == {*range(1, 31), 44} and set(times.values()) == {1, 2}
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in rows:
        if r.doc_id == 44:
            assert "[secret]" in library.decode(r.ids) and "abcdef123456" not in library.decode(r.ids)
        else:
            assert r.ids == library.encode(texts[r.doc_id])

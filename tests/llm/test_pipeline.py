"""The pipeline keeps clean documents and its decisions take effect. All texts and secrets are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    pick = random.Random(8)
    word = lambda: "".join(pick.choices(["an", "er", "the", "ing", "ou"], k=pick.randint(1, 4)))
    rows = [[i, " ".join(word() for _ in range(60)), "en", f"s{i % 3}", 0] for i in range(90)]
    rows[3][1] += " password=abcdefabcdef0123456789"
    rows += [[100 + i, rows[7][1], "en", "s0", 0] for i in range(5)] + [[200, "漢字仮名交文試験" * 9, None, None, 0], [201, None, "en", "s1", None]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(seen["language"]) == {*range(90), *range(100, 105)}
    assert set(seen["near copies"]) == set(range(90))
    assert seen["secrets"][3].endswith(" [SECRET]") and seen["secrets"][4] == rows[4][1]
    assert "ids" in docs.columns and docs.filter("n_tokens = 0").count() == 0


def test_documents_without_labels_stay(spark, tmp_path):
    rows = [(1, "an ordinary text", None), (2, "漢字", None), (3, "123 - 456", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()} == {1, 2}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

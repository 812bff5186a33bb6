import os

import pytest

import corpus_pipeline
from tests.llm.documents import ODD_TEXTS, frame, words


def test_every_stage_decides_and_keeps_the_columns(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder")
    item = words(500, 20)
    texts = {i: words(i, 80) for i in range(30)} | {
        40: "1234 !!",
        41: words(3, 80) + " end",
        42: f"{words(42, 40)} {item}",
        43: f"{words(43, 60)} joe@mail.example.com",  # a made-up address
    }
    folder = str(tmp_path)
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    frame(spark, texts, lang="aa").select(columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert name == "encoding" or docs.columns == columns
        if name == "personal_data":
            row = docs.where("doc_id = 43").first()
            assert row.text.endswith(" [EMAIL]") and row.n_chars == len(row.text)
    kept = set(range(30))
    assert left == [kept | {41, 42, 43}, kept | {42, 43}, kept | {43}, kept | {43}, kept | {43}]
    assert docs.where("NOT restorable OR n_tokens = 0").count() == 0


def test_documents_without_language_labels_stay(spark, tmp_path):
    docs = frame(spark, {1: "ka lo", 2: "12 !", 3: "漢字", 4: None})
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_stages_with_odd_rows(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder")
    folder = str(tmp_path)
    spark.createDataFrame([(1, "the end"), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [*ODD_TEXTS.items(), (None, words(1, 30)), (110, words(2, 30)), (110, words(2, 30)), (111, f"{words(3, 30)} the end"), (112, "The end!")]
    for docs, kept in ((frame(spark, []), []), (frame(spark, rows, lang="aa"), [None, 110, 110, 111])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            before, docs = docs, stage(spark, docs, folder)
            assert docs.columns == before.columns
        found = [r.doc_id for r in docs.collect()]
        assert set(kept) <= set(found) and found.count(110) == kept.count(110) and 112 not in found and 101 not in found
        coded = corpus_pipeline.encode_documents(spark, docs, folder)
        assert coded.count() == len(found)


def test_texts_pass_through_the_stages_once(spark, tmp_path, monkeypatch):
    """A second copy of every text beside the first would double what each task holds."""
    given = []
    for name in ("identify_languages", "benchmark_overlap"):
        operator = getattr(corpus_pipeline, name)
        monkeypatch.setattr(corpus_pipeline, name, lambda docs, *args, operator=operator, **named: given.append(docs.schema) or operator(docs, *args, **named))
    spark.createDataFrame([(1, words(500, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = frame(spark, {1: words(1, 30), 2: words(2, 30)}, lang="aa")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_benchmark_documents):
        assert sorted(stage(spark, docs, str(tmp_path)).collect()) == sorted(docs.collect())
    assert [schema.simpleString().count("text:") for schema in given] == [1, 1]

"""Every stage of the corpus pipeline on small made-up documents, and the whole."""

import pytest

import corpus_pipeline as pipeline
from tests.llm.rows import PASSAGE, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, rest string, word string"


def frame(spark, texts, first=1):
    rows = [(i, text, None if text and "日" in text else "en", "web", len(text or ""), "rest", "word") for i, text in enumerate(texts, first)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(80, 100 + i) for i in range(60)]
    texts += [texts[0], texts[1] + " end", f"{prose(30, 70)} {PASSAGE[:200]} {prose(30, 71)}", "日本語 " * 40, None, "", f"{texts[5][:300]} {prose(60, 72)}"]
    documents = frame(spark, texts).union(spark.createDataFrame([(None, prose(50, 90), "en", "web", 1, "rest", "word")], COLUMNS))
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE[:200]), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(rows):
    return sorted(r["doc_id"] for r in rows.select("doc_id").distinct().collect())


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = pipeline.known_language(spark, docs, folder)
    assert set(range(1, 64)) | {67} == set(ids(known))  # neither other scripts nor rows without letters or id
    assert ids(pipeline.one_of_each(spark, known, folder)) == [*range(1, 61), 63, 67]
    cut = {r["doc_id"]: r for r in pipeline.passages_once(spark, docs.where("doc_id is not null"), folder).collect()}
    assert 61 not in cut and cut[62]["text"] == " end" and cut[62]["n_chars"] == 4 and cut[65]["text"] is None
    assert cut[67]["text"].strip() == prose(60, 72) and cut[3]["text"] == prose(80, 102)
    assert set(ids(docs.where("doc_id is not null"))) - set(ids(pipeline.without_benchmark(spark, docs.where("doc_id is not null"), folder))) == {63}
    for stage in (pipeline.known_language, pipeline.one_of_each, pipeline.passages_once, pipeline.without_benchmark):
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_whole_pipeline(spark, folder):
    rows = pipeline.run(spark, folder)
    assert set(ids(rows)) == {*range(1, 61), 67}
    assert rows.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0

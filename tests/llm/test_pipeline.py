import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from pollengrid.llm.url_filter import filter_urls
from tests.llm.test_operators import edited, sentence

# Names that the operators give to columns of their own.
CLASHING = ["score", "predicted", "n_lines", "n_removed", "component_id", "n_shingles", "similarity", "row", "rest", "removed", "a.b"]


class Judge:
    def probability(self, text):
        return 0.9 if "good" in (text or "") else 0.1


@pytest.fixture(scope="module")
def item():
    return sentence(random.Random(1), 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, item):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, rows):
    """(doc_id, text) rows with further columns, each of which holds the row's number and its own name."""
    docs = spark.createDataFrame([(k, t, n) for n, (k, t) in enumerate(rows)], "doc_id long, text string, n long")
    return docs.select("doc_id", *(F.concat("n", F.lit(c)).alias(c) for c in CLASHING), "text", F.lit(-1).cast("long").alias("n_chars"))


def kept(docs, result):
    """The rows of `result` as (doc_id, text), after a look at their other columns."""
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(r[c] == r["score"].removesuffix("score") + c for r in rows for c in CLASHING)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_quality_stage_drops_what_the_classifier_rejects(spark, folder, monkeypatch):
    monkeypatch.setattr(pipeline, "train_quality", lambda *_: Judge())
    docs = table(spark, [(1, "good"), (1, "good"), (2, "bad"), (3, None), (4, ""), (None, "good too")])
    assert kept(docs, pipeline.drop_low_quality(spark, docs, folder)) == [(1, "good"), (1, "good"), (None, "good too")]


def test_line_stage_drops_repeated_lines_and_emptied_documents(spark, folder):
    rng = random.Random(2)
    first, other = sentence(rng, 20), sentence(rng, 20)
    docs = table(spark, [(1, first), (2, f"{other}\n{first}"), (3, edited(rng, first, 1)), (4, None), (5, ""), (None, first)])
    result = pipeline.drop_repeated_lines(spark, docs, folder)
    assert kept(docs, result) == sorted([(1, first), (2, other), (4, None), (5, ""), (None, first)], key=str)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in result.collect())


def test_copy_stage_keeps_the_first_of_each_group(spark, folder):
    rng = random.Random(3)
    text, other = sentence(rng, 120), sentence(rng, 120)
    docs = table(spark, [(5, text), (3, edited(rng, text, 1)), (9, text), (4, other), (6, None), (7, None), (8, ""), (None, text)])
    assert [k for k, _ in kept(docs, pipeline.drop_near_copies(spark, docs, folder))] == [3, 4, 6, 7, 8, None]


def test_benchmark_stage_drops_documents_with_a_copy(spark, folder, item):
    rng = random.Random(4)
    clean = sentence(rng, 60)
    docs = table(spark, [(1, f"{clean} {item}"), (2, edited(rng, item, 3)), (3, clean), (4, None), (5, "")])
    assert [k for k, _ in kept(docs, pipeline.drop_benchmark_leaks(spark, docs, folder))] == [3, 4, 5]


def test_last_stage_encodes_every_document(spark, folder):
    docs = table(spark, [(1, "some words"), (1, "some words"), (2, None), (3, "")])
    assert sorted((r["doc_id"], r["n_tokens"] > 0) for r in pipeline.encode(spark, docs, folder).collect()) == [(1, True), (1, True), (2, False), (3, False)]


def test_stages_take_empty_tables(spark, folder):
    docs = table(spark, [])
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()


def test_urls_are_allowed_without_labels(spark):
    pages = spark.createDataFrame([(1, "http://shop.test/x"), (2, "http://other.test/")], "page_id long, url string")
    labelled = spark.createDataFrame([], "url string, blocked int")
    got = [tuple(r)[3:] for r in filter_urls(pages, [("block", "shop.test/")], labelled).orderBy("page_id").collect()]
    assert got == [("shop.test/", "block", 0.0), (None, "allow", 0.0)]

"""The corpus pipeline on small made-up documents, stage by stage and whole."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

RND = random.Random(11)
COMMON = ["the", "of", "and", "to", "in", "that", "with", "have"]
NOTICE = "subscribe to the weekly letter and have all news sent to you"


def _article(n=120):
    """Made-up prose: common words between words of its own."""
    words = [RND.choice(COMMON) if i % 3 == 0 else "".join(RND.choices("abcdefghij", k=6)) for i in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of one source: 0-39 are articles below a common notice, 40 and
    41 copy the first, 42 nearly does, 43-46 are no texts worth keeping."""
    articles = [_article() for _ in range(40)]
    near = articles[0].rsplit(" ", 1)[0] + " changed"
    texts = [*(f"{NOTICE}\n{a}" for a in articles), *[f"{NOTICE}\n{articles[0]}"] * 2, f"{NOTICE}\n{near}", None, "", "too short", "buy this now today " * 50]
    rows = [(i, "site", "en", t, None if t is None else len(t)) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        ids.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert ids == [list(range(43)), list(range(43)), list(range(40))]
    assert docs.where(F.col("text").contains(NOTICE)).count() == 0
    assert docs.where(F.length("text") != F.col("n_chars")).count() == 0


def test_whole_run_packs_what_is_kept(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(range(40))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_an_empty_corpus_stays_empty(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, docs, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)

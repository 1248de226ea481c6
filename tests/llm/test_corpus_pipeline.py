"""The corpus pipeline over small tables, stage by stage."""

from __future__ import annotations

import posixpath
import random

import pyarrow as pa
import pytest

from cohortspark.session import BATCH_BYTES, BATCH_BYTES_CONF

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_keeps_the_columns(spark, data_root):
    folder = posixpath.join(data_root, "odd")
    docs = spark.read.parquet(posixpath.join(folder, "documents.parquet"))
    columns, texts, counts = docs.columns, docs.select("text").distinct().count(), [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        counts.append(docs.count())
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
    start, known, exact, near, mixed, encoded = counts
    assert start * 0.9 < known <= start
    assert exact <= texts and near < exact < known
    assert near < mixed == encoded


def test_whole_run(spark, sf0001):
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == ["doc_id", "ids"] and result.count() > 100


def test_no_documents(spark, sf0001):
    docs = spark.read.parquet(posixpath.join(sf0001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


# Made-up documents: ids are missing or shared, and some texts are empty or copied.
TEXT = "the patient came back after two weeks and the count of cells was lower than before in every sample"
OTHER = "a river runs through the old town where people sell bread and fruit on the market every morning"
SCHEMA = "doc_id long, text string, lang string"


def texts_after(spark, stage, rows):
    return sorted(r.text for r in stage(spark, spark.createDataFrame([(*r, "en") for r in rows], SCHEMA), "").collect())


def test_only_the_rejected_text_goes(spark):
    rows = [(None, ""), (None, TEXT), (7, OTHER), (7, "")]
    assert texts_after(spark, corpus_pipeline.keep_known_languages, rows) == sorted([TEXT, OTHER])
    rows = [(None, TEXT), (1, TEXT), (None, OTHER)]
    assert texts_after(spark, corpus_pipeline.drop_exact_copies, rows) == sorted([TEXT, OTHER])


def test_texts_in_several_languages_stay_and_noise_goes(spark, data_root):
    documents = spark.read.parquet(posixpath.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    plain = documents.where("length(text) between 3000 and 9000")
    texts = {r.lang: " ".join(r.text.split()[:200]) for r in plain.orderBy("doc_id").collect()}
    noise = "".join(random.Random(1).choice("bcdfghjkqvwxz ") for _ in range(3000))
    rows = [(-1, " ".join(texts[lang] for lang in sorted(texts)[:3]), None), (-2, noise, None)]
    kept = corpus_pipeline.keep_known_languages(spark, documents.unionByName(spark.createDataFrame(rows, documents.schema)), "")
    assert [r.doc_id for r in kept.where("doc_id < 0").collect()] == [-1]


def test_one_row_stays_of_a_table_loaded_twice(spark):
    rows = [(1, TEXT), (None, OTHER), (None, OTHER.upper())] * 2
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert [t.lower() for t in texts_after(spark, stage, rows)] == sorted([TEXT, OTHER])
    near = [(None, TEXT), (None, TEXT + " again"), (5, OTHER), (5, TEXT + " now")]
    assert len(texts_after(spark, corpus_pipeline.drop_near_copies, near)) == 2


def batch_sizes(rows):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    return [r.size for r in rows.mapInArrow(sizes, "size long").collect()]


@pytest.mark.parametrize("stage", ["keep_known_languages", "drop_near_copies", "encode_texts"])
def test_long_texts_reach_python_in_small_batches(spark, stage):
    docs = spark.createDataFrame([(1, TEXT, "en"), (2, OTHER, "en")], SCHEMA)
    long_texts = spark.range(0, 2000, 1, 1).selectExpr("id", "repeat('abcdefgh ', 1000) AS text")
    before = spark.conf.get(BATCH_BYTES_CONF, None)
    try:
        spark.conf.unset(BATCH_BYTES_CONF)
        getattr(corpus_pipeline, stage)(spark, docs, "")
        sizes = batch_sizes(long_texts)
        assert sum(sizes) > 18_000_000 and max(sizes) < 1.1 * BATCH_BYTES
        spark.conf.set(BATCH_BYTES_CONF, "1000000")
        getattr(corpus_pipeline, stage)(spark, docs, "")
        assert max(batch_sizes(long_texts)) < 1_100_000
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES_CONF)
        else:
            spark.conf.set(BATCH_BYTES_CONF, before)

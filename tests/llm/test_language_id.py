"""Languages: accuracy on documents kept from learning, and mixtures with known shares."""

from __future__ import annotations

import posixpath
import zlib

import pytest

from cohortspark.llm.language_id import identify_languages, language_report, learn_languages


def test_held_out_accuracy(spark, data_root):
    documents = spark.read.parquet(posixpath.join(data_root, "sf0.01", "documents.parquet"))
    truth = {r.doc_id: r.lang for r in documents.collect()}
    rows = language_report(documents).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)


def test_shares_of_mixed_documents(spark, data_root):
    documents = spark.read.parquet(posixpath.join(data_root, "sf0.01", "documents.parquet"))
    model = learn_languages(documents)
    # Some documents quote another language; these don't.
    pure = identify_languages(documents, model).where("score > 0.999").select("doc_id")
    plain = documents.where("n_chars between 3000 and 9000").join(pure, "doc_id", "left_semi").orderBy("doc_id").collect()
    texts = {r.lang: " ".join(r.text.split()[:300]) for r in plain}
    rows = [("one", texts["fr"]), ("two", f"{texts['de']} {texts['es']}"), ("most", f"{texts['en']} {texts['en']} {texts['en']} {texts['fr']}")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id string, text string"), model).collect()}
    assert got["one"].lang_pred == "fr" and got["one"].score > 0.8
    assert {lang for lang, share in got["two"].shares.items() if share > 0.1} == {"de", "es"}
    words = {lang: sum(any(c.isalpha() for c in w) for w in text.split()) for lang, text in texts.items()}
    assert got["two"].shares["de"] == pytest.approx(words["de"] / (words["de"] + words["es"]), abs=0.1)
    assert got["most"].lang_pred == "en" and got["most"].score == pytest.approx(1 - words["fr"] / (3 * words["en"] + words["fr"]), abs=0.1)


def test_odd_rows(spark):
    labelled = [(i, "the house and the garden", "en") for i in range(5)] + [(9, "le jardin et la maison", "fr"), (10, None, "fr"), (11, "x", None)]
    model = learn_languages(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    texts = [None, "", "12 34 !?", "the garden", "LE JARDIN", "x" * 100000, "中文", "la " * 50000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "the", None), (3, "the garden", "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = [(r.doc_id, r.lang_pred) for r in identify_languages(documents, model).collect()]
    assert len(got) == len(rows)
    assert {i for i, lang in got if lang == "und"} == {0, 1, 2}
    assert {(3, "en"), (4, "fr"), (7, "fr"), (None, "en")} <= set(got)
    empty = learn_languages(documents.limit(0), lang="score")
    assert {r.lang_pred for r in identify_languages(documents, empty).collect()} == {"und"}
    assert identify_languages(documents.limit(0), model).count() == 0

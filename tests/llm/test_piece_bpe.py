"""Token ids and decoded texts against the reference library."""

from __future__ import annotations

import hashlib
import posixpath

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cohortspark.llm.piece_bpe import PieceBpe, encode_documents, piece_report, read_model

BPE = PieceBpe(read_model())
EXPECTED = SentencePieceProcessor(model_proto=read_model())


def ids_of(text):
    return np.frombuffer(BPE.encode([text])[0], "<i4").tolist()


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.sampled_from("abetn  ▁\n\t12é\x00中🙂<0x41>"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text(text):
    ids = ids_of(text)
    assert ids == EXPECTED.encode(text)
    assert BPE.decode(ids) == EXPECTED.decode(ids)


@settings(max_examples=500, deadline=None)
@given(st.text("aeinrst", max_size=80))
def test_long_words(text):
    assert ids_of(text) == EXPECTED.encode(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 31999)), max_size=12))
def test_any_ids_decode(ids):
    assert BPE.decode(ids) == EXPECTED.decode(ids)


@pytest.mark.parametrize("text", ["", " ", "a" * 30000, "ab" * 20000, " " * 5000 + "x", "\n" * 999, "thble" * 3000, "</s><unk>", "ananas" * 500])
def test_long_runs(text):
    assert ids_of(text) == EXPECTED.encode(text)


def test_all_documents(spark, data_root):
    documents = spark.read.parquet(posixpath.join(data_root, "odd", "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    rows = piece_report(documents, read_model()).collect()
    assert len(rows) == documents.count()
    for row in rows:
        ids = EXPECTED.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(EXPECTED.decode(ids).encode()).hexdigest()


def test_odd_rows(spark):
    rows = [(None, "a", "x"), (1, None, "y"), (1, None, "y"), (2, "", None)]
    got = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), read_model())
    assert sorted((str(r.doc_id), len(r.ids), r.decoded) for r in got.collect()) == [("1", 0, ""), ("1", 0, ""), ("2", 0, ""), ("None", 1, "a")]
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), read_model()).count() == 0

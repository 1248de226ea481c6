"""Token ids against the reference library, and exact round trips."""

from __future__ import annotations

import hashlib
import posixpath

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortspark.llm.byte_bpe import SPLIT, ByteBpe, encode_documents, parse_ranks, read_ranks, token_report
from cohortspark.llm.perfect_hash import PerfectHash

RANKS = parse_ranks(read_ranks())
BPE = ByteBpe(RANKS)
EXPECTED = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=RANKS, special_tokens={})


def ids_of(text):
    return np.frombuffer(BPE.encode([text])[0], "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("ab 's\n\t12é²\xa0\x85\x1cſ中🙂"), st.characters(exclude_categories=["Cs", "Cn"], max_codepoint=0x3100)), max_size=60))
def test_any_text(text):
    assert ids_of(text) == EXPECTED.encode_ordinary(text)
    assert BPE.decode(BPE.encode([text])[0]).decode() == text


@pytest.mark.parametrize("text", ["", "a" * 30000, "ab" * 20000, " " * 5000 + "x", "\n" * 999, "1" * 5000, "thble" * 3000, "<|endoftext|>"])
def test_long_runs(text):
    assert ids_of(text) == EXPECTED.encode_ordinary(text)


def test_all_documents(spark, data_root):
    documents = spark.read.parquet(posixpath.join(data_root, "odd", "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    rows = token_report(documents, read_ranks()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = EXPECTED.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_odd_rows(spark):
    rows = [(None, "a", "x"), (1, None, "y"), (1, None, "y"), (2, "", None)]
    got = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), read_ranks())
    assert sorted((str(r.doc_id), len(r.ids), bytes(r.decoded)) for r in got.collect()) == [("1", 0, b""), ("1", 0, b""), ("2", 0, b""), ("None", 4, b"a")]
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), read_ranks()).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    index = PerfectHash.from_tables(PerfectHash.build(keys).tables())
    assert sorted(index.slots(keys).tolist()) == list(range(5000))
    assert PerfectHash.build(keys[:0]).slots(keys[:3]).tolist() == [-1, -1, -1]

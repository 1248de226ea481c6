"""Training shards: every token once, in permuted order, readable from any slot."""

from __future__ import annotations

import os
import posixpath
from urllib.parse import urlsplit

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cohortspark.llm.byte_bpe import SPLIT, parse_ranks, read_ranks
from cohortspark.llm.training_order import END_OF_TEXT, SEQUENCE_TOKENS, SHARD_SEQUENCES, permute, read_sequences, training_shards


@pytest.mark.parametrize("size", [1, 2, 3, 5, 1000, 4097])
def test_permutation(size):
    places = np.arange(size)
    first, other = permute(places, size, 1), permute(places, size, 2)
    assert sorted(first) == sorted(other) == list(range(size))
    assert size < 100 or (np.mean(first == places) < 0.01 and np.mean(first == other) < 0.01)


def test_all_documents_come_back(spark, data_root):
    documents = spark.read.parquet(posixpath.join(data_root, "odd", "documents.parquet"))
    encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=parse_ranks(read_ranks()), special_tokens={})
    shards = training_shards(documents, read_ranks(), key=3).orderBy("shard").collect()
    total = sum(r.sequences for r in shards)
    assert [r.first_slot for r in shards] == list(range(0, total, SHARD_SEQUENCES))
    tokens = np.frombuffer(b"".join(r.tokens for r in shards), "<u2").reshape(total, SEQUENCE_TOKENS)
    # One input file is one partition here, so undoing the permutation gives the documents in order.
    stream = tokens[permute(np.arange(total), total, 3)].reshape(-1)
    want = [t for r in documents.collect() for t in (*encoding.encode_ordinary(r.text or ""), END_OF_TEXT)]
    assert stream[: len(want)].tolist() == want
    assert set(stream[len(want) :]) <= {END_OF_TEXT}


def test_reading_from_any_slot(spark):
    rows = [(None, f"{i} " * (i % 900)) for i in range(1500)] + [(1, None), (1, ""), (2, "x" * 50000)]
    shards = training_shards(spark.createDataFrame(rows, "doc_id long, text string"), read_ranks()).cache()
    everything = b"".join(r.tokens for r in shards.orderBy("shard").collect())
    part = read_sequences(shards, 500, 530).orderBy("slot").collect()
    assert [r.slot for r in part] == list(range(500, 530))
    assert b"".join(r.tokens for r in part) == everything[500 * 2048 : 530 * 2048]
    assert training_shards(spark.createDataFrame([], "text string"), read_ranks()).count() == 0


def test_stored_shards_are_smaller_than_their_tokens(spark, data_root):
    shards = training_shards(spark.read.parquet(posixpath.join(data_root, "sf0.001", "documents.parquet")), read_ranks())
    stored = sum(os.path.getsize(urlsplit(name).path) for name in shards.inputFiles())
    assert stored < 0.9 * shards.agg(F.sum(F.octet_length("tokens"))).first()[0]

"""Token sequences in training order, as shards of fixed stride.

Documents are encoded and packed end to end into sequences of equal length. A
keyed Feistel permutation gives every sequence its own slot among all of them, so
the order is random, needs no sort key and can be computed for any slot. Slots
are range-partitioned into shards, in which sequence ``n`` begins at byte
``n * stride``: a reader goes through them in order and resumes at any slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.byte_bpe import SPLIT, parse_ranks
from cohortspark.llm.word_hashes import mix
from cohortspark.sources import keep_rows

#: Tokens to a sequence, bytes to a token, and sequences to a shard.
SEQUENCE_TOKENS, TOKEN_BYTES, SHARD_SEQUENCES = 1024, 2, 512
STRIDE = SEQUENCE_TOKENS * TOKEN_BYTES
#: Marks the end of each document and fills up a last sequence; the rank file leaves this id free.
END_OF_TEXT = 50256
FEISTEL_ROUNDS = 4
#: Codec of stored tokens: one with an entropy coder, as token ids seldom repeat in longer stretches.
COMPRESSION = "zstd"


def permute(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of ``0..size-1``, applied to ``places``.

    A Feistel network permutes the next power of four; a result beyond ``size``
    is permuted again until it falls inside.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**63))
    out = places.astype(np.uint64)
    left = np.arange(len(out))
    while len(left):
        high, low = out[left] >> half, out[left] & mask
        for round_key in keys:
            high, low = low, high ^ (mix(low + round_key) & mask)
        out[left] = high << half | low
        left = left[out[left] >= size]
    return out.astype(np.int64)


@lru_cache(maxsize=1)
def worker_encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=parse_ranks(ranks), special_tokens={})


def pack_sequences(documents: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``part, number, tokens``: the documents of each input partition end to end, cut into sequences.

    Every document ends with :data:`END_OF_TEXT`, also an empty one; a NULL text
    counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = worker_encoding(shared.value).encode_ordinary, TaskContext.get().partitionId(), 0
        rest = np.zeros(0, "<u2")

        def rows(tokens: np.ndarray) -> pa.RecordBatch:
            data = tokens.tobytes()
            cut = [data[i : i + STRIDE] for i in range(0, len(data), STRIDE)]
            numbers = pa.array(range(number, number + len(cut)), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([part] * len(cut), pa.int32()), numbers, pa.array(cut, pa.binary())], ["part", "number", "tokens"])

        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                texts = batch.column(0).slice(start, 200).to_pylist()
                rest = np.concatenate([rest, *[np.array([*encode(t), END_OF_TEXT], "<u2") for t in texts]])
                full = len(rest) // SEQUENCE_TOKENS * SEQUENCE_TOKENS
                if full:
                    out = rows(rest[:full])
                    number, rest = number + out.num_rows, rest[full:]
                    yield out
        if len(rest):
            yield rows(np.concatenate([rest, np.full(SEQUENCE_TOKENS - len(rest), END_OF_TEXT, "<u2")]))

    return documents.select(F.coalesce(text, F.lit(""))).mapInArrow(pack, "part int, number long, tokens binary")


def training_shards(documents: DataFrame, ranks: bytes, key: int = 0, text: str = "text") -> DataFrame:
    """``shard, first_slot, sequences, tokens``: all sequences in training order, one row per shard, written once.

    The shards are Parquet files in a new folder of the shared output folder, so
    later reads, also from other sessions, neither encode nor shuffle again. Spark
    commits each task's file once, however often the task is tried.

    ``tokens`` holds the shard's sequences of :data:`SEQUENCE_TOKENS` little-endian
    unsigned 16-bit ids; only the last shard may have fewer than
    :data:`SHARD_SEQUENCES`. No documents give no shards.
    """
    packed = keep_rows(pack_sequences(documents, ranks, text), COMPRESSION)
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per input partition
    parts = packed.groupBy("part").agg(F.count("*").alias("n"))
    before = parts.select("part", F.coalesce(F.sum("n").over(by_part), F.lit(0)).alias("before"))
    total = packed.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permute(batch.column(0).to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots // SHARD_SEQUENCES), pa.array(slots), batch.column(1)], ["shard", "slot", "tokens"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, []

        def row() -> pa.RecordBatch:
            columns = [pa.array([shard]), pa.array([shard * SHARD_SEQUENCES]), pa.array([len(held)]), pa.array([b"".join(held)], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["shard", "first_slot", "sequences", "tokens"])

        for batch in batches:
            for number, tokens in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if number != shard and held:
                    yield row()
                    held = []
                shard = number
                held.append(tokens)
        if held:
            yield row()

    numbered = packed.join(F.broadcast(before), "part").select((F.col("before") + F.col("number")).alias("place"), "tokens")
    placed = numbered.mapInArrow(place, "shard long, slot long, tokens binary")
    ordered = placed.repartitionByRange("shard").sortWithinPartitions("slot")
    return keep_rows(ordered.mapInArrow(join, "shard long, first_slot long, sequences long, tokens binary"), COMPRESSION)


def read_sequences(shards: DataFrame, first: int, stop: int) -> DataFrame:
    """``slot, tokens`` for the slots from ``first`` up to, not including, ``stop``."""
    wanted = shards.where((F.col("first_slot") < stop) & (F.col("first_slot") + F.col("sequences") > first))
    slots = wanted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sequences") - 1)).alias("at"))
    slot = F.col("first_slot") + F.col("at")
    found = slots.select(slot.alias("slot"), F.substring("tokens", (F.col("at") * STRIDE + 1).cast("int"), F.lit(STRIDE)).alias("tokens"))
    return found.where(F.col("slot").between(first, stop - 1))

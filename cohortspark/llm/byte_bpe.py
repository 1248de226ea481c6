"""Byte-level BPE encoding and decoding with a given rank file.

Texts are split into pre-tokens. A minimal perfect hash over the vocabulary
resolves pre-tokens that are tokens themselves; the others are merged pair by
pair, lowest rank first, with a heap over the linked list of their bytes. Each
worker remembers what the pre-tokens it has met became.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.perfect_hash import PerfectHash

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens after which a worker's memory gives way to a new one that takes over what is still in use.
MOST_REMEMBERED = 350_000
#: Documents handed on at a time.
ROWS_AT_A_TIME = 250


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def _narrow_split() -> Callable[[str], list[str]]:
    """:data:`SPLIT` for texts whose characters all lie below U+0100, with the classes written out."""
    narrow = list(map(chr, range(256)))
    letters, numbers = ("".join(c for c in narrow if unicodedata.category(c)[0] == kind) for kind in "LN")
    spaces = "".join(c for c in narrow if regex.match(r"\s", c))
    pattern = SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]").replace(r"\p{L}", f"[{letters}]")
    pattern = pattern.replace(r"\p{N}", f"[{numbers}]").replace(r"\S", f"[^{spaces}]").replace(r"\s", f"[{spaces}]")
    return re.compile(pattern).findall


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = MOST_REMEMBERED):
        self.ranks, self.remembered = ranks, remembered
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        whole = list(ranks)
        keys = self._keys(whole)
        self.index = PerfectHash.build(keys)
        self.slots: list[bytes] = [b""] * len(whole)
        for slot, token in zip(self.index.slots(keys).tolist(), whole, strict=True):
            self.slots[slot] = token
        self.split_narrow, self.split_wide = _narrow_split(), regex.compile(SPLIT).findall
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    @staticmethod
    def _keys(pieces: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(xxhash.xxh3_128_digest(p) for p in pieces), np.uint64).reshape(-1, 2)

    def split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.split_wide(text)
        return self.split_narrow(text)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of ``piece``: the adjacent pair of lowest rank is joined first, the leftmost of equals."""
        find, size = self.ranks.get, len(piece)
        ids = list(map(self.byte_ids.__getitem__, piece))  # of the part that starts at i; -1 once it is joined to another
        after = list(range(1, size + 1))  # where the part that starts at i ends
        before = list(range(-1, size))  # where the part before it starts
        # Rank of what the part at i and the next one make together, or none; the heap may still hold older ranks.
        pairs = [find(piece[i : i + 2], -1) for i in range(size)]
        pairs[-1] = -1
        heap = [rank << 32 | i for i, rank in enumerate(pairs) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            rank, i = divmod(heapq.heappop(heap), 1 << 32)
            if pairs[i] != rank:
                continue
            middle = after[i]
            end = after[i] = after[middle]
            ids[i], ids[middle], pairs[middle] = rank, -1, -1
            before[end] = i
            joined = pairs[i] = find(piece[i : after[end]], -1) if end < size else -1
            if joined >= 0:
                heapq.heappush(heap, joined << 32 | i)
            left = before[i]
            if left >= 0:
                joined = pairs[left] = find(piece[left:end], -1)
                if joined >= 0:
                    heapq.heappush(heap, joined << 32 | left)
        return [i for i in ids if i >= 0]

    def learn(self, pieces: set[str]) -> None:
        """Add pre-tokens to the memory: whole tokens through the perfect hash, the others by merging."""
        if len(self.known) > self.remembered:
            self.earlier, self.known = self.known, {}
        again = pieces & self.earlier.keys()
        self.known.update((text, self.earlier[text]) for text in again)
        texts = list(pieces - again)
        encoded = [text.encode() for text in texts]
        slots, ranks = self.slots, self.ranks
        for text, piece, slot in zip(texts, encoded, self.index.slots(self._keys(encoded)).tolist(), strict=True):
            ids = [ranks[piece]] if slot >= 0 and slots[slot] == piece else self.merge(piece)
            self.known[text] = array("I", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = list(map(self.split, texts))
        different = set().union(*split)
        if new := different.difference(self.known):
            self.learn(different if len(self.known) > self.remembered else new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def worker_bpe(content: bytes, remembered: int) -> ByteBpe:
    """The encoder of this Python worker, kept from task to task."""
    return ByteBpe(parse_ranks(content), remembered)


def encode_documents(
    documents: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text", decode: bool = True, remembered: int = MOST_REMEMBERED
) -> DataFrame:
    """``doc_id, ids, decoded``: every text's token ids (little-endian unsigned 32-bit) and the bytes they decode to.

    One row per input row; a NULL text counts as empty and has no ids. Without
    ``decode``, ``decoded`` is NULL. A worker remembers up to twice as many
    pre-tokens as ``remembered``; fewer take less memory and more time.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(shared.value, remembered)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                ids = bpe.encode(part.column(1).to_pylist())
                decoded = pa.array(map(bpe.decode, ids), pa.binary()) if decode else pa.nulls(len(ids), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "decoded"])

    return rows.mapInArrow(encode, f"doc_id {id_type}, ids binary, decoded binary")


def token_report(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    return encode_documents(documents, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

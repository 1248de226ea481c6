"""SentencePiece BPE encoding and decoding with a given model file.

A text's spaces become word starts. No piece reaches over one, or from a Latin
letter to anything else, so texts are cut there and the words encoded apart. All new words of a batch are merged together: their characters lie
in one flat array, each round finds every word's best pair, merges its occurrences
from the left and compacts the array, until no word has a pair left. Each worker
remembers what the words it has met became.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MODEL_FILE = "piece_bpe_32k.model"
#: Stands for a space within pieces.
WORD_START = "▁"
#: Characters that no piece has are numbered from here on by their code points.
UNKNOWN = 1 << 24
#: Rank of two symbols that don't make a piece.
APART = np.iinfo(np.int32).max
#: Words after which a worker's memory gives way to a new one that takes over what is still in use.
MOST_REMEMBERED = 300_000
#: Documents handed on at a time.
ROWS_AT_A_TIME = 250

LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
split_words = re.compile(f" +[^ {LATIN}]*[{LATIN}]*|[^ {LATIN}]+[{LATIN}]*").findall


def read_model(folder: str | None = None) -> bytes:
    """The model file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class PieceBpe:
    """Encoder and decoder for one BPE model that leaves characters as they are and falls back to bytes."""

    def __init__(self, content: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        kinds, normal = model.SentencePiece, model.normalizer_spec
        if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix or not model.trainer_spec.byte_fallback:
            raise ValueError("only models without normalisation, with a word start before each text and byte fallback, are supported")
        pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if len(pieces) + sum(p.type in (kinds.BYTE, kinds.CONTROL, kinds.UNKNOWN) for p in model.pieces) < len(model.pieces):
            raise ValueError("models with unused or user-defined pieces are not supported")
        if any(re.search(f"[^{WORD_START}]{WORD_START}|[{LATIN}][^{LATIN}]", piece) for piece in pieces):
            raise ValueError("models with pieces of several words are not supported")
        symbols = dict(pieces)
        for character in set().union(*pieces):
            symbols.setdefault(character, UNKNOWN + ord(character))
        self.characters = np.arange(UNKNOWN, UNKNOWN + 0x110000)
        for character in filter(lambda s: len(s) == 1, symbols):
            self.characters[ord(character)] = symbols[character]
        self.characters[ord(" ")] = self.characters[ord(WORD_START)]

        order = {score: rank for rank, score in enumerate(sorted({p.score for p in model.pieces}, reverse=True))}
        pairs = sorted(
            (symbols[piece[:i]] << 32 | symbols[piece[i:]], order[model.pieces[number].score], number)
            for piece, number in pieces.items()
            for i in range(1, len(piece))
            if piece[:i] in symbols and piece[i:] in symbols
        )
        self.keys, self.ranks, self.joined = (np.array(column) for column in zip(*pairs, strict=True))

        self.byte_ids = [0] * 256
        self.tokens = []
        for number, piece in enumerate(model.pieces):
            if piece.type == kinds.BYTE:
                byte = int(piece.piece[1:-1], 16)
                self.byte_ids[byte] = number
                self.tokens.append(bytes([byte]))
            elif piece.type == kinds.NORMAL:
                self.tokens.append(piece.piece.replace(WORD_START, " ").encode())
            else:
                self.tokens.append(model.trainer_spec.unk_surface.encode() if piece.type == kinds.UNKNOWN else b"")
        self.starting = {number for piece, number in pieces.items() if piece[0] == WORD_START}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and number of the piece that each two symbols make together."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], APART), self.joined[at]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """``symbols`` with each word's pairs merged: a pair's piece stands at its start, and -1 where the rest was.

        The best-ranked pair goes first, the leftmost of equals.
        """
        result, place = symbols.copy(), np.arange(len(symbols))

        def pairs_at(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            after = np.minimum(at + 1, len(symbols) - 1)
            rank, piece = self.find(symbols[at], symbols[after])
            return np.where((word[at] == word[after]) & (after > at), rank, APART), piece

        ranks, pieces = pairs_at(place)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            live = best < APART
            if not live.all():
                result[place[~live]] = symbols[~live]
                symbols, word, place, ranks, pieces, best = (a[live] for a in (symbols, word, place, ranks, pieces, best))
                continue
            # Of pairs that overlap, every second one.
            hits = np.flatnonzero(ranks == best)
            first = np.diff(hits, prepend=-2) > 1
            hits = hits[(hits - hits[first][np.cumsum(first) - 1]) % 2 == 0]
            # A merge may make room for a better pair, which goes before the word's further ones.
            new, last = pieces[hits], len(symbols) - 1
            before, after = np.maximum(hits - 1, 0), np.minimum(hits + 2, last)
            left = symbols[before]
            touching = np.flatnonzero(np.diff(hits, prepend=-3) == 2)
            left[touching] = new[touching - 1]
            better = (self.find(left, new)[0] <= best[hits]) & (word[before] == word[hits]) & (hits > 0)
            better |= (self.find(new, symbols[after])[0] <= best[hits]) & (word[after] == word[hits]) & (hits + 2 <= last)
            if better.any():
                seen = np.cumsum(better) - better
                seen -= seen[np.searchsorted(word[hits], word[hits])]
                hits, new = hits[seen == 0], new[seen == 0]

            symbols[hits] = new
            result[place[hits + 1]] = -1
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, word, place, ranks, pieces = (a[keep] for a in (symbols, word, place, ranks, pieces))
            hits -= np.arange(len(hits))
            changed = np.concatenate([hits, np.maximum(hits - 1, 0)])
            ranks[changed], pieces[changed] = pairs_at(changed)
        return result

    def learn(self, new: set[str]) -> None:
        """Add words to the memory."""
        again = new & self.earlier.keys()
        self.known.update((word, self.earlier[word]) for word in again)
        words = list(new - again)
        if not words:
            return
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        merged = self.merge(self.characters[codes], np.repeat(np.arange(len(words)), lengths))
        kept = merged >= 0
        ends = np.cumsum(kept)[np.cumsum(lengths) - 1].tolist()
        ids = merged[kept]
        foreign = np.logical_or.reduceat(ids >= len(self.tokens), [0, *ends[:-1]]).tolist()
        content = ids.astype("<i4").tobytes()
        for word, start, end, spelled in zip(words, [0, *ends], ends, foreign, strict=False):
            self.known[word] = array("i", self.spell(ids[start:end].tolist())).tobytes() if spelled else content[4 * start : 4 * end]

    def spell(self, ids: list[int]) -> Iterator[int]:
        """``ids`` with the bytes of every character that is no piece."""
        for number in ids:
            if number < len(self.tokens):
                yield number
            else:
                yield from (self.byte_ids[b] for b in chr(number - UNKNOWN).encode())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        split = [split_words(" " + text.replace(WORD_START, " ")) if text else [] for text in texts]
        if len(self.known) > MOST_REMEMBERED:
            self.earlier, self.known = self.known, {}
        if new := set().union(*split).difference(self.known):
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, less the word start put before it; each byte that belongs to no character becomes U+FFFD."""
        text = b"".join(map(self.tokens.__getitem__, ids))
        if next((i for i in ids if self.tokens[i]), None) in self.starting:
            text = text[1:]
        try:
            return text.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", text.decode(errors="surrogateescape"))


@lru_cache(maxsize=1)
def worker_bpe(content: bytes) -> PieceBpe:
    """The encoder of this Python worker, kept from task to task."""
    return PieceBpe(content)


def encode_documents(documents: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids, decoded``: every text's token ids, without begin and end, and the text they decode to.

    One row per input row, whatever its id; a NULL text counts as empty and has no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                encoded = bpe.encode(part.column(1).to_pylist())
                ids = np.frombuffer(b"".join(encoded), "<i4")
                ends = np.cumsum([0, *map(len, encoded)]) // 4
                decoded = [bpe.decode(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return rows.mapInArrow(encode, f"doc_id {id_type}, ids array<int>, decoded string")


def piece_report(documents: DataFrame, model: bytes) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    return encode_documents(documents, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

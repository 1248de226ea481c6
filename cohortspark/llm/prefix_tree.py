"""The tree of all conversation beginnings: which conversations share their first turns, and how much text that saves.

Conversations are sorted by their turns, so that those with a common beginning are
neighbours, and each is compared with the one before. Where two differ, a shared
beginning ends; over a sparse table of these lengths' minima, its members' first and
last place are each found by a binary search of their own. This is done block by
block. Only beginnings that reach over the edge of a block are put together from
several blocks, from sums and minima; the sorted conversations themselves stay where
they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.word_hashes import mix
from cohortspark.operators.lookup import broadcast_if_small
from cohortspark.session import materialize

#: Bytes of a turn's digest.
TURN = 16
#: Conversation ids in one row of a node's list.
IDS_A_ROW = 250

MEASURES = ("n_convs", "n_children", "n_leaves", "saved_bytes")
BLOCK_SCHEMA = (
    "node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_bytes bigint, open boolean"
)


def sorted_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, turns, sizes, part``: every conversation's turn digests and text sizes in bytes, sorted by digests, then id.

    A turn is its role and text, and NULL counts as empty. Turns come by ``turn``,
    NULL first. ``conversations`` (``conv_id``) may name some that have no turns;
    rows without a conv_id belong to no conversation.
    """
    role, text = (F.coalesce(column, F.lit("")) for column in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    said = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    keys = said.select(
        "conv_id", F.unhex(F.array_join("said.digest", "")).alias("turns"), F.col("said.size").cast("array<bigint>").alias("sizes")
    )
    ranged = materialize(keys.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id"))
    return ranged.withColumn("part", F.spark_partition_id())


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two conversations share."""
    shared = min(len(a), len(b))
    apart = np.flatnonzero(np.frombuffer(a, np.uint8, shared) != np.frombuffer(b, np.uint8, shared))
    return (int(apart[0]) if len(apart) else shared) // TURN


def shared_edges(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For every part, how many turns its first conversation shares with the one before the part, and its last with the one after; -1 for none.

    Works on two conversations of each part, and returns two numbers.
    """

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = first or batch.slice(0, 1).to_pylist()[0]
                last = batch.slice(batch.num_rows - 1).to_pylist()[0]
        if first:
            yield pa.RecordBatch.from_pydict({"part": pa.array([first["part"]], pa.int32()), "first": [first["turns"]], "last": [last["turns"]]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [-1 if r["before"] is None else common_turns(r["before"], r["first"]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared, pa.int64())], ["part", "shared"])

    edges = ordered.select("part", "turns").mapInArrow(ends, "part int, first binary, last binary")
    before = edges.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("before"))
    shared = sorted((r.part, r.shared) for r in before.mapInArrow(compare, "part int, shared bigint").collect())
    following = [count for _, count in shared[1:]] + [-1]
    return {part: (count, after) for (part, count), after in zip(shared, following, strict=False)}


class Minima:
    """Sparse table of the minima of all stretches whose lengths are powers of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            half = 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on, forwards or backwards, are ``least`` or more."""
        count = np.zeros(len(start), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            values, size = self.levels[level], 1 << level
            at = start + count if step > 0 else start - count - size + 1
            inside = (at >= 0) & (at < len(values))
            count += (inside & (values[np.where(inside, at, 0)] >= least)) * size if len(values) else 0
        return count

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``."""
        level = np.log2(last - first + 1).astype(np.int64)
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level).tolist():
            here = level == k
            found[here] = np.minimum(self.levels[k][first[here]], self.levels[k][last[here] + 1 - (1 << k)])
        return found


def beginning_keys(turns: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A key for every beginning of every conversation, the empty one included: ``lengths + 1`` keys for each."""
    digests = np.frombuffer(turns, np.uint64).reshape(-1, 2)
    place = (np.arange(len(digests)) - np.repeat(starts, lengths)).astype(np.uint64)
    one = mix(digests[:, 0] + place * np.uint64(0x9E3779B97F4A7C15))
    both = np.stack([one, mix(digests[:, 1] ^ one)], axis=1)
    total = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(both, axis=0, dtype=np.uint64)])
    rows = np.repeat(np.arange(len(starts)), lengths + 1)
    return total[np.arange(len(rows)) - rows] - total[starts[rows]]


def block_nodes(block: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
    """Rows of :data:`BLOCK_SCHEMA` for the beginnings in one block of sorted conversations.

    ``before`` and ``after`` are the turns shared with the conversation before and
    after the block. Rows that are ``open`` tell only of this block's members.
    """
    turns = block.column("turns").to_pylist()
    lengths = np.fromiter(map(len, turns), np.int64, len(turns)) // TURN
    starts = np.cumsum(lengths) - lengths
    content, conv = b"".join(turns), block.column("conv_id").to_numpy()
    sizes = np.concatenate([[0], np.cumsum(block.column("sizes").flatten().to_numpy(zero_copy_only=False).astype(np.int64))])
    total = sizes[starts + lengths] - sizes[starts]

    # Turns shared with the conversation before, at both edges too.
    digests = np.frombuffer(content, np.uint64).reshape(-1, 2)
    least = np.minimum(lengths[1:], lengths[:-1])
    pair = np.repeat(np.arange(len(least)), least)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(least) - least, least)
    apart = (digests[starts[pair] + turn] != digests[starts[pair + 1] + turn]).any(axis=1)
    inner = least.copy()
    np.minimum.at(inner, pair[apart], turn[apart])
    shared = np.concatenate([[before], inner, [after]])
    local = np.concatenate([[-1], inner, [-1]])

    # Beginnings after which members differ or end, each with its first and last member.
    minima, ids = Minima(inner), Minima(conv)
    row = np.concatenate([np.arange(1, len(turns)), np.arange(len(turns))])
    deepest = np.concatenate([inner, lengths])
    first, last = row - minima.reach(row - 1, deepest, -1), row + minima.reach(row, deepest, 1)
    first, last, deepest = np.unique(np.stack([first, last, deepest]), axis=1)
    # The shorter beginnings with the same members.
    top = np.maximum(local[first], local[last + 1]) + 1
    node = np.repeat(np.arange(len(first)), deepest - top + 1)
    depth = np.arange(len(node)) - np.repeat(np.cumsum(deepest - top + 1) - (deepest - top + 1), deepest - top + 1) + top[node]
    first, last = first[node], last[node]

    earlier = np.maximum(depth - 1, 0)
    above = first - minima.reach(first - 1, earlier, -1), last + minima.reach(last, earlier, 1)
    starts_here = shared[first] < depth
    opened = ~starts_here & (depth > 0) | (shared[last + 1] >= depth) | ((depth == 0) & ((before >= 0) | (after >= 0)))
    parent_open = ((above[0] == 0) & (before >= earlier)) | ((above[1] == len(turns) - 1) & (after >= earlier))

    def summed(values: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values)])
        return running[last + 1] - running[first]

    # Text of all members from the node's last turn on, less that of the different beginnings among them.
    members = last - first + 1
    left_out = sizes[starts[first] + earlier] - sizes[starts[first]]
    known = np.maximum(shared[:-1], 0)
    different = summed(total - (sizes[starts + known] - sizes[starts]))
    different -= np.where(starts_here, left_out - (sizes[starts[first] + known[first]] - sizes[starts[first]]), 0)
    saved = summed(total) - members * left_out - different

    place = first * (int(depth.max()) + 1) + depth
    order = np.argsort(place)
    child = starts_here & (depth > 0)
    parent = order[np.searchsorted(place[order], (above[0] * (int(depth.max()) + 1) + earlier)[child])]
    keys = beginning_keys(content, starts, lengths)

    def key_column(depths: np.ndarray) -> pa.Array:
        found = pa.py_buffer(keys[starts[first] + first + depths].tobytes())
        return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(depths), [None, found]).cast(pa.binary())

    root = depth == 0
    return pa.RecordBatch.from_arrays(
        [
            key_column(depth),
            key_column(earlier),
            pa.array(depth),
            pa.array(ids.between(first, last)),
            pa.array(ids.between(*above), mask=root | parent_open),
            pa.array(members),
            pa.array(np.bincount(parent, minlength=len(depth))),
            pa.array(summed(shared[1:] < lengths)),
            pa.array(saved),
            pa.array(opened),
        ],
        ["node", "parent", "depth", "conv_id", "parent_conv_id", *MEASURES, "open"],
    )


def tree_nodes(ordered: DataFrame) -> DataFrame:
    """``node, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes`` for every beginning of ``ordered`` conversations.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so, and
    ``parent_conv_id`` that of the beginning one turn shorter. ``n_leaves`` counts
    the beginnings from here on that nothing continues, and ``saved_bytes`` is the
    text that all beginnings from here on save when each is kept once.
    """
    edges = shared_edges(ordered)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is None:
                before = edges[batch.column("part")[0].as_py()][0]
            else:
                shared = common_turns(held.column("turns")[held.num_rows - 1].as_py(), batch.column("turns")[0].as_py())
                yield block_nodes(held, before, shared)
                before = shared
            held = batch
        if held is not None:
            yield block_nodes(held, before, edges[held.column("part")[0].as_py()][1])

    found = materialize(ordered.mapInArrow(nodes, BLOCK_SCHEMA))
    merged = found.where("open").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *(F.sum(m).alias(m) for m in MEASURES)
    )
    merged = materialize(merged)
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above_id"))
    every = found.where("NOT open").drop("open").unionByName(merged, allowMissingColumns=True)
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "above_id")).alias("parent_conv_id")
    return every.join(broadcast_if_small(above), "parent", "left").select("node", "depth", "conv_id", parent, *MEASURES)


def conversation_ends(ordered: DataFrame) -> DataFrame:
    """``node, part, number, conv_ids``: the conversations that end with each node, ascending by part, then number, comma-joined in short lists."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            turns = batch.column("turns").to_pylist()
            if not turns:
                continue
            lengths = np.fromiter(map(len, turns), np.int64, len(turns)) // TURN
            keys = beginning_keys(b"".join(turns), np.cumsum(lengths) - lengths, lengths)[np.cumsum(lengths + 1) - 1]
            ids = list(map(str, batch.column("conv_id").to_pylist()))
            changes = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
            cuts = [(i, min(i + IDS_A_ROW, b)) for a, b in zip(changes[:-1], changes[1:], strict=True) for i in range(a, b, IDS_A_ROW)]
            columns = [
                pa.array([keys[a].tobytes() for a, _ in cuts]),
                pa.array([batch.column("part")[0].as_py()] * len(cuts), pa.int32()),
                pa.array(range(number, number + len(cuts)), pa.int64()),
                pa.array([",".join(ids[a:b]) for a, b in cuts]),
            ]
            number += len(cuts)
            yield pa.RecordBatch.from_arrays(columns, ["node", "part", "number", "conv_ids"])

    return ordered.mapInArrow(ends, "node binary, part int, number bigint, conv_ids string")


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of each node's whole list, read row by row."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if key == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})

    lists = ends.repartition("node").sortWithinPartitions("node", "part", "number").select("node", "conv_ids")
    return lists.mapInArrow(digests, "node binary, ends_sha256 string")


def tree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree, each with a digest of the conversations that end there."""
    ordered = sorted_conversations(turns, conversations)
    found = tree_nodes(ordered).join(end_digests(conversation_ends(ordered)), "node", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

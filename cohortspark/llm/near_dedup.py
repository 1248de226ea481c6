"""Near-duplicate groups from MinHash bands, odd sketches and exact set comparison.

Documents with the same set of shingles form a class, and classes that share a
band of MinHash values are compared. For that, one sample per hash range is
folded into a parity bitmap, an odd sketch: the set bits of two sketches' XOR
tell how many samples differ, precisely so for similar sets. Pairs that may reach
the threshold are confirmed on the full sets.

Large groups aren't expanded into pairs. The first pass cuts each bucket into
blocks and keeps, of each block, only the links of a spanning forest of highest
estimates. Once these are confirmed or refuted, a second pass deals large buckets
into other blocks, whose forests join what the first ones have found. A last pass
compares all that is still apart within a bucket, pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.components import connected_components
from cohortspark.llm.word_hashes import mix, shingle_sets, text_slices
from cohortspark.operators.lookup import broadcast_if_small
from cohortspark.session import materialize

#: At a similarity of 0.8, all bands of a pair differ once in 300,000 times; at 0.85, once in 10^8.
BANDS, BAND_ROWS = 32, 5
#: Most samples folded into a sketch, so many that sets of a few thousand shingles are sampled whole, and the sketch's bits.
SAMPLES, SKETCH_BITS = 1 << 16, 4096
#: Standard deviations by which sketches may differ more than expected at the threshold before a pair is refused.
DEVIATIONS = 5
#: Most classes compared in one task, on average; larger buckets are compared tile by tile.
TILE = 1000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**31, BANDS * BAND_ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * BAND_ROWS).astype(np.uint32)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band: the hash of its MinHash values."""
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for start in range(0, len(short), 1024):
        np.minimum(least, (short[start : start + 1024] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys + row)
    return keys


def odd_sketch(shingles: np.ndarray) -> tuple[bytes, int]:
    """Parity bitmap of the smallest hash in each range of hashes, and the number of these samples."""
    ranges = shingles >> np.uint64(64 - int(math.log2(SAMPLES)))
    first = np.ones(len(shingles), bool)
    first[1:] = ranges[1:] != ranges[:-1]
    places = mix(shingles[first]) % np.uint64(SKETCH_BITS)
    parity = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(bool)).tobytes(), int(first.sum())


def describe_texts(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, size, class, bands, sketch, samples`` of each ``doc_id, text`` row; texts without words have no class."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_slices(batch, 1):
                sets = shingle_sets(data, offsets, words)
                full = [s if len(s) else None for s in sets]
                sketches = [s if s is None else odd_sketch(s) for s in full]
                columns = [
                    batch.column(0).slice(start, len(sets)),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array((s if s is None else xxhash.xxh3_128_digest(s.tobytes()) for s in full), pa.binary()),
                    pa.array((s if s is None else band_keys(s).astype(np.int64) for s in full), pa.list_(pa.int64())),
                    pa.array((s if s is None else s[0] for s in sketches), pa.binary()),
                    pa.array((s if s is None else s[1] for s in sketches), pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "class", "bands", "sketch", "samples"])

    return documents.mapInArrow(describe, "doc_id long, size long, class binary, bands array<long>, sketch binary, samples int")


def shingle_arrays(documents: DataFrame, words: int) -> DataFrame:
    """``node, shingles``: the full set of each ``doc_id, text`` row."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_slices(batch, 1):
                found = [s.astype(np.int64) for s in shingle_sets(data, offsets, words)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(found)), pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])

    return documents.mapInArrow(sets, "node long, shingles array<long>")


def compare_sketches(
    sketches: np.ndarray, samples: np.ndarray, sizes: np.ndarray, i: int, stop: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of entry ``i`` to each later one before ``stop``, and whether it may reach ``threshold``.

    A pair is refused only if its sketches differ in more bits than those of a
    pair at the threshold do, but for one in a million. Sketches of long texts are
    nearly saturated and refuse nothing.
    """
    odd = np.bitwise_count(sketches[i] ^ sketches[i + 1 : stop]).sum(axis=1, dtype=np.int64)
    differing = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * odd / SKETCH_BITS, 1e-3))
    both = samples[i] + samples[i + 1 : stop]
    # For sets just as similar as is asked: their union, and the ranges in which it has a hash.
    union = (sizes[i] + sizes[i + 1 : stop]) / (1 + threshold)
    ranges = SAMPLES * -np.expm1(-union / SAMPLES)
    # Common hashes that aren't common samples, as a smaller hash is in their range; about Poisson distributed.
    lost = threshold * (union - ranges)
    lost += DEVIATIONS * np.sqrt(lost) + 3
    # Each of them is missing among the samples of one set at least.
    lost = np.minimum(lost, sizes[i] + sizes[i + 1 : stop] - both)
    most = np.clip(both - 2 * (threshold * union - lost), 0, both)
    # Samples that meet on one bit hide each other.
    apart = np.exp(-4 * most / SKETCH_BITS)
    deviation = np.sqrt(np.maximum(SKETCH_BITS / 4 * (1 - apart) - most * apart, 0))
    most_odd = SKETCH_BITS / 2 * (1 - np.sqrt(apart)) + DEVIATIONS * deviation
    return (both - differing) / 2 / ranges, odd <= np.minimum(most, most_odd) + 1e-6


def find_pairs(tile: pa.Table, threshold: float, forest: bool) -> pa.Table:
    """``a, b``: pairs of one tile that belong to different components and may be as similar as ``threshold``.

    With ``forest``, only the pairs that join components first, in order of estimated similarity:
    fewer than there are components.
    """
    tile = tile.sort_by([("size", "ascending"), ("node", "ascending")])
    nodes, component = tile["node"].to_numpy(), tile["component"].to_numpy()
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64).reshape(len(nodes), -1)
    samples, sizes = tile["samples"].to_numpy().astype(float), tile["size"].to_numpy().astype(float)
    pairs, scores = [], []
    # Sets whose sizes differ too much can't reach the threshold.
    stops = np.searchsorted(sizes, sizes / threshold + 1e-6, "right")
    for i, stop in enumerate(stops.tolist()):
        if stop == i + 1:
            continue
        likely, possible = compare_sketches(sketches, samples, sizes, i, stop, threshold)
        good = np.flatnonzero(possible & (component[i + 1 : stop] != component[i]))
        pairs.append(np.stack([np.full(len(good), i), good + i + 1]))
        scores.append(likely[good])
    a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), int)
    if forest:
        names, group = np.unique(component, return_inverse=True)
        parent = list(range(len(names)))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        kept = []
        order = np.argsort(-np.concatenate(scores), kind="stable") if pairs else []
        for k in order:
            x, y = root(int(group[a[k]])), root(int(group[b[k]]))
            if x != y:
                parent[x] = y
                kept.append(k)
                if len(kept) == len(names) - 1:
                    break
        a, b = a[kept], b[kept]
    return pa.table({"a": np.minimum(nodes[a], nodes[b]), "b": np.maximum(nodes[a], nodes[b])})


def deal_blocks(members: DataFrame, deal: int) -> DataFrame:
    """``members`` (``key, sharing, node, component``) with the tile of each: large buckets in blocks, dealt anew for each ``deal``."""
    blocks = F.ceil(F.col("sharing") * 2 / TILE)
    return members.withColumn("tile", F.pmod(F.xxhash64("node", F.lit(deal)), blocks))


def still_apart(members: DataFrame) -> DataFrame:
    """The ``members`` of buckets that hold more than one component."""
    bucket = Window.partitionBy("key")
    apart = F.min("component").over(bucket) != F.max("component").over(bucket)
    return members.withColumn("apart", apart).where("apart").drop("apart")


def meet_blocks(members: DataFrame) -> DataFrame:
    """``members`` repeated for tiles in which every two of a bucket meet, unless both are of its largest component.

    Only what lies outside the largest component is repeated for each of its
    blocks, so a large group with few strangers costs little more than its rows.
    """
    bucket, alike = Window.partitionBy("key"), Window.partitionBy("key", "component")
    inside = F.col("component") == F.col("largest.component")

    def blocks(rows: Column) -> Column:
        return F.ceil(rows * 2 / TILE)

    counted = (
        members.withColumn("rows", F.count("*").over(alike))
        .withColumn("largest", F.max(F.struct("rows", "component")).over(bucket))
        .withColumn("inner", blocks(F.col("largest.rows")))
        .withColumn("outer", blocks(F.col("sharing") - F.col("largest.rows")))
    )
    place = F.xxhash64("node")
    block = F.when(inside, F.pmod(place, "inner")).otherwise(F.col("inner") + F.pmod(place, "outer"))
    met = F.sequence(F.when(inside, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    # Blocks outside the largest component meet it anyway, and with it themselves.
    tiles = F.transform(F.array_remove(met, F.col("block")), lambda b: F.least("block", b) * (F.col("inner") + F.col("outer")) + F.greatest("block", b))
    small = F.col("sharing") * 2 <= TILE
    return counted.withColumn("block", block).withColumn("tile", F.explode(F.when(small, F.array(F.lit(0).cast("long"))).otherwise(tiles)))


def candidate_pairs(tiles: DataFrame, details: DataFrame, threshold: float, forest: bool) -> DataFrame:
    """``a, b``: pairs to confirm among the ``node, component`` rows that share a ``key`` and ``tile``."""
    members = tiles.select("key", "tile", "node", "component").join(details, "node")
    return members.groupBy("key", "tile").applyInArrow(lambda t: find_pairs(t, threshold, forest), "a long, b long").distinct()


def confirm_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have ``100 * intersection >= percent * union``."""
    pairs = materialize(pairs)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = sets.join(broadcast_if_small(ends), "node", "left_semi")
    first = needed.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    second = needed.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    compared = pairs.join(first, "a").join(second, "b").select(
        "a", "b", F.size(F.array_intersect("a_set", "b_set")).alias("common"), (F.size("a_set") + F.size("b_set")).alias("both")
    )
    return compared.where(100 * F.col("common") >= percent * (F.col("both") - F.col("common"))).select("a", "b")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``; one row per input row.

    Documents are linked when their sets of ``words``-word shingles (A-Z as a-z)
    have a similarity of at least ``percent`` / 100, and ``component_id`` is the
    smallest doc_id reached over links; that document is kept. Documents without
    words are linked with nothing. A doc_id identifies a document, so rows that
    share one belong together; rows without one are linked with nothing and kept.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    described = materialize(describe_texts(rows, words))
    known = described.where(F.col("doc_id").isNotNull() & F.col("class").isNotNull())
    classes = known.groupBy("class").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))

    keys = classes.select("node", F.explode("bands").alias("key"))
    shared = keys.withColumn("sharing", F.count("*").over(Window.partitionBy("key"))).where("sharing > 1")
    shared = materialize(shared)
    alike = broadcast_if_small(materialize(shared.select("node").distinct()))
    details = known.select(F.col("doc_id").alias("node"), "size", "samples", "sketch").join(alike, "node", "left_semi")
    details = materialize(details.dropDuplicates(["node"]))
    texts = rows.join(alike.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
    sets = materialize(shingle_arrays(texts, words).dropDuplicates(["node"]))

    links = groups = None
    for step in (1, 2, 3):
        if groups is None:
            tiles = deal_blocks(shared.withColumn("component", F.col("node")), step)
        else:
            # Buckets of a single block have had their forest.
            members = shared.where(F.col("sharing") * 2 > TILE) if step == 2 else shared
            members = still_apart(members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
            tiles = deal_blocks(members, step) if step == 2 else meet_blocks(members)
        more = materialize(confirm_pairs(candidate_pairs(tiles, details, percent / 100, forest=step < 3), sets, percent))
        if groups is None or not more.isEmpty():
            links = more if links is None else links.unionByName(more)
            groups = connected_components(links)

    # Documents of one class may differ from its node, so the class leads to the component.
    grouped = classes.join(groups, "node", "left").select("class", F.coalesce("component", "node").alias("component_id"))
    joined = described.join(grouped, "class", "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    )
    return joined.select("doc_id", F.col("size").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))

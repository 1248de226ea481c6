"""Exact deduplication through a minimal perfect hash over text digests.

Distinct digests are dealt into small buckets. Each bucket of the index is one
row: the bit tables of a minimal perfect hash, and per slot the full digest and
the document that stays for it. Documents are looked up bucket by bucket in a
stream, and the digest in the slot decides, so a foreign text is never taken for
a known one. Documents that an index of earlier texts doesn't know are grouped
among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.perfect_hash import PerfectHash
from cohortspark.llm.url_filter import ascii_lower
from cohortspark.session import materialize

#: Distinct digests to a bucket, on average.
BUCKET_DIGESTS = 256
#: A bucket with more than this part of all rows is split; there are fewer such buckets than this.
MOST_SPLIT = 100
INDEX = "bucket long, tables array<binary>, digests binary, keep_ids array<long>, sizes array<long>"


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text with A-Z lower-cased; a NULL text counts as empty."""
    return F.unhex(F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256))


def text_digests(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, digest`` of each document."""
    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), text_digest(text).alias("digest"))


def digest_keys(digests: bytes) -> np.ndarray:
    """The first 128 bits of each 32-byte digest as hash keys."""
    return np.ascontiguousarray(np.frombuffer(digests, np.uint64).reshape(-1, 4)[:, :2])


def build_index(digests: DataFrame) -> DataFrame:
    """The index of ``doc_id, digest`` rows: of equal texts, the largest doc_id stays.

    Equal digests are combined before the shuffle, so a text with many copies is
    one row per task, and a bucket holds few distinct digests whatever the data.
    """
    groups = materialize(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size")))
    buckets = max(1, groups.count() // BUCKET_DIGESTS)

    def build(table: pa.Table) -> pa.Table:
        digests = b"".join(table["digest"].to_pylist())
        index = PerfectHash.build(digest_keys(digests))
        order = np.argsort(index.slots(digest_keys(digests)))
        slots = table.take(pa.array(order))
        row = {
            "bucket": table["bucket"][0].as_py(),
            "tables": index.tables(),
            "digests": b"".join(slots["digest"].to_pylist()),
            "keep_ids": slots["keep_id"].to_pylist(),
            "sizes": slots["size"].to_pylist(),
        }
        types = [("bucket", pa.int64()), ("tables", pa.list_(pa.binary())), ("digests", pa.binary()), ("keep_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]
        return pa.Table.from_pylist([row], pa.schema(types))

    bucketed = groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
    return materialize(bucketed.groupBy("bucket").applyInArrow(build, INDEX).withColumn("buckets", F.lit(buckets)))


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """``doc_id, digest, keep_id, group_size, known`` for each ``doc_id, digest`` row.

    ``keep_id`` and ``group_size`` are NULL where the index doesn't hold the
    digest. Buckets with many documents, such as that of a text copied over and
    over, are split, and each part gets a copy of the bucket's index row.
    """
    spark = digests.sparkSession
    first = index.select("buckets").first()
    bucketed = digests.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(first.buckets if first else 1)))
    counts = bucketed.groupBy("bucket").count()
    most = max(1, digests.count() // MOST_SPLIT)
    large = counts.where(F.col("count") > most).select("bucket", F.ceil(F.col("count") / most).cast("int").alias("parts"))
    large = F.broadcast(spark.createDataFrame(large.collect(), "bucket long, parts int"))  # at most MOST_SPLIT rows

    parts = F.coalesce("parts", F.lit(1))
    probes = bucketed.join(large, "bucket", "left").select(
        "bucket", F.pmod(F.xxhash64("doc_id"), parts).cast("int").alias("part"), F.lit(True).alias("probe"), "doc_id", "digest"
    )
    rows = index.join(large, "bucket", "left").select(
        "bucket", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(False).alias("probe"), "tables", "digests", "keep_ids", "sizes"
    )
    together = probes.unionByName(rows, allowMissingColumns=True).repartition("bucket", "part").sortWithinPartitions("bucket", "part", "probe")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = None
        for batch in batches:
            heads = np.flatnonzero(~batch["probe"].to_numpy(zero_copy_only=False))
            for start, stop in zip([0, *heads], [*heads, batch.num_rows], strict=True):
                part = batch.slice(start, stop - start)
                if part.num_rows and not part["probe"][0].as_py():
                    head = part.slice(0, 1).to_pylist()[0]
                    bucket, table = head["bucket"], PerfectHash.from_tables(head["tables"])
                    held = np.frombuffer(head["digests"], np.uint64).reshape(-1, 4)
                    keep_ids, sizes = pa.array(head["keep_ids"], pa.int64()), pa.array(head["sizes"], pa.int64())
                    part = part.slice(1)
                if not part.num_rows:
                    continue
                known, slots = np.zeros(part.num_rows, bool), np.zeros(part.num_rows, np.int64)
                if bucket is not None:
                    wanted = b"".join(part["digest"].to_pylist())
                    slots = table.slots(digest_keys(wanted))
                    same = (held[slots] == np.frombuffer(wanted, np.uint64).reshape(-1, 4)).all(axis=1)
                    known = same & (slots >= 0) & (part["bucket"].to_numpy() == bucket)
                take = pa.array(slots, mask=~known)
                found = [keep_ids.take(take), sizes.take(take)] if known.any() else [pa.nulls(part.num_rows, pa.int64())] * 2
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["digest"], *found, pa.array(known)], ["doc_id", "digest", "keep_id", "group_size", "known"]
                )

    return together.mapInArrow(answer, "doc_id long, digest binary, keep_id long, group_size long, known boolean")


def deduplicate(documents: DataFrame, history: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``; one row per input row.

    Texts are equal when identical after lower-casing A-Z, and the largest
    doc_id of equal texts stays. ``history`` is an index from :func:`build_index`
    over earlier documents: texts it holds aren't kept, and their ``keep_id`` and
    ``group_size`` are the earlier ones. A doc_id identifies a document: rows
    that repeat both id and text stay or go together, and NULL ids stay only in
    a group that has no other.
    """
    digests = materialize(text_digests(documents, doc_id, text))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    if history is None:
        found = look_up(digests, build_index(digests)).withColumn("kept", stays)
    else:
        old = materialize(look_up(digests, history))
        new = old.where(~F.col("known")).select("doc_id", "digest")
        found = old.where("known").withColumn("kept", F.lit(False)).unionByName(look_up(new, build_index(new)).withColumn("kept", stays))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))

"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage is a function of (spark, docs, sf_dir) that returns the documents it
keeps with their columns as they are; the last returns token ids. Between stages
the documents are written as Parquet to the shared output folder, so a lost
executor never repeats an earlier stage. Stages that work in Python get the texts
in small batches, so that an executor's memory doesn't depend on their length.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.byte_bpe import encode_documents, read_ranks
from cohortspark.llm.exact_dedup import deduplicate, text_digest
from cohortspark.llm.jobs import read_documents
from cohortspark.llm.language_id import UNKNOWN, identify_languages, learn_languages
from cohortspark.llm.near_dedup import near_duplicates
from cohortspark.llm.source_mix import mixed_documents
from cohortspark.operators.lookup import broadcast_if_small
from cohortspark.session import materialize, output_path, send_small_batches


#: Column that identifies a row's text within a stage; ids may be missing or shared by different texts.
KEY = f"text_key_{uuid.uuid4().hex}"
#: Pre-tokens that an encoding worker remembers, few, as the earlier stages have filled part of the executors' memory.
REMEMBERED = 100_000


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows that agree with one of ``dropped`` in all its columns, NULL being equal to NULL."""
    gone = broadcast_if_small(materialize(dropped.select([F.col(c).alias(f"gone_{c}") for c in dropped.columns]).distinct()))
    return docs.join(gone, [docs[c].eqNullSafe(gone[f"gone_{c}"]) for c in dropped.columns], "left_anti")


def keep_one_each(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The ``docs`` that ``found`` (:data:`KEY`, ``doc_id, kept``; a row per document) keeps, one of those that agree in key and id."""
    same = found.groupBy(KEY, "doc_id").agg(F.count("*").alias("rows"), F.bool_or("kept").alias("kept"))
    apart = materialize(same.where(~F.col("kept") | (F.col("rows") > 1)))
    single = without(docs, apart.select(KEY, "doc_id"))
    repeated = apart.where("kept").select(F.col(KEY).alias("same_key"), F.col("doc_id").alias("same_id"))
    if not repeated.isEmpty():
        repeated = broadcast_if_small(repeated)
        copies = docs.join(repeated, (docs[KEY] == repeated["same_key"]) & docs["doc_id"].eqNullSafe(repeated["same_id"]), "left_semi")
        single = single.unionByName(copies.dropDuplicates([KEY, "doc_id"]))
    return single.drop(KEY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without any language, and those that all languages together explain no better than chance."""
    send_small_batches(spark)
    keyed = docs.withColumn(KEY, text_digest("text"))
    found = identify_languages(keyed, learn_languages(docs), doc_id=KEY)
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("fit") < 0))
    return without(keyed, rejected.select(F.col("doc_id").alias(KEY))).drop(KEY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    found = deduplicate(docs).select(F.unhex("text_sha256").alias(KEY), "doc_id", "kept")
    return keep_one_each(docs.withColumn(KEY, text_digest("text")), found)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles: that with the smallest id, if any has one."""
    send_small_batches(spark)
    keyed = docs.withColumn(KEY, F.xxhash64(text_digest("text")))
    groups = near_duplicates(keyed, doc_id=KEY).select(F.col("doc_id").alias(KEY), F.col("component_id").alias("group")).distinct()
    members = materialize(keyed.select(KEY, "doc_id").join(groups, KEY))
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", KEY)
    first = members.groupBy("group").agg(F.min(order).alias("first"))
    return keep_one_each(keyed, members.join(first, "group").select(KEY, "doc_id", (order == F.col("first")).alias("kept")))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' sizes follow their weights."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids``: token ids of every text as little-endian unsigned 32-bit integers."""
    send_small_batches(spark)
    return encode_documents(docs, read_ranks(), decode=False, remembered=REMEMBERED).select("doc_id", "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_by_weight),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs, folder = read_documents(spark, sf_dir), output_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, 1):
        written = posixpath.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs

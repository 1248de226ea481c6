"""Mixing sources to target weights by Sainte-Laguë apportionment.

The words of the mix go one by one to the source with the highest quotient
``target / (2 * words so far + 1)``, which gives every source a whole number of
words, its quota. Each source's documents are laid end to end in seeded order,
shard by shard, and taken in that order, going round again when the quota exceeds
the source's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.lookup import broadcast_if_small
from cohortspark.session import materialize

#: Words are what lies between white space: blanks, tabs and line breaks.
WORDS = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all words, and the most copies of a source in it.
MIX_SHARE, MOST_EPOCHS = 1.5, 2
#: Documents dealt to a shard on average; a shard of a source is put in order by one task.
SHARD_DOCUMENTS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target``: each source's share of the mix in words.

    Targets are proportional to weight but stop at ``MOST_EPOCHS`` times the
    source's size; what is cut off is shared by weight among the others until
    none is above. With sources sorted by the level at which they fill up, that
    level follows from running sums. ``sizes`` has one row per source, so its
    windows hold no more rows than there are sources.
    """
    in_order = Window.orderBy("source")
    position = (F.row_number().over(in_order) - 1) % len(weights)
    full = Window.orderBy("level", "source")
    filled = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * MIX_SHARE - F.coalesce(F.sum("most").over(filled), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    return (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), position))
        .withColumn("most", F.col("source_size") * MOST_EPOCHS)
        .withColumn("level", F.col("most") / F.col("weight"))
        .withColumn("share", left / weight_left)
        # The first source that doesn't fill up sets the level for itself and all after it.
        .withColumn("share", F.max(F.when(F.col("share") <= F.col("level"), F.col("share"))).over(everything))
        .select("source", "source_size", F.least(F.col("most").cast("double"), F.col("share") * F.col("weight")).alias("target"))
    )


def apportion(parts: DataFrame) -> DataFrame:
    """``source, quota``: whole blocks per source, by highest quotients.

    ``parts`` has a row per source with ``blocks`` (available) and ``wanted``
    (blocks, fractional). A quota never exceeds ``MOST_EPOCHS`` times the blocks.
    All seats of a source but a few are certain, as quotas stay close to what is
    wanted; only the others, a few per source, are ranked.
    """
    everything = Window.partitionBy()
    most = F.col("blocks") * MOST_EPOCHS
    slack = (F.count("*").over(everything) + 1) / F.sum("wanted").over(everything)
    seats = (
        parts.where(most > 0)
        .withColumn("total", F.round(F.sum("wanted").over(everything)))
        .withColumn("slack", slack)
        .withColumn("certain", F.greatest(F.floor(F.col("wanted") * (1 - F.col("slack"))) - 1, F.lit(0)))
        .withColumn("last", F.least(F.ceil(F.col("wanted") * (1 + F.col("slack"))), most - 1))
        .withColumn("open", F.col("total") - F.sum("certain").over(everything))
        .withColumn("seat", F.explode(F.sequence("certain", F.greatest("certain", "last"))))
        .withColumn("quotient", F.col("wanted") / (2 * F.col("seat") + 1))
    )
    ranked = seats.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("quotient"), "source", "seat")))
    return ranked.groupBy("source").agg((F.first("certain") + F.count_if(F.col("rank") <= F.col("open"))).alias("quota"))


def mix_sources(
    documents: DataFrame, seed: int = 0, doc_id: str = "doc_id", source: str = "source", text: str = "text", keep: tuple[str, ...] = ("*",)
) -> DataFrame:
    """The columns ``keep`` of ``documents`` in ``row``, with ``size, source_size, target, taken`` (words); one row per input row.

    ``taken`` counts repeats: a document can be taken up to ``MOST_EPOCHS`` times
    its size. NULL texts have size 0 and nothing is taken from them; documents
    without a source form a source of their own. Reruns on the same documents agree.
    """
    shards = max(1, round(documents.count() / SHARD_DOCUMENTS))
    rows = documents.select(
        F.struct(*keep).alias("row"),
        F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        # Never NULL, so that it can be joined on; documents without a source come last.
        F.struct(F.col(source).isNull().alias("missing"), F.coalesce(source, F.lit("")).alias("name")).alias("source"),
        F.xxhash64(F.lit(seed), doc_id, text).alias("draw"),
    ).withColumn("shard", F.pmod(F.xxhash64("draw"), F.lit(shards)))
    parts = materialize(rows.groupBy("source", "shard").agg(F.sum("size").alias("part_size")))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    targets = materialize(targets)
    quotas = apportion(targets.select("source", F.col("source_size").alias("blocks"), F.coalesce("target", F.lit(0.0)).alias("wanted")))
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    plan = materialize(parts.join(targets, "source").join(quotas, "source", "left").fillna(0, ["quota"]))
    order = Window.partitionBy("source", "shard").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(broadcast_if_small(plan), ["source", "shard"]).withColumn("stop", F.col("before") + F.sum("size").over(order))
    rounds = F.floor(F.col("quota") / F.col("source_size"))
    rest = F.col("quota") - rounds * F.col("source_size")
    again = F.greatest(F.least("stop", rest) - (F.col("stop") - F.col("size")), F.lit(0))
    taken = F.when(F.col("size") > 0, F.col("size") * rounds + again).otherwise(0).cast("long")
    return placed.select("row", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), taken.alias("taken"))


def mix_report(documents: DataFrame) -> DataFrame:
    """How many words the mix takes from every document, and its source's size and target."""
    return mix_sources(documents, keep=("doc_id",)).select("row.doc_id", "size", "source_size", "target", "taken")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as its taken words make whole copies, rounded."""
    mixed = mix_sources(documents)
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return mixed.where(F.col("taken") > 0).select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")

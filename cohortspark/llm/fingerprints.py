"""Bottom-k sketches of word shingles.

A fingerprint holds the ``SKETCH_SIZE`` smallest hashes of a text's distinct
five-word shingles. Fingerprints of parts merge into the fingerprint of the
whole, and two of them estimate how alike the texts are, how far one contains
the other, and how many distinct shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.url_filter import ascii_lower

SHINGLE_WORDS, SKETCH_SIZE = 5, 128
WORD_BREAK = r"[\x20\x09-\x0D]+"


def sketch(text: Column) -> Column:
    """The smallest shingle hashes of ``text`` in ascending order.

    A-Z count as a-z and white space only separates words. A text of fewer than
    five words is one shingle; an empty, blank or NULL one has an empty sketch.
    """
    words = F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAK), lambda w: w != "")

    def shingles(w: Column) -> Column:
        # Beyond the last word there is NULL, which leaves a hash as it is.
        last = F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(SHINGLE_WORDS)]))

    # Each word is hashed once; the array around them binds them, so that they aren't computed again for every shingle.
    hashes = F.flatten(F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), shingles))
    found = F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH_SIZE)
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]"), found).otherwise(F.array().cast("array<bigint>"))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_SIZE)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of both texts; 1 for two empty sketches."""
    both = merge(a, b)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below the sketch's size."""
    span = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < SKETCH_SIZE, F.size(a).cast("double")).otherwise((SKETCH_SIZE - 1) / span)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 for an empty ``a``."""
    common = resemblance(a, b) * distinct_shingles(merge(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(common / distinct_shingles(a), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A sketch as fixed-width hexadecimal numbers, one after the other."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def fingerprint_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, sketch, shingles``: every document's sketch and estimated number of distinct shingles; one row per input row."""
    found = documents.select(F.col(doc_id).alias("doc_id"), sketch(F.col(text)).alias("sketch"))
    return found.withColumn("shingles", distinct_shingles(F.col("sketch")))

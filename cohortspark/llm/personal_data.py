"""Personal data: direct identifiers, and terms that give them away.

Identifiers (addresses, numbers) are found by pattern. A term that keeps turning
up in the same texts as one identifier can reveal it even after the identifier is
gone, so corpus counts measure how much of the identifier's information content
each term carries (pointwise mutual information over information content).
Terms above a threshold are marked too, wherever they occur, and the sanitised
text generalises identifiers to their kind and removes the revealing terms.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.spans import count_kind, find_spans, no_spans, span_text
from cohortspark.operators.lookup import broadcast_if_small
from cohortspark.session import materialize

# Possessive quantifiers keep long runs linear; ``\G`` lets a match begin where the last one ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
TERM = "term"

#: Different texts that must hold a term and an identifier before the term can be judged.
LEAST_TEXTS = 3
#: Share of an identifier's information content above which a term reveals it.
MOST_DISCLOSED = 0.9
WORD_BREAK = r"[^\p{L}\p{N}]+"


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit: every second digit from the right counts double."""

    def weigh(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), weigh) % 10 == 0


def identifier_spans(text: Column) -> Column:
    """Spans of the four kinds of identifier in ``text``."""

    def is_card(found: Column, _: Column) -> Column:
        digits = digits_of(found)
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)

    rules = {
        "email": (text.contains("@"), lambda found, _: F.lit(True)),
        "ip": (text.contains("."), lambda found, _: found.rlike(IP_PARTS)),
        "card": (F.lit(True), is_card),
        "phone": (text.contains("+"), lambda found, _: F.length(digits_of(found)).between(9, 15)),
    }
    return F.concat(
        *[
            F.when(possible, find_spans(text, PATTERNS[kind], kind, rank, keep)).otherwise(no_spans())
            for rank, (kind, (possible, keep)) in enumerate(rules.items())
        ]
    )


def words_of(text: Column) -> Column:
    """Distinct lower-case words."""
    return F.filter(F.array_distinct(F.split(F.lower(text), WORD_BREAK)), lambda w: w != "")


def replace_spans(text: str, spans: str, label: Callable[[Column], Column]) -> Column:
    """``text`` with ``label(kind)`` in place of each span; of overlapping spans the first decides."""

    def replace(state: Column, s: Column) -> Column:
        kept = F.substr(text, state["at"] + 1, s["start"] - state["at"])
        ahead = F.struct(F.greatest(state["at"], s["stop"]).alias("at"), F.concat(state["out"], kept, label(s["kind"])).alias("out"))
        inside = F.struct(F.greatest(state["at"], s["stop"]).alias("at"), state["out"].alias("out"))
        return F.when(s["start"] >= state["at"], ahead).otherwise(inside)

    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        replace,
        lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1, F.length(text))),
    )


def revealing_terms(found: DataFrame, rows: DataFrame) -> DataFrame:
    """``key, terms``: the rows that hold a term revealing an identifier, and those terms.

    ``found`` has ``key, copy, spans``; ``rows`` has ``key, copy, text``, where equal
    texts share ``copy``. With ``p`` the share of documents, a term reveals the share
    ``PMI / IC`` of an identifier: ``log2(p(both) / (p(term) p(identifier))) / -log2
    p(identifier)``. Words within identifiers aren't terms.
    """
    holders = found.where(F.size("spans") > 0).groupBy("copy").agg(F.first("spans").alias("spans"), F.min("key").alias("key"), F.count("*").alias("n"))
    entity = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], F.lower(s["found"])))
    near = holders.select("copy", "key", "n", F.explode(F.array_distinct(entity)).alias("entity"))
    entities = materialize(near.groupBy("entity").agg(F.sum("n").alias("with_entity"), F.count("*").alias("texts")))
    entities = entities.where(F.col("texts") >= LEAST_TEXTS).drop("texts")
    total = found.count()
    information = F.log2(total / F.col("with_entity"))

    def reveals(with_term: str, together: str) -> Column:
        missing = F.log2(F.col(with_term) / F.col(together))
        return (information > 0) & (information - missing >= MOST_DISCLOSED * information)

    none = rows.sparkSession.createDataFrame([], "key long, terms array<string>")
    # A term in more documents than this reveals no identifier, even if it stands with one in all of that one's texts.
    most = entities.where(information > 0).agg(F.max(F.col("with_entity") * F.pow(F.lit(2.0), (1 - MOST_DISCLOSED) * information))).first()[0]
    if most is None:
        return none
    judged = materialize(near.join(broadcast_if_small(entities), "entity"))
    texts = rows.join(broadcast_if_small(judged.select("key", "n").distinct()), "key").withColumn("spans", F.array_sort(identifier_spans(F.col("text"))))
    plain = words_of(replace_spans("text", "spans", lambda _: F.lit(" ")))
    words = materialize(texts.select("copy", "n", F.explode(plain).alias("term")).distinct())
    # Texts with an identifier are a part of all, so terms that are too common or too rare
    # already here go before they are paired with identifiers or counted in the whole corpus.
    around = words.groupBy("term").agg(F.sum("n").alias("around"), F.count("*").alias("texts"))
    around = around.where((F.col("texts") >= LEAST_TEXTS) & (F.col("around") <= most + 1e-6)).drop("texts")
    pairs = materialize(
        words.join(around, "term")
        .join(judged.drop("key", "n"), "copy")
        .groupBy("entity", "with_entity", "term", "around")
        .agg(F.sum("n").alias("together"), F.count("*").alias("texts"))
        .where((F.col("texts") >= LEAST_TEXTS) & reveals("around", "together"))
    )
    if pairs.isEmpty():
        return none

    def holding(terms: DataFrame) -> DataFrame:
        return rows.select("key", F.explode(words_of(F.col("text"))).alias("term")).join(broadcast_if_small(terms), "term", "left_semi")

    # Counted first: most of these terms turn out to be common, and their documents needn't be listed.
    with_term = holding(pairs.select("term").distinct()).groupBy("term").agg(F.count("*").alias("with_term"))
    revealing = materialize(pairs.join(with_term, "term").where(reveals("with_term", "together")).select("term").distinct())
    return holding(revealing).groupBy("key").agg(F.collect_set("term").alias("terms"))


def term_spans(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """``key, term_spans``: positions of each row's revealing terms as whole words, in any case."""
    word = r"(?iu)(?<![\p{L}\p{N}])(?:"
    pattern = F.concat(F.lit(word), F.array_join(F.reverse(F.array_sort("terms")), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    terms = materialize(terms)
    # Only the texts that hold such a term are moved.
    affected = rows.join(broadcast_if_small(terms.select("key")), "key", "left_semi")
    marked = affected.join(terms, "key").withColumn("pattern", pattern)
    spans = find_spans(F.col("text"), F.col("pattern"), TERM, len(PATTERNS), lambda found, _: F.lit(True))
    return marked.select("key", spans.alias("term_spans")).dropDuplicates(["key"])


def keyed(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id, text, key, copy``: rows that agree in id and text share a key, and so their result; equal texts share ``copy``."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.withColumn("key", F.xxhash64("doc_id", "text")).withColumn("copy", F.xxhash64("text"))


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, key, spans``: identifiers and revealing terms of every document; one row per input row.

    A NULL text counts as empty and has no spans. ``key`` identifies a document's
    id and text together, for :func:`sanitise`.
    """
    rows = keyed(documents, doc_id, text)
    found = materialize(rows.select("doc_id", "key", "copy", identifier_spans(F.col("text")).alias("spans")))
    terms = revealing_terms(found, rows)
    more = term_spans(rows, terms)
    return found.join(more, "key", "left").select(
        "doc_id", "key", F.array_sort(F.concat("spans", F.coalesce("term_spans", no_spans()))).alias("spans")
    )


def sanitise(documents: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text``: identifiers generalised to ``[kind]`` and revealing terms removed.

    ``found`` comes from :func:`find_personal_data` over the same documents. Of
    overlapping spans the first decides.
    """
    rows = keyed(documents, doc_id, text)

    clean = replace_spans("text", "spans", lambda kind: F.when(kind == TERM, "").otherwise(F.concat(F.lit("["), kind, F.lit("]"))))
    spans = found.select("key", "spans").dropDuplicates(["key"])
    return rows.join(spans, "key", "left").select("doc_id", F.coalesce(clean, "text").alias("text"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts and positions of personal data per document, without the data themselves.

    ``base_sha256`` is the digest of the identifiers' positions; ``spans`` lists
    the positions of identifiers and revealing terms.
    """
    spans = F.col("spans")
    return find_personal_data(documents).select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(span_text(F.filter("spans", lambda s: s["kind"] != TERM)), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )

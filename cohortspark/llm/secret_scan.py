"""Secret scanning through a trigram inverted index.

Each rule's regular expression is turned into a Boolean query of trigrams that
every match must contain. Postings of those trigrams are intersected per
document to find candidates, and only candidates are matched with the
expression itself. Rules without mandatory trigrams scan every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.spans import count_kind, find_spans, no_spans, span_text
from cohortspark.llm.url_filter import ascii_lower

#: Alternatives kept while a query is derived; beyond them a rule scans fully.
MOST_ALTERNATIVES = 256


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: ``pattern``, and the least length of ``group`` (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    # A run of 24 or more is always the whole run, so short runs needn't be listed first.
    SecretRule("hex", r"[0-9a-f]{24,}", least=24),
)

#: Published token formats that the base kinds miss or cover only in part.
MORE_RULES = (
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,250}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("pem", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
)


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of which one must hold, each a set of lower-case trigrams that must all occur.

    NULL (None) when some alternative has no trigram, so that nothing can be excluded.
    """
    gap = "\0"

    def sequence(items) -> set[str]:
        texts = {""}
        for op, value in items:
            texts = {a + b for a in texts for b in one(op, value)}
            if len(texts) > MOST_ALTERNATIVES:
                texts = {gap}
        return texts

    def one(op, value) -> set[str]:
        if op is sre.LITERAL:
            return {chr(value).lower()}
        if op is sre.SUBPATTERN:
            return sequence(value[3])
        if op is sre.BRANCH:
            return set().union(*map(sequence, value[1]))
        if op in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT):
            least, most, items = value
            once = sequence(items)
            if (least, most) == (0, 1):
                return once | {""}
            if least == most and least * max(map(len, once)) <= 16 and len(once) == 1:
                return {next(iter(once)) * least}
            return {text + gap + text for text in once} if least else {gap}
        return {gap}

    wanted = []
    for text in sequence(sre_parser.parse(pattern)):
        runs = text.split(gap)
        wanted.append(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    return sorted(set(wanted), key=sorted) if all(wanted) else None


def build_postings(documents: DataFrame, trigrams: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``trigram, doc_id``: the documents that hold each of ``trigrams``, whatever their letters' case."""
    lowered = documents.select(F.col(doc_id).alias("doc_id"), ascii_lower(F.coalesce(text, F.lit(""))).alias("text"))
    held = [F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]
    return lowered.select(F.explode(F.array_compact(F.array(*held))).alias("trigram"), "doc_id")


def find_candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc_id, kinds``: per document, the kinds whose trigram query its postings fulfil."""
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def fulfilled(query: list[frozenset[str]]) -> Column:
        alternatives = [F.size(F.array_except(F.array(*map(F.lit, sorted(a))), "held")) == 0 for a in query]
        return F.array_contains(F.array(*alternatives), True)

    kinds = F.array_compact(F.array(*[F.when(fulfilled(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def scan_secrets(
    documents: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, spans``: every secret of every document as an array of spans; one row per input row.

    Spans have ``kind``, ``start`` and ``stop`` (code points, end exclusive) and
    the text ``found``. A NULL text counts as empty and has none. Rows that share
    a doc_id share their candidates, which the exact match then tells apart.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern)) is not None}
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    if queries:
        trigrams = sorted(set().union(*(a for query in queries.values() for a in query)))
        found = find_candidates(build_postings(rows, trigrams), queries).withColumnRenamed("doc_id", "found_id")
        rows = rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    spans = []
    for rank, rule in enumerate(rules):
        matched = find_spans(F.col("text"), rule.pattern, rule.kind, rank, lambda _, part, rule=rule: F.length(part) >= rule.least, rule.group)
        candidate = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.lit(True)
        spans.append(F.when(candidate, matched).otherwise(no_spans()))
    return rows.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts and positions of secrets per document, without the secrets themselves.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base kinds, ``base_sha256``
    is the digest of their positions, and ``spans`` lists the positions of all kinds.
    """
    base = [rule.kind for rule in BASE_RULES]
    return scan_secrets(documents).select(
        "doc_id",
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in base],
        F.sha2(span_text(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )

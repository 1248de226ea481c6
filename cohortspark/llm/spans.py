"""Positions of regular-expression matches, in code points, with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,rank:int,kind:string,stop:int,found:string>>"


def no_spans() -> Column:
    return F.array().cast(SPAN_TYPE)


def find_spans(
    text: Column, pattern: str | Column, kind: str, rank: int, keep: Callable[[Column, Column], Column], group: int = 0
) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that ``keep(match, group)`` accepts.

    The text between the matches and the matches themselves give each start as
    a running sum of lengths. Failing matches are dropped after matching; their
    text isn't searched again. ``rank`` orders kinds that start at one place.
    """
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    grouped = F.regexp_extract_all(text, pattern, F.lit(group)) if group else found
    pieces = F.arrays_zip(F.split(text, pattern, F.lit(-1)).alias("before"), found.alias("found"), grouped.alias("part"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        stop = start + F.length(piece["found"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), stop.alias("stop"), piece["found"].alias("found")
        )
        kept = piece["found"].isNotNull() & keep(piece["found"], piece["part"])
        spans = F.when(kept, F.concat(state["spans"], F.array(span).cast(SPAN_TYPE))).otherwise(state["spans"])
        return F.struct(F.coalesce(stop, start).alias("at"), spans.alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))
    spans = F.aggregate(pieces, empty, step, lambda state: state["spans"])
    return F.when(F.rlike(text, pattern), spans).otherwise(no_spans())


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined with commas."""
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

"""Sheet-line operators: deduplication, typing, load rules and line histories.

A sheet line is identified by ``(sheet_file, sheet_line)``; a file received
twice repeats its rows byte for byte, so every operator first keeps one row per
line. Text fields are kept exactly as uploaded; integer fields are parsed with
``cohortspark.functions.parse_integer``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.config import (
    DECLARED_POPULATIONS,
    RULES,
    SHEET_FIELDS,
    SHEET_INTEGER_FIELDS,
    SHEET_REQUIRED_INTEGERS,
    SHEET_REQUIRED_TEXT,
)
from cohortspark.functions import is_blank, parse_integer
from cohortspark.operators.lookup import broadcast_if_small

PARSED_COLUMNS: tuple[str, ...] = (
    "sheet_file",
    "sheet_line",
    "uploaded_at",
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    "time_from_treatment_start",
    *DECLARED_POPULATIONS,
)

# Order in which a line's arrival is ranked: time received, then file, then line.
ARRIVAL_ORDER: tuple[str, ...] = ("uploaded_at", "sheet_file", "sheet_line")


def distinct_lines(sheet: DataFrame, with_comment: bool = False) -> DataFrame:
    """One row per ``(sheet_file, sheet_line)``.

    Copies of a line are equal in every column, so a plain ``distinct`` keeps
    exactly one row per line. It runs as a hash aggregate with the row as the
    key, where ``dropDuplicates`` on the key would sort every row to keep the
    first of each group's text columns. The free-text ``comment``, which can
    be very long, is dropped before the shuffle unless it is asked for.
    """
    if not with_comment and "comment" in sheet.columns:
        sheet = sheet.drop("comment")
    return sheet.distinct()


def line_copies(sheet: DataFrame) -> DataFrame:
    """One row per line with all its fields and ``copies``, the number of rows it arrived as.

    Copies are equal in every column, so grouping by the whole row is grouping
    by the line, as a hash aggregate. ``comment`` is dropped.
    """
    columns = [c for c in sheet.columns if c != "comment"]
    return sheet.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def _first_of(flags: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first field whose flag is true, in the given order."""
    result = None
    for name, flag in flags:
        result = (F.when if result is None else result.when)(flag, F.lit(name))
    return result


def parse_lines(lines: DataFrame) -> DataFrame:
    """Type the integer fields and evaluate the load rules of each line.

    Adds the parsed integers (replacing the text fields), ``valid``, one
    boolean per rule except ``duplicate_sample`` (which needs all lines), and
    ``<rule>_field``, the first offending field in sheet order.

    Each integer field is stripped and parsed once, in its own projection, and
    every flag reads those columns, so no regular expression runs twice per
    field.
    """
    others = [c for c in lines.columns if c not in SHEET_INTEGER_FIELDS]
    typed = lines.select(
        *others,
        *[F.col(name).alias(f"_raw_{name}") for name in SHEET_INTEGER_FIELDS],
        *[parse_integer(F.col(name)).alias(name) for name in SHEET_INTEGER_FIELDS],
    )
    typed = typed.select(
        *others,
        *SHEET_INTEGER_FIELDS,
        *[is_blank(F.col(f"_raw_{name}")).alias(f"_blank_{name}") for name in SHEET_INTEGER_FIELDS],
    )
    # A field is either an integer, blank (missing) or bad; a bad value is not also missing.
    bad = [(name, F.col(name).isNull() & ~F.col(f"_blank_{name}")) for name in SHEET_INTEGER_FIELDS]
    missing = [
        (name, F.col(f"_blank_{name}") if name in SHEET_REQUIRED_INTEGERS else F.col(name).isNull())
        for name in SHEET_FIELDS
        if name in SHEET_REQUIRED_TEXT or name in SHEET_REQUIRED_INTEGERS
    ]
    negative = [(name, F.coalesce(F.col(name) < 0, F.lit(False))) for name in DECLARED_POPULATIONS]

    def any_of(flags):
        out = F.lit(False)
        for _, flag in flags:
            out = out | flag
        return out

    checked = typed.select(
        *others,
        *SHEET_INTEGER_FIELDS,
        any_of(bad).alias("bad_integer"),
        _first_of(bad).alias("bad_integer_field"),
        any_of(missing).alias("missing_required"),
        _first_of(missing).alias("missing_required_field"),
        any_of(negative).alias("negative_count"),
        _first_of(negative).alias("negative_count_field"),
    )
    # A negative time is no fault: screening samples are drawn before treatment starts.
    valid = ~(F.col("bad_integer") | F.col("missing_required") | F.col("negative_count"))
    return checked.withColumn("valid", valid)


def parse_sheet_lines(sheet: DataFrame) -> DataFrame:
    """One typed row per distinct line with ``valid``; ``comment`` is dropped."""
    return parse_lines(distinct_lines(sheet)).select(*PARSED_COLUMNS, "valid")


def sample_line_counts(lines: DataFrame) -> DataFrame:
    """``sample, lines``: number of distinct lines per non-NULL sample value."""
    return lines.filter(F.col("sample").isNotNull()).groupBy("sample").agg(F.count(F.lit(1)).alias("lines"))


def with_duplicate_flag(parsed: DataFrame) -> DataFrame:
    """Add ``duplicate_sample``: the line's sample value is on more than one line."""
    repeated = sample_line_counts(parsed).filter(F.col("lines") > 1).select("sample", F.lit(True).alias("_dup"))
    return parsed.join(repeated, "sample", "left").withColumn(
        "duplicate_sample", F.coalesce(F.col("_dup"), F.lit(False))
    ).drop("_dup")


def line_rules(parsed: DataFrame) -> DataFrame:
    """Parsed lines with every rule flag, including ``duplicate_sample``, and ``rules``,
    the broken rules joined by ``,`` in rule order (NULL when none)."""
    flagged = with_duplicate_flag(parsed)
    names = F.array_compact(F.array(*[F.when(F.col(rule), F.lit(rule)) for rule in RULES]))
    return flagged.withColumn("rules", F.when(F.size(names) > 0, F.array_join(names, ",")))


def sheet_violations(sheet: DataFrame) -> DataFrame:
    """``sheet_file, sheet_line, rule, field, sample``: one row per line and broken rule."""
    flagged = line_rules(parse_lines(distinct_lines(sheet)))
    per_rule = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.col(rule).alias("broken"),
                (F.col(f"{rule}_field") if rule != "duplicate_sample" else F.lit(None).cast("string")).alias("field"),
            )
            for rule in RULES
        ]
    )
    return (
        flagged.filter(F.col("rules").isNotNull())
        .select("sheet_file", "sheet_line", "sample", F.explode(per_rule).alias("r"))
        .filter(F.col("r.broken"))
        .select("sheet_file", "sheet_line", F.col("r.rule").alias("rule"), F.col("r.field").alias("field"), "sample")
    )


def subjects_first_wins(parsed: DataFrame) -> DataFrame:
    """One row per non-NULL subject with attributes of its first line by arrival order."""
    attributes = F.struct(
        F.col("project"), F.col("condition").alias("indication"), F.col("age"), F.col("sex").alias("gender")
    )
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    return (
        parsed.filter(F.col("subject").isNotNull())
        .groupBy("subject")
        .agg(F.min_by(attributes, order).alias("first"))
        .select(
            F.col("subject").alias("subject_id"),
            "first.project",
            "first.indication",
            F.col("first.age").cast("bigint").alias("age"),
            "first.gender",
        )
    )


def samples_extract(parsed: DataFrame) -> DataFrame:
    """One samples row per line with a sample value, keyed by its line."""
    return parsed.filter(F.col("sample").isNotNull()).select(
        "sheet_file",
        "sheet_line",
        F.col("sample").alias("sample_id"),
        F.col("subject").alias("subject_id"),
        "sample_type",
        "treatment",
        "response",
        "time_from_treatment_start",
    )


def long_counts(
    parsed: DataFrame, cell_populations: DataFrame, populations: Sequence[str] = DECLARED_POPULATIONS
) -> DataFrame:
    """``sheet_file, sheet_line, sample_id, population_id, cell_count``: one row per line
    with a sample value and declared population."""
    ids = broadcast_if_small(
        cell_populations.filter(F.col("population_name").isin(list(populations))).select(
            "population_id", F.col("population_name").alias("_population")
        )
    )
    stacked = parsed.filter(F.col("sample").isNotNull()).unpivot(
        ["sheet_file", "sheet_line", "sample"], list(populations), "_population", "cell_count"
    )
    return stacked.join(ids, "_population").select(
        "sheet_file",
        "sheet_line",
        F.col("sample").alias("sample_id"),
        F.col("population_id").cast("bigint").alias("population_id"),
        F.col("cell_count").cast("bigint").alias("cell_count"),
    )


def _fields_struct(fields: Sequence[str]) -> Column:
    return F.struct(*[F.col(f) for f in fields])


def duplicate_samples(lines: DataFrame) -> DataFrame:
    """Sample values on two or more lines, with upload span and whether the lines disagree.

    Lines disagree when any field other than the sample, comment, file, line
    and time differs as raw text (NULL equal to NULL).
    """
    compared = [f for f in SHEET_FIELDS if f != "sample"]
    content = _fields_struct(compared)
    grouped = (
        lines.filter(F.col("sample").isNotNull())
        .groupBy("sample")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("uploaded_at").alias("first_uploaded_at"),
            F.max("uploaded_at").alias("last_uploaded_at"),
            F.min(content).alias("_low"),
            F.max(content).alias("_high"),
        )
    )
    return grouped.filter(F.col("lines") > 1).select(
        "sample",
        F.col("lines").cast("bigint").alias("lines"),
        "first_uploaded_at",
        "last_uploaded_at",
        (~F.col("_low").eqNullSafe(F.col("_high"))).alias("conflicting"),
    )


SUBJECT_ATTRIBUTES: tuple[str, ...] = ("project", "condition", "age", "sex")


def conflicting_subjects(lines: DataFrame, attributes: Sequence[str] = SUBJECT_ATTRIBUTES) -> DataFrame:
    """``subject, attribute, lines, variants`` where a subject's lines hold several values.

    Values compare as raw text with NULL as a value of its own. Distinct
    values are found per ``(subject, attribute, value)`` first, so a subject
    with very many lines only costs its number of distinct values.
    """
    subject_lines = lines.filter(F.col("subject").isNotNull())
    per_subject = subject_lines.groupBy("subject").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    long = subject_lines.select(
        "subject",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])).alias(
            "av"
        ),
    ).select("subject", "av.attribute", "av.value")
    variants = (
        long.distinct()
        .groupBy("subject", "attribute")
        .agg(F.count(F.lit(1)).cast("bigint").alias("variants"))
        .filter(F.col("variants") > 1)
    )
    return variants.join(per_subject, "subject").select("subject", "attribute", "lines", "variants")


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines that re-send a sample already received, with their delay and whether they changed.

    A sample's first line is its earliest by arrival order. ``delay_seconds``
    is whole seconds after that line; ``changed`` compares the sheet fields as
    raw text, NULL equal to NULL.
    """
    content = _fields_struct(SHEET_FIELDS)
    order = _fields_struct(ARRIVAL_ORDER)
    with_sample = lines.filter(F.col("sample").isNotNull())
    # Only samples sent more than once have late lines; keeping just those makes the
    # join side small enough for the planner to broadcast when re-sends are rare.
    firsts = (
        with_sample.groupBy("sample")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.min_by(F.struct(order.alias("key"), content.alias("content")), order).alias("first"),
        )
        .filter(F.col("_lines") > 1)
        .drop("_lines")
    )
    joined = with_sample.select("sample", "sheet_file", "sheet_line", "uploaded_at", content.alias("content")).join(
        firsts, "sample"
    )
    is_first = (F.col("sheet_file") == F.col("first.key.sheet_file")) & (
        F.col("sheet_line") == F.col("first.key.sheet_line")
    )
    delay = F.floor(
        (F.unix_micros("uploaded_at") - F.unix_micros(F.col("first.key.uploaded_at"))) / F.lit(1_000_000)
    ).cast("bigint")
    return joined.filter(~is_first).select(
        "sample",
        "sheet_file",
        "sheet_line",
        delay.alias("delay_seconds"),
        (~F.col("content").eqNullSafe(F.col("first.content"))).alias("changed"),
    )


def file_summary(sheet: DataFrame) -> DataFrame:
    """Per sheet file: lines, lines received twice, samples, upload span and invalid lines."""
    lines = parse_lines(line_copies(sheet))
    return lines.groupBy("sheet_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(F.col("copies") > 1, F.lit(1))).cast("bigint").alias("received_twice"),
        F.count_distinct("sample").cast("bigint").alias("samples"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"),
        F.count(F.when(~F.col("valid"), F.lit(1))).cast("bigint").alias("invalid_lines"),
    )


def sample_versions(parsed: DataFrame) -> DataFrame:
    """Every version that a sample's valid lines gave it, with what changed and when it held.

    A line opens a version if it is the sample's first or differs from the line
    before it, by arrival, in any field; integers compare as numbers and NULL
    equals NULL. ``changed`` names the fields that differ, in sheet order.
    """
    fields = [f for f in SHEET_FIELDS if f != "sample"]
    history = Window.partitionBy("sample").orderBy(*ARRIVAL_ORDER)
    lines = parsed.filter("valid").withColumn("_before", F.lag(_fields_struct(fields)).over(history))
    differing = [F.when(~F.col(f).eqNullSafe(F.col(f"_before.{f}")), F.lit(f)) for f in fields]
    changed = F.when(F.col("_before").isNotNull(), F.array_join(F.array_compact(F.array(*differing)), ","))
    opening = lines.withColumn("changed", changed).filter(F.col("changed").isNull() | (F.col("changed") != ""))
    return opening.select(
        "sample",
        F.row_number().over(history).cast("bigint").alias("version"),
        F.col("uploaded_at").alias("valid_from"),
        F.lead("uploaded_at").over(history).alias("valid_to"),
        "changed",
        *fields,
        "sheet_file",
        "sheet_line",
    )


def winning_lines(parsed: DataFrame) -> DataFrame:
    """Each sample's newest valid line by arrival order, as a parsed line row."""
    valid = parsed.filter(F.col("valid") & F.col("sample").isNotNull())
    order = _fields_struct(ARRIVAL_ORDER)
    line = F.struct(*[F.col(c) for c in PARSED_COLUMNS if c != "sample"])
    return (
        valid.groupBy("sample")
        .agg(F.max_by(line, order).alias("w"))
        .select("sample", *[F.col(f"w.{c}").alias(c) for c in PARSED_COLUMNS if c != "sample"])
    )

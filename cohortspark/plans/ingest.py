"""Sheet inspection jobs over the uploaded ``sample_sheet`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import sheet as sh
from cohortspark.sources import read_sheet, read_table

# Integer parse of a raw sheet field, as a DuckDB SQL expression template.
_PARSE_SQL = (
    "CASE WHEN regexp_matches(regexp_replace({f}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'), "
    "'^[+-]?[0-9]+(_[0-9]+)*$') THEN TRY_CAST(replace(regexp_replace({f}, "
    "'^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'), '_', '') AS BIGINT) END"
)
_BLANK_SQL = "({f} IS NULL OR regexp_replace({f}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') = '')"
_INTS = ("age", "time_from_treatment_start", "b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")
_COUNTS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")


def _parse(f: str) -> str:
    return _PARSE_SQL.format(f=f)


def _bad(f: str) -> str:
    return f"(NOT {_BLANK_SQL.format(f=f)} AND ({_parse(f)}) IS NULL)"


_DISTINCT_SQL = "(SELECT DISTINCT ON (sheet_file, sheet_line) * FROM sample_sheet)"
_VALID_SQL = (
    "NOT (" + " OR ".join(_bad(f) for f in _INTS) + ")"
    + "".join(f" AND ({_parse(f)}) IS NOT NULL AND ({_parse(f)}) >= 0" for f in _COUNTS)
    + f" AND ({_parse('time_from_treatment_start')}) IS NOT NULL"
    + "".join(f" AND {f} IS NOT NULL" for f in ("project", "subject", "condition", "treatment", "sample", "sample_type"))
)

# Distinct sheet lines, as DuckDB SQL.
DISTINCT_SHEET_LINES_SQL = f"SELECT * FROM {_DISTINCT_SQL}"

# Typed sheet lines with their validity, as DuckDB SQL.
PARSE_SHEET_LINES_SQL = f"""
SELECT sheet_file, sheet_line, uploaded_at, project, subject, condition, {_parse("age")} AS age, sex, treatment,
       response, sample, sample_type,
       {", ".join(f"{_parse(f)} AS {f}" for f in ("time_from_treatment_start", *_COUNTS))},
       coalesce({_VALID_SQL}, false) AS valid
FROM {_DISTINCT_SQL}
"""

# First-line attributes of every subject, as DuckDB SQL.
SUBJECTS_FIRST_WINS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY uploaded_at, sheet_file, sheet_line) AS k
           FROM {_DISTINCT_SQL} WHERE subject IS NOT NULL)
SELECT subject AS subject_id, project, condition AS indication, {_parse("age")} AS age, sex AS gender
FROM r WHERE k = 1
"""

# One samples row per line, as DuckDB SQL.
SAMPLES_EXTRACT_SQL = f"""
SELECT sheet_file, sheet_line, sample AS sample_id, subject AS subject_id, sample_type, treatment, response,
       {_parse("time_from_treatment_start")} AS time_from_treatment_start
FROM {_DISTINCT_SQL} WHERE sample IS NOT NULL
"""

# Long count rows keyed by population id, as DuckDB SQL.
SHEET_LONG_COUNTS_SQL = f"""
WITH l AS (SELECT * FROM {_DISTINCT_SQL} WHERE sample IS NOT NULL),
u AS ({" UNION ALL ".join(f"SELECT sheet_file, sheet_line, sample, '{f}' AS population, {_parse(f)} AS cell_count FROM l" for f in _COUNTS)})
SELECT sheet_file, sheet_line, sample AS sample_id, p.population_id, cell_count
FROM u JOIN cell_populations p ON p.population_name = u.population
"""

# Samples on several lines with their upload span and conflicts, as DuckDB SQL.
SHEET_DUPLICATE_SAMPLES_SQL = f"""
SELECT sample, count(*) AS lines, min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at,
       count(DISTINCT (project, subject, condition, age, sex, treatment, response, sample_type,
                       time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte)) > 1 AS conflicting
FROM {_DISTINCT_SQL} WHERE sample IS NOT NULL GROUP BY sample HAVING count(*) > 1
"""

# Subjects whose lines disagree on an attribute, as DuckDB SQL.
CONFLICTING_SUBJECT_LINES_SQL = f"""
WITH l AS (SELECT * FROM {_DISTINCT_SQL} WHERE subject IS NOT NULL),
n AS (SELECT subject, count(*) AS lines FROM l GROUP BY subject),
v AS ({" UNION ALL ".join(f"SELECT subject, '{a}' AS attribute, count(DISTINCT {{'v': {a}}}) AS variants FROM l GROUP BY subject" for a in ("project", "condition", "age", "sex"))})
SELECT v.subject, attribute, lines, variants FROM v JOIN n USING (subject) WHERE variants > 1
"""

# Lines re-sending a sample with delay and change flag, as DuckDB SQL.
LATE_SAMPLE_LINES_SQL = f"""
WITH l AS (SELECT * FROM {_DISTINCT_SQL} WHERE sample IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY sample ORDER BY uploaded_at, sheet_file, sheet_line) AS k FROM l),
f AS (SELECT * FROM r WHERE k = 1)
SELECT r.sample, r.sheet_file, r.sheet_line,
       CAST(floor((epoch_us(r.uploaded_at) - epoch_us(f.uploaded_at)) / 1000000) AS BIGINT) AS delay_seconds,
       ({" OR ".join(f"r.{c} IS DISTINCT FROM f.{c}" for c in ("project", "subject", "condition", "age", "sex", "treatment", "response", "sample", "sample_type", "time_from_treatment_start", *_COUNTS))}) AS changed
FROM r JOIN f USING (sample) WHERE r.k > 1
"""

# Per-file line, copy, sample, upload-time and invalid-line counts, as DuckDB SQL.
SHEET_FILE_SUMMARY_SQL = f"""
WITH c AS (SELECT sheet_file, sheet_line, count(*) AS copies FROM sample_sheet GROUP BY ALL),
p AS ({PARSE_SHEET_LINES_SQL})
SELECT sheet_file, count(*) AS lines, count(*) FILTER (WHERE copies > 1) AS received_twice,
       count(DISTINCT sample) AS samples, min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at,
       count(*) FILTER (WHERE NOT valid) AS invalid_lines
FROM p JOIN c USING (sheet_file, sheet_line) GROUP BY sheet_file
"""

# Every version of every sample with the fields that changed, as DuckDB SQL.
_VERSION_FIELDS = ("project", "subject", "condition", "age", "sex", "treatment", "response", "sample_type",
                   "time_from_treatment_start", *_COUNTS)
SAMPLE_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM ({PARSE_SHEET_LINES_SQL}) WHERE valid),
b AS (SELECT *, row_number() OVER w AS line,
             concat_ws(',', {", ".join(f"CASE WHEN {f} IS DISTINCT FROM lag({f}) OVER w THEN '{f}' END" for f in _VERSION_FIELDS)}) AS names
      FROM v WINDOW w AS (PARTITION BY sample ORDER BY uploaded_at, sheet_file, sheet_line))
SELECT sample, row_number() OVER w AS version, uploaded_at AS valid_from, lead(uploaded_at) OVER w AS valid_to,
       CASE WHEN line > 1 THEN names END AS changed, {", ".join(_VERSION_FIELDS)}, sheet_file, sheet_line
FROM b WHERE line = 1 OR names <> '' WINDOW w AS (PARTITION BY sample ORDER BY line)
"""


def distinct_sheet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded sheet line exactly once."""
    return sh.distinct_lines(read_sheet(spark, tables_dir), with_comment=True)


def parse_sheet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sheet lines with a flag for lines that would fail the load."""
    return sh.parse_sheet_lines(read_sheet(spark, tables_dir))


def subjects_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subjects table from sheet lines, first line wins."""
    parsed = sh.parse_lines(sh.distinct_lines(read_sheet(spark, tables_dir)))
    return sh.subjects_first_wins(parsed)


def samples_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The samples table from sheet lines, one row per line."""
    parsed = sh.parse_lines(sh.distinct_lines(read_sheet(spark, tables_dir)))
    return sh.samples_extract(parsed)


def sheet_long_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five long count rows per sheet line, keyed by population id."""
    parsed = sh.parse_lines(sh.distinct_lines(read_sheet(spark, tables_dir)))
    return sh.long_counts(parsed, read_table(spark, tables_dir, "cell_populations"))


def sheet_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet line and load rule it breaks, with the first offending field."""
    return sh.sheet_violations(read_sheet(spark, tables_dir))


def sheet_duplicate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample ids on several sheet lines and whether those lines disagree."""
    return sh.duplicate_samples(sh.distinct_lines(read_sheet(spark, tables_dir)))


def conflicting_subject_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects whose sheet lines disagree on subject attributes."""
    return sh.conflicting_subjects(sh.distinct_lines(read_sheet(spark, tables_dir)))


def late_sample_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines re-sending an already received sample, with how late they came."""
    return sh.late_lines(sh.distinct_lines(read_sheet(spark, tables_dir)))


def sheet_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: lines, repeats, samples, upload span and invalid lines."""
    return sh.file_summary(read_sheet(spark, tables_dir))


def sheet_lines_by_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct lines per sample value, for sizing correction volume."""
    return sh.sample_line_counts(sh.distinct_lines(read_sheet(spark, tables_dir))).withColumn(
        "lines", F.col("lines").cast("bigint")
    )


def sample_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail of every sample: its versions, what changed in each, and from when until when it held."""
    return sh.sample_versions(sh.parse_sheet_lines(read_sheet(spark, tables_dir)))

"""Store jobs: full-refresh load, load with quarantine, merge, integrity and round trip.

Every write puts all tables into a new folder inside the store and lists that
folder as the newest version last. A stop between two tables thus leaves the
earlier version in use, and a store can be written while it is being read.
``StudyTables.read`` finds the newest version; earlier ones stay until they are
removed by hand.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import DECLARED_POPULATIONS, RULES
from cohortspark.operators import integrity
from cohortspark.operators import sheet as sh
from cohortspark.operators.lookup import broadcast_if_small
from cohortspark.session import materialize, output_path
from cohortspark.sources import (
    STORED_SCHEMAS,
    STORED_TABLES,
    StudyTables,
    keep_rows,
    read_sheet,
    read_sheet_csv,
    read_table,
    store_versions,
    table_path,
    write_parquet,
)

LOAD_CHECKS: tuple[str, ...] = (
    "lines_read",
    "bad_integer",
    "missing_required",
    "negative_count",
    "duplicate_sample",
    "samples_loaded",
)


def store_tables_from_lines(parsed: DataFrame, cell_populations: DataFrame) -> dict[str, DataFrame]:
    """The four stored tables built from parsed lines that pass every load rule."""
    samples = sh.samples_extract(parsed).drop("sheet_file", "sheet_line")
    counts = sh.long_counts(parsed, cell_populations).drop("sheet_file", "sheet_line")
    return {
        "subjects": sh.subjects_first_wins(parsed),
        "samples": samples,
        "cell_counts": counts,
        "cell_populations": cell_populations.select("population_id", "population_name"),
    }


def write_store(tables: dict[str, DataFrame], store_dir: str) -> str:
    """Write the tables, and any others given with them, as the store's newest version; returns its folder."""
    spark, folder = tables["samples"].sparkSession, f"version-{uuid.uuid4().hex}"
    version = posixpath.join(store_dir, folder)
    for name, table in tables.items():
        columns = STORED_SCHEMAS[name].fieldNames() if name in STORED_TABLES else table.columns
        write_parquet(table.select(*columns), table_path(version, name))
    list_version(spark, store_dir, folder)
    return version


def list_version(spark: SparkSession, store_dir: str, folder: str) -> None:
    """Make a complete version folder the store's newest."""
    earlier = store_versions(spark, store_dir)
    number = 1 + ((earlier.agg(F.max("number")).first()[0] or 0) if earlier is not None else 0)
    entry = spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"))
    entry.coalesce(1).write.mode("append").parquet(table_path(store_dir, "versions"))


def load_report(parsed: DataFrame) -> dict[str, int]:
    """Counts of lines read, lines breaking each rule, and repeated sample values."""
    totals = parsed.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count(F.when(F.col("bad_integer"), F.lit(1))).alias("bad_integer"),
        F.count(F.when(F.col("missing_required"), F.lit(1))).alias("missing_required"),
        F.count(F.when(F.col("negative_count"), F.lit(1))).alias("negative_count"),
    ).first()
    duplicates = sh.sample_line_counts(parsed).filter(F.col("lines") > 1).count()
    report = {name: int(totals[name]) for name in ("lines_read", "bad_integer", "missing_required", "negative_count")}
    report["duplicate_sample"] = int(duplicates)
    clean = all(report[name] == 0 for name in RULES)
    report["samples_loaded"] = report["lines_read"] if clean else 0
    return report


def run_full_refresh(spark: SparkSession, sheet: DataFrame, cell_populations: DataFrame, store_dir: str) -> dict[str, int]:
    """Validate every line, then replace the four tables in ``store_dir``, or write nothing.

    All checks run before any write; on a violation the previous tables stay.
    """
    parsed = sh.parse_lines(sh.distinct_lines(sheet)).persist()
    try:
        report = load_report(parsed)
        if report["samples_loaded"] > 0 or report["lines_read"] == 0:
            write_store(store_tables_from_lines(parsed, cell_populations), store_dir)
        return report
    finally:
        parsed.unpersist()


def _report_frame(spark: SparkSession, report: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(name, report[name]) for name in LOAD_CHECKS], "check string, count bigint")


def load_study_tables(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Full-refresh load of the uploaded sheet into ``store_dir`` (default: the output
    folder's ``store``); returns one row per check."""
    store_dir = store_dir or output_path(spark, "store")
    report = run_full_refresh(
        spark, read_sheet(spark, tables_dir), read_table(spark, tables_dir, "cell_populations"), store_dir
    )
    return _report_frame(spark, report)


def quarantine_split(sheet: DataFrame) -> DataFrame:
    """Parsed distinct lines with ``rules`` (NULL for lines that pass every rule)."""
    return sh.line_rules(sh.parse_lines(sh.distinct_lines(sheet)))


def load_passing_lines(split: DataFrame, cell_populations: DataFrame, store_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the parsed lines that pass every rule, with the others as the store's ``quarantine`` table.

    Returns the parsed lines that were loaded, and the quarantine.
    """
    split = materialize(split)
    good = split.filter(F.col("rules").isNull())
    refused = split.filter(F.col("rules").isNotNull()).select("sheet_file", "sheet_line", "sample", "rules")
    write_store(store_tables_from_lines(good, cell_populations) | {"quarantine": refused}, store_dir)
    return good, refused


def load_with_quarantine(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the lines that pass every rule and return the others with their rules."""
    store_dir = store_dir or output_path(spark, "quarantine_store")
    lookup = read_table(spark, tables_dir, "cell_populations")
    return load_passing_lines(quarantine_split(read_sheet(spark, tables_dir)), lookup, store_dir)[1]


def load_csv_folder(spark: SparkSession, folder: str, cell_populations: DataFrame, store_dir: str) -> DataFrame:
    """Load every CSV sheet in ``folder``; returns the loaded records, one per sample.

    Records that break a load rule go to the store's ``quarantine`` table. A
    subject's attributes come from its first loaded record by file name and line.
    """
    # Lines are read once for the store and once more to find repeated samples, so the files are scanned into a copy first.
    # Each record is a line of its own, so there are no copies to drop.
    sheet = keep_rows(read_sheet_csv(spark, folder, uploaded_at="1970-01-01 00:00:00").drop("comment"))
    loaded, _ = load_passing_lines(sh.line_rules(sh.parse_lines(sheet)), cell_populations, store_dir)
    return loaded.select(
        F.col("sample").alias("sample_id"),
        F.col("subject").alias("subject_id"),
        "sample_type",
        "treatment",
        "response",
        "time_from_treatment_start",
        *DECLARED_POPULATIONS,
    )


def merge_sheet(tables: StudyTables, sheet: DataFrame) -> dict[str, DataFrame]:
    """Upsert the sheet's newest valid line per sample into the stored tables.

    Returns the merged ``samples`` (with ``source``), ``subjects``,
    ``cell_counts``, ``cell_populations`` and the ``quarantine`` of invalid
    lines. Ids compare exactly.
    """
    return merge_parsed(tables, sh.parse_lines(sh.distinct_lines(sheet)))


def unstored_subjects(tables: StudyTables, split: DataFrame) -> DataFrame:
    """Subjects of valid lines that aren't stored yet, with the attributes of their first one."""
    first = sh.subjects_first_wins(split.filter(F.col("valid")))
    return first.join(tables.subjects.select("subject_id"), "subject_id", "left_anti")


def merge_parsed(tables: StudyTables, split: DataFrame) -> dict[str, DataFrame]:
    """``merge_sheet`` for sheet lines already deduplicated and parsed."""
    valid = split.filter(F.col("valid"))
    winners = materialize(sh.winning_lines(valid))
    stored_only = tables.samples.join(
        winners.select(F.col("sample").alias("sample_id")), "sample_id", "left_anti"
    ).withColumn("source", F.lit("store"))
    from_sheet = winners.select(
        F.col("sample").alias("sample_id"),
        F.col("subject").alias("subject_id"),
        "sample_type",
        "treatment",
        "response",
        "time_from_treatment_start",
        F.lit("sheet").alias("source"),
    )
    samples = stored_only.unionByName(from_sheet)

    subjects = tables.subjects.unionByName(unstored_subjects(tables, split))

    declared_ids = tables.cell_populations.filter(F.col("population_name").isin(list(DECLARED_POPULATIONS))).select(
        "population_id"
    )
    # Count rows of merged samples for declared populations are replaced; all others stay.
    kept_counts = tables.cell_counts.join(
        winners.select(F.col("sample").alias("sample_id"), F.lit(True).alias("_merged")), "sample_id", "left"
    ).join(broadcast_if_small(declared_ids.withColumn("_declared", F.lit(True))), "population_id", "left")
    kept_counts = kept_counts.filter(~(F.coalesce("_merged", F.lit(False)) & F.coalesce("_declared", F.lit(False))))
    new_counts = sh.long_counts(winners, tables.cell_populations).drop("sheet_file", "sheet_line")
    cell_counts = kept_counts.select("sample_id", "population_id", "cell_count").unionByName(new_counts)
    line_rules = F.array_join(
        F.array_compact(F.array(*[F.when(F.col(rule), F.lit(rule)) for rule in RULES if rule != "duplicate_sample"])),
        ",",
    )
    quarantine = split.filter(~F.col("valid")).select("sheet_file", "sheet_line", "sample", line_rules.alias("rules"))
    return {
        "samples": samples,
        "subjects": subjects,
        "cell_counts": cell_counts,
        "cell_populations": tables.cell_populations,
        "quarantine": quarantine,
    }


def merge_sheet_into_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the folder's sheet into its stored tables, writing the merged store to
    ``store_dir`` (default: the output folder's ``merged_store``); returns merged samples.

    The parsed sheet and the merged samples are checkpointed, as several tables are made from them.
    """
    store_dir = store_dir or output_path(spark, "merged_store")
    parsed = materialize(sh.parse_lines(sh.distinct_lines(read_sheet(spark, tables_dir))))
    merged = merge_parsed(StudyTables.read(spark, tables_dir), parsed)
    samples = materialize(merged["samples"])
    write_store(merged | {"samples": samples}, store_dir)
    return samples


# The nine integrity checks over the stored tables, as DuckDB SQL.
STORE_INTEGRITY_REPORT_SQL = """
SELECT 'subject_key_repeated' AS "check",
       (SELECT count(*) FROM (SELECT subject_id FROM subjects GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'sample_key_repeated',
       (SELECT count(*) FROM (SELECT sample_id FROM samples GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'count_key_repeated',
       (SELECT count(*) FROM (SELECT sample_id, population_id FROM cell_counts GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'required_null',
       (SELECT count(*) FROM subjects WHERE project IS NULL OR indication IS NULL)
       + (SELECT count(*) FROM samples WHERE subject_id IS NULL OR sample_type IS NULL OR treatment IS NULL
          OR time_from_treatment_start IS NULL)
       + (SELECT count(*) FROM cell_counts WHERE sample_id IS NULL OR population_id IS NULL OR cell_count IS NULL)
UNION ALL SELECT 'negative_count', (SELECT count(*) FROM cell_counts WHERE cell_count < 0)
UNION ALL SELECT 'sample_without_subject',
       (SELECT count(*) FROM samples s WHERE NOT EXISTS (SELECT 1 FROM subjects u WHERE u.subject_id = s.subject_id))
UNION ALL SELECT 'count_without_sample',
       (SELECT count(*) FROM cell_counts c WHERE NOT EXISTS (SELECT 1 FROM samples s WHERE s.sample_id = c.sample_id))
UNION ALL SELECT 'count_without_population',
       (SELECT count(*) FROM cell_counts c
        WHERE NOT EXISTS (SELECT 1 FROM cell_populations p WHERE p.population_id = c.population_id))
UNION ALL SELECT 'sample_without_counts',
       (SELECT count(*) FROM samples s WHERE NOT EXISTS (SELECT 1 FROM cell_counts c WHERE c.sample_id = s.sample_id))
"""


def store_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, required-value, domain and reference checks across the four stored tables."""
    return integrity.integrity_report(StudyTables.read(spark, tables_dir))


def _identical(original: DataFrame, back: DataFrame) -> bool:
    same_types = [f.dataType for f in original.schema.fields] == [f.dataType for f in back.schema.fields]
    if not same_types:
        return False
    missing = original.exceptAll(back).limit(1).count()
    extra = back.exceptAll(original).limit(1).count()
    return missing == 0 and extra == 0


def stored_tables_round_trip(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the four stored tables and read them back, checking rows and types."""
    target_dir = target_dir or output_path(spark, "round_trip")
    tables = StudyTables.read(spark, tables_dir)
    results = []
    for name in STORED_TABLES:
        original = getattr(tables, name)
        path = table_path(target_dir, name)
        write_parquet(original, path)
        back = spark.read.schema(original.schema).parquet(path)
        rows_in = original.count()
        rows_out = back.count()
        results.append((name, rows_in, rows_out, rows_in == rows_out and _identical(original, back)))
    return spark.createDataFrame(results, "table_name string, rows_in bigint, rows_out bigint, identical boolean")

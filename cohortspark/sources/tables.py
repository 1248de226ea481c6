"""Readers for the stored study tables and the uploaded sample sheets."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.config import SHEET_FIELDS

STORED_TABLES: tuple[str, ...] = ("subjects", "samples", "cell_counts", "cell_populations")

SUBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("indication", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
    ]
)
SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("subject_id", T.StringType()),
        T.StructField("sample_type", T.StringType()),
        T.StructField("treatment", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("time_from_treatment_start", T.LongType()),
    ]
)
CELL_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("population_id", T.LongType()),
        T.StructField("cell_count", T.LongType()),
    ]
)
CELL_POPULATIONS_SCHEMA = T.StructType(
    [
        T.StructField("population_id", T.LongType()),
        T.StructField("population_name", T.StringType()),
    ]
)
STORED_SCHEMAS: dict[str, T.StructType] = {
    "subjects": SUBJECTS_SCHEMA,
    "samples": SAMPLES_SCHEMA,
    "cell_counts": CELL_COUNTS_SCHEMA,
    "cell_populations": CELL_POPULATIONS_SCHEMA,
}

# An uploaded sheet line as received: file, line number and arrival time, then
# every sheet field as untrimmed text.
SHEET_SCHEMA = T.StructType(
    [
        T.StructField("sheet_file", T.StringType()),
        T.StructField("sheet_line", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        *[T.StructField(name, T.StringType()) for name in SHEET_FIELDS],
        T.StructField("comment", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def store_versions(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """``number, folder`` of the store's complete versions; None for a plain folder of tables."""
    return read_if_there(spark, table_path(tables_dir, "versions"), "number long, folder string")


def current_folder(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the stored tables: the newest version where ``tables_dir`` keeps versions, else itself."""
    versions = store_versions(spark, tables_dir)
    newest = None if versions is None else versions.orderBy(F.desc("number"), "folder").first()
    return posixpath.join(tables_dir, newest["folder"]) if newest else tables_dir


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where there is none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# The parts a version's tables consist of: table, bucket, number of buckets, and the part's folder inside the store.
PARTS_SCHEMA = "table_name string, bucket long, buckets long, folder string"


def table_parts(spark: SparkSession, tables_dir: str) -> list[Row]:
    """The parts of the store's newest version (:data:`PARTS_SCHEMA`); none where each table is one folder."""
    folder = current_folder(spark, tables_dir)
    parts = None if folder == tables_dir else read_if_there(spark, table_path(folder, "parts"), PARTS_SCHEMA)
    return [] if parts is None else parts.collect()


def read_parts(spark: SparkSession, tables_dir: str, parts: list[Row], name: str) -> DataFrame:
    """A stored table made of the given parts."""
    folders = [posixpath.join(tables_dir, p["folder"]) for p in parts if p["table_name"] == name]
    return spark.read.schema(STORED_SCHEMAS[name]).parquet(*folders) if folders else spark.createDataFrame([], STORED_SCHEMAS[name])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<name>.parquet``; a stored table comes from the store's newest version."""
    if name not in STORED_TABLES:
        return spark.read.parquet(table_path(tables_dir, name))
    if parts := table_parts(spark, tables_dir):
        return read_parts(spark, tables_dir, parts, name)
    return spark.read.parquet(table_path(current_folder(spark, tables_dir), name))


@dataclass(frozen=True)
class StudyTables:
    """The four stored tables of a study, as lazy DataFrames."""

    subjects: DataFrame
    samples: DataFrame
    cell_counts: DataFrame
    cell_populations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> StudyTables:
        if parts := table_parts(spark, tables_dir):
            return cls(**{name: read_parts(spark, tables_dir, parts, name) for name in STORED_TABLES})
        folder = current_folder(spark, tables_dir)
        return cls(**{name: spark.read.parquet(table_path(folder, name)) for name in STORED_TABLES})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STORED_TABLES}


def read_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded sheet lines stored as the ``sample_sheet`` table."""
    return read_table(spark, tables_dir, "sample_sheet")


# One field of a record: quoted, with a doubled quote for one inside it, or bare.
RECORD_FIELD = re.compile(r'"([^"]*+(?:""[^"]*+)*+)"(?=,|\Z)|([^,]*)')

# Most fields of one record.
MAX_FIELDS = 100_000

# Most scan tasks for each core; Spark plans one for a few dozen small files, which takes longer to start than to run.
SCANS_PER_CORE = 8


def record_fields(text: str | None) -> list[str]:
    """The fields of one CSV record; none where there is no text."""
    fields, at = [], 0
    while text is not None and at <= len(text):
        found = RECORD_FIELD.match(text, at)
        fields.append(found[2] if found[1] is None else found[1].replace('""', '"'))
        at = found.end() + 1
    return fields


def runs(column: pa.Array) -> Iterator[tuple[str, int, int]]:
    """Value, start and end of each stretch of equal values."""
    encoded, start = pc.run_end_encode(column), 0
    for value, end in zip(encoded.values.to_pylist(), encoded.run_ends.to_pylist(), strict=True):
        yield value, start, end
        start = end


def place_fields(records: pa.RecordBatch, names: Sequence[str], places: Sequence[int | None]) -> dict[str, pa.Array]:
    """The named fields of records, each from its place in the header; NULL where the header or a short record lacks it.

    ``_c0``, ``_c1`` and so on hold a record's first fields, and ``_text`` the whole record where it has fewer or more.
    """
    width = sum(name.startswith("_c") for name in records.schema.names)
    uneven = records["_text"].null_count < len(records)
    split = [record_fields(text) for text in records["_text"].to_pylist()] if uneven else []
    given = pa.array([len(fields) or width for fields in split], pa.int64())
    columns = {}
    for name, at in zip(names, places, strict=True):
        if at is None:
            columns[name] = pa.nulls(len(records), pa.string())
        elif at >= width:
            columns[name] = pa.array([fields[at] if at < len(fields) else None for fields in split] or [None] * len(records), pa.string())
        else:
            value = pc.fill_null(records[f"_c{at}"], "")
            columns[name] = pc.if_else(pc.greater(given, at), value, pa.scalar(None, value.type)) if uneven else value
    return columns


def read_sheet_csv(spark: SparkSession, paths: str | list[str], uploaded_at: str | None = None) -> DataFrame:
    """Scan uploaded wide CSV sheets into sheet lines.

    Every field is read as text and found by its name in the header of its own
    file, so files may order their columns differently; extra columns are
    ignored and columns missing from a file are NULL.

    ``sheet_file`` is the file path and ``sheet_line`` the record number within
    the file (the header is line 1). A file is read whole, by one task, so its
    header and record numbers are carried along while its records pass: the
    files are scanned once, without a shuffle or a table of files.
    Spark's CSV reader returns NULL for an empty field, so empty fields of
    columns the file has are restored to ``''``, while fields that a short
    record lacks are NULL. ``uploaded_at`` is the file's modification time
    unless a fixed time is given.
    """
    wanted = (*SHEET_FIELDS, "comment")
    cells = [f"_c{i}" for i in range(len(wanted))]
    raw = (
        spark.read.schema(T.StructType([T.StructField(name, T.StringType()) for name in (*cells, "_text")]))
        .option("header", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("maxColumns", MAX_FIELDS)
        .option("columnNameOfCorruptRecord", "_text")
        .csv(paths)
    )
    when = F.lit(uploaded_at).cast("timestamp") if uploaded_at else F.col("_metadata.file_modification_time")
    records = raw.select(F.col("_metadata.file_path").alias("sheet_file"), when.alias("uploaded_at"), *cells, "_text")

    def by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, places, number = None, [], 0
        for batch in batches:
            numbers, alike = np.empty(len(batch), "int64"), []
            for name, start, end in runs(batch["sheet_file"]):
                if name != file:
                    file, number = name, 0
                    header = record_fields(batch["_text"][start].as_py()) or [batch[cell][start].as_py() for cell in cells]
                    places = [header.index(field) if field in header else None for field in wanted]
                numbers[start:end] = np.arange(number + 1, number + 1 + end - start)
                number += end - start
                # Files with equal headers are treated together.
                if alike and alike[-1][0] == places:
                    alike[-1][2] = end
                else:
                    alike.append([places, start, end])
            for shared, start, end in alike:
                body = pa.array(numbers[start:end] > 1)
                rows = batch.slice(start, end - start).filter(body)
                own = {"sheet_file": rows["sheet_file"], "sheet_line": pa.array(numbers[start:end]).filter(body), "uploaded_at": rows["uploaded_at"]}
                yield pa.RecordBatch.from_pydict(own | place_fields(rows, wanted, shared))

    return records.coalesce(SCANS_PER_CORE * spark.sparkContext.defaultParallelism).mapInArrow(by_header, SHEET_SCHEMA)

"""Streaming jobs over the uploaded sheet, run until all present files are processed.

Each job streams ``<tables_dir>/sample_sheet.parquet`` through its
``foreachBatch`` handler with progress saved under the session's output
folder, then returns the current view. Running a job again resumes from the
saved progress: files already processed are not read again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cohortspark.session import output_path
from cohortspark.sources import table_path
from cohortspark.streaming.ingest import (
    INGEST_COLUMNS,
    SheetIngest,
    UploadCounter,
    file_glob,
    sheet_stream,
    winners_to_frequencies,
)


def _source(tables_dir: str) -> str:
    return file_glob(table_path(tables_dir, "sample_sheet"))


def _state_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Progress and logs of one job for one source: a rerun on the same source resumes,
    another source starts its own."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return output_path(spark, job, digest)


def streaming_sheet_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Newest valid line per sample, upserted into the sample store as lines stream in."""
    ingest = SheetIngest(root or _state_root(spark, "stream_ingest", tables_dir))
    ingest.run(sheet_stream(spark, _source(tables_dir)))
    return ingest.current(spark).select(*INGEST_COLUMNS)


def streaming_cell_frequencies(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current relative frequencies of every streamed sample's newest valid line."""
    ingest = SheetIngest(root or _state_root(spark, "stream_frequencies", tables_dir))
    ingest.run(sheet_stream(spark, _source(tables_dir)))
    return winners_to_frequencies(ingest.current(spark))


def streaming_upload_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running count of lines and distinct samples per project and upload day."""
    counter = UploadCounter(root or _state_root(spark, "stream_upload_counts", tables_dir))
    counter.run(sheet_stream(spark, _source(tables_dir)))
    return counter.current(spark)

"""Stores that are laid out by sample, so that merges and totals touch only what they need.

``split_store`` cuts samples and counts into buckets by a hash of the sample, each
in a folder of its own, and a version of the store lists the folders it consists of.
``merge_into_buckets`` rewrites the buckets that hold a merged sample and lists the
others as they are. ``cluster_tables`` registers samples and counts as bucketed
tables of the catalog, which Spark joins and groups by sample without moving them.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import composition as comp
from cohortspark.operators import sheet as sh
from cohortspark.plans.store import list_version, merge_parsed, unstored_subjects
from cohortspark.session import materialize, output_path
from cohortspark.sources import STORED_SCHEMAS, StudyTables, read_sheet, table_path, write_parquet
from cohortspark.sources.tables import PARTS_SCHEMA, read_parts, table_parts

#: Count rows to a bucket, on average, when a store is split; a merge writes a bucket in one task.
BUCKET_ROWS = 20_000_000
LEAST_BUCKETS = 16
SPLIT_TABLES = ("samples", "cell_counts")


def bucket_of(sample_id: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(sample_id), F.lit(buckets)).alias("bucket")


def write_buckets(store_dir: str, folder: str, name: str, rows: DataFrame, buckets: int) -> list[tuple]:
    """Write rows to one folder per bucket; returns the parts (see ``PARTS_SCHEMA``), one for each bucket that has rows."""
    path, schema = table_path(folder, name), STORED_SCHEMAS[name]
    placed = rows.select(*schema.fieldNames(), bucket_of("sample_id", buckets)).repartition("bucket")
    write_parquet(placed, posixpath.join(store_dir, path), ["bucket"])
    files = rows.sparkSession.read.schema(schema).parquet(posixpath.join(store_dir, path)).inputFiles()
    written = {int(posixpath.basename(posixpath.dirname(file)).removeprefix("bucket=")) for file in files}
    return [(name, bucket, buckets, posixpath.join(path, f"bucket={bucket}")) for bucket in sorted(written)]


def write_part(store_dir: str, folder: str, name: str, rows: DataFrame) -> list[tuple]:
    """Write rows of a table that isn't split as one part."""
    path = table_path(folder, name)
    write_parquet(rows.select(*STORED_SCHEMAS[name].fieldNames()), posixpath.join(store_dir, path))
    return [(name, None, None, path)]


def list_parts(spark: SparkSession, store_dir: str, folder: str, parts: list[tuple]) -> None:
    """Make a version that consists of ``parts`` the store's newest."""
    listed = spark.createDataFrame(parts, PARTS_SCHEMA).coalesce(1)
    write_parquet(listed, posixpath.join(store_dir, table_path(folder, "parts")))
    list_version(spark, store_dir, folder)


def split_store(tables: StudyTables, store_dir: str, buckets: int | None = None) -> None:
    """Write the stored tables as a new version whose samples and counts are split into buckets.

    By default a bucket has about :data:`BUCKET_ROWS` count rows.
    """
    spark, folder = tables.samples.sparkSession, f"version-{uuid.uuid4().hex}"
    buckets = buckets or max(LEAST_BUCKETS, round(tables.cell_counts.count() / BUCKET_ROWS))
    parts = [part for name in SPLIT_TABLES for part in write_buckets(store_dir, folder, name, getattr(tables, name), buckets)]
    parts += [part for name in ("subjects", "cell_populations") for part in write_part(store_dir, folder, name, getattr(tables, name))]
    list_parts(spark, store_dir, folder, parts)


def merge_into_buckets(spark: SparkSession, sheet: DataFrame, store_dir: str) -> set[int]:
    """Merge a sheet into a split store, as ``merge_sheet`` does; returns the buckets that were rewritten.

    Only buckets with a sample of a valid line are read and written; the new
    version shares the other folders with the one before. New subjects are
    added as a folder of their own, and invalid lines go to the version's
    ``quarantine`` table. A merge that stops halfway changes nothing.
    """
    parts, folder = table_parts(spark, store_dir), f"version-{uuid.uuid4().hex}"
    (buckets,) = {p["buckets"] for p in parts if p["buckets"]}
    split = materialize(sh.parse_lines(sh.distinct_lines(sheet)))
    touched = {r["bucket"] for r in split.filter("valid").select(bucket_of("sample", buckets)).distinct().collect()}
    changing = [p for p in parts if p["bucket"] is None or p["bucket"] in touched]
    tables = StudyTables(**{name: read_parts(spark, store_dir, changing, name) for name in STORED_SCHEMAS})
    merged = merge_parsed(tables, split)
    write_parquet(merged["quarantine"], posixpath.join(store_dir, table_path(folder, "quarantine")))
    listed = [tuple(p) for p in parts if p["bucket"] is None or p["bucket"] not in touched]
    if touched:
        listed += [part for name in SPLIT_TABLES for part in write_buckets(store_dir, folder, name, merged[name], buckets)]
        listed += write_part(store_dir, folder, "subjects", unstored_subjects(tables, split))
    list_parts(spark, store_dir, folder, listed)
    return touched


def bucketed_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Split the folder's stored tables into buckets, merge its sheet into them, and return the merged samples.

    A ``store_dir`` that is a split store already takes the sheet as it is.
    """
    store_dir = store_dir or output_path(spark, f"bucketed_store_{uuid.uuid4().hex}")
    if not table_parts(spark, store_dir):
        split_store(StudyTables.read(spark, tables_dir), store_dir)
    merge_into_buckets(spark, read_sheet(spark, tables_dir), store_dir)
    return StudyTables.read(spark, store_dir).samples


def cluster_tables(tables: StudyTables, prefix: str, folder: str, buckets: int = LEAST_BUCKETS) -> StudyTables:
    """Samples and counts as catalog tables ``<prefix>_samples`` and ``<prefix>_cell_counts``, bucketed by sample.

    Their files lie in ``folder``; tables of these names are replaced. Joins and
    groupings by sample on the returned tables leave the counts where they are.
    """
    spark, clustered = tables.samples.sparkSession, tables.as_dict()
    for name in SPLIT_TABLES:
        table = f"{prefix}_{name}"
        # One file per bucket.
        placed = clustered[name].repartition(buckets, "sample_id")
        writer = placed.write.mode("overwrite").format("parquet").bucketBy(buckets, "sample_id").sortBy("sample_id")
        writer.option("path", posixpath.join(folder, name)).saveAsTable(table)
        clustered[name] = spark.table(table)
    return StudyTables(**clustered)


def clustered_sample_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count and number of joined populations of every sample, from tables bucketed by sample."""
    run = uuid.uuid4().hex
    tables = StudyTables.read(spark, tables_dir)
    return comp.sample_totals(cluster_tables(tables, f"clustered_{run}", output_path(spark, "clustered", run)))

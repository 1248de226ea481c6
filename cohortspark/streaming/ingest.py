"""Structured Streaming ingest of uploaded sheet lines.

Sheet files land in a folder and are read as a file stream. Each micro-batch
is handled in ``foreachBatch`` and written to batch-numbered folders
(``<log>/batch=<id>``). A replayed batch (after a stop, the checkpoint makes
Spark rerun the last uncommitted batch with the same id and the same files)
overwrites its own folder, so no line is lost or applied twice.

What is kept between batches is partitioned, samples by a hash and counts by month.
A batch reads the partitions that it has lines for, and writes these anew; the
current table consists of every partition's newest copy. It holds for every sample
its newest valid line by arrival order, which does not depend on the order,
lateness or repetition of arrivals. Nothing is dropped for lateness, so no
watermark is set.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.config import DECLARED_POPULATIONS, RULES
from cohortspark.functions import percentage_of, round_half_even
from cohortspark.operators import sheet as sh
from cohortspark.operators.composition import PERCENT_DECIMALS
from cohortspark.operators.lookup import broadcast_if_small
from cohortspark.sources import SHEET_SCHEMA, write_parquet

BATCH_COLUMN = "batch"


def file_glob(path: str) -> str:
    """A glob matching exactly ``path``; the file stream source lists globs, not single files."""
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def sheet_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sheet lines from a folder (or glob) of Parquet sheet files, as a stream."""
    reader = spark.readStream.schema(SHEET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def batch_path(log_dir: str, batch_id: int) -> str:
    return posixpath.join(log_dir, f"{BATCH_COLUMN}={batch_id}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """All batches written to a log, or an empty frame before the first batch."""
    if not path_exists(spark, log_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log_dir)


class PartitionedState:
    """A table that batches update partition by partition.

    ``<folder>/batch=<id>/<key>=<value>`` holds a whole partition as that batch
    left it. Earlier copies stay until they are removed by hand.
    """

    def __init__(self, folder: str, schema: T.StructType, key: str):
        self.folder, self.schema, self.key = folder, schema, key

    def read(self, spark: SparkSession, values: list | None = None, before: int | None = None) -> DataFrame:
        """The newest copy of every partition, or of those with the given key values, as it was before a batch."""
        log = read_log(spark, self.folder, T.StructType([*self.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())]))
        if before is not None:
            log = log.filter(F.col(BATCH_COLUMN) < before)
        if values is not None:
            log = log.filter(is_one_of(self.key, values))
        # One row per partition; only its newest folder is read.
        newest = log.groupBy(F.col(self.key).alias("_key")).agg(F.max(BATCH_COLUMN).alias("_newest"))
        same = F.col(self.key).eqNullSafe(F.col("_key")) & (F.col(BATCH_COLUMN) == F.col("_newest"))
        return log.join(broadcast_if_small(newest), same).select(*self.schema.names)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_parquet(rows.repartition(self.key), batch_path(self.folder, batch_id), [self.key])


def is_one_of(column: str, values: list) -> F.Column:
    """Whether a column has one of the values, NULL being equal to NULL."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def values_of(rows: DataFrame, column: str) -> list:
    """The distinct values of a column that has few."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def run_stream(
    stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool = True
):
    """Start ``handle_batch`` over the stream with its progress in ``checkpoint_dir``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _rules_text() -> F.Column:
    names = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES if r != "duplicate_sample"]))
    return F.array_join(names, ",")


class SheetIngest:
    """Keeps every sample's newest valid sheet line, with invalid lines set aside.

    Layout under ``root``: ``winners`` (the sample store, in buckets of samples),
    ``quarantine`` (log of invalid lines with their rules), ``checkpoint``. The
    number of ``buckets`` can't change once lines have been taken in.
    """

    def __init__(self, root: str, buckets: int = 64):
        self.root, self.buckets = root, buckets
        self.winners = PartitionedState(posixpath.join(root, "winners"), winners_schema().add("bucket", T.LongType()), "bucket")
        self.quarantine_dir = posixpath.join(root, "quarantine")
        self.checkpoint_dir = posixpath.join(root, "checkpoint")

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Both writes read the parsed batch; keep it for the second one.
        parsed = sh.parse_lines(sh.distinct_lines(batch)).persist()
        try:
            invalid = parsed.filter(~F.col("valid")).select(
                "sheet_file", "sheet_line", "sample", _rules_text().alias("rules")
            )
            write_parquet(invalid, batch_path(self.quarantine_dir, batch_id))
            new = sh.winning_lines(parsed)
            touched = values_of(new.select(self.bucket()), "bucket")
            earlier = self.winners.read(batch.sparkSession, touched, before=batch_id).drop("bucket")
            newest = sh.winning_lines(new.unionByName(earlier).withColumn("valid", F.lit(True)))
            self.winners.write(newest.withColumn("bucket", self.bucket()), batch_id)
        finally:
            parsed.unpersist()

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("sample"), F.lit(self.buckets)).alias("bucket")

    def run(self, stream: DataFrame, available_now: bool = True):
        return run_stream(stream, self.handle_batch, self.checkpoint_dir, available_now)

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per sample with its newest valid line so far."""
        return self.winners.read(spark).drop("bucket")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("sheet_file", T.StringType()),
                T.StructField("sheet_line", T.LongType()),
                T.StructField("sample", T.StringType()),
                T.StructField("rules", T.StringType()),
            ]
        )
        return read_log(spark, self.quarantine_dir, schema).drop(BATCH_COLUMN).dropDuplicates(["sheet_file", "sheet_line"])


def winners_schema() -> T.StructType:
    ints = {"age", "time_from_treatment_start", *DECLARED_POPULATIONS}
    fields = [T.StructField("sample", T.StringType())]
    for name in sh.PARSED_COLUMNS:
        if name == "sample":
            continue
        if name == "sheet_line" or name in ints:
            kind = T.LongType()
        elif name == "uploaded_at":
            kind = T.TimestampType()
        else:
            kind = T.StringType()
        fields.append(T.StructField(name, kind))
    return T.StructType(fields)


INGEST_COLUMNS: tuple[str, ...] = (
    "sample",
    "subject",
    "project",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample_type",
    "time_from_treatment_start",
    *DECLARED_POPULATIONS,
    "sheet_file",
    "sheet_line",
    "uploaded_at",
)


def winners_to_frequencies(winners: DataFrame) -> DataFrame:
    """``sample, population, count, total_count, percentage`` from winning lines."""
    total = sum((F.col(p) for p in DECLARED_POPULATIONS[1:]), F.col(DECLARED_POPULATIONS[0]))
    with_total = winners.select("sample", total.alias("total_count"), *DECLARED_POPULATIONS)
    long = with_total.unpivot(["sample", "total_count"], list(DECLARED_POPULATIONS), "population", "count")
    share = round_half_even(percentage_of(F.col("count"), F.col("total_count")), PERCENT_DECIMALS)
    return long.select(
        "sample",
        "population",
        F.col("count").cast("bigint").alias("count"),
        F.col("total_count").cast("bigint").alias("total_count"),
        share.alias("percentage"),
    )


class UploadCounter:
    """Running line and distinct-sample counts per project and upload day.

    Each batch appends the lines not seen in earlier batches to a line log and
    writes new counts for their months: the previous ones plus the new lines and
    the new (project, day, sample) triples. Both are partitioned by month, so only
    the months of its lines are read; a line that is sent again has the same upload
    time. Replaying a batch rewrites its own folders from the batches before it,
    so nothing is counted twice.
    """

    LINE_SCHEMA = T.StructType(
        [
            T.StructField("sheet_file", T.StringType()),
            T.StructField("sheet_line", T.LongType()),
            T.StructField("project", T.StringType()),
            T.StructField("day", T.DateType()),
            T.StructField("month", T.DateType()),
            T.StructField("sample", T.StringType()),
            T.StructField(BATCH_COLUMN, T.LongType()),
        ]
    )
    COUNT_SCHEMA = T.StructType(
        [
            T.StructField("project", T.StringType()),
            T.StructField("day", T.DateType()),
            T.StructField("month", T.DateType()),
            T.StructField("lines", T.LongType()),
            T.StructField("samples", T.LongType()),
        ]
    )

    def __init__(self, root: str):
        self.root = root
        self.lines_dir = posixpath.join(root, "lines")
        self.counts = PartitionedState(posixpath.join(root, "counts"), self.COUNT_SCHEMA, "month")
        self.checkpoint_dir = posixpath.join(root, "checkpoint")

    @staticmethod
    def upload_day(uploaded_at: F.Column) -> F.Column:
        """UTC calendar date of a timestamp, independent of the session time zone."""
        return F.date_from_unix_date(F.floor(F.unix_micros(uploaded_at) / F.lit(86_400_000_000)).cast("int"))

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = sh.distinct_lines(batch).select(
            "sheet_file", "sheet_line", "project", self.upload_day(F.col("uploaded_at")).alias("day"), "sample"
        )
        lines = lines.withColumn("month", F.trunc("day", "month"))
        months = values_of(lines, "month")
        earlier = read_log(spark, self.lines_dir, self.LINE_SCHEMA).filter((F.col(BATCH_COLUMN) < batch_id) & is_one_of("month", months))
        new_lines = lines.join(earlier.select("sheet_file", "sheet_line"), ["sheet_file", "sheet_line"], "left_anti")
        new_lines = new_lines.persist()
        try:
            write_parquet(new_lines.repartition("month"), batch_path(self.lines_dir, batch_id), ["month"])
            seen_samples = earlier.filter(F.col("sample").isNotNull()).select("project", "day", "sample")
            fresh = new_lines.filter(F.col("sample").isNotNull()).select("project", "day", "sample").distinct()
            fresh = _null_safe_anti(fresh, seen_samples.distinct(), ["project", "day", "sample"])
            line_increments = new_lines.groupBy("project", "day").agg(F.count(F.lit(1)).alias("lines"))
            sample_increments = fresh.groupBy("project", "day").agg(F.count(F.lit(1)).alias("samples"))
            increments = _null_safe_outer(line_increments, sample_increments, ["project", "day"])
            previous = self.counts.read(spark, months, before=batch_id).drop("month")
            deltas = increments.withColumnRenamed("lines", "_dl").withColumnRenamed("samples", "_ds")
            merged = _null_safe_outer(previous, deltas, ["project", "day"])
            snapshot = merged.select(
                "project",
                "day",
                (F.coalesce("lines", F.lit(0)) + F.coalesce("_dl", F.lit(0))).cast("bigint").alias("lines"),
                (F.coalesce("samples", F.lit(0)) + F.coalesce("_ds", F.lit(0))).cast("bigint").alias("samples"),
            )
            self.counts.write(snapshot.withColumn("month", F.trunc("day", "month")), batch_id)
        finally:
            new_lines.unpersist()

    def run(self, stream: DataFrame, available_now: bool = True):
        return run_stream(stream, self.handle_batch, self.checkpoint_dir, available_now)

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest counts: ``project, day, lines, samples``."""
        return self.counts.read(spark).drop("month")


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys])
    condition = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        condition = term if condition is None else condition & term
    return left.join(renamed, condition, "left_anti")


def _null_safe_outer(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    condition = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        condition = term if condition is None else condition & term
    joined = left.join(renamed, condition, "full_outer")
    return joined.select(
        *[F.coalesce(left[k], renamed[f"__r_{k}"]).alias(k) for k in keys],
        *[c for c in left.columns if c not in keys],
        *[c for c in right.columns if c not in keys],
    )

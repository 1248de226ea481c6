"""Writers for result tables and stores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cohortspark.session import materialize, output_path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write a result as a CSV folder with a header, replacing earlier output; returns its number of rows.

    Quotes inside a field are doubled, as CSV readers expect; backslashes are
    ordinary characters, and outer spaces are kept. ``single_file`` gathers a small summary into one part
    file; detail tables keep their partitioning so every task writes its own part.
    The rows are counted while they are written.
    """
    written = Observation()
    out = (df.coalesce(1) if single_file else df).observe(written, F.count(F.lit(1)).alias("rows"))
    options = {"header": True, "emptyValue": '""', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode("overwrite").options(**options).csv(path)
    return written.get["rows"]


def write_summary(df: DataFrame, path: str) -> DataFrame:
    """Materialise a small result, write it as one CSV part file, and return it.

    The returned frame reads the checkpointed rows, so using it does not run
    the query again.
    """
    result = materialize(df)
    write_csv(result, path, single_file=True)
    return result


def keep_rows(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """``df`` computed once: written as Parquet to a new folder inside the output folder, and read from there.

    For large results that several outputs are made from.
    """
    path = output_path(df.sparkSession, "rows", uuid.uuid4().hex)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

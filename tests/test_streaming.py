"""Streaming ingest against the batch result, with restarts and repeated files."""

from __future__ import annotations

import os
import posixpath
import tempfile

from pyspark.sql import functions as F

from cohortspark.operators import sheet as sh
from cohortspark.streaming.ingest import SheetIngest, UploadCounter, sheet_stream, winners_to_frequencies
from tests.sheets import line, sheet


def _drop(spark, folder, name, rows):
    sheet(spark, rows).coalesce(1).write.mode("overwrite").parquet(posixpath.join(folder, name))


def _rows():
    return [
        line(file="uploads/a.csv", number=2, minutes=0, sample="S1", b_cell="5"),
        line(file="uploads/a.csv", number=3, minutes=0, sample="S2", project="PRJ0002"),
        line(file="uploads/fix.csv", number=2, minutes=3000, sample="S1", b_cell="7"),
        line(file="uploads/fix.csv", number=3, minutes=3000, sample="S2", b_cell="x"),
        line(file="uploads/late.csv", number=2, minutes=-600, sample="S1", b_cell="1"),
    ]


def test_stream_matches_batch_with_restart_and_repeats(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _rows()
    ingest, counter = SheetIngest(posixpath.join(root, "ingest")), UploadCounter(posixpath.join(root, "counts"))
    source = posixpath.join(landing, "*", "*.parquet")
    _drop(spark, landing, "f1", rows[:2])
    _drop(spark, landing, "f2", rows[2:3])
    ingest.run(sheet_stream(spark, source, max_files_per_trigger=1))
    counter.run(sheet_stream(spark, source, max_files_per_trigger=1))
    # A restart picks up new files only: the correction, a late line and a repeated file.
    _drop(spark, landing, "f3", rows[3:])
    _drop(spark, landing, "f4", rows[:2])
    ingest.run(sheet_stream(spark, source, max_files_per_trigger=1))
    counter.run(sheet_stream(spark, source, max_files_per_trigger=1))

    everything = sheet(spark, rows)
    expected = sh.winning_lines(sh.parse_lines(sh.distinct_lines(everything)))
    got = ingest.current(spark)
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    assert {r["sample"]: r["b_cell"] for r in got.collect()} == {"S1": 7, "S2": 10}
    assert [r["rules"] for r in ingest.quarantine(spark).collect()] == ["bad_integer"]

    counts = {(r["project"], str(r["day"])): (r["lines"], r["samples"]) for r in counter.current(spark).collect()}
    assert counts == {
        ("PRJ0001", "2026-01-01"): (2, 1),
        ("PRJ0002", "2026-01-01"): (1, 1),
        ("PRJ0001", "2026-01-03"): (2, 2),
    }

    freq = {r["population"]: r["percentage"] for r in winners_to_frequencies(got).filter(F.col("sample") == "S1").collect()}
    assert freq["b_cell"] == round(100 * 7 / 97, 4)


def test_batch_touches_only_its_partitions(spark):
    landing, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    ingest, counter = SheetIngest(posixpath.join(root, "ingest")), UploadCounter(posixpath.join(root, "counts"))
    source = posixpath.join(landing, "*", "*.parquet")
    for name, rows in (
        ("f1", [line(file="uploads/a.csv", number=i, minutes=44640 * (i % 5), sample=f"S{i}") for i in range(2, 82)]),
        ("f2", [line(file="uploads/b.csv", number=2, minutes=44640 * 3, sample="S7", b_cell="99")]),
    ):
        _drop(spark, landing, name, rows)
        ingest.run(sheet_stream(spark, source))
        counter.run(sheet_stream(spark, source))

    def parts(folder, batch):
        return [p for p in os.listdir(posixpath.join(root, folder, f"batch={batch}")) if "=" in p]

    assert len(parts("ingest/winners", 0)) > 30 and len(parts("ingest/winners", 1)) == 1
    assert len(parts("counts/counts", 0)) == 5 and parts("counts/counts", 1) == parts("counts/lines", 1) == ["month=2026-04-01"]
    samples = {r["sample"]: r["b_cell"] for r in ingest.current(spark).collect()}
    assert len(samples) == 80 and samples["S7"] == 99 and samples["S8"] != 99
    assert sum(r["lines"] for r in counter.current(spark).collect()) == 81

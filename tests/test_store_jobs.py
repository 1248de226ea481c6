"""Full-refresh load, quarantine, merge, integrity and round trip on made-up and given tables."""

from __future__ import annotations

import os
import posixpath
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortspark.operators import integrity
from cohortspark.plans import store
from cohortspark.sources import StudyTables
from cohortspark.sources.tables import current_folder
from tests.sheets import line, sheet


def _lookup(spark):
    names = ["b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte", "regulatory_t_cell"]
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "population_id bigint, population_name string")


def test_full_refresh_writes_nothing_on_violation(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clean = [line(number=2, sample="S1"), line(number=3, sample="S2", subject="SBJ2", sex="")]
    report = store.run_full_refresh(spark, sheet(spark, clean), _lookup(spark), target)
    assert report["samples_loaded"] == 2 and report["duplicate_sample"] == 0
    loaded = StudyTables.read(spark, target)
    assert loaded.samples.count() == 2 and loaded.cell_counts.count() == 10
    assert {r["gender"] for r in loaded.subjects.collect()} == {"M", ""}
    before = sorted(map(tuple, loaded.cell_counts.collect()))

    dirty = [line(number=2, sample="S1"), line(number=3, sample="S1", b_cell="-1"), line(number=4, sample="S4", age="x")]
    report = store.run_full_refresh(spark, sheet(spark, dirty), _lookup(spark), target)
    assert report == {
        "lines_read": 3,
        "bad_integer": 1,
        "missing_required": 0,
        "negative_count": 1,
        "duplicate_sample": 1,
        "samples_loaded": 0,
    }
    assert sorted(map(tuple, StudyTables.read(spark, target).cell_counts.collect())) == before


def test_quarantine_and_merge(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = [line(number=2, sample="S1"), line(number=3, sample="S2", subject="SBJ2")]
    store.run_full_refresh(spark, sheet(spark, first), _lookup(spark), base)
    stored = StudyTables.read(spark, base)
    update = [
        line(file="uploads/fix.csv", number=2, minutes=30, sample="S1", b_cell="99", response="no"),
        line(file="uploads/fix.csv", number=3, minutes=30, sample="S3", subject="SBJ3", age="50"),
        line(file="uploads/fix.csv", number=4, minutes=30, sample="S4", monocyte="oops"),
    ]
    merged = store.merge_sheet(stored, sheet(spark, update))
    samples = {r["sample_id"]: (r["response"], r["source"]) for r in merged["samples"].collect()}
    assert samples == {"S1": ("no", "sheet"), "S2": ("yes", "store"), "S3": ("yes", "sheet")}
    counts = {(r["sample_id"], r["population_id"]): r["cell_count"] for r in merged["cell_counts"].collect()}
    assert counts[("S1", 1)] == 99 and len(counts) == 15
    assert {r["subject_id"] for r in merged["subjects"].collect()} == {"SBJ000000001", "SBJ2", "SBJ3"}
    assert [(r["sample"], r["rules"]) for r in merged["quarantine"].collect()] == [("S4", "bad_integer")]

    # Merging the same sheet again into the merged tables changes nothing.
    again_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store.write_store({k: (v.drop("source") if k == "samples" else v) for k, v in merged.items()}, again_dir)
    twice = store.merge_sheet(StudyTables.read(spark, again_dir), sheet(spark, update))
    assert sorted(map(tuple, twice["cell_counts"].collect())) == sorted(map(tuple, merged["cell_counts"].collect()))
    assert sorted(map(tuple, twice["samples"].drop("source").collect())) == sorted(
        map(tuple, merged["samples"].drop("source").collect())
    )


def test_load_with_quarantine_on_given_sheet(spark, sf001):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    quarantined = store.load_with_quarantine(spark, sf001, target)
    loaded = StudyTables.read(spark, target)
    lines = spark.read.parquet(posixpath.join(sf001, "sample_sheet.parquet")).select("sheet_file", "sheet_line").distinct().count()
    assert quarantined.count() + loaded.samples.count() == lines
    report = {r["check"]: r["violations"] for r in integrity.integrity_report(loaded).collect()}
    assert report["sample_key_repeated"] == 0 and report["negative_count"] == 0 and report["required_null"] == 0
    rules = {r["rules"] for r in quarantined.collect()}
    assert all(set(r.split(",")) <= {"bad_integer", "missing_required", "negative_count", "duplicate_sample"} for r in rules)


def test_integrity_report_lists_every_check(spark, odd):
    report = store.store_integrity_report(spark, odd).collect()
    assert [r["check"] for r in report] == list(integrity.INTEGRITY_CHECKS)
    values = {r["check"]: r["violations"] for r in report}
    tables = StudyTables.read(spark, odd)
    orphans = tables.cell_counts.join(tables.samples.select("sample_id"), "sample_id", "left_anti").count()
    assert values["count_without_sample"] == orphans


def test_round_trip_is_identical(spark, odd):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = store.stored_tables_round_trip(spark, odd, target).collect()
    assert all(r["identical"] and r["rows_in"] == r["rows_out"] for r in rows)
    assert os.path.isdir(posixpath.join(target, "subjects.parquet"))
    blank = StudyTables.read(spark, target).subjects.filter(F.col("gender") == "").count()
    assert blank == StudyTables.read(spark, odd).subjects.filter(F.col("gender") == "").count()


def test_merge_job_on_given_tables(spark, sf0001):
    from cohortspark.operators import sheet as sh
    from cohortspark.sources import read_sheet

    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    merged = store.merge_sheet_into_store(spark, sf0001, target)
    winners = sh.winning_lines(sh.parse_lines(sh.distinct_lines(read_sheet(spark, sf0001)))).select("sample")
    stored = StudyTables.read(spark, sf0001).samples.select(F.col("sample_id").alias("sample"))
    expected = stored.union(winners).distinct().count()
    assert merged.count() == expected
    assert merged.filter(F.col("source") == "sheet").count() == winners.count()
    assert merged.select("sample_id").distinct().count() == expected
    again = store.merge_sheet_into_store(spark, sf0001, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_load_in_place_keeps_the_population_lookup(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _lookup(spark).write.parquet(posixpath.join(target, "cell_populations.parquet"))
    sheet(spark, [line(sample="S1")]).write.parquet(posixpath.join(target, "sample_sheet.parquet"))
    for _ in range(2):
        store.load_study_tables(spark, target, target)
        tables = StudyTables.read(spark, target)
        assert (tables.cell_populations.count(), tables.samples.count(), tables.cell_counts.count()) == (6, 1, 5)
    samples = store.merge_sheet_into_store(spark, target, target).collect()
    assert [(r["sample_id"], r["source"]) for r in samples] == [("S1", "sheet")]


def test_stop_between_two_tables_leaves_the_old_store(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store.run_full_refresh(spark, sheet(spark, [line(sample="S1")]), _lookup(spark), target)
    write, update = store.write_parquet, sheet(spark, [line(sample="S2"), line(number=3, sample="S3")])

    def stop_at_counts(frame, path):
        if path.endswith("cell_counts.parquet"):
            raise OSError("stopped")
        write(frame, path)

    monkeypatch.setattr(store, "write_parquet", stop_at_counts)
    with pytest.raises(OSError, match="stopped"):
        store.run_full_refresh(spark, update, _lookup(spark), target)
    assert [r["sample_id"] for r in StudyTables.read(spark, target).samples.collect()] == ["S1"]
    monkeypatch.undo()
    store.run_full_refresh(spark, update, _lookup(spark), target)
    assert {r["sample_id"] for r in StudyTables.read(spark, target).samples.collect()} == {"S2", "S3"}


def test_csv_folder_is_loaded_and_bad_records_are_set_aside(spark):
    folder, target = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    header = "comment,project,subject,condition,age,sex,treatment,response,sample,sample_type,time_from_treatment_start"
    counts = "b_cell,cd8_t_cell,cd4_t_cell,nk_cell,monocyte"
    # Made-up records: quotes, a comma and a line break in the comment, a short record, a repeated sample.
    with open(posixpath.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as handle:
        handle.write(f"{header},{counts}\n")
        handle.write('"said ""no"", then\nyes",P1,U1,melanoma,40,M,miraclib,,A1, PBMC ,0,1,2,3,4,5\n')
        handle.write('"x, ""y""",P1,U2,melanoma,40,M,miraclib,yes,A2,PBMC,0,1,2\n')
        handle.write(',P1,U3,melanoma,40,M,miraclib,yes,A3,PBMC,0,1,2,3,4,5\n')
    with open(posixpath.join(folder, "b.csv"), "w", encoding="utf-8") as handle:
        handle.write(f"{counts},{header}\n1,2,3,4,5,,P1,U3,melanoma,41,F,miraclib,yes,A3,PBMC,7\n")
    loaded = store.load_csv_folder(spark, folder, _lookup(spark), target).collect()
    assert [tuple(r) for r in loaded] == [("A1", "U1", " PBMC ", "miraclib", "", 0, 1, 2, 3, 4, 5)]
    refused = spark.read.parquet(posixpath.join(current_folder(spark, target), "quarantine.parquet")).collect()
    assert sorted((r["sample"], r["sheet_line"], r["rules"]) for r in refused) == [
        ("A2", 3, "missing_required"),
        ("A3", 2, "duplicate_sample"),
        ("A3", 4, "duplicate_sample"),
    ]
    with pytest.raises(AnalysisException):
        store.load_csv_folder(spark, posixpath.join(folder, "missing"), _lookup(spark), target)
    assert StudyTables.read(spark, target).samples.count() == 1

"""CSV sheet scanning, CSV result folders and the study run's written outputs."""

from __future__ import annotations

import csv
import os
import posixpath
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import sheet as sh
from cohortspark.plans import comparison, exploration, study
from cohortspark.sources import StudyTables, read_sheet_csv, write_csv

# A made-up uploaded sheet: columns out of order, an extra column, a quoted blank,
# a bare blank, a quoted comma and a short last line.
SHEET_CSV = (
    "sample,subject,project,condition,age,sex,treatment,response,sample_type,time_from_treatment_start,"
    "b_cell,cd8_t_cell,cd4_t_cell,nk_cell,monocyte,extra\n"
    'S1,SBJ1,PRJ1,melanoma,40,M,miraclib,"",PBMC,0,10,20,30,15,25,x\n'
    'S2,SBJ2,PRJ1,"melanoma, stage 3",,F,miraclib,yes,PBMC, 7 ,1_000,20,30,15,25,y\n'
    "S3,SBJ3,PRJ1,melanoma,41,M,miraclib,no,PBMC,0,10\n"
)


# The same kind of sheet with its columns in another order.
REORDERED_CSV = (
    "project,monocyte,nk_cell,cd4_t_cell,cd8_t_cell,b_cell,time_from_treatment_start,sample_type,sample,response,"
    "treatment,sex,age,condition,subject\n"
    "PRJ2,5,4,3,2,1,14,PBMC,S9,no,miraclib,F,33,melanoma,SBJ9\n"
)


def test_columns_far_to_the_right_are_read(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header, fields = SHEET_CSV.splitlines()[0], SHEET_CSV.splitlines()[1]
    extra = ",".join(f"extra_{i}" for i in range(70))
    with open(posixpath.join(folder, "wide.csv"), "w", encoding="utf-8") as handle:
        handle.write(f"{extra},{header}\n{extra},{fields}\n")
    (row,) = read_sheet_csv(spark, folder).collect()
    assert (row["sample"], row["sex"], row["b_cell"]) == ("S1", "M", "10")


@pytest.mark.parametrize("surplus", [1, 2, 40])
def test_surplus_fields_are_ignored(spark, surplus):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header, fields = SHEET_CSV.splitlines()[0], SHEET_CSV.splitlines()[1]
    with open(posixpath.join(folder, "long.csv"), "w", encoding="utf-8") as handle:
        handle.write(f"{header}\n{fields}{',more' * surplus}\n{fields}\n")
    rows = read_sheet_csv(spark, folder).drop("sheet_line").collect()
    assert len(rows) == 2 and rows[0] == rows[1] and (rows[0]["sample"], rows[0]["monocyte"]) == ("S1", "25")


def test_files_are_scanned_once(spark):
    # A made-up folder of uploads in two column orders, one of them with more columns than a sheet has.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wide = SHEET_CSV.splitlines()[:2]
    for i in range(30):
        lines = [f"more,other,{wide[0]}", *[f'"a ""b"", c",,{wide[1]}'] * 3] if i % 3 else REORDERED_CSV.splitlines()
        with open(posixpath.join(folder, f"sheet_{i:04d}.csv"), "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines))
    tracker, group = spark.sparkContext.statusTracker(), f"scan-{folder}"
    spark.sparkContext.setJobGroup(group, "scan")
    scanned = read_sheet_csv(spark, folder)
    spark.sparkContext.setJobGroup("", "")
    assert not tracker.getJobIdsForGroup(group)
    assert scanned._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    rows = {(r["sheet_file"][-8:-4], r["sheet_line"]): (r["sample"], r["monocyte"], r["response"]) for r in scanned.collect()}
    expected = {(f"{i:04d}", n): ("S1", "25", "") if i % 3 else ("S9", "5", "no") for i in range(30) for n in ((2, 3, 4) if i % 3 else (2,))}
    assert rows == expected


def test_means_by_response_can_be_written(spark, sf001):
    matrix = exploration.mean_frequency_matrix(spark, sf001)
    path = posixpath.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "matrix")
    matrix.write.parquet(path)
    names = exploration.column_names(sorted({r.response for r in exploration.mean_frequency_pivot(spark, sf001).collect()}))
    written = {r["population"]: r.asDict() for r in spark.read.parquet(path).collect()}
    for row in exploration.mean_frequency_pivot(spark, sf001).collect():
        assert written[row.population][names[row.response]] == row.mean_percentage


def test_csv_sheet_scan(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = posixpath.join(folder, "sheet_0001.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(SHEET_CSV)
    with open(posixpath.join(folder, "sheet_0002.csv"), "w", encoding="utf-8") as handle:
        handle.write(REORDERED_CSV)
    scanned = read_sheet_csv(spark, folder, uploaded_at="2026-02-01 00:00:00")
    other = scanned.filter(F.col("sheet_file").endswith("sheet_0002.csv")).collect()
    assert [(r["sample"], r["b_cell"], r["monocyte"], r["subject"], r["sheet_line"]) for r in other] == [
        ("S9", "1", "5", "SBJ9", 2)
    ]
    scanned = scanned.filter(F.col("sheet_file").endswith("sheet_0001.csv"))
    lines = scanned.orderBy("sheet_line").collect()
    assert [r["sheet_line"] for r in lines] == [2, 3, 4]
    assert lines[0]["response"] == "" and lines[1]["age"] == "" and lines[1]["condition"] == "melanoma, stage 3"
    assert lines[2]["b_cell"] == "10" and lines[2]["cd8_t_cell"] is None and lines[0]["comment"] is None
    assert lines[0]["sheet_file"].endswith("sheet_0001.csv")
    parsed = {r["sample"]: r for r in sh.parse_lines(scanned).collect()}
    assert parsed["S2"]["time_from_treatment_start"] == 7 and parsed["S2"]["b_cell"] == 1000
    assert parsed["S2"]["age"] is None and parsed["S2"]["valid"]
    assert not parsed["S3"]["valid"] and parsed["S3"]["missing_required_field"] == "cd8_t_cell"


def test_csv_result_keeps_blank_apart_from_null(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frame = spark.createDataFrame([("a", ""), ("b", None)], "k string, v string")
    write_csv(frame, folder)
    text = "".join(
        open(posixpath.join(folder, f), encoding="utf-8").read() for f in sorted(os.listdir(folder)) if f.endswith(".csv")
    )
    assert 'a,""' in text and "b,\n" in text


def test_csv_result_is_read_by_any_reader(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = ['a "quoted" one', "back\\slash", 'both \\" of them', "two\nlines", "a, b", " spaces ", '"']
    assert write_csv(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), folder, single_file=True) == len(texts)
    (part,) = [f for f in os.listdir(folder) if f.endswith(".csv")]
    with open(posixpath.join(folder, part), encoding="utf-8", newline="") as handle:
        records = list(csv.reader(handle))
    assert records == [["text", "n"], *([t, "1"] for t in texts)]


def test_study_counts_rows_not_lines(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = StudyTables.read(spark, sf0001).as_dict()
    tables["subjects"] = tables["subjects"].withColumn("project", F.concat("project", F.lit("\nsecond line")))
    expected = study.run_study(spark, StudyTables.read(spark, sf0001), posixpath.join(folder, "plain"))
    assert study.run_study(spark, StudyTables(**tables), posixpath.join(folder, "broken")) == expected


def test_study_outputs_are_the_query_results(spark, sf001):
    summary = {r["output"]: r["rows"] for r in study.study_outputs(spark, sf001).collect()}
    assert summary["part3_population_statistics"] == 5
    assert summary["part4_average_b_cells_male_responders"] == 1
    out = posixpath.join(spark.conf.get("spark.cohortspark.outputDir"), "study", "part3_population_statistics")
    written = spark.read.option("header", True).option("inferSchema", True).csv(out).orderBy("population").collect()
    expected = comparison.population_statistics(spark, sf001).orderBy("population").collect()
    assert [r["population"] for r in written] == [r["population"] for r in expected]
    assert [round(r["p_value"], 12) for r in written] == [round(r["p_value"], 12) for r in expected]
    frequencies = spark.read.option("header", True).csv(
        posixpath.join(spark.conf.get("spark.cohortspark.outputDir"), "study", "part2_cell_frequencies")
    )
    assert frequencies.count() == summary["part2_cell_frequencies"]
    assert frequencies.filter(F.col("percentage").isNull() & (F.col("total_count") != "0")).count() == 0

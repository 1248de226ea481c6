"""Sheet parsing, load rules and line histories on small made-up sheets."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortspark.functions import is_bad_integer, parse_integer
from cohortspark.operators import sheet as sh
from tests.sheets import line, sheet


def test_integer_parsing(spark):
    texts = [" 12 ", "\t7\n", "", "   ", None, "1.0", "+7", "-10768", "1_234", "1__2", "_1", "NA", "12a", "99999999999999999999"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = frame.select(parse_integer(F.col("t")).alias("v"), is_bad_integer(F.col("t")).alias("bad")).collect()
    assert [r["v"] for r in rows] == [12, 7, None, None, None, None, 7, -10768, 1234, None, None, None, None, None]
    assert [r["bad"] for r in rows] == [False, False, False, False, False, True, False, False, False, True, True, True, True, True]


def test_rules_and_first_field(spark):
    rows = [
        line(number=2, sample="S1"),
        line(number=3, sample="S2", age="4.5", b_cell=""),
        line(number=4, sample="S3", cd4_t_cell="-3", nk_cell="-1"),
        line(number=5, sample="S4", project=None, time_from_treatment_start=None),
        line(number=6, sample="S5", response="", sex=""),
        line(number=7, sample="S5"),
    ]
    found = {(r["sheet_line"], r["rule"]): r["field"] for r in sh.sheet_violations(sheet(spark, rows)).collect()}
    assert found == {
        (3, "bad_integer"): "age",
        (3, "missing_required"): "b_cell",
        (4, "negative_count"): "cd4_t_cell",
        (5, "missing_required"): "project",
        (6, "duplicate_sample"): None,
        (7, "duplicate_sample"): None,
    }
    valid = {r["sheet_line"]: r["valid"] for r in sh.parse_sheet_lines(sheet(spark, rows)).collect()}
    assert valid == {2: True, 3: False, 4: False, 5: False, 6: True, 7: True}


def test_copies_count_once(spark):
    rows = [line(number=2), line(number=2), line(number=3, sample="S9")]
    assert sh.distinct_lines(sheet(spark, rows)).count() == 2
    summary = sh.file_summary(sheet(spark, rows)).first()
    assert (summary["lines"], summary["received_twice"], summary["samples"]) == (2, 1, 2)


def test_first_line_wins_under_any_partitioning(spark):
    rows = [
        line(file="uploads/b.csv", number=9, minutes=5, sample="S2", age="41"),
        line(file="uploads/a.csv", number=2, minutes=0, sample="S1", age="40"),
        line(file="uploads/a.csv", number=3, minutes=0, sample="S3", age=" ", sex="F"),
    ]
    for partitions in (1, 3, 7):
        frame = sheet(spark, rows).repartition(partitions)
        subject = sh.subjects_first_wins(sh.parse_lines(sh.distinct_lines(frame))).first()
        assert (subject["age"], subject["gender"]) == (40, "M")


def test_late_lines_and_conflicts(spark):
    rows = [
        line(file="uploads/a.csv", number=2, minutes=0, sample="S1"),
        line(file="uploads/corrections/fix.csv", number=2, minutes=90, sample="S1", b_cell="11"),
        line(file="uploads/c.csv", number=2, minutes=120, sample="S1"),
        line(file="uploads/a.csv", number=3, minutes=0, sample="S2", age="41", subject="SBJ000000001"),
    ]
    late = {r["sheet_file"]: (r["delay_seconds"], r["changed"]) for r in sh.late_lines(sheet(spark, rows)).collect()}
    assert late == {"uploads/corrections/fix.csv": (5400, True), "uploads/c.csv": (7200, False)}
    dup = sh.duplicate_samples(sheet(spark, rows)).first()
    assert (dup["sample"], dup["lines"], dup["conflicting"]) == ("S1", 3, True)
    conflicts = {(r["attribute"], r["lines"], r["variants"]) for r in sh.conflicting_subjects(sheet(spark, rows)).collect()}
    assert conflicts == {("age", 4, 2)}


def test_newest_valid_line_wins(spark):
    rows = [
        line(file="uploads/a.csv", number=2, minutes=0, sample="S1", b_cell="1"),
        line(file="uploads/b.csv", number=2, minutes=10, sample="S1", b_cell="2"),
        line(file="uploads/c.csv", number=2, minutes=20, sample="S1", b_cell="bad"),
    ]
    winner = sh.winning_lines(sh.parse_lines(sheet(spark, rows))).first()
    assert (winner["sheet_file"], winner["b_cell"]) == ("uploads/b.csv", 2)


def test_a_time_before_treatment_is_valid_but_a_missing_one_is_not(spark):
    rows = sheet(spark, [line(number=2, time_from_treatment_start="-7"), line(number=3, time_from_treatment_start=" ")])
    assert {r.sheet_line: r.valid for r in sh.parse_sheet_lines(rows).collect()} == {2: True, 3: False}


def test_versions_by_hand(spark):
    rows = [
        line(number=2, minutes=0, age="40"),
        line(number=3, minutes=1, age="+40 "),  # the same number
        line(number=4, minutes=2, age=None, b_cell="11"),
        line(number=5, minutes=2, age=None, b_cell="bad"),  # not valid
        line(number=6, minutes=2, age="40"),
    ]
    got = sh.sample_versions(sh.parse_sheet_lines(sheet(spark, rows + rows[::-1]))).orderBy("version").collect()
    assert [(r.version, r.sheet_line, r.changed) for r in got] == [(1, 2, None), (2, 4, "age,b_cell"), (3, 6, "age,b_cell")]
    assert [r.valid_to for r in got] == [r.valid_from for r in got[1:]] + [None]

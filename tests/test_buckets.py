"""Stores split into buckets, merges that rewrite only some of them, and tables clustered by sample."""

from __future__ import annotations

import re
import tempfile

from cohortspark.plans import buckets, composition, store
from cohortspark.sources import StudyTables, read_sheet
from cohortspark.sources.tables import table_parts
from tests.sheets import line, sheet
from tests.test_store_jobs import _lookup


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows_of(frame):
    return sorted(map(str, frame.collect()))


def test_small_merge_shares_most_buckets(spark):
    loaded, target = new_folder(), new_folder()
    lines = [line(number=i, sample=f"S{i}", subject=f"SBJ{i % 40}") for i in range(2, 202)]
    store.run_full_refresh(spark, sheet(spark, lines), _lookup(spark), loaded)
    tables = StudyTables.read(spark, loaded)
    buckets.split_store(tables, target, buckets=20)
    assert all(rows_of(a) == rows_of(b) for a, b in zip(StudyTables.read(spark, target).as_dict().values(), tables.as_dict().values(), strict=True))

    before = {tuple(p) for p in table_parts(spark, target)}
    update = sheet(
        spark,
        [
            line(file="uploads/fix.csv", number=2, minutes=30, sample="S7", b_cell="99", response="no"),
            line(file="uploads/fix.csv", number=3, minutes=30, sample="new", subject="SBJ-new"),
            line(file="uploads/fix.csv", number=4, minutes=30, sample="S9", monocyte="oops"),
        ],
    )
    touched = buckets.merge_into_buckets(spark, update, target)
    after = {tuple(p) for p in table_parts(spark, target)}
    assert 1 <= len(touched) <= 2 and len(before - after) <= 4 and {p[1] for p in before - after} <= touched
    expected = store.merge_sheet(tables, update)
    merged = StudyTables.read(spark, target)
    for name in ("samples", "subjects", "cell_counts", "cell_populations"):
        table = getattr(merged, name)
        assert rows_of(table) == rows_of(expected[name].select(*table.columns)), name

    # Merging the same sheet again changes nothing, nor does a sheet without valid lines.
    buckets.merge_into_buckets(spark, update, target)
    assert buckets.merge_into_buckets(spark, update.filter("sample = 'S9'"), target) == set()
    assert rows_of(StudyTables.read(spark, target).cell_counts) == rows_of(merged.cell_counts)
    assert rows_of(StudyTables.read(spark, target).subjects) == rows_of(merged.subjects)


def test_merge_of_given_sheet(spark, sf0001):
    merged = buckets.bucketed_merge(spark, sf0001)
    expected = store.merge_sheet(StudyTables.read(spark, sf0001), read_sheet(spark, sf0001))["samples"]
    assert rows_of(merged) == rows_of(expected.drop("source"))


def test_totals_of_clustered_tables_leave_the_counts_in_place(spark, sf0001):
    earlier = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        totals = buckets.clustered_sample_totals(spark, sf0001)
        plan = totals._jdf.queryExecution().executedPlan().toString()
        rows = rows_of(totals)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", earlier)
    assert rows == rows_of(composition.sample_totals(spark, sf0001))
    above_counts = re.match(r"(?s).*?_cell_counts\[", plan)[0]
    assert "SortMergeJoin" in above_counts and "Exchange" not in above_counts

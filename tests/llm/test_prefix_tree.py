"""The tree of beginnings against a dictionary of all of them."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cohortspark.llm.prefix_tree import tree_report

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def slow_tree(conversations):
    """Rows of the report for {conv_id: [(role, text), ...]}."""
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    rows = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], digest))
    return rows


def check(spark, conversations, ids=None):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in tree_report(spark.createDataFrame(rows, SCHEMA).repartition(3), ids).collect()]
    assert sorted(got, key=str) == sorted(slow_tree(conversations), key=str)


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("rows_a_block", ["3", "10000"])
def test_random_conversations(spark, seed, rows_a_block):
    # Made-up turns, few enough that many conversations begin alike.
    rng = random.Random(seed)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_a_block)
    try:
        turns = [("user", "é"), ("user", "hello"), ("assistant", "hello"), ("assistant", "")]
        check(spark, {rng.randrange(-50, 900): [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 7]))] for _ in range(150)})
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")


def test_equal_and_long_conversations(spark):
    # Made-up turns: one conversation repeated under many ids, one very long, one without turns.
    same = {i: [("user", "hi"), ("assistant", "there")] for i in range(700)}
    check(spark, same | {1000: [("user", "hi")] * 300, 1001: [], 1002: [("user", "hi"), ("assistant", "there"), ("user", "x")]})


def test_odd_rows(spark):
    # Made-up turns with missing values, repeated rows and a column that the result names too.
    rows = [(1, None, None, "a", "p"), (1, 0, "user", None, "p"), (1, 0, "user", None, "p"), (None, 0, "user", "lost", None), (2, 5, "", "a", "q")]
    got = [tuple(r) for r in tree_report(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted(slow_tree({1: [("", "a"), ("user", ""), ("user", "")], 2: [("", "a")]}), key=str)
    assert tree_report(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = tree_report(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(7, 0, None, 1, 0, 1, 0)]

"""The mix of sources: targets against a loop that shares out the excess, and limits on what is taken."""

from __future__ import annotations

import posixpath

import pytest

from cohortspark.llm import source_mix
from cohortspark.llm.source_mix import WEIGHTS, apportion, mix_report, mixed_documents


def loop_targets(sizes):
    """Share by weight, cut at twice the size, and share again until nothing is cut."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def check(documents, close):
    rows = mix_report(documents).collect()
    assert sorted((str(r.doc_id), r.size) for r in rows) == sorted((str(r.doc_id), len((r.text or "").encode().split())) for r in documents.collect())
    sources = {}
    source_of = {r.doc_id: r.source for r in documents.collect()}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        sources.setdefault(source_of[r.doc_id], []).append(r)
    want = loop_targets({s: sum(r.size for r in rs) for s, rs in sources.items()})
    for s, rs in sources.items():
        assert {r.source_size for r in rs} == {sum(r.size for r in rs)}
        assert rs[0].target == pytest.approx(want[s])
        assert abs(sum(r.taken for r in rs) - want[s]) <= close * max(want[s], 1) + 64
    assert sorted(map(str, rows)) == sorted(map(str, mix_report(documents).collect()))


def test_all_documents(spark, data_root):
    for folder in ("sf0.01", "odd"):
        check(spark.read.parquet(posixpath.join(data_root, folder, "documents.parquet")), 0.02)


def test_made_up_sources(spark):
    rows = [(i, None if i % 7 == 0 else "word " * (i % 50), [None, "a", "B", "é"][i % 4 if i % 3 else 1], 1) for i in range(400)]
    documents = spark.createDataFrame([*rows, (400, "w " * 50000, "huge", 2), (401, "", "empty", 3)], "doc_id long, text string, source string, size long")
    check(documents, 0.02)
    assert mix_report(documents.limit(0)).count() == 0
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.groupBy("doc_id").count().where("count > 2").count() == 0


def test_highest_quotients_win(spark):
    parts = spark.createDataFrame([("a", 0, 50, 6.0), ("b", 0, 50, 3.0), ("c", 0, 50, 1.0)], "source string, shard long, blocks long, wanted double")
    quotas = {r.source: r.quota for r in apportion(parts).collect()}
    given = dict.fromkeys("abc", 0)
    for _ in range(10):
        given[max("abc", key=lambda s: {"a": 6, "b": 3, "c": 1}[s] / (2 * given[s] + 1))] += 1
    assert quotas == given


def test_small_sources_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_DOCUMENTS", 10)
    # Made-up documents: two small sources, of 10 and 70 words a document, beside a large one.
    rows = [(i, "word " * 100, "a") for i in range(400)] + [(400 + i, "word " * 10, "b") for i in range(9)] + [(500 + i, "word " * 70, "c") for i in range(9)]
    found = mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for first, last in ((0, 399), (400, 499), (500, 599)):
        source = [r for r in found if first <= r.doc_id <= last]
        assert abs(sum(r.taken for r in source) - source[0].target) <= 1

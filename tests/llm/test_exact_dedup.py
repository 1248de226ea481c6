"""Groups of equal texts against a dictionary of whole texts."""

from __future__ import annotations

import hashlib
import posixpath
from collections import defaultdict

from cohortspark.llm.exact_dedup import build_index, deduplicate, text_digests


def normal(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def check(documents):
    groups = defaultdict(list)
    rows = documents.collect()
    for r in rows:
        groups[normal(r.text)].append(r.doc_id)
    want = []
    for r in rows:
        same = groups[normal(r.text)]
        keep = max((i for i in same if i is not None), default=None)
        want.append((r.doc_id, keep, len(same), keep == r.doc_id, hashlib.sha256(normal(r.text).encode()).hexdigest()))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in deduplicate(documents).collect())


def test_all_documents(spark, data_root):
    for folder in ("sf0.01", "odd"):
        check(spark.read.parquet(posixpath.join(data_root, folder, "documents.parquet")))


def test_odd_rows_and_a_hot_text(spark):
    rows = [(i, "Copied Text" if i % 3 == 0 else f"text {i % 500}", "clash") for i in range(3000)]
    rows += [(None, "copied text", ""), (None, "only null", ""), (5000, None, ""), (5001, "", ""), (7, "é", ""), (8, "É", ""), (9, "x" * 300000, ""), (9, "x" * 300000, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    check(documents)
    assert deduplicate(documents.limit(0)).count() == 0


def test_texts_of_earlier_documents_go(spark):
    schema = "doc_id long, text string"
    earlier = build_index(text_digests(spark.createDataFrame([(i, f"old {i % 700}") for i in range(1000)], schema)))
    new = spark.createDataFrame([(5000 + i, f"{'OLD' if i % 2 else 'new'} {i % 800}") for i in range(1600)], schema)
    got = {r.doc_id: r for r in deduplicate(new, earlier).collect()}
    for i in range(1600):
        known = i % 2 == 1 and i % 800 < 700
        keep = (i % 800 + 700 if i % 800 < 300 else i % 800) if known else 5000 + i % 800 + 800
        assert (got[5000 + i].keep_id, got[5000 + i].kept) == (keep, not known and i >= 800)

"""Secret positions against Python's own regular expressions. All credentials here are made up."""

from __future__ import annotations

import hashlib
import posixpath
import re

from cohortspark.llm.secret_scan import BASE_RULES, SecretRule, scan_secrets, secret_report, trigram_query

KINDS = (
    ("assign", re.compile(BASE_RULES[0].pattern, re.ASCII), lambda m: len(m[2]) >= 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
)


def base_spans(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, p, keep) in enumerate(KINDS) for m in p.finditer(text or "") if keep(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def check(documents):
    rows = secret_report(documents).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in documents.select("doc_id").collect())
    for row in rows:
        spans = base_spans(texts[row.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), (row, spans)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(k == x for x, *_ in spans) for k in ("assign", "access", "hex"))
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))
    return rows


def test_all_documents(spark, data_root):
    rows = check(spark.read.parquet(posixpath.join(data_root, "sf0.01", "documents.parquet")))
    assert sum(r.n_assign + r.n_access + r.n_hex for r in rows) > 0


def test_made_up_texts(spark):
    texts = [
        None, "", "token=token:abcdef", 'PassWord" :  "hunter2-long', "api_key=abc apikey: abcdef123", "é🙂 secret=ééé secret=abcdefg",
        "AKIAAKIA" + "Z9" * 9 + " AKIASHORT", "deadbeef" * 3 + "x" + "0" * 23 + "g" + "a" * 5000, "passwd=" + "x" * 20000,
        "ghp_" + "aB3" * 12 + "\nsecret = 123456\n", "token: a b token:'abcdefg'", "PAſſWORD=abcdefgh " * 3,
    ]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in check(documents)}
    assert "github:0:40" in rows[9].spans
    twice = documents.unionByName(documents.where("doc_id = 3")).unionByName(documents.where("doc_id = 4").selectExpr("cast(null as long) doc_id", "text", "spans"))
    assert secret_report(twice).count() == len(texts) + 2
    assert secret_report(documents.limit(0)).count() == 0


def test_trigram_queries():
    assert trigram_query(r"AKIA[A-Z0-9]+") == [{"aki", "kia"}]
    assert trigram_query(r"api_?key") == [{"api", "pi_", "i_k", "_ke", "key"}, {"api", "pik", "ike", "key"}]
    assert trigram_query(r"[0-9a-f]{24,}") is None
    assert trigram_query(r"(abc|de)x?") is None
    assert trigram_query(r"(ab)+cd") == [{"abc", "bcd"}]


def test_rules_without_trigrams_only(spark):
    documents = spark.createDataFrame([(1, "a12 b3")], "doc_id long, text string")
    (row,) = scan_secrets(documents, (SecretRule("digits", r"[0-9]+"),)).collect()
    assert [(s.kind, s.start, s.stop) for s in row.spans] == [("digits", 1, 3), ("digits", 5, 6)]

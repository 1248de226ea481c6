"""URL rules against a plain loop over all rules."""

from __future__ import annotations

import posixpath

from cohortspark.llm.jobs import URL_RULES
from cohortspark.llm.url_filter import filter_urls, rule_report

RULE_SCHEMA = "host string, path string, verdict string"


def expected(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
        path = rest[: min([rest.index(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [
        (len(h + p), v == "block", h + p, v)
        for h, p, v in rules
        if (h == "" or f".{host}".endswith(f".{h}")) and path.startswith(p)
    ]
    best = max(fits, default=(0, False, None, default))
    return host, path, best[2], best[3]


def check(pages, rules, spark):
    got = filter_urls(pages, spark.createDataFrame(rules, RULE_SCHEMA))
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    want = sorted((str(r.page_id), *map(str, expected(r.url, rules))) for r in pages.collect())
    assert sorted(tuple(map(str, r)) for r in got.collect()) == want


def test_all_pages(spark, data_root):
    check(spark.read.parquet(posixpath.join(data_root, "sf0.01", "pages.parquet")), list(URL_RULES), spark)


def test_odd_urls_and_nested_rules(spark):
    urls = [
        None, "", "no scheme", "http://", "http://A.Example.COM", "http://a.example.com/en/x?y#z", "ftp://example.com-x/en/",
        "http://example.com?q=/en/", "x://www.example.com/en/1://b", "http://www.example.com/en/", "http://notexample.com/en/",
        "http://b.a.example.com/en/deep/er", "http://example.com/en/\nnext", "http://" + "a." * 120 + "net/fr/", "http://ÉX.net/es/",
    ]
    rows = [(i, url, "clash", "clash") for i, url in enumerate(urls + urls[:5])] + [(None, urls[5], "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, path string")
    rules = [*URL_RULES, ("a.example.com", "/en/deep", "block"), ("example.com", "/en/", "block"), ("com", "/en/", "allow"), ("com", "/en/", "block")]
    check(pages, rules, spark)
    check(pages, [*rules, ("", "", "block")], spark)


def test_no_rows_and_no_rules(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert filter_urls(pages, spark.createDataFrame(list(URL_RULES), RULE_SCHEMA)).count() == 0
    one = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert [tuple(r) for r in filter_urls(one, spark.createDataFrame([], RULE_SCHEMA)).collect()] == [(1, "a.b", "/c", None, "allow")]


def test_report_counts_every_page_once(spark, data_root):
    pages = spark.read.parquet(posixpath.join(data_root, "sf0.01", "pages.parquet"))
    rules = [*URL_RULES, ("nowhere.Invalid", "/", "block")]
    judged = [expected(r.url, rules) for r in pages.collect()]
    got = {(r.rule, r.verdict): r for r in rule_report(pages, spark.createDataFrame(rules, RULE_SCHEMA)).collect()}
    assert set(got) == {(rule, verdict) for _, _, rule, verdict in judged} | {(h.lower() + p, v) for h, p, v in rules}
    for (rule, verdict), row in got.items():
        hosts = [host for host, _, *found in judged if found == [rule, verdict]]
        assert (row.pages, row.hosts) == (len(hosts), len(set(hosts) - {""})) and row.share == len(hosts) / len(judged)
    assert rule_report(pages.limit(0), spark.createDataFrame(rules, RULE_SCHEMA)).filter("pages > 0 OR share IS NOT NULL").count() == 0

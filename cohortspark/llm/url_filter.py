"""URL rules as intervals over reversed host names, matched in one sorted sweep.

A host is keyed by its labels from right to left (``www.example.com`` becomes
``com.example.www.``), so a rule's host and all its subdomains form one interval
of the sorted keys, and the intervals of different rules are nested or disjoint.
A sweep over the sorted keys of hosts and rules keeps the rules that are still
open, one slot per number of labels; each url then takes the longest open rule
that its path starts with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(column, UPPER, LOWER)


def host_key(host: Column) -> Column:
    """Sort key of a host: labels from right to left, each followed by a dot; empty for no host."""
    reversed_labels = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
    return F.when(host == "", "").otherwise(reversed_labels)


def parse_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id, host, path``: the host up to ``/``, ``?`` or ``#``, then the path up to ``?`` or ``#``.

    Both are empty for a NULL url and for one without ``://``.
    """
    text = F.coalesce(F.col(url), F.lit(""))
    return pages.select(
        F.col(page_id).alias("page_id"),
        ascii_lower(F.regexp_extract(text, URL_PARTS, 1)).alias("host"),
        F.regexp_extract(text, URL_PARTS, 2).alias("path"),
    )


def open_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``key, open``: for each distinct host key, the rules whose host is this host or a parent of it.

    ``hosts`` has ``key``; ``rules`` has ``key`` and an array ``rules``, one row
    per host. Keys are range-partitioned, so no task needs the whole sort, and
    the rules still open at the end of a range are carried to the next ones.
    """
    labels = F.size(F.split("key", r"\.")) - 1
    starts = rules.select("key", labels.alias("labels"), "rules")
    # Host names have at most 127 labels, so there are at most 128 slots.
    slots = sorted(row.labels for row in starts.select("labels").distinct().collect())
    points = hosts.select("key", F.lit(None).cast("int").alias("labels"), F.lit(None).cast(starts.schema["rules"].dataType).alias("rules"))
    # Checkpointed, because a range partition's number is only stable once written.
    ranged = materialize(starts.unionByName(points).repartitionByRange("key").withColumn("part", F.spark_partition_id()))

    def opened(slot: int) -> Column:
        return F.when(F.col("labels") == slot, F.struct("key", "rules"))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    carried = (
        ranged.groupBy("part")
        .agg(*[F.max_by(opened(s), F.when(F.col("labels") == s, F.col("key"))).alias(f"last{s}") for s in slots])
        .select("part", *[F.last(f"last{s}", ignorenulls=True).over(earlier).alias(f"carried{s}") for s in slots])
    )
    sweep = Window.partitionBy("part").orderBy("key", F.col("labels").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = ranged.join(carried, "part")
    for s in slots:
        swept = swept.withColumn(f"slot{s}", F.coalesce(F.last(opened(s), ignorenulls=True).over(sweep), f"carried{s}"))
    still_open = [
        F.when(F.col("key").startswith(F.col(f"slot{s}.key")), F.col(f"slot{s}.rules")) for s in slots
    ]
    stack = F.flatten(F.filter(F.array(*still_open), lambda r: r.isNotNull()))
    return swept.where(F.col("labels").isNull()).select("key", stack.alias("open")).where(F.size("open") > 0)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page; one row per input row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A
    rule fits its host and all subdomains when the url's path starts with the
    rule's path; the longest ``host + path`` wins, and ``block`` wins a tie.
    Without a fitting rule ``rule`` is NULL and the verdict is ``default``. Rules
    with a NULL field are ignored, repeated ones count once, and a rule with an
    empty host fits every url.
    """
    fields = F.struct(
        F.length(F.concat("host", "path")).alias("length"),
        (F.col("verdict") == "block").alias("blocks"),
        F.concat("host", "path").alias("rule"),
        "path",
        "verdict",
    )
    by_host = (
        rules.select(ascii_lower(F.col("host")).alias("host"), "path", "verdict")
        .dropna()
        .groupBy(host_key(F.col("host")).alias("key"))
        .agg(F.collect_set(fields).alias("rules"))
    )
    parsed = parse_urls(pages, page_id, url).withColumn("key", host_key(F.col("host")))
    if by_host.isEmpty():
        return parsed.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    stacks = open_rules(parsed.select("key").distinct(), by_host)
    fitting = F.array_max(F.filter("open", lambda r: F.col("path").startswith(r["path"])))
    return parsed.join(stacks, "key", "left").withColumn("best", fitting).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def rule_report(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``rule, verdict, pages, hosts, share``: what each rule decides, with a row for each rule that fits nothing.

    ``rule`` is NULL for pages that no rule fits, and for pages without a host,
    which are judged alike. ``share`` is the part of all pages.
    """
    found = filter_urls(pages, rules, default).groupBy("rule", "verdict").agg(
        F.count(F.lit(1)).alias("pages"), F.count_distinct(F.when(F.col("host") != "", F.col("host"))).alias("hosts")
    )
    idle = rules.dropna().select(F.concat(ascii_lower(F.col("host")), "path").alias("rule"), "verdict", F.lit(0).alias("pages"), F.lit(0).alias("hosts"))
    both = found.unionByName(idle).groupBy("rule", "verdict").agg(F.sum("pages").alias("pages"), F.sum("hosts").alias("hosts"))
    # One row per rule.
    return both.withColumn("share", F.try_divide("pages", F.sum("pages").over(Window.partitionBy())))

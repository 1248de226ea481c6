"""Personal data against Python's own regular expressions. All names, numbers and addresses here are made up."""

from __future__ import annotations

import hashlib
import math
import posixpath
import random
import re

from cohortspark.llm.personal_data import find_personal_data, personal_data_report, sanitise


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


KINDS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
)


def check(documents):
    rows = personal_data_report(documents).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in documents.select("doc_id").collect())
    for row in rows:
        text = texts[row.doc_id] or ""
        found = sorted((m.start(), i, k, m.end()) for i, (k, p, keep) in enumerate(KINDS) for m in re.finditer(p, text) if keep(m[0]))
        joined = ",".join(f"{k}:{a}:{b}" for a, _, k, b in found)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), (row, joined)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(f[2] == k for f in found) for k, *_ in KINDS]
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))
    return rows


def test_all_documents(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = check(spark.read.parquet(posixpath.join(data_root, folder, "documents.parquet")))
        assert sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in rows) > 0


def test_made_up_texts(spark):
    texts = [
        None, "", "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.0004", "4111 1111-1111 1111 4111111111111112 0000000000000",
        "+1 (234) 567-8901 +12 3 +1-2-3-4-5-6-7-8-9-0-1-2-3-4-5-6 é🙂 +44.20.7946.0958.", "a." * 30000 + "@", "1 " * 30000, "1." * 30000, "x" * 100000,
        "me@host..com me@host.com. @@a@b.cc@d.ee",
    ]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    check(documents)
    repeated = documents.where("doc_id < 5").unionByName(documents.where("doc_id = 2"))
    assert personal_data_report(repeated).count() == 6
    assert personal_data_report(documents.limit(0)).count() == 0


def test_terms_that_reveal_an_identifier_are_removed(spark):
    filler = [(i, f"plain words about number {i} and the weather") for i in range(100, 160)]
    told = [(i, f"{word} told Quillfeather that ann@example.org likes the weather") for i, word in enumerate("today once later often".split())]
    documents = spark.createDataFrame([*told, *filler, (99, "Nobody saw QUILLFEATHER, they say.")], "doc_id long, text string")
    found = find_personal_data(documents)
    clean = {r.doc_id: r.text for r in sanitise(documents, found).collect()}
    assert "Quillfeather" not in clean[0] and "[email]" in clean[0] and "weather" in clean[0]
    assert clean[99] == "Nobody saw , they say."
    assert all(clean[i] == text for i, text in filler)


def slow_terms(texts):
    """Every word that reveals an address, by the definition."""
    addresses = [{a.lower() for a in re.findall(r"\S+@\S+\.org", t)} for t in texts]
    plain = [set(re.findall(r"\w+", re.sub(r"\S+@\S+\.org", " ", t.lower()))) for t in texts]
    whole = [set(re.findall(r"\w+", t.lower())) for t in texts]
    found = set()
    for address in set().union(*addresses):
        having = [i for i, a in enumerate(addresses) if address in a]
        information = math.log2(len(texts) / len(having))
        for term in set().union(*(plain[i] for i in having)):
            both = [i for i in having if term in plain[i]]
            together = len(both)
            missing = math.log2(sum(term in w for w in whole) / together)
            if len({texts[i] for i in both}) >= 3 and information > 0 and information - missing >= 0.9 * information:
                found.add(term)
    return found


def test_terms_anywhere_in_the_text(spark):
    rng = random.Random(4)
    common = [f"word{i}" for i in range(40)]

    def filler(n):
        return " ".join(rng.choices(common, k=n))

    texts = [f"Quillfeather {filler(60)} {filler(i + 1)} write to quill@example.org" for i in range(6)]
    texts += [f"{filler(5)} Li li@example.org {filler(20)}" for _ in range(4)]
    texts += [f"{filler(30)} Brown {filler(3)} {'brown@example.org' if i < 3 else ''}" for i in range(12)]
    texts += [filler(25) for _ in range(80)] + texts[:1] * 5 + ["Once at@example.org Twice"] * 4
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = set()
    for row in find_personal_data(documents).collect():
        marked |= {s["found"].lower() for s in row.spans if s["kind"] == "term"}
    assert marked == slow_terms(texts)
    assert {"quillfeather", "li"} <= marked and not marked & {"brown", "once", *common}

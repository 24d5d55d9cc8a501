"""Url rules and host reputation, on urls made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.llm.queries import url_verdicts
from basketry.llm.reputation import Rule, filter_urls, host_reputation

RULES = [Rule("allow", "org"), Rule("block", "a.org", "/es/"), Rule("allow", "a.org", "/es/ok"), Rule("block", "com", "/de/")]


def outcomes(spark):
    rows = [("http://bad.x.com/1", 1)] * 60 + [("http://few.x.com/1", 1)] * 2 + [("http://fine.net/1", 0)] * 200
    rows += [(f"http://h{k}.y.net/1", k % 7 == 0) for k in range(100)] + [(None, 1), ("http://n.net", None)]
    return spark.createDataFrame([(u, None if b is None else int(b)) for u, b in rows], "url string, bad int")


def verdicts(spark, urls):
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string").withColumn("rule", F.lit(9))
    rows = sorted(filter_urls(pages, outcomes(spark), RULES).collect(), key=lambda r: r.page_id)
    return [(r.host, r.path, r.rule, r.verdict) for r in rows]


def test_parts_and_longest_rule(spark):
    assert verdicts(
        spark,
        ["http://WWW.A.org/es/x?q=/de/", "https://a.org/es/okay#top", "x://ba.org/es/", "ftp://z.com/de/1", "http://a.org",
         "http://a.org?x=://b.com/de/", None, "no-scheme.org/es/", "http://É.com/DE/\n1", "http://a.org:80/es/"],
    ) == [
        ("www.a.org", "/es/x", "a.org/es/", "block"),
        ("a.org", "/es/okay", "a.org/es/ok", "allow"),
        ("ba.org", "/es/", "org/", "allow"),
        ("z.com", "/de/1", "com/de/", "block"),
        ("a.org", "", None, "allow"),
        ("a.org", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("É.com", "/DE/\n1", None, "allow"),
        ("a.org:80", "/es/", None, "allow"),
    ]  # the last host ends with a port, so no rule for a host fits it


def test_reputation_shrinks_hosts_with_few_pages(spark):
    known = {r.host: r for r in host_reputation(outcomes(spark)).collect()}
    assert known["bad.x.com"].bad_share > known["few.x.com"].bad_share > known["fine.net"].bad_share
    assert known["few.x.com"].bad_share_sd > known["bad.x.com"].bad_share_sd
    got = verdicts(spark, ["http://bad.x.com/9", "http://fine.net/9", "http://unknown.net/9"])
    assert [v for *_, v in got] == ["block", "allow", "allow"]


def test_no_labels_and_no_pages(spark):
    none = outcomes(spark).limit(0)
    pages = spark.createDataFrame([("http://a.com/1",), ("http://a.com/1",)], "url string")
    assert [r.verdict for r in filter_urls(pages, none).collect()] == ["allow"] * 2
    assert filter_urls(pages.limit(0), none).count() == 0


def test_reputation_follows_the_list_of_suffixes(spark):
    """Blogs of one provider share a domain, unless the list names the provider's host as a suffix."""
    rows = [(f"http://bad.blogs.example/{k}", 1) for k in range(80)] + [(f"http://s{k}.net/", 0) for k in range(80)]
    rows += [("http://www.good.blogs.example/1", 0), ("http://new.bad.blogs.example/1", 0)]
    labelled = spark.createDataFrame(rows, "url string, bad int")
    suffixes = spark.createDataFrame([("Blogs.example",), ("example",), ("net",), (None,), ("net",)], "suffix string")
    shares = {
        known: {r.host: r.bad_share for r in host_reputation(labelled, suffixes if known else None).collect()}
        for known in (False, True)
    }
    assert len(shares[True]) == len(shares[False]) == 83
    good, new = "www.good.blogs.example", "new.bad.blogs.example"
    assert shares[False][good] == shares[False][new]
    assert shares[True][good] < shares[True][new]


def test_registered_job_blocks_a_bad_host(spark, tmp_path):
    """Pages, documents and labels made up for the test; one host has only bad documents."""
    pages = [(k, f"http://{'spam' if k % 2 else 'fine'}.net/en/{k}") for k in range(400)]
    pages += [(900, "http://spam.net/other"), (901, "http://www.example.org/es/1"), (902, None)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(400)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(spark, str(tmp_path)).collect()}
    expected = {k: (None, "block" if k % 2 else "allow") for k in range(400)}
    assert got == expected | {900: (None, "block"), 901: ("example.org/es/", "block"), 902: (None, "allow")}

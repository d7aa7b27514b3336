"""Address rules on small pages. All addresses and rules are made up for the tests."""

from __future__ import annotations

import plain
from furrow.llm.url_rules import Rule, judge_urls

RULES = [
    Rule("block", "com"), Rule("allow", "b.com"), Rule("block", "a.b.com", "/x"), Rule("allow", "a.b.com", "/x/y"), Rule("block", "b.com", "/x/yz"),
    Rule("allow", "ab.com", "/"), Rule("block", "net", "/long/path"), Rule("allow", "c.net", "/long/pa"), Rule("block", "c.net", "/long/pa"),
]
URLS = [
    None, "", "no scheme", "://", "http://com", "http://B.com", "http://a.b.com/x/y/z?x/yz", "http://q.a.b.com/x/yz#://net", "https://a.b.com?/x", "ftp://xb.com/",
    "http://ab.com", "http://ab.com/", "http://c.net/long/path", "http://c.net/long/pa", "http://com.", "http://.com/", "http://x..com/", "x://Ä.com/\nü?a", "http://b.com:80/",
]


def test_nested_rules(spark):
    rows = [(i, url, "x") for i, url in enumerate(URLS)]
    pages = spark.createDataFrame(rows + [(None, "http://b.com/", "x")], "page_id bigint, url string, host string")
    got = {row.page_id: tuple(row)[1:] for row in judge_urls(pages, spark.createDataFrame(RULES), "none").collect()}
    assert got.pop(None) == ("b.com", "/", "b.com", "allow")
    assert got == plain.url_verdicts([row[:2] for row in rows], RULES, "none")


def test_rules_stay_open_across_ranges(spark):
    """With more ranges than hosts, rules opened in one range decide hosts in later ones."""
    pages = spark.createDataFrame([(i, f"http://h{i % 40}.b.com/{i}") for i in range(400)], "page_id bigint, url string")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = judge_urls(pages, spark.createDataFrame([Rule("block", "com", "/1"), Rule("allow", "h7.b.com")])).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(got) == 400
    for row in got:
        assert row.rule == ("h7.b.com" if row.host.startswith("h7.") else "com/1" if row.path.startswith("/1") else None)


def test_without_pages_or_rules(spark):
    pages, rules = spark.createDataFrame([(1, "http://a.com/")], "page_id bigint, url string"), spark.createDataFrame(RULES)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(row) for row in judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.com", "/", None, "allow")]

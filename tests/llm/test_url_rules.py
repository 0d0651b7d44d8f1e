"""URL rules against a plain reading of the same rules over small rows."""

import re
import time

from shelfwise.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.b.org", "", "block")]
URLS = [
    "http://example.net/en/1", "https://EXAMPLE.net/de", "http://x.example.com/de/a?b#c", "http://example.com/de", "http://notexample.com/de/1",
    "http://q.org/fr/", "http://net", "http://net/", "http://x.a.b.org?q=/fr/", "http://x.a.b.org/fr/1", "no scheme", "", None, "x://y://net/",
    "http://example.net/en/1", "http://Ünet.net/en/#", "http://" + "a." * 300 + "net/" + "p" * 5000, "http://a\nb.net/x",
]


def plain(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_every_url_gets_the_longest_rule(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id bigint, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain(u) for i, u in enumerate(URLS)}


def test_hosts_of_many_labels_cost_no_more_than_others(spark):
    urls = [f"http://{'a.' * n}net/{n}" for n in range(40_000, 40_020)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = spark.createDataFrame([*RULES, (None, "/x", "block")], "host string, path string, verdict string")
    judge_urls(pages.limit(1), rules).collect()
    start = time.monotonic()
    assert {r.rule for r in judge_urls(pages, rules).collect()} == {"net/"}
    assert time.monotonic() - start < 20  # every suffix of each host took 28 seconds a host


def test_repeated_rows_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/"), (None, "http://a.net/")], "page_id bigint, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [r.rule for r in judge_urls(pages, rules).collect()] == ["net/"] * 3
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [r.verdict for r in judge_urls(pages, rules.limit(0)).collect()] == ["allow"] * 3

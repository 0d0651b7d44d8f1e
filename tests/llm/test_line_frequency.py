"""Quality rules against plain Python over texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from shelfwise.llm.line_frequency import Limits, judge_documents, keep_good_documents

WORD = r"[^\x20\x09-\x0D]+"


def plain(text):
    words = re.findall(WORD, text or "")
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), n < 10 or 100 * len(covered) > 20 * n)


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab cd é# \t\n \x0b <x> 𝄞", k=rng.randint(0, 90))) for _ in range(200)]
    texts += [None, "", "\n\n", "one", "a b c d e " * 3000, "x y z " * 12, " ".join(map(str, range(30000)))]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, source string, host int")
    got = {r.doc_id: tuple(r)[1:] for r in judge_documents(docs).collect()}
    assert {k: v[:-1] for k, v in got.items()} == {i: plain(t) for i, t in enumerate(texts)}
    assert all(v[-1] == (not v[-2]) for v in got.values())


@pytest.fixture
def hosts(spark):
    def own(i):
        return " ".join(f"w{i}x{k}" for k in range(12))

    rows = [(i, f"Shared  Line\n{own(i)}", "a") for i in range(8)]
    rows += [(20, "shared  line \nshared  line and a few more words here to pass the base\n shared  line", "b")]
    rows += [(30, "SHARED  LINE\n" * 6 + "end", "a"), (31, own(31), "a"), (31, own(31), "a"), (32, own(31), None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def test_depleted_documents_go_by_host(hosts):
    limits = Limits(min_words=0, max_repeat_percent=100, host_documents=3)
    kept = {r.doc_id: r.kept for r in judge_documents(hosts, limits).collect()}
    assert [k for k, v in kept.items() if not v] == [30]
    texts = {r.doc_id: r.text for r in hosts.collect()}
    cleaned = {i: t.removeprefix("Shared  Line\n") for i, t in texts.items() if i != 30}
    good = keep_good_documents(hosts, limits)
    assert good.columns == hosts.columns and {r.doc_id: r.text for r in good.collect()} == cleaned
    assert sorted(r.doc_id for r in good.collect()) == [*range(8), 20, 31, 31, 32]


def test_boilerplate_counts_alike_on_hosts_of_any_size(spark):
    menu = "home and news and sport and weather and travel and more from us"

    def own(name, n):
        return " ".join(f"{name}{n}x{k}" for k in range(12))

    rows = [("small", f"{menu}\n{own('s', i)}") for i in range(12)] + [("hot", f"{menu}\n{own('h', i)}" if i < 12 else own("h", i)) for i in range(1000)]
    rows += [(host, f"{menu}\nend") for host in ("small", "hot", "other")]
    # Near copies: ten long lines in common, one short line of their own, and the menu.
    article = "\n".join(own("line", k) for k in range(10))
    rows += [("hot", f"{menu}\n{article}\ncopy {i}") for i in range(300)]
    docs = spark.createDataFrame([(i, text, host) for i, (host, text) in enumerate(rows)], "doc_id bigint, text string, source string")
    rejected = {r.doc_id for r in judge_documents(docs).where("NOT kept").collect()}
    assert [rows[i] for i in sorted(rejected)] == [("small", f"{menu}\nend"), ("hot", f"{menu}\nend")]


def test_copies_are_one_document(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(i, text, "a") for i in range(50)], "doc_id bigint, text string, source string")
    assert judge_documents(docs, Limits(host_documents=2)).where("kept").count() == 50
    assert judge_documents(docs.limit(0)).count() == 0

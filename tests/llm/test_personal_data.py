"""Personal data against plain patterns and on numbers that follow each other; all data are made up for the test."""

import random
import re

from shelfwise.llm import jobs
from shelfwise.llm.personal_data import KINDS, _example, by_field, by_pattern, find_personal_data, trained_field, valid

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(c) for i, d in enumerate(reversed(digits)) for c in str(int(d) * (1 + i % 2))) % 10 == 0


def plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]
            if good():
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def test_patterns_match_their_plain_form():
    rng = random.Random(8)
    for _ in range(30000):
        text = "".join(rng.choices(["1", "07", "255", ".", ".", "@", "a", "-b", "+", "+1", " ", "(", ")", "é", "٣", "\n", "4111111111111111"], k=rng.randrange(25)))
        assert by_pattern(text) == plain(text), text
    long = "9" * 300_000 + "." * 9 + "a" * 300_000 + "@" * 1000
    assert by_pattern(long) == []


def test_numbers_that_follow_each_other_are_told_apart():
    rng, field, right, wrong, total = random.Random(9), trained_field(), 0, 0, 0
    for _ in range(400):
        items = [_example(rng) for _ in range(3)]
        items = [i for i in items if i[1] != 1] or items[:1]
        text, want = "", set()
        for item, kind in items:
            start = len(text) + bool(text)
            text += (" " if text else "") + item
            if kind:
                want.add((start, start + len(item), KINDS[kind - 1]))
        known = by_pattern(text)
        got = set(known) | set(by_field(text, known, field))
        right, wrong, total = right + len(want & got), wrong + len(got - want), total + len(want)
    assert right > 0.85 * total and wrong < 0.12 * total
    text = "Call +1 (555) 010-0199 4111 1111 1111 1111 or write to jo (at) example (dot) com, not on 2024-05-12 10:30."
    assert {text[a:b] for a, b, _ in by_field(text, by_pattern(text), field)} == {"+1 (555) 010-0199", "4111 1111 1111 1111", "jo (at) example (dot) com"}


def test_rows_and_digests(spark, tmp_path):
    texts = [None, "", "a@b.co é\U0001f600 1.2.3.4", "a@b.co é\U0001f600 1.2.3.4", "+1 (555) 010-0199 4111 1111 1111 1111"]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.by_pattern) for s in r.spans] for r in find_personal_data(documents).collect()}
    both = [("email", 0, 6, True), ("ip", 10, 17, True)]
    assert got == {0: [], 1: [], 2: both, 3: both, 4: [("phone", 0, 17, False), ("card", 18, 37, False)]}
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.personal_data(spark, str(tmp_path)).collect()}
    assert (rows[2].n_email, rows[2].n_ip, rows[2].n_card, rows[2].spans) == (1, 1, 0, "email:0:6,ip:10:17")
    assert (rows[4].n_phone, rows[4].spans) == (0, "phone:0:17,card:18:37") and rows[0].spans == ""
    assert find_personal_data(documents.limit(0)).count() == 0
    assert valid("ip", "001.2.3.255") and not valid("ip", "1.2.3." + "9" * 5000)

"""Conversation repair against a plain search over all edits; all messages are made up for the test."""

import hashlib
import random
from functools import lru_cache

from pyspark.sql import functions as F

from shelfwise.llm import conversation_repair
from shelfwise.llm.conversation_repair import SYMBOLS, cheapest_edits, repair_conversations

EMPTY = hashlib.sha256(b"").hexdigest()


def plain_repair(rows):
    """(cost, edits, roles) of the cheapest repair of (role letter, must go, truncated) rows, the least edits of equal cost."""

    @lru_cache(maxsize=None)
    def best(i, last, added):
        new = "a" if last == "u" else "u"
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if added < 3:
            c, e, r = best(i, new, added + 1)
            ways.append((c + 5, "I" + e, (new, *r)))
        if i < len(rows):
            role, must_go, truncated = rows[i]
            c, e, r = best(i + 1, last, 0)
            ways.append((c + 2, "D" + e, r))
            if not must_go:
                c, e, r = best(i + 1, new, 0)
                ways.append((c + 1 + 5 * truncated, "R" + e, (new, *r)))
                if role == new or (role == "s" and last == "") or (role == "u" and last == "s"):
                    c, e, r = best(i + 1, role, 0)
                    ways.append((c + 5 * truncated, "K" + e, (role, *r)))
        return min(ways) if ways else (10**6, "", ())

    return best(0, "", 0)


def test_edits_match_a_plain_search(monkeypatch):
    rng = random.Random(3)
    strings = ["".join(rng.choices(SYMBOLS, [9, 9, 9, 2, 1, 1, 1, 1, 1, 1, 1, 1, 3, 3, 3, 1], k=rng.randrange(12))) for _ in range(1500)]
    strings += ["".join(rng.choices("ABCD", k=n)) for n in (50, 63, 64, 65, 200)]
    want = [plain_repair(tuple(("suao"[SYMBOLS.index(c) % 4], SYMBOLS.index(c) // 4 in (1, 2), SYMBOLS.index(c) // 4 == 3) for c in s)) for s in strings]
    for piece, at_once in ((256, 1 << 17), (4, 40), (1, 7)):
        monkeypatch.setattr(conversation_repair, "PIECE", piece)
        monkeypatch.setattr(conversation_repair, "AT_ONCE", at_once)
        cost, edits = cheapest_edits(strings)
        assert list(zip(cost.tolist(), edits, strict=True)) == [w[:2] for w in want]


def plain_report(rows):
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    turns = [r[0] for r in rows if r[0] is not None]
    counts, marks, seen = [0, 0, 0], [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = 0 if not bare else 1 if (role, text) in seen else 2 if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        marks.append((role[:1], fault in (0, 1), fault == 2))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marks, marks[1:], strict=False))
    cost, edits, roles = plain_repair(tuple(marks))
    lines, left, new = [], iter(rows), {"u": "user", "a": "assistant"}
    roles = iter(roles)
    for e in edits:
        row = None if e == "I" else next(left)
        if e != "D":
            role = next(roles)
            lines.append(f"{row[1] if e == 'K' else new[role]}:{'' if e == 'I' else row[2]}")
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_whole_conversations_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", 2)
    rng = random.Random(4)
    talks = {}
    for conv in [None, *range(60)]:
        texts = ["Hello there.", "What is it?", "cut off in the", "", " \n", None, "É!", "a.\t"]
        talks[conv] = [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", "", None, "user", "assistant"]), rng.choice(texts)) for _ in range(rng.choice([1, 3, 6, 12]))]
    rows = [(c, *r, "clash") for c, own in talks.items() for r in own]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, step string").repartition(5)
    reports, repaired = repair_conversations(messages)
    last = {r.conv_id: r.d.digest for r in repaired.groupBy("conv_id").agg(F.max(F.struct("step", "digest")).alias("d")).collect()}
    got = {r.conv_id: (*r[1:], last.get(r.conv_id, EMPTY)) for r in reports.collect()}
    assert got == {c: plain_report(own) for c, own in talks.items()}


def test_one_long_conversation_and_an_empty_table(spark):
    rows = [(1, i, "user" if i % 2 else "system", f"line {i}.") for i in range(9000)]
    reports, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    report = reports.collect()[0]
    roles = repaired.orderBy("step").select("role", "edit").collect()
    assert report.audit.count("D") + len(roles) == 9000 and report.cost == sum({"K": 0, "R": 1, "D": 2}[e] for e in report.audit)
    assert [r.role for r in roles[1:]] == ["user", "assistant"] * (len(roles) // 2)
    nothing = repair_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string"))
    assert [t.count() for t in nothing] == [0, 0]

"""Reply threads of made-up conversations."""

import random
import textwrap

import pytest

from shelfwise.llm import quoted_chat
from shelfwise.llm.quoted_chat import reply_threads

# Made up for the test: turns 0..5 of one conversation; 3 answers 1, 4 answers 3, 5 starts anew.
TALK = [
    ("a", "Shall we meet on Monday?\nOr is Tuesday better?"),
    ("b", "> Shall we meet on  monday\nMonday is fine."),
    ("c", "On Friday, A wrote:\n> Or is Tuesday better?\n\nTuesday for me."),
    ("a", "> > Shall we meet on Monday?\n> Monday is fine.\nGood, Monday then."),
    ("b", ">>Monday is fine.\n> Good, Monday then.\n> lost line\nSee you."),
    ("c", "> a line that nobody wrote\nNew question"),
]


@pytest.fixture
def messages(spark):
    return spark.createDataFrame([(1, i, r, t, 0) for i, (r, t) in enumerate(TALK)], "conv_id bigint, turn bigint, role string, text string, thread int")


def test_threads_and_own_text(messages):
    got = [tuple(r)[1:] for r in reply_threads(messages).orderBy("conv_id", "thread", "turn").collect()]
    assert got == [
        (0, 0, None, "a", TALK[0][1]),
        (0, 1, 0, "b", "Monday is fine."),
        (0, 2, 0, "c", "Tuesday for me."),
        (0, 3, 1, "a", "Good, Monday then."),
        (0, 4, 3, "b", "See you."),
        (5, 5, None, "c", "New question"),
    ]


def made_up_thread(rng, conv):
    """Messages of random words; all but the first quote a part of an earlier one, wrapped anew: (conv, turn, text, own words)."""
    words = [f"w{i}" for i in range(60)]
    thread = []
    for turn in range(12):
        own = rng.choices(words, k=rng.randint(16, 80))
        text = textwrap.fill(" ".join(own), rng.randint(20, 70))
        if thread:
            said = rng.choice(thread)[3]
            start = rng.randint(0, len(said) - 16)
            part = " ".join(said[start : start + rng.randint(16, 60)]).upper()
            text = textwrap.fill(part, rng.randint(20, 70), initial_indent="> ", subsequent_indent="> ") + "\n\n" + text
        thread.append((conv, turn, text, own))
    return thread


@pytest.mark.parametrize("block", [4096, 3])
def test_rewrapped_quotes_find_their_message(spark, monkeypatch, block):
    """Against a plain search for the quoted words in every earlier message."""
    monkeypatch.setattr(quoted_chat, "BLOCK_TURNS", block)
    rng = random.Random(3)
    rows = [m for conv in range(20) for m in made_up_thread(rng, conv)]
    said = {(conv, turn): " ".join(own) + " " for conv, turn, _, own in rows}

    def plain(conv, turn, text):
        quote = " ".join(line[2:] for line in text.split("\n") if line.startswith("> ")).lower() + " "
        return max((t for t in range(turn) if quote in said[conv, t]), default=None)

    messages = spark.createDataFrame([(c, t, "user", text) for c, t, text, _ in rows], "conv_id bigint, turn bigint, role string, text string")
    got = {(r.conv_id, r.turn): r.reply_to for r in reply_threads(messages).collect()}
    assert got == {(c, t): plain(c, t, text) for c, t, text, _ in rows}


def test_short_quotes_of_whole_lines_wrapped_anew(spark):
    rows = [(1, 0, "u", "Hello Kim\nshall we meet on Monday or on Tuesday\nBye"), (1, 1, "a", "no"), (1, 2, "a", "> shall we meet on\n> Monday or on Tuesday\nTuesday")]
    got = reply_threads(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert {r.turn: r.reply_to for r in got} == {0: None, 1: None, 2: 0}


def test_long_chain_is_one_thread(spark):
    rows = [(1, i, "u", (f"> line {i - 1}\n" if i else "") + f"line {i}") for i in range(300)]
    got = reply_threads(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert {(r.turn, r.thread, r.reply_to) for r in got} == {(i, 0, i - 1 if i else None) for i in range(300)}


def test_odd_rows(spark, messages):
    rows = [(None, 1, "u", "> x\ny"), (2, None, "u", "> x\ny"), (2, 1, None, None), (2, 1, "u", "x"), (2, 2, "u", "> x\n> x\n" + "z " * 50000), (3, 2, "u", ">"), (2, 2, "u", "> x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = sorted(((r.conv_id, r.turn, r.reply_to, r.text[:3]) for r in reply_threads(df).collect()), key=str)
    assert got == sorted([(None, 1, None, "y"), (2, None, None, "y"), (2, 1, None, ""), (2, 1, None, "x"), (2, 2, 1, "z z"), (3, 2, None, ""), (2, 2, 1, "")], key=str)
    assert reply_threads(messages.limit(0)).count() == 0

"""Find e-mail addresses, IP addresses, payment cards and phone numbers in texts.

Patterns with exact checks find the clear cases.  They miss numbers that stand next to
each other, since nothing parts "+1 (555) 010-0199 4111 1111 1111 1111" but its meaning,
numbers without the usual marks, and addresses that are spelled out.  For these, a
semi-Markov conditional random field reads what the patterns leave: it scores whole
stretches of up to ``MOST_GROUPS`` groups of characters by their lengths, marks and check
digits, and a dynamic program picks boundaries and kinds together.  A stretch can only be of a kind
whose exact check it passes.

The field is trained when it is first needed, on examples written by the rules below, so
that a text always gives the same result, whatever corpus it stands in.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: The second way through eats digits that start no address, so that each is read once.
QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}|[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What may hold numbers that the patterns miss, and its groups.
NUMBERS = re.compile(r"[0-9]++(?:[\x20().+-]{1,3}[0-9]++)*+")
NUMBER = re.compile(r"[+(]*[0-9]+")
#: A spelled-out address: its at sign, and what may stand before and after it.
SPELLED_AT = re.compile(r"[\[({]\x20?(?:at|AT|@)\x20?[\])}]|(?<=\x20)@(?=\x20)")
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.|\x20?[\[({]\x20?(?:dot|DOT|\.)\x20?[\])}]\x20?)[A-Za-z0-9-]+){1,5}")
NAME = re.compile(r"[A-Za-z0-9-]+")

#: The most groups in a stretch, the examples that the field learns from, and how often it reads them.
MOST_GROUPS, EXAMPLES, EPOCHS = 8, 400, 12


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """The exact check of a kind."""
    if kind == "email":
        return any(c.isalpha() for c in text)
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isdecimal() for p in parts) and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def by_pattern(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all stretches that fit the pattern and the check of a kind, in order."""
    found, end = [], 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            found.append((start, end, "email"))
    for kind, pattern in (("ip", QUAD), ("card", CARD), ("phone", PHONE)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# --- the semi-Markov conditional random field --------------------------------


def _features(text: str) -> list[str]:
    """What a whole stretch looks like."""
    groups = re.findall(r"[0-9]+", text)
    digits = "".join(groups)
    out = ["any", f"digits {min(len(digits), 20)}", f"groups {len(groups)}", "marks " + "".join(sorted(set(re.sub(r"\w", "", text)))), f"first {text[0] if text[0] in '+(' else ''}"]
    if len(groups) <= 5:
        out.append("lengths " + "-".join(str(len(g)) for g in groups))
    if re.search(r"[A-Za-z]", text):
        out.append("letters")
        out.append(f"last {min(len(NAME.findall(text)[-1]), 8)}")
    return out


class Field:
    """Weights of features by kind, and of kinds that follow each other; kind 0 is text that is nothing personal."""

    def __init__(self) -> None:
        self.names: dict[str, int] = {}
        self.weights = np.zeros((0, len(KINDS) + 1))
        self.turns = np.zeros((len(KINDS) + 1,) * 2)

    def lattice(self, text: str, groups: list[tuple[int, int]], learn: bool = False) -> list[tuple[int, int, list[int], list[int]]]:
        """(first group, group after the last, possible kinds, features) of all stretches in order of their end.

        A stretch can only be of a kind whose check it passes; what is nothing personal goes group by group.
        """
        out = []
        for end in range(1, len(groups) + 1):
            for start in range(max(0, end - MOST_GROUPS), end):
                stretch = text[groups[start][0] : groups[end - 1][1]]
                kinds = [0] * (end - start == 1) + [i for i, kind in enumerate(KINDS, 1) if valid(kind, stretch)]
                if kinds:
                    names = _features(stretch)
                    if learn:
                        names = [n for n in names if self.names.setdefault(n, len(self.names)) >= 0]
                    out.append((start, end, kinds, [self.names[n] for n in names if n in self.names]))
        return out

    def scores(self, kinds: list[int], features: list[int]) -> np.ndarray:
        score = np.full(len(KINDS) + 1, -np.inf)
        score[kinds] = self.weights[features].sum(0)[kinds]
        return score

    def learn(self, examples: list[tuple[str, list[tuple[int, int]], dict[tuple[int, int], int]]], epochs: int) -> None:
        """Raise the likelihood of the examples' true stretches, by stochastic gradients with adaptive steps."""
        lattices = [(self.lattice(text, groups, learn=True), len(groups), truth) for text, groups, truth in examples]
        self.weights = np.zeros((len(self.names), len(KINDS) + 1))
        seen, seen_turns = np.full_like(self.weights, 1e-2), np.full_like(self.turns, 1e-2)
        for _ in range(epochs):
            for stretches, n, truth in lattices:
                scores = [self.scores(*s[2:]) for s in stretches]
                ahead, behind = np.full((2, n + 1, len(KINDS) + 1), -np.inf)
                ahead[0, 0] = behind[n, :] = 0
                into = [None] * len(scores)
                for i, (start, end, *_) in enumerate(stretches):
                    into[i] = np.logaddexp.reduce(ahead[start][:, None] + self.turns, 0)
                    ahead[end] = np.logaddexp(ahead[end], into[i] + scores[i])
                for (start, end, *_), score in zip(reversed(stretches), reversed(scores), strict=True):
                    behind[start] = np.logaddexp(behind[start], np.logaddexp.reduce(self.turns + score + behind[end], 1))
                total = np.logaddexp.reduce(ahead[n])
                change, turns, last = {}, np.zeros_like(self.turns), 0
                for i, (start, end, _, features) in enumerate(stretches):
                    expected = np.exp(into[i] + scores[i] + behind[end] - total)
                    turns -= np.exp(ahead[start][:, None] + self.turns + scores[i] + behind[end] - total)
                    if (start, end) in truth:
                        kind = truth[start, end]
                        expected[kind] -= 1
                        turns[last, kind] += 1
                        last = kind
                    for f in features:
                        change[f] = change.get(f, 0) - expected
                at = list(change)
                step = np.array([change[f] for f in at]) - 1e-3 * self.weights[at]
                seen[at] += step**2
                self.weights[at] += 0.3 * step / np.sqrt(seen[at])
                seen_turns += turns**2
                self.turns += 0.3 * turns / np.sqrt(seen_turns)

    def best(self, text: str, groups: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
        """The personal stretches of the likeliest way to divide the groups."""
        lattice = self.lattice(text, groups)
        if all(kinds == [0] for _, _, kinds, _ in lattice):
            return []
        score = np.full((len(groups) + 1, len(KINDS) + 1), -np.inf)
        score[0, 0] = 0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        for start, end, kinds, features in lattice:
            ways = score[start][:, None] + self.turns + self.scores(kinds, features)
            for kind in np.flatnonzero(ways.max(0) > score[end]).tolist():
                score[end, kind] = ways[:, kind].max()
                back[end, kind] = (start, int(ways[:, kind].argmax()))
        out, at = [], (len(groups), int(score[-1].argmax()))
        while at[0]:
            before = back[at]
            if at[1]:
                out.append((groups[before[0]][0], groups[at[0] - 1][1], KINDS[at[1] - 1]))
            at = before
        return out[::-1]


def _example(rng: random.Random) -> tuple[str, int]:
    """A made-up number or spelled-out address and its kind, or a number that is nothing personal and 0."""

    def number(*lengths: int) -> list[str]:
        return ["".join(rng.choices("0123456789", k=n)) for n in lengths]

    kind = rng.choice([0, 0, 0, 1, 2, 3, 3, 4, 4])
    if kind == 1:
        at, dot = rng.choice([(" (at) ", "."), ("[at]", "[dot]"), (" @ ", "."), (" (at) ", " (dot) ")])
        return rng.choice(["jo", "a.smith", "info", "kim99"]) + at + dot.join(rng.choice([["example", "com"], ["mail", "example", "org"], ["uni-x", "de"]])), 1
    if kind == 2:
        return ".".join(str(rng.randrange(256)) for _ in range(4)), 2
    if kind == 3:
        lengths = rng.choice([[16], [16], [4, 4, 4, 4], [4, 6, 5], [13], [19]])
        digits = "".join(number(sum(lengths)))
        digits = next(d for d in (digits[:-1] + str(i) for i in range(10)) if _luhn(d))
        cuts = np.cumsum([0, *lengths]).tolist()
        return rng.choice(" -").join(digits[a:b] for a, b in zip(cuts, cuts[1:], strict=False)), 3
    if kind == 4:
        area, middle, last = number(3, 3, 4)
        land = "+" + str(rng.choice([1, 44, 49, 351]))
        return rng.choice([f"{land} ({area}) {middle}-{last}", f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{land} {area} {middle}{last}", f"{land}{area}{middle}{last}"]), 4
    year, month, day = rng.randrange(1950, 2030), rng.randrange(1, 13), rng.randrange(1, 29)
    plain = "".join(number(rng.choice([1, 2, 3, 5, 6, 8, 9, 10, 11, 12, 14, 16, 18, 20])))
    if len(plain) > 11 and _luhn(plain):
        plain = plain[:-1] + str((int(plain[-1]) + 1) % 10)
    small = number(1, 2, 1)
    return rng.choice([plain, plain, f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{year}-{year + 1}", ".".join(small), " ".join(number(2, 3, 3)), "978-3-" + "-".join(number(2, 6, 1))]), 0


def _groups(text: str, start: int, end: int) -> list[tuple[int, int]]:
    return [m.span() for m in NUMBER.finditer(text, start, end)]


@lru_cache(maxsize=1)
def trained_field() -> Field:
    """The field, trained on made-up numbers that follow each other."""
    rng, examples = random.Random(20), []
    while len(examples) < EXAMPLES:
        text, groups, truth = "", [], {}
        for _ in range(rng.choice([1, 1, 2, 3])):
            item, kind = _example(rng)
            if kind == 1 and text:
                break
            text += " " if text else ""
            own = [(len(text), len(text) + len(item))] if kind == 1 else [(a + len(text), b + len(text)) for a, b in _groups(item, 0, len(item))]
            for i in range(1 if kind else len(own)):
                truth[len(groups) + i, len(groups) + (len(own) if kind else i + 1)] = kind
            text, groups = text + item, groups + own
            if kind == 1:
                break
        examples.append((text, groups, truth))
    field = Field()
    field.learn(examples, EPOCHS)
    return field


def _left_by_patterns(text: str, known: list[tuple[int, int, str]]) -> Iterator[list[tuple[int, int]]]:
    """The groups of each stretch that may hold more, without those that are known."""
    merged: list[list[int]] = []
    for start, end, _ in known:
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    ends = [end for _, end in merged]

    def taken(start: int, end: int) -> bool:
        i = bisect_right(ends, start)
        return i < len(merged) and merged[i][0] < end

    for match in NUMBERS.finditer(text):
        start, end = match.span()
        if end - start < 7:
            continue
        while start and match.start() - start < 2 and text[start - 1] in "+(":
            start -= 1
        own = _groups(text, start, end)
        if start and (text[start - 1].isalnum() or text[start - 1] in "_."):
            own = own[1:]  # goes on a word
        if text[end : end + 1].isalnum():
            own = own[:-1]
        groups: list[tuple[int, int]] = []
        for a, b in [*own, (-1, -1)]:
            if a < 0 or taken(a, b):
                if groups:
                    yield groups
                groups = []
            else:
                groups.append((a, b))
    for at in SPELLED_AT.finditer(text):
        domain = SPELLED_DOMAIN.match(text, at.end() + (text[at.end() : at.end() + 1] == " "))
        start = name_end = at.start() - (text[at.start() - 1 : at.start()] == " ")
        while start and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < name_end and not taken(start, domain.end()):
            yield [(start, domain.end())]


def by_field(text: str, known: list[tuple[int, int, str]], field: Field) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the patterns missed in a text; never overlaps what is ``known``."""
    return [span for groups in _left_by_patterns(text, known) for span in field.best(text, groups)]


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for every row: the kind, start and end of all personal data in its text, in order.

    ``start`` and ``end`` count code points, the end not included.  ``by_pattern`` tells what the patterns
    found; such spans can overlap if they are of different kinds, the others overlap nothing.  A NULL or empty text has
    no spans.  Repeated rows stay repeated, and columns other than the two are not read.
    """
    field = trained_field()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                known = by_pattern(text or "")
                spans = [(*s, True) for s in known] + [(*s, False) for s in by_field(text or "", known, field)]
                spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                out.append([{"kind": k, "start": a, "end": b, "by_pattern": p} for a, b, k, p in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, spans_type)], names=["id", "spans"])

    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(find, f"id {id_type}, spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>")
    return found.select(F.col("id").alias(id_col), "spans")

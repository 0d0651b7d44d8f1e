"""Repair conversations at the lowest cost: which messages to keep, rerole, delete or insert.

A repaired conversation may open with a system message and then alternates between user
and assistant, the assistant last.  Messages can be kept (K), given the role that fits (R)
or deleted (D), and empty ones can be inserted (I).  Of all cheapest ways, the one whose
letters come first in ASCII order is taken, so that equal conversations are always
repaired alike.

Only a message's first role letter and its fault decide its edits, so each is boiled down
to one symbol and each conversation to one string, as long as the list of edits that is
returned anyway.  Strings are cut into pieces.  Going back from the end, the cost of every
role state at every message is found.  The arcs that lie on cheapest ways are then ranked
by their next 1, 2, 4, ... letters, with pointers that are doubled along; the ranks pick
each piece's first arc, and the doubled pointers read out the edits that follow.

Texts never meet in one place: they pass in order through the tasks that apply the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import SPACE, WORD
from shelfwise.sources.tables import stage

#: What edits cost; a truncated message that stays costs ``LEFT_TRUNCATED`` more.
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5

#: A message's symbol is the letter at 4 * fault + role.
SYMBOLS = "ABCDEFGHIJKLMNOP"
FAULTS = ["none", "blank", "duplicate", "truncated"]
ROLES = ["s", "u", "a", "other"]
#: Stands after the last message.
END = "Z"

#: Messages in a piece, and about how many messages are worked on at once.
PIECE, AT_ONCE = 256, 1 << 17
#: Messages whose symbols are first put in order together.
BLOCK_BITS = 12

#: Where a new or reroled message leads from each state: nothing yet, after system, after user, after assistant.
FOLLOWS = np.array([2, 2, 3, 2])
NEVER = 1 << 60
LETTERS = np.array([ord(c) for c in "\0DIKR"], np.uint8)
STOP, CUT, ADD, KEEP, CHANGE = range(5)


def _arcs() -> tuple[np.ndarray, np.ndarray]:
    """For every byte, edit and state: what the edit of that message costs, and the state it leads to."""
    cost = np.full((128, 5, 4), NEVER)
    target = np.tile(np.arange(4), (128, 5, 1))
    cost[ord(END), STOP, [0, 3]] = 0
    target[ord(END), STOP] = 0
    target[:, CHANGE] = FOLLOWS
    for i, symbol in enumerate(SYMBOLS):
        fault, role = FAULTS[i // 4], ROLES[i % 4]
        cost[ord(symbol), CUT] = DELETE
        if fault not in ("blank", "duplicate"):
            stays = LEFT_TRUNCATED if fault == "truncated" else 0
            cost[ord(symbol), CHANGE] = stays + REROLE
            before = {"s": [0], "u": [0, 1, 3], "a": [2], "other": []}[role]
            cost[ord(symbol), KEEP, before] = stays
            target[ord(symbol), KEEP, before] = i % 4 + 1
    return cost, target


COST, TARGET = _arcs()


class Pieces:
    """Pieces of symbol strings side by side; each has a point before every symbol and one at its end."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.first = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
        self.last = self.first + lengths
        self.inner = np.ones(len(symbols) + len(lengths), bool)
        self.inner[self.last] = False
        self.symbol = np.zeros(len(self.inner), np.uint8)
        self.symbol[self.inner] = symbols

    def costs(self, at_end: np.ndarray) -> np.ndarray:
        """The lowest cost from each state of each point to the end of the conversation, given that at the pieces' ends."""
        cost = np.full((len(self.inner), 4), NEVER)
        cost[self.last] = at_end
        longest_first = np.argsort(-self.lengths, kind="stable")
        last, lengths = self.last[longest_first], -self.lengths[longest_first]
        for back in range(1, self.lengths.max(initial=0) + 1):
            points = last[: np.searchsorted(lengths, -back, side="right")] - back
            here = self.symbol[points]
            after = np.take_along_axis(cost[points + 1], TARGET[here].reshape(len(points), -1), 1).reshape(-1, 5, 4)
            best = (COST[here] + after).min(1)
            for _ in range(3):  # from no state do more than three insertions help
                best = np.minimum(best, INSERT + best[:, FOLLOWS])
            cost[points] = np.minimum(best, NEVER)
        return cost

    def least_paths(self, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
        """The arc that the least path takes from each state at each piece's start, and the state at the piece's end where it leads.

        Then the arcs' pointers, doubled from one to the next, and the arcs' edits.
        """
        points = np.flatnonzero(self.inner)
        here = self.symbol[points]
        total = np.full((len(self.inner), 4, 5), NEVER)  # by point, state and edit
        target = np.zeros((len(self.inner), 4, 5), np.int64)
        after = np.take_along_axis(cost[points + 1], TARGET[here].reshape(len(points), -1), 1).reshape(-1, 5, 4)
        total[points] = (COST[here] + after).transpose(0, 2, 1)
        target[points] = 4 * (points + 1)[:, None, None] + TARGET[here].transpose(0, 2, 1)
        total[points, :, ADD] = INSERT + cost[points][:, FOLLOWS]
        target[points, :, ADD] = 4 * points[:, None] + FOLLOWS
        # A piece's end has one arc to itself in every state.
        total[self.last, :, STOP] = cost[self.last]
        target[self.last, :, STOP] = 4 * self.last[:, None] + np.arange(4)

        node, edit = np.nonzero(((total == cost[:, :, None]) & (total < NEVER)).reshape(-1, 5))
        begin = np.searchsorted(node, np.arange(4 * len(self.inner) + 1))
        # Edits that leave a state differ, and arcs are sorted by them: the first follower has the least next letter.
        pointers = [begin[target.reshape(-1, 5)[node, edit]]]
        rank = edit
        while True:
            rank = np.unique(rank * (len(rank) + 5) + rank[pointers[-1]], return_inverse=True)[1]
            further = pointers[-1][pointers[-1]]
            if np.array_equal(further, pointers[-1]):
                break
            pointers.append(further)
        starts = 4 * self.first[:, None] + np.arange(4)
        chosen = begin[starts]
        for other in range(1, 5):
            rival = np.minimum(begin[starts] + other, len(rank) - 1)
            chosen = np.where((begin[starts] + other < begin[starts + 1]) & (rank[rival] < rank[chosen]), rival, chosen)
        return chosen, node[pointers[-1][np.minimum(chosen, len(node) - 1)]] % 4, pointers, edit


def cheapest_edits(conversations: list[str]) -> tuple[np.ndarray, list[str]]:
    """The cost and the edits of the least cheapest repair of each string of symbols."""
    strings = [np.frombuffer((c + END).encode(), np.uint8) for c in conversations]
    counts = np.array([-(-len(s) // PIECE) for s in strings], np.int64)
    lengths = np.full(counts.sum(), PIECE)
    closing = np.cumsum(counts) - 1
    lengths[closing] = [len(s) - PIECE * (n - 1) for s, n in zip(strings, counts.tolist(), strict=True)]
    symbols = np.concatenate(strings) if strings else np.empty(0, np.uint8)
    starts = np.concatenate(([0], np.cumsum(lengths)))
    opening = np.zeros(len(lengths), bool)
    opening[closing - counts + 1] = True
    # Pieces are worked on in runs of bounded size.
    runs = np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(starts[:-1] // AT_ONCE)) + 1) if len(lengths) else []

    # What remains to be paid at each piece's end: going back, by the cheapest ways through the pieces that follow.
    at_end = np.full((len(lengths), 4), NEVER)
    at_end[closing, 0] = 0
    for run in reversed(runs):
        inside = run[~opening[run]]
        if len(inside):
            pieces = Pieces(np.concatenate([symbols[starts[i] : starts[i + 1]] for i in inside]), lengths[inside])
            through = np.stack([pieces.costs(np.where(np.arange(4) == q, 0, NEVER)[None, :])[pieces.first] for q in range(4)], 2)
            for i, ways in zip(inside[::-1].tolist(), through[::-1], strict=True):
                at_end[i - 1] = np.minimum((ways + at_end[i]).min(1), NEVER)

    cost, edits, state = [], [], 0
    for run in runs:
        pieces = Pieces(symbols[starts[run[0]] : starts[run[-1] + 1]], lengths[run])
        costs = pieces.costs(at_end[run])
        chosen, leads_to, pointers, edit = pieces.least_paths(costs)
        entry = np.zeros(len(run), np.int64)
        for i in np.flatnonzero(~opening[run]).tolist():
            entry[i] = leads_to[i - 1, entry[i - 1]] if i else state
        state = leads_to[-1, entry[-1]]
        cost.append(costs[pieces.first[opening[run]], 0])
        path = chosen[np.arange(len(run)), entry][:, None]
        for pointer in pointers:
            path = np.concatenate((path, pointer[path]), 1)
        edits += [row.tobytes().rstrip(b"\0").decode() for row in LETTERS[edit[path]]]
    bounds = np.concatenate(([0], closing + 1)).tolist()
    return np.concatenate(cost) if cost else np.empty(0, np.int64), ["".join(edits[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]


def _illegal_neighbours(symbols: str) -> int:
    roles = np.frombuffer(symbols.encode(), np.uint8).astype(np.int64) - ord(SYMBOLS[0])
    pair = roles[:-1] % 4 * 4 + roles[1:] % 4
    return int((~np.isin(pair, [ROLES.index(a) * 4 + ROLES.index(b) for a, b in ("su", "ua", "au")])).sum())


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        strings = batch.column(1).to_pylist()
        cost, edits = cheapest_edits(strings)
        counts = [[sum(map(s.count, SYMBOLS[4 * f : 4 * f + 4])) for s in strings] for f in (1, 2, 3)]
        columns = [*counts, [_illegal_neighbours(s) for s in strings], cost]
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns], pa.array(edits, pa.string())], names=["conv_id", *FAULTS[1:], "illegal", "cost", "audit"])


class _Repair:
    """Applies the edits of one conversation to its messages as they pass."""

    def __init__(self, conv_id: object, audit: str) -> None:
        self.conv_id, self.audit, self.at, self.step, self.before = conv_id, audit, 0, 0, ""
        self.digest = hashlib.sha256()

    def _turn(self, edit: str, role: str | None, text: str) -> tuple:
        role = role or ("assistant" if self.before == "u" else "user")
        self.digest.update(f"{chr(10) if self.step else ''}{role}:{text}".encode())
        self.before, self.step = role[:1], self.step + 1
        return self.conv_id, self.step, role, text, edit, self.digest.hexdigest()

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._turn("I", None, "")

    def message(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit != "D":
            yield self._turn(edit, role if edit == "K" else None, text)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and messages of whole conversations in order, each conversation's edits first."""
    names, repair = ["conv_id", "step", "role", "text", "edit", "digest"], None
    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema.field(0).type), ("step", pa.int64()), *[(n, pa.string()) for n in names[2:]]])
        out: list[tuple] = []
        for conv_id, audit, role, text in zip(*[batch.column(i).to_pylist() for i in (0, 2, 3, 4)], strict=True):
            if audit is None:
                out += repair.message(role, text)
            else:
                out += repair.inserted() if repair else ()
                repair = _Repair(conv_id, audit)
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out], schema)
    if repair and (rest := list(repair.inserted())):
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rest], schema)


def _in_order(messages: DataFrame) -> DataFrame:
    """Messages numbered by conversation and turn across all partitions, written as a table.

    The last sort key only parts repeated rows, so that they needn't meet in one partition.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    keys = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "arrival"]
    rows = messages.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.monotonically_increasing_id().alias("arrival"))
    parts = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    return stage(ordered.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("place")), "messages-in-order")


def _position(value: Column, values: list[str]) -> Column:
    return F.when(value.isin(values[:-1]), F.array_position(F.array(*map(F.lit, values)), value) - 1).otherwise(len(values) - 1)


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and the repaired conversations.

    ``messages`` has conv_id, turn, role and text.  The first table has a row per conversation:

    * ``gaps``, the turn numbers missing between its first and last; ``blank``, ``duplicate``
      (role and text stood earlier) and ``truncated`` messages (no ``.``, ``!`` or ``?`` at the end), each
      message counted once under the first that fits; ``illegal``, the neighbours whose roles don't follow each other
    * ``cost`` and ``audit``, the cheapest repair: a letter for each edit in order

    The second has a row per message of a repaired conversation: ``step`` from 1, role, text, edit
    and ``digest``, the SHA-256 of ``role:text`` lines up to this one, which conversations with the
    same opening share.  Conversations of which nothing stays have no rows there.

    Messages count in order of turn, those without one first, then of role and text.  A NULL role or text is
    one space; a NULL conv_id is a conversation like any other.  Other columns are not read.  No rows give empty tables.
    """
    rows = _in_order(messages)
    blank = ~F.col("text").rlike(WORD)
    ended = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1).isin(*".!?")
    seen = rows.where(~blank).groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when(F.col("blank"), 1).when(F.col("is_first").isNull(), 2).when(~F.col("ended"), 3).otherwise(0)
    symbol = F.substring(F.lit(SYMBOLS), 4 * fault + F.col("role_no") + 1, F.lit(1))
    marked = rows.select("conv_id", "place", blank.alias("blank"), ended.alias("ended"), _position(F.substring("role", 1, 1), ROLES).cast("int").alias("role_no"))
    marked = marked.join(seen, "place", "left").select("conv_id", "place", symbol.alias("symbol"))

    def joined(rows: DataFrame, place: Column, *keys: str | Column) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct(place.alias("place"), "symbol")))
        return rows.groupBy("conv_id", *keys).agg(F.array_join(F.transform(ordered, lambda x: x["symbol"]), "").alias("symbol"))

    blocks = joined(marked, F.col("place"), F.shiftright("place", BLOCK_BITS).alias("block"))
    id_type = rows.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in [*FAULTS[1:], "illegal", "cost"])
    plans = stage(joined(blocks, F.col("block")).mapInArrow(_plan, f"conv_id {id_type}, {counts}, audit string"), "repairs")

    turns = rows.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    reports = plans.join(turns.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).select("conv_id", "gaps", *plans.columns[1:])

    none = F.lit(None).cast("string")
    edits = plans.select("conv_id", F.lit(-1).cast("bigint").alias("place"), "audit", none.alias("role"), none.alias("text"))
    both = edits.unionByName(rows.select("conv_id", "place", none.alias("audit"), "role", "text"))
    repaired = both.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_apply, f"conv_id {id_type}, step bigint, role string, text string, edit string, digest string")
    return reports, repaired

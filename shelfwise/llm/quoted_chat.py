"""Turn messages that quote each other into reply-ordered conversations without quotes.

People answer by quoting: every quoted line starts with ``>``, a quote within a quote
with ``>>``.  The markers are parsed to split each message into its own lines and
quoted lines with their level.  Adjacent lines of a level form a passage.  Passages are
normalised and hashed: whole, by line, and by runs of words, which stay the same when a
mail program wraps a quote anew.  Each hash of a quoted passage is looked up in the
latest earlier message of the conversation whose writer used those words.  A message replies to the message that most of its first-level quotes come
from; what is quoted more deeply was said further up and gives the reply only when the
first level is missing or unknown.

Along those links, messages form threads.  A thread is named by its first message, and
sorting by conversation, thread and turn puts every message after the one it answers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import SPACE
from shelfwise.operators.graph import connected_components
from shelfwise.sources.tables import stage

#: Quote markers at the start of a line, with or without spaces between them.
MARKERS = r"^[ \t]*(?:>[ \t]?)+"
#: A line that only introduces a quote, as in "On Monday, Kim wrote:".
INTRODUCTION = r"(?i)^.{0,200}\b(wrote|writes|said|schrieb|escribió|a écrit)\s*:\s*$"

#: Passages are compared by runs of so many words, of which one in every so many neighbours is kept.
RUN_WORDS, NEIGHBOURS = 5, 12
#: Turns of a conversation that one task looks through for the writer of a piece.
BLOCK_TURNS = 4096


def quote_lines(text: Column) -> Column:
    """The lines of a text as (level, line): level 0 is the writer's own, 1 a quote, 2 a quote in a quote."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKERS, 0)
        return F.struct(F.regexp_count(marks, F.lit(">")).alias("level"), F.regexp_replace(line, MARKERS, "").alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), parse)


def own_text(lines: Column) -> Column:
    """A message without quoted lines, lines that introduce them, and blank lines around."""

    def own(line: Column, i: Column) -> Column:
        introduces = line["line"].rlike(INTRODUCTION) & (F.coalesce(F.get(lines, i + 1)["level"], F.lit(0)) > 0)
        return (line["level"] == 0) & ~introduces

    return F.btrim(F.array_join(F.transform(F.filter(lines, own), lambda line: line["line"]), "\n"), F.lit(SPACE))


def _passages(lines: Column) -> Column:
    """Adjacent lines of one level, up to a blank line, as ``level:line<tab>line``, in lower case and without punctuation."""

    def plain(line: Column) -> Column:
        words = F.btrim(F.regexp_replace(F.lower(line["line"]), r"[^\p{L}\p{N}]+", " "))
        return F.struct(line["level"].alias("level"), words.alias("words"))

    def marked(of: Column) -> Column:
        def mark(line: Column, i: Column) -> Column:
            before = F.get(of, i - 1)
            starts = (i == 0) | (before["level"] != line["level"]) | (before["words"] == "")
            return F.concat(F.when(starts, F.concat(F.lit("\n"), line["level"], F.lit(":"))).otherwise("\t"), line["words"])

        return F.array_join(F.transform(of, mark), "")

    return F.split(_bound(F.transform(lines, plain), marked), "\n")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` and its lambdas name it."""
    return F.transform(F.array(value), use)[0]


def _pieces(passage: Column) -> Column:
    """Hashes of each line, of the whole passage, and of runs of words, chosen so that wrapping makes no difference.

    Of every ``NEIGHBOURS`` successive runs the one with the smallest hash is taken, so two passages that share
    ``RUN_WORDS + NEIGHBOURS - 1`` words in a row share a piece.
    """

    def smallest(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - NEIGHBOURS + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice(hashes, i, NEIGHBOURS)))

    def runs(words: Column) -> Column:
        last = F.greatest(F.size(words) - RUN_WORDS + 1, F.lit(1))
        return _bound(F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, RUN_WORDS))), smallest)

    lines = F.transform(F.split(passage, "\t"), lambda line: F.xxhash64(line))
    whole = F.array(F.xxhash64(F.translate(passage, "\t", " ")))
    return F.array_distinct(F.concat(lines, whole, _bound(F.split(passage, "[ \t]"), runs)))


def _latest_writer(pieces: DataFrame, messages: DataFrame) -> DataFrame:
    """``pieces`` with ``source``, the latest earlier turn whose writer used the piece.

    That is a running maximum, not a join of all pairs of equal pieces.  It runs within blocks of turns first, so
    that a line which a very long conversation repeats all the time is spread over many tasks.
    """
    block = F.floor(F.col("turn") / BLOCK_TURNS)
    own = F.when(F.col("level") == 0, F.col("turn"))
    key = ["conv", "hash", "block"]
    pieces = pieces.withColumn("block", block)
    within = Window.partitionBy(*key).orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = pieces.withColumn("source", F.max(own).over(within))
    long = messages.groupBy("conv").agg(F.min(block).alias("first"), F.max(block).alias("last")).where("first < last").select("conv")
    long = stage(long, "long-conversations")
    if long.isEmpty():
        return found
    before = Window.partitionBy("conv", "hash").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.join(long, "conv", "left_semi").groupBy(*key).agg(F.max(own).alias("latest")).withColumn("carried", F.max("latest").over(before))
    return found.join(blocks.where("carried IS NOT NULL").select(*key, "carried"), key, "left").withColumn("source", F.coalesce("source", "carried"))


def reply_links(messages: DataFrame) -> DataFrame:
    """(conv, turn, reply_to) for the messages whose quotes are found in an earlier message.

    ``messages`` has conv, turn and the parsed ``lines``.
    """
    passages = messages.select("conv", "turn", F.explode(_passages(F.col("lines"))).alias("passage"))
    passages = passages.select("conv", "turn", F.split_part("passage", F.lit(":"), F.lit(1)).cast("int").alias("level"), F.btrim(F.split_part("passage", F.lit(":"), F.lit(2)), F.lit("\t")).alias("passage"))
    pieces = passages.where("passage != ''").select("conv", "turn", "level", F.explode(_pieces(F.col("passage"))).alias("hash"))
    pieces = pieces.groupBy("conv", "turn", "level", "hash").agg(F.count(F.lit(1)).alias("times"))
    quoted = _latest_writer(pieces, messages).where("level > 0 AND source IS NOT NULL")
    votes = quoted.groupBy("conv", "turn", "level", "source").agg(F.sum("times").alias("votes"))
    return votes.groupBy("conv", "turn").agg(F.max_by("source", F.struct(-F.col("level"), "votes", "source")).alias("reply_to"))


def reply_threads(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", text_col: str = "text", role_col: str = "role") -> DataFrame:
    """(conversation, thread, turn, reply_to, role, text) for every row of ``messages``.

    ``text`` is what the writer wrote, without quotes; ``reply_to`` the turn that the
    message answers, NULL if it quotes nothing that is known; ``thread`` the turn that
    the chain of answers starts with.  Sort by the first three columns to read.  A NULL
    text is an empty one.  Rows that share a conversation and turn are one message for
    the links, and each gets its row.  Rows without a conversation or turn answer
    nothing.  Other columns are not read.
    """
    parsed = messages.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("bigint").alias("turn"), F.col(role_col).alias("role"), quote_lines(F.col(text_col)).alias("lines")
    )
    parsed = stage(parsed, "parsed-messages")
    links = stage(reply_links(parsed.where("conv IS NOT NULL AND turn IS NOT NULL").select("conv", "turn", "lines")), "reply-links")
    edges = links.select(F.struct("conv", F.col("reply_to").alias("turn")).alias("src"), F.struct("conv", "turn").alias("dst"))
    threads = connected_components(edges).select(F.col("node.conv").alias("conv"), F.col("node.turn").alias("turn"), F.col("component.turn").alias("thread"))
    return (
        parsed.select("conv", "turn", "role", own_text(F.col("lines")).alias("text"))
        .join(links, ["conv", "turn"], "left")
        .join(threads, ["conv", "turn"], "left")
        .select(F.col("conv").alias(conv_col), F.coalesce("thread", "turn").alias("thread"), F.col("turn").alias(turn_col), "reply_to", F.col("role").alias(role_col), F.col("text").alias(text_col))
    )

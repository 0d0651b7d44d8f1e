"""Near-duplicate item records: exact edit-distance self-joins on catalog texts.

Two item texts (brand, name and size, lower-cased with runs of white space
folded) are near duplicates when one turns into the other with at most one
single-character insertion, deletion or substitution per ten characters of the
longer text, so that short texts such as ``"coke 12oz"`` and ``"coke 16oz"``
stay apart.  Their numbers (sizes, counts, pack sizes) must also be the same,
in the same order: ``"beans 250 g"`` and ``"beans 500 g"`` are two products, not
one typed twice.  There are three ways to be that near, each with its own join:

* Up to ``max_edits`` edits may stand anywhere (``similar_text_pairs``).
* More edits, as long texts allow them, must be spelling mistakes: the words line
  up one to one and differ by one letter at most (``misspelled_text_pairs``).
  Four edits in one place replace a word, and ``"smooth mor vitamin"`` and
  ``"smooth tav vitamin"`` are different products.
* One wrong digit in a number, with all else the same (``digit_typo_pairs``).
  Such a pair may also be two sizes of a product, so it is marked.

Comparing every pair is quadratic, so candidates for the first join come from a
segment index that is still exact.  Cut a text ``s`` of length ``n`` into ``max_edits + 2``
consecutive segments.  Count an edit to the segment that holds the character at which it stands: then at most ``max_edits``
segments are edited, and any text ``r`` within reach of ``s`` holds two others
untouched, each shifted by some ``d``, which changes only through edits in the segments
between, by one each, so where there are none it can't change.  Each text is indexed under every pair of its
segments together with its length and numbers, and looks for texts no longer than itself with the
substring pairs it holds at the few shifts that this leaves.  Keying on two segments rather than one keeps a common brand or pack size
alone from making a candidate; keys of three segments cut candidates further
but multiply the probes, and measured slower on catalog-like data.  Keys are hashed and
texts stand for themselves as numbers, so a text costs a few hundred bytes in the shuffle.  Only texts
that meet on a key and have nearly the same letters are compared, with Spark's bounded ``levenshtein``.  The
index and the probes grow linearly with the catalog.  Identical texts are
collapsed first and linked to one representative item, so a text shared by
many items yields one pair per item, not one per pair of items.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.graph import connected_components, star_edges
from shelfwise.operators.offers import ITEM_KEY
from shelfwise.sources.tables import stage

#: Edits that may stand anywhere in a text.
MAX_EDITS = 2
CHARS_PER_EDIT = 10
KEYED_SEGMENTS = 2
#: In words shorter than this, another letter makes another word.
MISSPELLED_LETTERS = 5


def normalized_text(*cols: Column) -> Column:
    joined = F.concat_ws(" ", *cols)
    return F.trim(F.regexp_replace(F.lower(joined), r"(?U)\s+", " "))


def allowed_edits(len_a: Column, len_b: Column, max_edits: int = MAX_EDITS) -> Column:
    """Edits allowed between two texts: one per ten characters of the longer one, at most ``max_edits``."""
    return F.least(F.lit(max_edits), F.floor(F.greatest(len_a, len_b) / CHARS_PER_EDIT).cast("int"))


def numbers(text: Column) -> Column:
    """The runs of digits in ``text``, in order, separated by single spaces."""
    return F.concat_ws(" ", F.regexp_extract_all(text, F.lit(r"[0-9]+"), 0))


def _segment(length: Column, parts: int, k: Column) -> tuple[Column, Column]:
    """1-based start and length of segment ``k`` when ``length`` characters are cut into ``parts`` near-equal pieces, longer ones last."""
    q = F.floor(length / parts).cast("int")
    short = parts - (length - q * parts)
    start = q * k + 1 + F.greatest(F.lit(0), k - short)
    return start, q + F.when(k >= short, 1).otherwise(0)


def _numbered(texts: DataFrame) -> DataFrame:
    """(id, text), written once; ``texts`` that have ids already stay as they are.

    Texts fan out into many rows for the joins below.  These rows hold hashes and the text's id, a
    fraction of the text's size, and only the few pairs that meet get their texts back.
    """
    if "id" in texts.columns:
        return texts
    # Adaptive execution cannot see the fan-out when it sizes partitions, so the texts are
    # spread over the configured number of partitions before it.  The key
    # is a hash of the text, not the text itself, so that an input already
    # partitioned by text does not let the optimizer drop the spread and
    # coalesce the small input into a few tasks.
    spread = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stage(texts.repartition(spread, F.xxhash64("text")).select(F.monotonically_increasing_id().alias("id"), *texts.columns), "numbered-texts")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(text_a, text_b), text_a < text_b, for pairs of ids.

    The pairs are staged: where they are few, Spark sees that and needn't shuffle the texts.
    """
    pairs = stage(pairs.select("id_a", "id_b"), "pairs")
    first, second = (texts.select(F.col("id").alias(f"id_{x}"), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(first, "id_a").join(second, "id_b").select(F.least("text_a", "text_b").alias("text_a"), F.greatest("text_a", "text_b").alias("text_b"))


def _moves(max_edits: int, keyed: int) -> list[tuple[int, int, tuple[int, ...], tuple[int, ...]]]:
    """Each (delta, combination's number, its segments, their shifts) in which a text that is ``delta`` longer can hold segments of another."""
    parts, moves = max_edits + keyed, []
    for delta in range(max_edits + 1):
        for c, ks in enumerate(itertools.combinations(range(parts), keyed)):
            gaps = [b - a - 1 for a, b in zip((-1, *ks), (*ks, parts))]
            for ds in itertools.product(range(-max_edits, max_edits + 1), repeat=keyed):
                steps = [abs(b - a) for a, b in zip((0, *ds), (*ds, delta))]
                if sum(steps) <= max_edits and all(step <= gap for step, gap in zip(steps, gaps)):
                    moves.append((delta, c, ks, ds))
    return moves


def _letters(text: Column) -> Column:
    """32 bits, each telling whether its characters stand in the text an odd number of times; an edit changes two at most."""
    return F.aggregate(F.split(text, ""), F.lit(0), lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1), F.ascii(c) % 32)))


def similar_text_pairs(texts: DataFrame, max_edits: int = MAX_EDITS, keyed: int = KEYED_SEGMENTS) -> DataFrame:
    """(text_a, text_b, edits) for distinct texts with the same numbers and within their allowed edits
    of each other, text_a < text_b.

    ``keyed`` is how many untouched segments a key holds; more makes keys
    rarer (fewer candidates) at the cost of more index and probe rows.
    """
    if max_edits < 0 or keyed < 1:
        raise ValueError("max_edits must be non-negative and keyed positive")
    parts = max_edits + keyed
    # A pair needs its longer text to allow an edit, so both texts are at least this long.
    min_len = max(CHARS_PER_EDIT - max_edits, parts)
    base = (
        _numbered(texts).where(F.length("text") >= min_len)
        .select("id", "text", F.length("text").alias("n"), numbers(F.col("text")).alias("numbers"), _letters(F.col("text")).alias("letters"))
    )

    def key(length: Column, shifted: bool) -> Column:
        # The segment lengths follow from the length and the combination, so the
        # plain concatenation of the pieces identifies them.
        pieces = []
        for t in range(keyed):
            start, seg_len = _segment(length, parts, F.col(f"c.k{t}"))
            pieces.append(F.substring("text", start + (F.col(f"c.d{t}") if shifted else 0), seg_len))
        return F.hash(length, "numbers", "c.combo", F.concat(*pieces)).alias("key")

    def combo(c: int, ks: tuple[int, ...]) -> list[Column]:
        return [F.lit(c).alias("combo"), *[F.lit(k).alias(f"k{t}") for t, k in enumerate(ks)]]

    combos = [F.struct(*combo(c, ks)) for c, ks in enumerate(itertools.combinations(range(parts), keyed))]
    index = base.select("*", F.explode(F.array(*combos)).alias("c")).select(key(F.col("n"), False), F.col("id").alias("id_s"), F.col("letters").alias("letters_s"))

    # Each text r looks for texts no longer than itself, at every set of shifts that its edits leave room for.
    moves = [
        F.struct(*combo(c, ks), F.lit(delta).alias("delta"), *[F.lit(d).alias(f"d{t}") for t, d in enumerate(ds)])
        for delta, c, ks, ds in _moves(max_edits, keyed)
    ]
    len_s = F.col("n") - F.col("c.delta")
    spent = F.abs(F.col("c.d0")) + F.abs(F.col("c.delta") - F.col(f"c.d{keyed - 1}"))
    for t in range(1, keyed):
        spent = spent + F.abs(F.col(f"c.d{t}") - F.col(f"c.d{t - 1}"))
    in_text = F.lit(True)
    for t in range(keyed):
        start, seg_len = _segment(len_s, parts, F.col(f"c.k{t}"))
        at = start + F.col(f"c.d{t}")
        in_text = in_text & (at >= 1) & (at + seg_len - 1 <= F.col("n"))
    probes = (
        base.where(F.col("n") >= CHARS_PER_EDIT)
        .select("*", F.explode(F.array(*moves)).alias("c"))
        .where((len_s >= min_len) & (spent <= allowed_edits(F.col("n"), len_s, max_edits)) & in_text)
        .select(key(len_s, True), F.col("id").alias("id_r"), F.col("letters").alias("letters_r"))
    )

    # Both sides grow with the catalog and their size estimates do not see the
    # explodes, so the join is kept a shuffled sort-merge join.
    candidates = (
        index.hint("merge").join(probes, "key")
        .where((F.col("id_s") != F.col("id_r")) & (F.bit_count(F.col("letters_s").bitwiseXOR(F.col("letters_r"))) <= 2 * max_edits))
        .select(F.least("id_s", "id_r").alias("id_a"), F.greatest("id_s", "id_r").alias("id_b"))
        .distinct()
    )
    near = _with_texts(candidates, base).where(numbers(F.col("text_a")) == numbers(F.col("text_b")))
    budget = allowed_edits(F.length("text_a"), F.length("text_b"), max_edits)
    scored = near.select("text_a", "text_b", F.levenshtein("text_a", "text_b", max_edits).alias("edits"))
    return scored.where((F.col("edits") >= 0) & (F.col("edits") <= budget))


def _spellings(word: Column) -> Column:
    """The word and, if it is long enough to be misspelled, the word without each one of its letters.

    Two words that are one edit apart have one of these in common.
    """
    without = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.when(F.length(word) >= MISSPELLED_LETTERS, F.array_union(F.array(word), without)).otherwise(F.array(word))


def misspelled_text_pairs(texts: DataFrame, more_than: int = MAX_EDITS) -> DataFrame:
    """(text_a, text_b, edits) for distinct texts with the same numbers whose words, taken in order, are the same
    or one edit apart, text_a < text_b; with more than ``more_than`` edits and at most one per ten characters.

    Words that are one edit apart, directly or through other words of the catalog, form a family.  With
    each word replaced by the smallest of its family, the texts of a pair read the same, so
    they meet in an equality join; texts that only share some words don't.
    """
    # The fewest characters with which more than ``more_than`` edits are allowed.
    texts = _numbered(texts).where(F.length("text") >= CHARS_PER_EDIT * (more_than + 1))
    placed = texts.select("id", F.posexplode(F.split("text", " ")).alias("place", "word"))
    words = placed.select("word").distinct().where(F.length("word") >= MISSPELLED_LETTERS - 1)
    families = connected_components(star_edges(words.select("word", F.explode(_spellings(F.col("word"))).alias("spelling")), "spelling", "word"))
    families = stage(families.select(F.col("node").alias("word"), "component"), "word-families")
    respelled = (
        placed.join(families, "word", "left")
        .groupBy("id")
        .agg(F.bit_xor(F.xxhash64("place", F.coalesce("component", "word"))).alias("respelled"))
    )
    respelled = stage(respelled, "respelled")

    def misspelled(a: Column, b: Column) -> Column:
        return (a == b) | ((F.greatest(F.length(a), F.length(b)) >= MISSPELLED_LETTERS) & (F.levenshtein(a, b, 1) >= 0))

    alike = respelled.withColumnRenamed("id", "id_a").join(respelled.withColumnRenamed("id", "id_b"), "respelled").where("id_a < id_b")
    pairs = (
        _with_texts(alike, texts)
        .where(numbers(F.col("text_a")) == numbers(F.col("text_b")))
        .where(F.forall(F.zip_with(F.split("text_a", " "), F.split("text_b", " "), misspelled), lambda same: same))
        .select("text_a", "text_b", F.levenshtein("text_a", "text_b").alias("edits"))
    )
    budget = F.floor(F.greatest(F.length("text_a"), F.length("text_b")) / CHARS_PER_EDIT)
    return pairs.where((F.col("edits") > more_than) & (F.col("edits") <= budget))


def digit_typo_pairs(texts: DataFrame) -> DataFrame:
    """(text_a, text_b, edits) for texts that differ in one digit of a number of two or more digits, text_a < text_b.

    At most ten texts agree in everything but one digit, so no group is large.
    """
    texts = _numbered(texts)
    text, at = F.col("text"), F.col("at")

    def digit(i: Column) -> Column:
        return F.substring(text, i, 1).between("0", "9")

    places = F.filter(F.sequence(F.lit(1), F.length(text)), lambda i: digit(i) & (digit(i + 1) | ((i > 1) & digit(i - 1))))
    rest = F.xxhash64(at, F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))
    masked = (
        texts.where(text.rlike("[0-9]{2}") & (F.length(text) >= CHARS_PER_EDIT))
        .select("id", "text", F.explode(places).alias("at"))
        .select("id", rest.alias("rest"))
    )
    pairs = masked.withColumnRenamed("id", "id_a").join(masked.withColumnRenamed("id", "id_b"), "rest").where("id_a < id_b")
    return _with_texts(pairs, texts).select("text_a", "text_b", F.levenshtein("text_a", "text_b").alias("edits")).where("edits = 1")


def item_near_duplicates(inventory: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of different item keys whose brand, name and size read the same or nearly the same.

    ``same_numbers`` is false where a digit differs, which may be a typing error or another size.
    """
    items = inventory.select(*ITEM_KEY, normalized_text(F.col("brd_name"), F.col("inv_name"), F.col("inv_size")).alias("text")).where(
        F.col("text") != ""
    ).groupBy(*ITEM_KEY).agg(F.min("text").alias("text"))
    item = F.struct(*ITEM_KEY)
    reps = _numbered(items.groupBy("text").agg(F.min(item).alias("rep"), F.count(F.lit(1)).alias("n_items")))
    same = (
        items.join(stage(reps.where("n_items > 1").select("text", "rep"), "shared-texts"), "text")
        .where(item != F.col("rep"))
        .select(F.col("rep").alias("a"), item.alias("b"), F.col("text").alias("text_a"), F.col("text").alias("text_b"), F.lit(0).alias("edits"), F.lit(True).alias("same_numbers"))
    )
    texts = reps.select("id", "text")
    near = similar_text_pairs(texts, max_edits).unionByName(misspelled_text_pairs(texts, max_edits)).withColumn("same_numbers", F.lit(True))
    near = near.unionByName(digit_typo_pairs(texts).withColumn("same_numbers", F.lit(False)))
    ra = reps.select(F.col("text").alias("text_a"), F.col("rep").alias("a"))
    rb = reps.select(F.col("text").alias("text_b"), F.col("rep").alias("b"))
    close = near.join(ra, "text_a").join(rb, "text_b").select("a", "b", "text_a", "text_b", "edits", "same_numbers")
    pairs = same.unionByName(close)
    return pairs.select(
        F.col("a.inv_pk").alias("inv_pk_a"), F.col("a.inv_cpk").alias("inv_cpk_a"),
        F.col("b.inv_pk").alias("inv_pk_b"), F.col("b.inv_cpk").alias("inv_cpk_b"),
        "text_a", "text_b", "edits", "same_numbers",
    )

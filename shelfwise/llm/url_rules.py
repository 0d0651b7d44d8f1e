"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and the beginning of a path; it fits that host and all its
subdomains.  Every URL is expanded into the expressions that could name it: each
suffix of its host (at dots) with each beginning of its path, as far as some rule is
that long.  The expressions
meet the rules on a short hash prefix, the full digest confirms the match, and
the longest rule that fits decides.  The rule list may be of any size: nothing
is broadcast unless Spark finds it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import ascii_lower

#: Hex digits of the digest that rules and URLs are joined on (4 bytes).
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    """How many labels a host name has: ``a.example.net`` has three."""
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _different(values: DataFrame) -> list[int]:
    return sorted(r[0] for r in values.distinct().collect() if r[0] is not None)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has the string columns host, path and verdict (``allow`` or
    ``block``).  Of several rules that fit, the longest (host and path together)
    wins; among equally long ones the one with the longer host, then ``block``.
    URLs that no rule fits have a NULL rule and the ``default`` verdict.  A NULL
    URL, or one without ``://``, has an empty host and path.  Repeated rows are
    each judged; other columns of ``pages``, whatever their names, are not read.
    """
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    # Only host suffixes with as many labels as some rule's host, and path beginnings as long as some rule's path,
    # can match.  Neither takes many different values, and a host of thousands of labels gives as few suffixes as any.
    labels = _different(rules.select(_labels(F.col("host"))))
    lengths = _different(rules.select(F.length(F.coalesce("path", F.lit("")))))
    if not labels:
        return urls.select(F.col("id").alias(id_col), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    digest = F.sha2("expression", 256)
    expressions = (
        urls.select("host", "path")
        .distinct()
        .withColumn("labels", F.explode(F.filter(F.array(*map(F.lit, labels)), lambda n: n <= _labels(F.col("host")))))
        .withColumn("suffix", F.call_function("substring_index", "host", F.lit("."), -F.col("labels")))
        .withColumn("n", F.explode(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path"))))
        .withColumn("expression", F.concat("suffix", F.col("path").substr(F.lit(1), F.col("n"))))
        .withColumn("digest", digest)
        .select("host", "path", "digest", F.substring("digest", 1, PREFIX_DIGITS).alias("prefix"))
    )
    listed = (
        rules.select(F.concat(ascii_lower(F.col("host")), F.coalesce("path", F.lit(""))).alias("expression"), F.length("host").alias("host_length"), "verdict")
        .where("expression IS NOT NULL")
        .select("expression", "host_length", "verdict", digest.alias("rule_digest"))
        .withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    )
    order = F.struct(F.length("expression"), "host_length", F.col("verdict") == "block")
    decided = (
        expressions.join(listed, "prefix")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("expression", "verdict"), order).alias("won"))
    )
    # The extra key makes Spark deal out both sides anew, so that it can split a URL that very many rows share.
    key = F.xxhash64("host", "path").alias("key")
    return (
        urls.select("*", key)
        .join(decided.select("*", key), ["key", "host", "path"], "left")
        .select(F.col("id").alias(id_col), "host", "path", F.col("won.expression").alias("rule"), F.coalesce("won.verdict", F.lit(default)).alias("verdict"))
    )

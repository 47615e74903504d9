"""Judge URLs by many pattern rules of which only a few are tried per URL.

Two kinds of rules share one list.  A site rule ``host/path`` covers the host,
its subdomains, and paths that start with ``/path``.  A pattern holds ``^`` for
a separator (anything but an ASCII letter or digit, or an end) and ``*`` for any
text, and may match anywhere in host and path.  The longest site rule that fits
decides; without one the longest matching pattern does; a URL that no rule
matches is allowed.

Every rule becomes a regular expression and is filed under the one of its
literal tokens that is rarest among the URLs at hand.  A URL's own tokens fetch
the rules filed under them, and only those run.  Rules without a whole token
are filed under the empty token, which every URL has.

Hosts are compared with A-Z in lower case, paths as they are.  A null URL and
one without ``://`` have an empty host and path.  Repeated rows are judged each
for itself; an empty table gives an empty result, and URLs of any length are
read whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.scratch import broadcast_if_small, stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Advertising, gambling and spam hosts.
DEFAULT_PATTERNS = (
    ("block", "^ads^"),
    ("block", "^bets^"),
    ("block", "^casino^"),
    ("block", "^pills^"),
    ("block", "^porn^"),
    ("block", "^spam^"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def url_host(url: Column) -> Column:
    after = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    return _lower(F.coalesce(after, F.lit("")))


def url_path(url: Column) -> Column:
    after = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1))
    return F.coalesce(after, F.lit(""))


def rule_table(spark: SparkSession, rules: DataFrame | Iterable[tuple[str, str]]) -> DataFrame:
    """``(action, rule, is_site, regex, tokens)`` from a table with ``action`` and ``rule``, or from such pairs."""
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "action string, rule string")
    listed = rules.select("action", "rule").where("action IN ('allow', 'block') AND rule <> ''").distinct()
    escaped = F.regexp_replace("rule", r"([\\.\[\]{}()+?$|\-])", r"\\$1")
    pattern = F.regexp_replace(F.regexp_replace(escaped, r"\*", ".*"), r"\^", "(?:[^A-Za-z0-9]|^|\\$)")
    is_site = ~F.col("rule").rlike(r"[*^]")
    # Only tokens with a separator on both sides are whole tokens of every URL that matches.
    bounded = F.concat(F.when(is_site, F.lit("/")).otherwise(F.lit("*")), _lower(F.col("rule")), F.lit("*"))
    return listed.select(
        "action",
        "rule",
        is_site.alias("is_site"),
        F.concat(F.when(is_site, F.lit(r"(?s)^(?:[^/]*\.)?")).otherwise(F.lit("(?s)")), pattern).alias("regex"),
        F.regexp_extract_all(bounded, F.lit(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), F.lit(0)).alias("tokens"),
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame | Iterable[tuple[str, str]], id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, the site ``rule`` that decides, ``verdict`` and the matching ``pattern``.

    ``rules`` may be a table of any length with the columns ``action`` and ``rule``, such as a block list
    read from a file.  Rules that are null or empty, or neither allow nor block, are left out.
    """
    parts = pages.select(
        F.col(id_column).alias("page_id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path")
    )
    urls = parts.select("host", "path").distinct()
    tokens = F.array_distinct(F.split(F.concat(F.col("host"), _lower(F.col("path")), F.lit("/")), "[^a-z0-9]+"))
    spread = urls.select("host", "path", F.explode(F.array_union(tokens, F.array(F.lit("")))).alias("token"))

    filed = stored(rule_table(pages.sparkSession, rules))
    wanted = filed.select("action", "rule", F.explode("tokens").alias("token"))
    counts = spread.join(broadcast_if_small(stored(wanted.select("token").distinct())), "token").groupBy("token").count()
    rarest = (
        wanted.join(counts, "token", "left")
        .groupBy("action", "rule")
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), F.col("token"))).alias("token"))
    )
    index = stored(filed.join(rarest, ["action", "rule"], "left").na.fill("", ["token"]).drop("tokens"))

    rank = F.struct(F.char_length("rule").alias("length"), "rule", "action")
    decided = (
        spread.join(broadcast_if_small(index, 100_000), "token")
        .where(F.expr("concat(host, path) rlike regex"))
        .groupBy("host", "path")
        .agg(F.max(F.when(F.col("is_site"), rank)).alias("site"), F.max(F.when(~F.col("is_site"), rank)).alias("pattern"))
    )
    return parts.join(decided, ["host", "path"], "left").select(
        F.col("page_id").alias(id_column),
        "host",
        "path",
        F.col("site.rule").alias("rule"),
        F.coalesce("site.action", "pattern.action", F.lit("allow")).alias("verdict"),
        F.col("pattern.rule").alias("pattern"),
    )

"""URL verdicts from pattern rules that are looked up by their rarest token.

DataFrame functions only. Every rule is filed under the one of its literal tokens that the fewest URLs
hold. The index is one value, an array of slots by token hash, which a scalar subquery makes once and
hands to every task. A URL's own tokens fetch the few rules that could fit, and only those run their
regular expression. URLs are judged where they are read, without a shuffle, and the plan is the same
for ten rules and for a hundred thousand.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.llm.batches import free_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Slots of the rule index; with many more rules, a slot holds several.
SLOTS = 1 << 14

#: Rules for the host and path of a page; the longest that fits decides.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Words that name the trade of a site in its host: gambling, medicine by mail, adult content, advertising, junk.
JUNK_WORDS = ("casino", "poker", "roulette", "jackpot", "lottery", "bets", "betting", "pills", "viagra", "cialis", "steroids",
              "adult", "porn", "xxx", "escorts", "ads", "adserver", "banners", "popups", "spam", "warez", "phishing", "malware")


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Return rules given as pairs of verdict and pattern as a table; long lists are better read from a file."""
    listed = json.dumps([{"verdict": v, "pattern": p} for v, p in rules])
    return spark.range(1).select(F.inline(F.from_json(F.lit(listed), "array<struct<verdict:string,pattern:string>>")))


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(site: Column) -> Column:
    return F.array_distinct(F.split(F.translate(site, UPPER, LOWER), "[^a-z0-9]+"))


def _rule_tokens(pattern: Column) -> Column:
    """Tokens that every URL fitting a rule holds whole; a path may break off within the rule's last."""
    closed = F.when(pattern.contains("/"), pattern).otherwise(F.concat(pattern, F.lit("/")))
    return F.regexp_extract_all(F.translate(closed, UPPER, LOWER), F.lit("[a-z0-9]+(?![a-z0-9]|$)"), F.lit(0))


def _regex(pattern: Column) -> Column:
    """The expression that host and path, joined, have to match."""
    literal = F.regexp_replace(pattern, r"(\p{Punct})", r"\\$1")
    return (F.when(pattern.contains("/"), F.concat(F.lit(r"^([^/]*\.)?"), literal))
            .otherwise(F.concat(F.lit("^([^/]*[^/A-Za-z0-9])?"), literal, F.lit("([^A-Za-z0-9]|$)"))))


def _slot(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(SLOTS)).cast("int")


def rule_index(df: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """File each rule under its token that the fewest URLs of ``df`` hold; every URL is counted.

    ``rules`` has ``site`` (whether the rule goes before those without it), ``verdict`` and ``pattern``.
    Returns one row with the array of slots. Rules without a whole token are filed under the empty string.
    """
    keyed = rules.select("site", "verdict", "pattern", F.explode_outer(_rule_tokens(F.col("pattern"))).alias("token"))
    held = df.select(F.explode(_tokens(F.concat(host_of(F.col(url)), path_of(F.col(url))))).alias("token"))
    uses = held.join(keyed.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    rarest = keyed.join(uses, "token", "left").groupBy("site", "verdict", "pattern").agg(
        F.min(F.struct(F.coalesce("uses", F.lit(0)), F.coalesce("token", F.lit("")).alias("token")))["token"].alias("token"))
    # The rule comes first, so that the largest entry is the rule that decides.
    entry = F.struct(F.struct("site", F.length("pattern").alias("size"), "pattern", "verdict").alias("rule"), "token",
                     _regex(F.col("pattern")).alias("regex"))
    filled = rarest.groupBy(_slot(F.col("token")).alias("slot")).agg(F.collect_list(entry).alias("entries"))
    slots = df.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot")).join(filled, "slot", "left")
    return slots.agg(F.transform(F.array_sort(F.collect_list(F.struct("slot", F.coalesce("entries", F.array()).alias("entries")))),
                                 lambda s: s["entries"]).alias("slots"))


def judge_urls(df: DataFrame, rules: DataFrame, fallback: DataFrame | None = None, url: str = "url",
               key: str = "page_id") -> DataFrame:
    """Return id, host, path, the rule that fits, and the verdict for each row of ``df``.

    Rules have a ``verdict`` and a ``pattern``: a host with the start of a path, like
    ``example.net/en/``, or a whole word of a host, like ``casino``. A rule with a path fits its host
    and all subdomains if the path starts with the rule's. The longest fitting rule decides (of equal
    ones, the last by pattern and verdict); where none fits, a ``fallback`` rule does (its pattern goes
    to ``matched``), else the URL is allowed. Rules with a null are ignored. A null URL, or one without
    ``://``, has an empty host and path. Repeated rows are judged each. If the key has the name of a
    result column, that column's name gets an underscore.
    """
    ranked = rules.select(F.lit(True).alias("site"), "verdict", "pattern")
    if fallback is not None:
        ranked = ranked.unionByName(fallback.select(F.lit(False).alias("site"), "verdict", "pattern"))
    index = rule_index(df, ranked.dropna(), url)
    parts = df.select(F.col(key).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    site = F.concat("host", "path")
    fitting = lambda token: F.filter(F.get("slots", _slot(token)), lambda r: (r["token"] == token) & F.regexp_like(F.col("text"), r["regex"]))
    found = (parts.withColumns({"text": site, "tokens": F.array_union(F.array(F.lit("")), _tokens(site)), "slots": index.scalar()})
             .select("id", "host", "path", F.array_max(F.flatten(F.transform("tokens", fitting)))["rule"].alias("best")))
    results = {"host": F.col("host"), "path": F.col("path"), "rule": F.when(F.col("best.site"), F.col("best.pattern")),
               "verdict": F.coalesce("best.verdict", F.lit("allow")), "matched": F.col("best.pattern")}
    return found.select(F.col("id").alias(key), *[c.alias(free_name([key], name)) for name, c in results.items()])


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by the site rules, then by words of its host that name a junk trade."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rule_table(spark, SITE_RULES),
                      rule_table(spark, [("block", word) for word in JUNK_WORDS]))

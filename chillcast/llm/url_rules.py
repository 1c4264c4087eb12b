"""Judging URLs by large rule lists.

A rule names a host (and so its subdomains) and the start of a path, or is a
free pattern. Each is a regular expression with literal tokens; it is filed
under the one that is rarest in the URLs at hand. A URL looks up its own
tokens in that index and runs only the expressions found there. The index is
one constant of the query plan, so judging is a projection: no shuffle, no
join and no Python.

Defined results: a URL that is null or has no ``://`` has an empty host and
path, and no rule fits it; repeated URLs are judged alike; other columns are
ignored.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chillcast.llm.tables import table

RULE_TYPE = "struct<token:string,pattern:string,rank:bigint,name:string,verdict:string>"
TOKEN = r"[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in ``host + '|' + path``; ``tokens`` must all be in the URL."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def path_rule(verdict: str, name: str) -> Rule:
    """The rule ``host/path``: that host and its subdomains, paths that start so."""
    host, slash, path = name.partition("/")
    path = slash + path
    whole = re.findall(TOKEN, host.lower())
    # the last token of the path may continue in the URL, and upper case is not indexed
    whole += re.findall(rf"(?<![A-Za-z0-9]){TOKEN}(?=[^A-Za-z0-9])", path)
    pattern = rf"^(?:[^|]*\.)?{_quoted(host.lower())}\|{_quoted(path)}"
    return Rule(name, verdict, pattern, tuple(dict.fromkeys(whole)), 1_000_000 + len(name))


def word_rule(verdict: str, words: str) -> Rule:
    """Hosts with these words in a row, joined by hyphens or dots. Path rules win over it."""
    tokens = re.findall(TOKEN, words.lower())
    pattern = r"^(?:[^|]*[.-])?" + "[.-]".join(tokens) + r"(?:[.-][^|]*)?\|"
    return Rule(words, verdict, pattern, tuple(tokens), len(words))


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


#: Words of hosts that sell bets, pills, adult content or links.
UNWANTED_HOSTS = [word_rule("block", w) for w in (
    "adult", "ads track", "bet", "bets", "casino", "cheap pills", "escort", "free bets",
    "jackpot", "payday loans", "pills", "poker", "porn", "spam", "viagra", "xxx")]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lowered."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(rest, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(host: Column, path: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.concat(host, F.lit("|"), path),
                                                 F.lit(f"({TOKEN})"), F.lit(1)))


def token_counts(urls: DataFrame, rules: list[Rule], url_col: str) -> dict[str, int]:
    """How many URLs hold each token of the rules; as many numbers as the rules have tokens."""
    known = json.dumps(sorted({t for r in rules for t in r.tokens}))
    url = F.col(url_col)
    words = F.array_intersect(_tokens(host_of(url), path_of(url)),
                              F.from_json(F.lit(known), "array<string>"))
    return {r.token: r.n for r in
            urls.select(F.explode(words).alias("token")).groupBy("token").agg(
                F.count("*").alias("n")).collect()}


def judge_urls(urls: DataFrame, rules: list[Rule], url_col: str = "url",
               default: str = "allow") -> Column:
    """A column struct<host, path, rule, verdict> that judges the URLs of the table.

    Of the rules that fit, the one with the highest rank decides (path rules
    by their length; equal ranks by name). ``rule`` is null if none fits.
    """
    if any(not r.tokens for r in rules):
        raise ValueError("every rule needs a literal token")
    seen = token_counts(urls, rules, url_col)
    slots: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for r in rules:
        token = min(r.tokens, key=lambda t: (seen.get(t, 0), t))
        slots[zlib.crc32(token.encode()) % len(slots)].append(
            {"token": token, "pattern": r.pattern, "rank": r.rank, "name": r.name,
             "verdict": r.verdict})
    index = F.from_json(F.lit(json.dumps(slots)), f"array<array<{RULE_TYPE}>>")
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))

    def fetched(token: Column) -> Column:
        slot = F.get(index, F.crc32(token.cast("binary")) % len(slots))
        return F.filter(slot, lambda r: r["token"] == token)

    subject = F.concat(host, F.lit("|"), path)
    fitting = F.filter(F.flatten(F.transform(_tokens(host, path), fetched)),
                       lambda r: F.regexp(subject, r["pattern"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(
        r["rank"].alias("rank"), r["name"].alias("name"), r["verdict"].alias("verdict"))))
    return F.struct(host.alias("host"), path.alias("path"), best["name"].alias("rule"),
                    F.coalesce(best["verdict"], F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, deciding host rule and verdict."""
    pages = table(spark, root, "pages").select("page_id", "url")
    rules = [path_rule("allow", "org/"), path_rule("block", "example.org/es/"),
             path_rule("block", "example.org/en/1"), path_rule("allow", "com/fr/"),
             path_rule("block", "com/de/")]
    listed = F.col("judged.rule").isin([r.name for r in rules])
    judged = judge_urls(pages, rules + UNWANTED_HOSTS)
    return pages.select("page_id", judged.alias("judged")).select(
        "page_id", "judged.host", "judged.path",
        F.when(listed, F.col("judged.rule")).alias("rule"), "judged.verdict",
        F.when(~listed, F.col("judged.rule")).alias("pattern"))

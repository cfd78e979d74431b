"""URL filtering by pattern rules, each indexed by its rarest literal token.

A rule is a regular expression over host, ``/`` and path, and the literal tokens that any
URL it fits must hold.  The rule is filed under the token that the given URLs
hold least often.  A URL's own tokens then fetch the few rules that may fit, and
only those are run; where several fit, the longest rule wins (then the first in
order of its text).

A null URL, or one without ``://``, has an empty host and path and fits no rule.
Rows are judged one by one, so repeated rows and other columns do not matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import read_table

_TOKEN = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs whose host, ``/`` and path the ``pattern`` fits from its start."""

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    length: int = 0


def site_rule(name: str, verdict: str) -> Rule:
    """A rule like ``example.com/de/``: the host, its subdomains, and paths that start so."""
    host, slash, path = name.partition("/")
    # No host holds a slash, so the one after it marks its end.
    pattern = rf"(?:[^/]*\.)?{re.escape(host)}/{re.escape(slash + path)}"
    # The last token of a path may go on in the URL (/de fits /ден and /den), so only closed ones count.
    closed = re.match(r"(.*[\x00-\x2f\x3a-\x60\x7b-\x7f])?", path, re.DOTALL)[0]
    return Rule(name, verdict, pattern, (*_TOKEN.findall(host.lower()), *_TOKEN.findall(closed.lower())), len(name))


def word_rule(word: str, verdict: str) -> Rule:
    """An unnamed rule for URLs that hold ``word`` as a token of host or path; weaker than any named rule."""
    return Rule(None, verdict, rf"(?is).*(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word.lower(),))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (its ASCII letters in lower case) and the path of a URL."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


def _tokens(address: str) -> set[str]:
    return set(_TOKEN.findall(address.lower()))


def token_counts(pages: DataFrame, host: Column, path: Column, rules: list[Rule]) -> dict[str, int]:
    """In how many of ``pages`` each of the rules' literal tokens occurs."""
    wanted = sorted({t for rule in rules for t in rule.tokens})
    tokens = F.array_distinct(F.split(F.lower(F.concat_ws(" ", host, path)), r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"))
    found = pages.select(F.explode(F.array_intersect(tokens, F.lit(wanted))).alias("token")).groupBy("token").count()
    return {r["token"]: r["count"] for r in found.collect()}


def build_index(rules: list[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest token; rules without a literal token are filed under the empty one."""
    index: dict[str, list[Rule]] = {}
    for rule in sorted(rules, key=lambda r: (-r.length, r.name or "", r.pattern)):
        index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=""), []).append(rule)
    return index


def judge(host: Column, path: Column, index: dict[str, list[Rule]], default: str = "allow") -> Column:
    """A struct of the winning ``rule`` (null if unnamed or none) and the ``verdict``."""

    def decide(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        names, verdicts = [], []
        for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True):
            address = f"{h}/{p}"
            candidates = [rule for token in (_tokens(address) & index.keys()) | {""} for rule in index.get(token, ())]
            fitting = [rule for rule in candidates if re.match(rule.pattern, address)]
            best = min(fitting, key=lambda r: (-r.length, r.name or "", r.pattern), default=None)
            names.append(best and best.name)
            verdicts.append(best.verdict if best else default)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(verdicts, pa.string())], ["rule", "verdict"])

    return F.arrow_udf(decide, "struct<rule:string,verdict:string>")(host, path)


# The index goes to every task, so its size is bounded.
MAX_RULES = 200_000


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` and the ``verdict`` of each URL; these replace columns of the same names."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"an index holds at most {MAX_RULES} rules; judge by parts of the list")
    host, path = host_and_path(F.col(url))
    index = build_index(rules, token_counts(pages, host, path, rules))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("_judged", judge(F.col("host"), F.col("path"), index))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")


SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Words that mark adult, gambling, pill-selling, loan and pirate sites.
BLOCKED_WORDS = """
adult bdsm camgirl camgirls erotic escort escorts fetish hentai milf nude nudes porn porno pornhub sexcam webcamsex xxx
baccarat betting bingo blackjack casino casinos jackpot poker roulette slots sportsbook
cialis levitra tramadol viagra xanax
payday
crack cracked keygen torrent torrents warez
""".split()


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's URL."""
    rules = [site_rule(*r) for r in SITE_RULES.items()] + [word_rule(w, "block") for w in BLOCKED_WORDS]
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")

"""URL filtering by pattern rules, each indexed by its rarest literal token.

A rule is a regular expression with the literal tokens that any URL it fits must hold.  Tokens
are counted over the URLs at hand and each rule is filed under its rarest one.  The tokens of
a URL then fetch the few rules worth trying, and only those run.  The index is as small as
the rule list, so URLs are judged where they lie, without a shuffle.  Everything is built-in
Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """``pattern`` runs on host and path together; ``tokens`` are whole words of every URL that it fits."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    named: bool = True


def prefix_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host with its subdomains and the paths that start with ``path``."""
    words = [w for w in re.split(r"[^a-z0-9]+", host.lower()) if w]
    # The last word of the path may go on in the URL, so only closed words are tokens.
    words += [w for w in re.findall(r"(?<![A-Za-z0-9])([A-Za-z0-9]+)(?=[^A-Za-z0-9])", path)]
    return Rule(host + path, verdict, rf"^(?:[^/]*\.)?{re.escape(host.lower())}(?=/|$){re.escape(path)}", tuple(dict.fromkeys(words)))


def word_rule(word: str) -> Rule:
    """Block every URL whose host has ``word`` as a whole word of a label."""
    return Rule(word, BLOCK, rf"^(?:[^/]*[^a-z0-9/])?{re.escape(word)}(?:[^a-z0-9/][^/]*)?(?:/|$)", (word,), named=False)


#: Words of host names that mark pages not worth reading.
UNWANTED_HOST_WORDS = ("spam", "casino", "bets", "porn", "xxx", "malware", "phishing", "warez")


def _address(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(F.regexp_extract(rest, r"(?s)^([^?#]*)", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), F.regexp_extract(rest, r"(?s)^[^/]*(.*)$", 1)


def _tokens() -> Column:
    return F.array_distinct(F.split(F.concat("host", "path"), "[^A-Za-z0-9]+"))


def _filed(r: Rule) -> Column:
    """A rule as a struct; of several the greatest is the one that decides: named first, then the longest."""
    fields = {"named": r.named, "size": len(r.name), "name": r.name, "verdict": r.verdict, "pattern": r.pattern}
    return F.struct(*(F.lit(v).alias(k) for k, v in fields.items()))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, pattern_rule`` of every row of ``pages`` (``page_id, url``).

    The longest fitting named rule decides and stands in ``rule``.  Without one, a URL is
    blocked if an unnamed rule fits, which then stands in ``pattern_rule``, and allowed
    otherwise.  A NULL url, or one without ``://``, has an empty host and path and is allowed.
    """
    host, path = _address(F.col("url").cast("string"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    wanted = sorted({t for r in rules for t in r.tokens})
    held = F.filter(_tokens(), lambda t: t.isin(wanted))
    counted = rows.select(F.explode(held).alias("token")).groupBy("token").count()
    seen = {r["token"]: r["count"] for r in counted.collect()}

    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (seen.get(t, 0), t)), []).append(rule)
    if index:
        filed = F.create_map(*(x for token, found in index.items() for x in (F.lit(token), F.array(*map(_filed, found)))))
        fetched = F.flatten(F.transform(F.filter(_tokens(), lambda t: t.isin(list(index))), lambda t: filed[t]))
        fits = F.filter(fetched, lambda r: F.rlike(F.concat("host", "path"), r["pattern"]))
        best = F.array_max(fits)
    else:
        best = F.lit(None).cast("struct<named:boolean,size:int,name:string,verdict:string,pattern:string>")
    return rows.withColumn("best", best).select(
        "page_id", "host", "path",
        F.when(F.col("best.named"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(~F.col("best.named"), F.col("best.name")).alias("pattern_rule"),
    )

"""URL filters: pattern rules that run only where they can match.

A rule is a regular expression over host and path, with the literal tokens that
any matching URL must have.  Each rule is filed under its rarest token, by the
number of URLs that hold it.  The tokens of a URL fetch the rules filed under
them, and only those run.  So the cost of a URL depends on its own tokens, not on
the number of rules.

Site rules (``example.org/en/``) fit a host with all its subdomains and the paths
that start with theirs; of several, the longest decides.  Without one, a URL is
blocked if any pattern rule matches, else allowed.

A null URL, or one without ``://``, has an empty host and path and matches no
rule.  Rows are independent.  Added columns replace columns of the same names.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEPARATORS = r"[^a-z0-9]+"
_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


class Rule(NamedTuple):
    name: str
    verdict: str  # allow or block
    pattern: str
    tokens: tuple[str, ...]  # lower-case tokens of every URL that matches
    site: bool = False


def site_rule(site: str, verdict: str) -> Rule:
    """The rule of a host with a path, such as ``example.org/en/``."""
    host = site.partition("/")[0]
    closed = site if re.search(_SEPARATORS + "$", site) else re.sub(r"[a-z0-9]+$", "", site.lower())  # the last token may go on
    tokens = [token for token in re.split(_SEPARATORS, closed.lower()) if token]
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(site[len(host):])}", tuple(tokens), True)


def word_rule(words: str, verdict: str = "block") -> Rule:
    """The rule of words that follow each other in a host or path, such as ``free bets``."""
    tokens = words.split()
    return Rule(words, verdict, rf"(?<![a-z0-9]){'[-_.]'.join(map(re.escape, tokens))}(?![a-z0-9])", tuple(tokens))


#: Words of unwanted sites.
UNWANTED = tuple(map(word_rule, ("casino", "free bets", "cheap pills", "adult", "porn", "xxx", "ads track", "spam", "viagra",
                                 "payday loan", "replica watches", "phishing", "malware")))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path."""
    _, found, rest = (url or "").partition("://")
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    return host.translate(_LOWER), re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]


def file_rules(urls: DataFrame, rules: list[Rule], url_col: str = "url") -> dict[str, list[Rule]]:
    """The rules by their rarest token in the URLs."""
    wanted = sorted({token for rule in rules for token in rule.tokens})
    held = F.array_intersect(F.split(F.lower(url_col), _SEPARATORS), F.array(*map(F.lit, wanted)))
    counts = {r.token: r["count"] for r in urls.select(F.explode(held).alias("token")).groupBy("token").count().collect()}
    filed: dict[str, list[Rule]] = {}
    for rule in rules:
        filed.setdefault(min(rule.tokens, key=lambda token: (counts.get(token, 0), token)), []).append(rule)
    return filed


def judge(urls: DataFrame, sites: list[Rule], patterns: list[Rule] | tuple[Rule, ...] = UNWANTED, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the site rule that decided) and ``verdict``."""
    filed = file_rules(urls, [*sites, *patterns], url_col)

    @F.arrow_udf("struct<host: string, path: string, rule: string, verdict: string>")
    def verdicts(batch: pa.Array) -> pa.Array:
        rows = []
        for url in batch.to_pylist():
            host, path = split_url(url)
            address = host + path
            rules = [rule for token in set(re.split(_SEPARATORS, address.lower())) for rule in filed.get(token, ())
                     if re.search(rule.pattern, address if rule.site else address.lower())]
            site = max((rule for rule in rules if rule.site), key=lambda rule: len(rule.name), default=None)
            blocked = site.verdict == "block" if site else any(rule.verdict == "block" for rule in rules)
            rows.append({"host": host, "path": path, "rule": site and site.name, "verdict": "block" if blocked else "allow"})
        return pa.array(rows, pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "verdict")]))

    urls = urls.drop("host", "path", "rule", "verdict")
    return urls.withColumn("_found", verdicts(url_col)).select(*urls.columns, "_found.*")

"""Filing rules by rare tokens gives the same verdicts as trying every rule."""

import random
import re

from panelframe.llm import url_rules
from panelframe.llm.queries import SITES

# Made-up addresses with odd forms.
URLS = [None, "", "example.org/es/", "https://a.example.org/es/1?x#y", "http://EXAMPLE.org/en/12", "http://example.org/en/21", "http://example.org",
        "http://notexample.org/es/", "ftp://x.com/de/a/de/", "http://x.com/fr/casino", "http://x.com/FR/", "http://x.com/de", "http://casino-win.example.net/",
        "http://free.bets.net#top", "http://freebets.net/", "http://occasinos.net/", "http://org/?://com/de/", "://com/de/", "http://É.com/de/", "http://org/"] * 2


def brute(url, sites=SITES, patterns=url_rules.UNWANTED):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [rule for rule in sites if (host == (site := rule.name.split("/")[0]) or host.endswith("." + site))
            and path.startswith(rule.name[len(site):])]
    if fits:
        best = max(fits, key=lambda rule: len(rule.name))
        return host, path, best.name, best.verdict
    bad = any(re.search(rule.pattern, (host + path).lower()) for rule in patterns)
    return host, path, None, "block" if bad else "allow"


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(URLS)], "page_id long, url string, host string")
    for row in url_rules.judge(pages, SITES).collect():
        assert (row.host, row.path, row.rule, row.verdict) == brute(URLS[row.page_id]), URLS[row.page_id]
    assert url_rules.judge(pages.limit(0), SITES).collect() == []


def test_rules_are_filed_by_their_rarest_token(spark):
    urls = spark.createDataFrame([(f"http://example.org/es/{i}",) for i in range(3)] + [("http://example.net/",)], "url string")
    assert set(url_rules.file_rules(urls, [url_rules.site_rule("example.org/es/", "block")])) == {"es"}


def test_thousands_of_rules(spark):
    # Made-up rules and addresses over few words, so that rules overlap and share their tokens.
    rng = random.Random(8)
    word = lambda: f"w{rng.randint(0, 60)}"
    sites = [url_rules.site_rule(site, rng.choice(("allow", "block"))) for site in sorted(
        {f"{word()}.{rng.choice(('net', 'org'))}/{word() if rng.random() < 0.8 else ''}" for _ in range(3000)})]
    patterns = [url_rules.word_rule(words) for words in sorted({f"{word()} {word()}" for _ in range(1500)})]
    urls = [f"https://{word()}.{word()}.{rng.choice(('net', 'org', 'com'))}/{word()}{rng.choice('/-_')}{word()}?{word()}" for _ in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge(pages, sites, patterns).collect()
    assert {(row.rule is None, row.verdict) for row in found} == {(a, b) for a in (True, False) for b in ("allow", "block")}
    for row in found:
        assert (row.host, row.path, row.rule, row.verdict) == brute(urls[row.page_id], sites, patterns)

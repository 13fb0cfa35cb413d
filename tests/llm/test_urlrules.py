"""Url verdicts against each rule tried in turn, on made-up urls."""

import random

from tablemove.llm.urlrules import RULES, judge_urls

ODD = [None, "", "no scheme", "http://", "HTTPS://WWW.Example.COM/en/A?b#c", "http://com/", "http://example.com", "a://b://com/", "http://xexample.com/en/", "http://www.example.com/en", "http://.com/x", "http://a.net/es/é\n/2", "http://net?x/es/", "ftp://b.com:80/en/"]


def expected(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        domain, _, prefix = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + prefix):
            fits.append((len(rule), rule, verdict))
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_equals_each_rule_in_turn(spark):
    rng = random.Random(2)
    host = lambda: ".".join(rng.choice(["a", "b", "www", "example"]) for _ in range(rng.randint(0, 3))) + rng.choice([".com", ".net", ".example.com"])
    path = lambda: "".join("/" + rng.choice(["en", "es", "fr", "e", "en-x"]) for _ in range(rng.randint(0, 4)))
    urls = ODD + [f"http://{host()}{path()}{rng.choice(['', '/', '?q', '#x/en/'])}" for _ in range(500)]
    more = {f"{host().strip('.')}{path()}/": rng.choice(["allow", "block"]) for _ in range(60)}
    for rules in (RULES, tuple(more.items())):
        pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)] * 2, "page_id long, url string, key string")
        rows = judge_urls(pages, spark.createDataFrame(list(rules), "rule string, verdict string")).collect()
        assert len(rows) == 2 * len(urls)
        for row in rows:
            assert (row.host, row.path, row.rule, row.verdict) == expected(row.url, rules), row.url
            assert row.key == "own"


def test_no_pages_or_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "rule string, verdict string")
    assert judge_urls(pages, rules, default="block").first().verdict == "block"
    assert judge_urls(pages.limit(0), rules).count() == 0

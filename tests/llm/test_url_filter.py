"""URL rules against brute force.  All sites and rules are made up for the tests."""

import random

from postlens.llm.url_filter import judge_urls, site_rule, word_rule


def split_url(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min(rest.find(c) if c in rest else len(rest) for c in "/?#")
    path = rest[end:]
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path[: min(path.find(c) if c in path else len(path) for c in "?#")]


def brute_force(url, sites):
    host, path = split_url(url)
    fitting = []
    for name, verdict in sites.items():
        site, slash, start = name.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
            fitting.append((-len(name), name, verdict))
    return (host, path, *(min(fitting)[1:] if fitting else (None, "allow")))


def test_thousands_of_rules_equal_brute_force(spark):
    rng = random.Random(3)
    labels, paths = [f"s{i}" for i in range(60)] + ["a b", "x-y", "é"], ["", "/", "/en/", "/en/1", "/de", "/dén", "/x.y/z"]
    host = lambda: ".".join(rng.choices(labels, k=rng.randint(0, 3)) + [rng.choice(["com", "net", "org"])])
    sites = {host() + rng.choice(paths): rng.choice(["allow", "block"]) for _ in range(5000)}
    urls = [rng.choice(["http://", "HTTPS://", "x"]) + host().upper() + rng.choice(paths) + rng.choice(["", "?q=/en/", "#a"]) for _ in range(2000)]
    urls += [None, "", "://", "http://a b.net/x", urls[0]]
    sites["net/"] = "block"
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate(urls)], "page_id long, url string, verdict string")
    got = judge_urls(pages, [site_rule(*rule) for rule in sites.items()]).select("page_id", "host", "path", "rule", "verdict")
    assert sorted(tuple(r) for r in got.collect()) == [(i, *brute_force(url, sites)) for i, url in enumerate(urls)]


def test_words_and_empty_tables(spark):
    rules = [word_rule("casino", "block")]
    pages = spark.createDataFrame([("http://my-casino.com",), ("http://x.com/Casino1",), ("http://casinos.com/",)], "url string")
    assert [r["verdict"] for r in judge_urls(pages, rules).collect()] == ["block", "allow", "allow"]
    assert judge_urls(pages.limit(0), rules).collect() == [] and judge_urls(pages, []).count() == 3

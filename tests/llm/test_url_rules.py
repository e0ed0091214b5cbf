"""URL rules against a plain loop over all rules."""

import random

from sitelens.llm import url_rules

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("a.b.example.com", "", "allow"),
    ("example.com", "/d", "allow"), ("example.com", "/de/x/y", "block"), ("x.org", "/a", "block"), ("x.org", "/a", "allow"),
    # these fit nothing
    ("", "/", "block"), ("org", "no-slash", "block"),
]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    whole = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
    host = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    return "".join(c.lower() if c.isascii() else c for c in rest[:host]), rest[host:whole]


def expected(url):
    host, path = parts(url)
    fits = [
        (len(h + p), len(h), v == "block", h + p, v)
        for h, p, v in RULES
        if h and (not p or p[0] == "/") and host and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


ODD_URLS = [
    None, "", "no scheme", "://", "http://", "http://NET", "http://NET/", "http://a.net?x=/", "http://a.net/#://b", "HTTP://Ä.Net/É",
    "http://example.net/en", "http://example.net/en/", "http://notexample.net/en/", "http://.net/", "http://net./", "a\nb://example.com/de/\nx",
    "http://example.com//de/", "http://example.com/de/x/yz", "http://u:p@example.com:80/de/", "http://x.org/ab", "http://" + "a." * 3000 + "net/" + "b/" * 20000,
]


def found(spark, urls, rules=RULES):
    rows = [(i, u, "clash", "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    return {r[0]: tuple(r)[1:] for r in url_rules.judged(pages, table, "page_id").collect()}


def test_odd_urls(spark):
    urls = ODD_URLS + ODD_URLS
    assert found(spark, urls) == {i: expected(u) for i, u in enumerate(urls)}


def test_random_urls(spark, monkeypatch):
    r = random.Random(7)
    pick = lambda *xs: r.choice(xs)
    urls = [
        "http://" + pick("", "a.", "a.b.", "B.") + pick("example.com", "example.net", "x.org", "net") + "".join(pick("/", "/de", "/en", "/x", "/y", "/a") for _ in range(r.randrange(5)))
        for _ in range(2000)
    ]
    want = {i: expected(u) for i, u in enumerate(urls)}
    assert found(spark, urls) == want
    # the same with more rules than are sent to every task
    monkeypatch.setattr(url_rules, "MAX_BROADCAST_RULES", 1)
    assert found(spark, urls) == want


def test_no_rules_and_no_pages(spark):
    assert found(spark, ["http://a.net/x"], RULES[-2:]) == {0: ("a.net", "/x", None, "allow")}
    assert found(spark, ["http://a.net/x"]) and url_rules.judged(
        spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame(RULES, "host string, path string, verdict string"), "page_id"
    ).count() == 0

"""URL rules: hosts, paths, precedence and aliases."""

from tablesync.llm.urls import judge_pages

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("bad.org", "/", "block"),
         ("good.org", "/x/", "allow")]


def judged(spark, pages):
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, rule int, name int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(frame, rules).collect()}


def canonical(url):
    return f'<head><LINK href="{url}" rel="canonical"></head>'


def test_rules_and_aliases(spark):
    pages = [
        (1, "https://A.Example.net/en/1?q=http://bad.org/", None),
        (2, "https://example.net", ""),                                  # no path: "net/" does not fit
        (3, "https://notexample.net/en/", ""),
        (4, "no address", ""), (5, None, canonical("http://bad.org/")),
        (6, "http://alias.com/1", canonical("http://www.bad.org/a")),    # alias of a blocked page
        (7, "http://alias.com/2#part", '<meta http-equiv="refresh" content="0; URL=/1">'),
        (8, "http://free.com/1", canonical("https://good.org/x/1")),
        (9, "https://good.org/x/1", '<meta http-equiv=refresh content="0;url=http://bad.org/b">'),
        (10, "http://bad.org/b", ""), (11, "http://BAD.org/b#again", ""),
        (12, "http://alias.com/folder/page", canonical("../odd")),
        (13, "x#http://example.net/de/", ""), (14, "HTTP://Alias.com/q?a=1&b=2", ""),
        (15, "http://bad.org/c", canonical("http://ALIAS.com/q?a=1&amp;b=2")),
    ]
    got = judged(spark, [(*p, 1, 2) for p in pages])
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2] == ("example.net", "", None, "allow")
    assert got[3] == ("notexample.net", "/en/", "net/", "block")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[6] == ("alias.com", "/1", None, "block")
    assert got[7] == ("alias.com", "/2", None, "block")
    assert got[8][2:] == (None, "allow")                                 # an allowed alias wins
    assert got[9][2:] == ("good.org/x/", "allow")
    assert got[10][2:] == got[11][2:] == ("bad.org/", "block")
    assert got[12][3] == "allow" and len(got) == 15
    assert got[13] == ("example.net", "/de/", "net/", "block")           # no fragment before the host
    assert got[14] == ("alias.com", "/q", None, "block")


def test_no_pages(spark):
    assert judged(spark, []) == {}


def test_rules_against_a_plain_search(spark):
    """Every rule tried on every URL; no links between them."""
    hosts = ["net", "example.net", "a.example.net", "badexample.net", "bad.org", "x.good.org", "Good.org", ""]
    urls = [f"{scheme}{host}{path}{end}" for scheme in ("http://", "x:", "HTTPS://") for host in hosts
            for path in ("", "/", "/en/", "/x", "/x/y", "/EN/") for end in ("", "?q=/x/", "#/en/")]
    got = judged(spark, [(i, url, "", 1, 2) for i, url in enumerate(urls)])
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if "://" in url else ""
        at = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:at].lower(), rest[at:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert got[i] == (host, path, rule, verdict)

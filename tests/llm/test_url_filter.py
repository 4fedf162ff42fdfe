"""Address rules against a plain reading of each rule, and host standing on made-up outcomes."""

from __future__ import annotations

from pyspark.sql import functions as F

from launchlens.llm.url_filter import Rule, judge_urls, looks_bad

RULES = [Rule("allow", "org", "/"), Rule("block", "a.org", "/es/"), Rule("allow", "x.a.org", "/es/1"),
         Rule("block", "com", "")]


def split_url(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    for mark in "?#":
        rest = rest.split(mark)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def test_longest_rule_wins(spark):
    urls = [None, "", "no scheme/es/", "http://A.ORG/es/1?q=http://b", "http://x.a.org/es/12", "http://xa.org/es/",
            "https://a.org", "ftp://É.com#/es/", "http://b.com/é/\n2", "http://", "http://org/", "a://b://c.org/x"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    rows = judge_urls(pages, RULES).collect()
    assert sorted(r["page"]["page_id"] for r in rows) == list(range(len(urls)))
    for r in rows:
        host, path = split_url(r["page"]["url"])
        fitting = [x for x in RULES if (host == x.host or host.endswith("." + x.host)) and path.startswith(x.path)]
        best = max(fitting, key=lambda x: len(x.host + x.path), default=None)
        assert (r["host"], r["path"], r["rule"]) == (host, path, best and best.host + best.path)
        assert r["verdict"] == (best.verdict if best else r["verdict"]) and r["page"]["rule"] == "mine"


def test_unknown_hosts_follow_their_domain(spark):
    rows = [(f"http://h{i % 10}.bad.net/{i}", True) for i in range(200)]
    rows += [(f"http://h{i % 10}.good.net/{i}", False) for i in range(200)]
    rows += [("http://new.bad.net/", None), ("http://new.good.net/", None), ("http://one.good.net/", True),
             ("http://one.good.net/2", None)]
    pages = spark.createDataFrame(rows, "url string, outcome boolean")
    got = {r["page"]["url"]: r["verdict"] for r in judge_urls(pages, [], bad=F.col("outcome")).collect()}
    assert got["http://new.bad.net/"] == "block"
    assert got["http://new.good.net/"] == "allow"
    assert got["http://one.good.net/2"] == "allow"  # one bad page does not outweigh the domain


def test_no_pages_or_no_outcomes(spark):
    schema = "url string"
    assert judge_urls(spark.createDataFrame([], schema), RULES).collect() == []
    got = judge_urls(spark.createDataFrame([("http://a.net/",)], schema), RULES).collect()
    assert [r["verdict"] for r in got] == ["allow"]


def test_outcomes_from_the_pages(spark):
    # Made-up addresses and pages.
    text, links = "<p>Some words to read.</p>", "<a href='x'>many</a> <A>links</A> <script>var words = 1</script>"
    rows = [("http://best-casino.net/", text, True), ("http://a.net/free/POKER.html", None, True), ("http://a.net/", text, False),
            ("http://alphabet.net/sextant", text + links[:20], False), ("http://a.net/1", links, True), ("http://a.net/2", "", True),
            ("http://a.net/3", "<style>p {}</style><!-- a > b -->\n", True), ("http://a.net/4", None, None), (None, text, False),
            ("http://a.net/5", "<p>" + "word " * 200_000 + links, False)]
    df = spark.createDataFrame(rows, "url string, html string, want boolean")
    for r in df.select("url", "want", looks_bad(F.col("url"), F.col("html")).alias("got")).collect():
        assert r["got"] == r["want"], r["url"]


def test_hosts_are_blocked_for_what_most_of_their_pages_are(spark):
    good, bad = "<p>Words to read.</p>", "<a>links only</a>"  # made up
    rows = [(f"http://www.farm.net/{i}", bad if i % 10 else good) for i in range(50)]
    rows += [(f"http://h{k}.net/{i}", good if i % 10 else bad) for k in range(8) for i in range(50)]
    pages = spark.createDataFrame(rows, "url string, html string")
    got = judge_urls(pages, [], bad=looks_bad(F.col("url"), F.col("html"))).collect()
    assert {r["host"] for r in got if r["verdict"] == "block"} == {"www.farm.net"}
    assert sum(r["verdict"] == "block" for r in got) == 50

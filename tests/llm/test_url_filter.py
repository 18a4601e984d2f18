"""URL verdicts on made-up pages and links."""

from subscope.llm.scratch import Scratch
from subscope.llm.url_filter import PAGE_RULES, judge_urls, page_links


def judge(spark, urls, links=()):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    edges = spark.createDataFrame(list(links), "source string, target string")
    rows = judge_urls(pages, edges, PAGE_RULES, Scratch(spark, "test")).collect()
    return [tuple(row)[1:5] for row in sorted(rows, key=lambda row: row.page_id)]


def test_rules_and_odd_urls(spark):
    urls = [
        "http://M.Example.com/en/1?x#y", "https://www.example.com/en/2", "http://a.net/es/", "http://notexample.com/en/",
        "http://a.net?x=/es/", "mailto:someone", None, "", "x?u=http://b.net/fr/1\n2", "http://a.com", "http://a.org/ES",
    ]
    assert judge(spark, urls) == [
        ("m.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("a.net", "/es/", "net/es/", "block"),
        ("notexample.com", "/en/", "com/", "allow"),
        ("a.net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("b.net", "/fr/1\n2", "net/fr/", "block"),
        ("a.com", "", None, "allow"),
        ("a.org", "/ES", None, "allow"),
    ]
    assert judge(spark, []) == []


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    urls = ["http://x.org/1", "https://x.org/1/?utm_source=a#top", "http://y.org/2", "http://z.org/3", "http://a.net/es/1"]
    links = [
        ("http://x.org/1", "http://hop.org/"), ("http://hop.org", "https://a.net/es/1"),  # leads to a block
        ("http://y.org/2", "http://b.net/fr/1"), ("http://y.org/2", "http://c.com/"),  # one alias is allowed
        ("http://x.org/1", "http://x.org/1"), (None, "http://z.org/3"),
    ]
    assert [row[3] for row in judge(spark, urls, links)] == ["block", "block", "allow", "allow", "block"]


def test_links_in_pages(spark):
    rows = [
        ("http://a.org/1", '<link href="/main" rel="canonical">'),
        ("http://a.org/2", "<LINK rel=canonical href='http://b.org/x'>"),
        ("http://a.org/3", '<meta http-equiv="refresh" content="0; url=https://c.org/">'),
        ("http://a.org/4", '<link rel="canonical" href="relative">'), ("http://a.org/5", None), (None, "<p>"),
        ("http://a.org/6", '<a rel="nofollow" href="/canonical">'),
    ]
    found = {tuple(r) for r in page_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found == {
        ("http://a.org/1", "https://a.org/main"), ("http://a.org/2", "http://b.org/x"), ("http://a.org/3", "https://c.org/"),
    }

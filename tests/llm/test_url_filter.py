import random

from cardledger.llm.url_filter import judge_urls

SCHEMA = "page_id long, url string, html string, host int, rule string"


def verdicts(spark, rows, **options):
    table = spark.createDataFrame([(i, u, h, 0, "") for i, (u, h) in enumerate(rows)], SCHEMA)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, **options).collect()}


def test_longest_rule_wins_and_odd_urls(spark):
    rows = [
        ("https://Example.COM/en/1?x=/fr/#top", None),
        ("http://www.example.com/en/2", ""),
        ("http://notexample.com/en/", None),
        ("http://a.b.net/es/x", None),
        ("http://shop.org", None),
        ("http://com?x=1", None),
        ("no scheme", None),
        (None, None),
    ]
    assert verdicts(spark, rows) == {
        0: ("example.com", "/en/1", "example.com/en/", "block"),
        1: ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        2: ("notexample.com", "/en/", "com/", "allow"),
        3: ("a.b.net", "/es/x", "net/es/", "block"),
        4: ("shop.org", "", None, "allow"),
        5: ("com", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
    }
    assert verdicts(spark, []) == {}


def test_blocks_reach_aliases_unless_allowed(spark):
    canonical = '<head><link rel="canonical" href="{}"></head>'
    rows = [
        ("https://a.org/one", canonical.format("https://bad.net/es/1")),
        ("https://b.org/two", '<META http-equiv=refresh content="0; URL=https://a.org/one">'),
        ("https://c.com/three", canonical.format("//b.org/two")),
        ("https://d.org/four", canonical.format("/five")),
        ("https://d.org/five", None),
        ("https://e.org/six", None),
    ]
    redirects = spark.createDataFrame([("https://e.org/six", "https://d.org/five"), (None, "x")], "url string, target string")
    found = {i: v[3] for i, v in verdicts(spark, rows, redirects=redirects).items()}
    assert found == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}
    more = spark.createDataFrame([("https://e.org/six", "https://x.net/fr/"), ("https://e.org/six", "https://d.org/five")], "url string, target string")
    assert [v[3] for v in verdicts(spark, rows, redirects=more).values()].count("block") == 5


def test_only_true_aliases_are_linked(spark):
    rows = [
        ("https://a.org/", '<link rel="stylesheet" href="/canonical.css"><meta name=refresh content="0;url=https://x.net/es/">'),
        ("https://x.net/es/", '<link rel="stylesheet" href="https://a.org/canonical.css">'),
        ("https://b.org/", '<link title="rel=canonical > here" href="https://x.net/es/">'),
        ("https://c.org/?a=1&b=2", None),
        ("https://x.net/fr/1", "<link href='https://c.org/?a=1&amp;b&#61;2' rel='shortlink Canonical'>"),
        ("https://d.org/", '<link rel=canonical href="https:&#x2F;&#47;x.net/fr/1">'),
    ]
    assert [v[3] for _, v in sorted(verdicts(spark, rows).items())] == ["allow", "block", "allow", "block", "block", "block"]


def test_verdicts_equal_a_search_from_every_page(spark):
    random_ = random.Random(7)
    urls = [f"https://h{n}.{random_.choice(['org', 'com', 'net'])}/{random_.choice(['', 'es/', 'fr/'])}{n}" for n in range(60)]
    links = [(random_.choice(urls), random_.choice(urls)) for _ in range(35)]
    pages = [(url, "".join(f'<link rel="canonical" href="{t}">' for u, t in links if u == url)) for url in urls]
    expected = []
    for url in urls:
        reached, left = {url}, [url]
        while left:
            here = left.pop()
            new = {b for a, b in links if a == here} | {a for a, b in links if b == here}
            left += new - reached
            reached |= new
        blocked = any(".net/es/" in u or ".net/fr/" in u for u in reached)
        own = ".com/" in url
        expected.append("allow" if own or not blocked else "block")
    assert [v[3] for _, v in sorted(verdicts(spark, pages).items())] == expected

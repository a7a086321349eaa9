import pytest
from pyspark.sql import functions as F

from riskline.llm import urls

# Invented addresses: host, path, rule and the rule's verdict.
CASES = {
    "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://x.net": ("x.net", "", None, "allow"),
    "http://x.net?q=/en/": ("x.net", "", None, "allow"),
    "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
    "http://b.example.com/de/1#a?b": ("b.example.com", "/de/1", "example.com/de/", "block"),
    "x://É.org/fr/http://y.net/": ("É.org", "/fr/http://y.net/", "org/fr/", "allow"),
    "no-scheme.net/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    "a\nb://c.net/\nd": ("c.net", "/\nd", "net/", "block"),
}


def test_rules(spark):
    pages = spark.createDataFrame([(i, url, "own") for i, url in enumerate(CASES)] + [(0, list(CASES)[0], "own")],
                                  "page_id long, url string, reputation string")
    outcomes = spark.createDataFrame([], "url string, bad int")
    rows = urls.judge(pages, outcomes).collect()
    assert len(rows) == len(CASES) + 1
    for row in rows:
        assert tuple(row)[1:] == list(CASES.values())[row.page_id]
    assert urls.judge(pages.limit(0), outcomes).count() == 0
    assert urls.judge(pages, outcomes, rules=[]).where("verdict = 'allow' and rule is null").count() == len(rows)


def test_reputation(spark):
    def pages(host, good, bad):
        return [(f"http://{host}/{i}", int(i < bad)) for i in range(good + bad)]

    rows = (pages("bad.farm.com", 1, 60) + pages("new.farm.com", 0, 1) + pages("also.farm.com", 2, 50) + pages("third.farm.com", 0, 40)
            + pages("one.fine.com", 0, 1) + pages("two.fine.com", 80, 3) + pages("three.fine.com", 70, 0)
            + [(f"http://h{i}.site{i}.org/", int(i % 10 == 0)) for i in range(100)] + [(None, 1), ("http://x.com/", None)])
    outcomes = spark.createDataFrame(rows, "url string, bad int")
    hosts = ["bad.farm.com", "new.farm.com", "unseen.farm.com", "one.fine.com", "two.fine.com", "unseen.org", "x.zz"]
    found = {r.host: r for r in urls.reputation(outcomes, spark.createDataFrame([(h,) for h in hosts], "host string").union(
        outcomes.select(urls.host_of(F.col("url"))).where("url is not null")).distinct()).collect()}
    assert found["bad.farm.com"].bound > 0.8
    assert found["unseen.farm.com"].share > 0.7 > found["x.zz"].share
    assert found["one.fine.com"].share < 0.5 and found["one.fine.com"].bound < found["new.farm.com"].bound
    assert all(0 < r.share < 1 and r.bound < r.share for r in found.values())
    assert found["two.fine.com"].share == pytest.approx(3 / 83, abs=0.03)
    judged = urls.judge(outcomes.withColumn("page_id", F.lit(1)), outcomes, [("allow", "third.farm.com", "/")])
    blocked = {r.host for r in judged.where("verdict = 'block'").collect()}
    assert {"bad.farm.com", "also.farm.com"} <= blocked and not blocked & {"third.farm.com", "one.fine.com", "two.fine.com"}


def test_neighbours_under_a_public_suffix(spark):
    """Invented shops: many bad ones under one ending say little about a new one, but much about a domain's own hosts."""
    bad = [(f"http://shop{i}.co.uk/{j}", 1) for i in range(30) for j in range(20)] + [(f"http://h{i}.farm.co.uk/{j}", 1) for i in range(9) for j in range(20)]
    good = [(f"http://fine{i}.co.uk/{j}", 0) for i in range(25) for j in range(20)] + [(f"http://site{i}.org/{j}", 0) for i in range(60) for j in range(20)]
    outcomes = spark.createDataFrame(bad + good, "url string, bad int")
    pages = spark.createDataFrame([(1, "http://new-shop.co.uk/"), (2, "http://new.farm.co.uk/"), (3, "http://10.0.0.1/"), (4, "http://other.org/")], "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in urls.judge(pages, outcomes, rules=[]).collect()}
    assert verdicts == {1: "allow", 2: "block", 3: "allow", 4: "allow"}


def test_levels(spark):
    hosts = {"a.b.co.uk": ("co.uk", "b.co.uk"), "co.uk": ("co.uk", "co.uk"), "b.com": ("com", "b.com"), "com": ("com", "com"), "x.y.b.com": ("com", "b.com"),
             "1.2.3.4": ("1.2.3.4", "1.2.3.4"), "u.github.io": ("github.io", "u.github.io")}
    table = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r.host: (r.suffix, r.domain) for r in table.select(*urls._levels(F.col("host"), urls.SUFFIXES)).collect()} == hosts

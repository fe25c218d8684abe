"""Rules, address parts and the learned verdicts of the URL filter. All addresses are made up."""

import re

import pytest

from reelsense.llm import url_filter

PAGES = "page_id long, url string, host string, rule string, score string"
RULES = [("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/fr/")]


def judged(spark, urls, rules=(), labelled=None):
    pages = spark.createDataFrame([(n, url, "h", "r", "s") for n, url in enumerate(urls)], PAGES)
    return sorted(url_filter.filter_urls(spark, pages, list(rules), labelled).collect())


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("http://a.com/x", "a.com", "/x", "com/", "allow"),
    ("http://A.Shop.COM/en/1?q=/de/", "a.shop.com", "/en/1", "shop.com/en/", "block"),
    ("https://shop.com/en/#top", "shop.com", "/en/", "shop.com/en/", "block"),
    ("https://www.shop.com/en/7", "www.shop.com", "/en/7", "www.shop.com/en/", "allow"),
    ("https://m.www.shop.com/en/7", "m.www.shop.com", "/en/7", "www.shop.com/en/", "allow"),
    ("https://myshop.com/en/7", "myshop.com", "/en/7", "com/", "allow"),
    ("https://shop.com/EN/7", "shop.com", "/EN/7", "com/", "allow"),
    ("x://a.net/fr/http://b.com/", "a.net", "/fr/http://b.com/", "net/fr/", "block"),
    ("x://a\nb.net/fr/\n?z", "a\nb.net", "/fr/\n", "net/fr/", "block"),
])
def test_rules(spark, url, host, path, rule, verdict):
    assert [tuple(r) for r in judged(spark, [url], RULES)] == [(0, host, path, rule, verdict, None)]


def test_addresses_without_a_rule_are_judged_by_the_classifier(spark):
    odd = [None, "", "a.com/x", "http://a.com", "http://ÀB.com?x", "http://a.org/" + "long/" * 20_000, "http://a.com"]
    found = judged(spark, odd, RULES)
    assert [(r["host"], r["path"]) for r in found] == [("", ""), ("", ""), ("", ""), ("a.com", ""), ("Àb.com", ""), ("a.org", "/" + "long/" * 20_000), ("a.com", "")]
    assert all(r["rule"] is None and 0 < r["score"] < 1 and r["verdict"] == ("block" if r["score"] >= 0.5 else "allow") for r in found)
    assert judged(spark, [], RULES) == []


def test_unseen_sites_are_told_apart(spark):
    """Sites that the labelled table lacks, under hosts, languages and paths of any kind."""
    bad = ["http://casino-nights.test/en/5", "https://www.adult-films.test/de/61.html", "http://blog.cheap-viagra.test/fr/9/",
           "https://m.free-slots.test/es/12", "http://bets-today.test/en/1", "https://ads-click.test/de/7"]
    good = ["http://village-library.test/en/5", "https://www.cooking-school.test/de/61.html", "http://blog.film-history.test/fr/9/",
            "https://m.weather-maps.test/es/12", "http://the-garden.test/en/1", "https://university-news.test/de/7"]
    def site(url):
        return re.sub(r"^\w+://(www\.|m\.|blog\.)?([^.]+).*", r"\2", url)

    held = {site(row["url"]) for row in url_filter.read_labelled_urls(spark).collect()}
    assert held.isdisjoint(map(site, bad + good))
    assert [r["verdict"] for r in judged(spark, bad + good)] == ["block"] * len(bad) + ["allow"] * len(good)


def test_own_labels_and_no_python_workers(spark):
    labelled = spark.createDataFrame([("http://red.test/", 1), ("http://blue.test/", 0), (None, 1), ("http://blue.test/", None)], "url string, label int")
    found = judged(spark, ["http://red.test/", "http://blue.test/"], labelled=labelled)
    assert [r["verdict"] for r in found] == ["block", "allow"]
    pages = spark.createDataFrame([(1, "http://red.test/", "h", "r", "s")], PAGES)
    plan = url_filter.filter_urls(spark, pages, RULES)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan

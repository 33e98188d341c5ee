"""URL verdicts: rules against a plain reading, and the models on addresses that rules don't cover."""

import re
import string

from millrace.llm import urls

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = host.translate(LOWER)
    fits = [r for r in urls.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_match_a_plain_reading(spark, data_root):
    # made-up addresses
    odd = [None, "", "no scheme", "a://", "x://ORG/", "x://org", "http://www.Example.org/es/1?q=/en/1", "http://notexample.org/es/",
           "http://example.org/en/1#x", "http://a.b/://c.org/", "ftp://É.COM/fr/é\n?x", "http://example.com?/fr/", "x" * 50000]
    given = [r.url for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()]
    rows = list(enumerate([*odd, *odd, *given]))
    pages = spark.createDataFrame([(i, u, "z") for i, u in rows], "page_id long, url string, score string")
    found = {r.page_id: r for r in urls.filter_urls(pages, urls.RULES).collect()}
    assert len(found) == len(rows)
    for page, url in rows:
        host, path, rule, verdict = plain(url)
        row = found[page]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block") and row.score is not None


def test_models_extend_the_rules(spark):
    rules = [urls.Rule("allow", "good.example", "/"), urls.Rule("block", "bad.example", "/")]
    pages = [(i, f"http://{'good' if i % 2 else 'bad'}.example/{'garden/roses' if i % 2 else 'casino/poker'}/{i}") for i in range(300)]
    asked = [(1000, "http://new.example/garden/tulips"), (1001, "http://new.example/casino/win"), (1001, "http://new.example/casino/win")]
    table = spark.createDataFrame(pages + asked, "page_id long, url string")
    found = sorted((r.page_id, r.verdict) for r in urls.filter_urls(table, rules).where("page_id >= 1000").collect())
    assert found == [(1000, "allow"), (1001, "block"), (1001, "block")]
    assert urls.filter_urls(table.limit(0), rules).count() == 0
    assert urls.filter_urls(table, []).count() == 303

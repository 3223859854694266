import random

import numpy as np
import pytest

from ragline.llm.url_rules import DigestArray, judge_urls

RULES = [("net/", "block"), ("Example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("example.org", "block"),
         ("org/fr/", "block"), (None, "block"), ("lost.net/", None)]


def expected(url, rules):
    """Host, path, rule and verdict of one URL by comparing it with every rule."""
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut], rest[cut:]
        path = path[: min([path.find(c) for c in "?#" if c in path] or [len(path)])]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    best = None
    for rule, verdict in sorted(rules.items()):
        name, slash, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
            if best is None or len(rule) > len(best[0]):
                best = rule, verdict
    return (host, path, *(best or (None, "allow")))


@pytest.mark.parametrize("file_entries", [3, 1000])
def test_verdicts_equal_those_of_trying_every_rule(spark, file_entries):
    # Made-up URLs; one of them is long and has many dots.
    random.seed(5)
    urls = [None, "", "example.net/en/", "://", "http://", "x://NET", "x://net/", "HTTP://WWW.Example.NET/en/a?b://c", "a://b://net/", "x://net:80/",
            "x://notexample.com/de/", "x://example.com/de", "x://é.example.org?q=/fr/", "x://.net/\n#", "x://" + "a." * 300_000 + "net/" + "b/" * 300_000]
    parts = ["www.", "a.b.", ""], ["example", "EXAMPLE", "other"], [".net", ".com", ".org", ".org.x"], ["/en/", "/de/", "/fr/", "/fr", "", "?/fr/", "/de/#x"]
    urls += ["https://" + "".join(random.choice(p) for p in parts) for _ in range(300)]
    pages = spark.createDataFrame([(i // 2, u, "made up") for i, u in enumerate(urls)], "page_id long, url string, verdict string").repartition(3)
    found = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string"), file_entries=file_entries)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "block", "example.org": "block"}
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(((i // 2, *expected(u, rules)) for i, u in enumerate(urls)), key=repr)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "x://net/")], "page_id long, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, none).collect()] == [(1, "net", "/", None, "allow")]
    assert judge_urls(pages.limit(0), none).count() == 0


def test_strings_with_one_digest_are_told_apart():
    entries = [(1, b"a", b"1"), (5, b"b", b"2"), (5, b"c", b""), (5, b"d", b"4"), (9, b"e", b"5")]
    array = DigestArray(np.frombuffer(DigestArray.pack(entries), np.uint8))
    keys = [b"d", b"b", b"x", b"e", b"c", b"e", b"y"]
    assert array.probe(np.array([5, 5, 5, 9, 5, 10, 0]), keys) == {0: b"4", 1: b"2", 3: b"5", 4: b""}

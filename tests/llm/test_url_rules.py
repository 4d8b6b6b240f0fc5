"""Web addresses: reading them, explicit rules, and what templates learn."""

from agora.llm.url_rules import judge_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    return [tuple(r) for r in judge_urls(pages, rules).select("host", "path", "rule", "verdict").orderBy("page_id").collect()]


def test_reading_and_rules(spark):
    assert judged(spark, [
        "http://A.Example.ORG/es/1?x#y", "https://example.org/en/12", "https://example.org/en/2", "http://notexample.org",
        "x://com/de/1", "http://a.com?u=http://b.org/", None, "no scheme", "", "http://h.com/FR/#a", "http://É.org/a",
    ]) == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("notexample.org", "", None, "allow"), ("com", "/de/1", "com/de/", "block"),
        ("a.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("h.com", "/FR/", None, "allow"), ("É.org", "/a", "org/", "allow"),
    ]


def test_templates_follow_what_rules_said(spark):
    bad = [f"http://spam.net/win/{i}" for i in range(60)]
    good = [f"http://news.net/story/{i}" for i in range(60)]
    rules = [("block", f"spam.net/win/{d}") for d in "123"] + [("allow", f"news.net/story/{d}") for d in "123"]
    for url, (_, _, rule, verdict) in zip(bad + good, judged(spark, bad + good, rules)):
        assert verdict == ("block" if "spam" in url else "allow"), (url, rule)
    assert judged(spark, []) == []


def test_deep_paths_and_branches_that_are_alike(spark):
    deep = "http://shop.net/en/eu/2024/list"
    bad = [f"{deep}/spam/{i}" for i in range(60)]
    good = [f"{deep}/books/{i}" for i in range(60)]
    # Each of these branches has few labels, but the blocked ones are alike.
    few = [f"http://blog.net/{'ad' if k < 6 else 'post'}{'abcdefghijkl'[k]}/{i}" for k in range(12) for i in range(10, 30)]
    rules = [("block", f"shop.net/en/eu/2024/list/spam/{d}") for d in "123"] + [("allow", f"shop.net/en/eu/2024/list/books/{d}") for d in "123"]
    rules += [("block" if k < 6 else "allow", f"blog.net/{'ad' if k < 6 else 'post'}{'abcdefghijkl'[k]}/1") for k in range(12)]
    for url, (_, _, rule, verdict) in zip(bad + good + few, judged(spark, bad + good + few, rules)):
        assert verdict == ("block" if "spam" in url or "/ad" in url else "allow"), (url, rule)

"""URL rules compared with a plain loop over all rules."""

import random

from tradelake.llm.urls import RULES, judged_urls


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:cut], rest[cut:]
    path = path[: min([path.index(c) for c in "?#" if c in path] or [len(path)])]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def plain_verdict(url, rules):
    host, path = split(url)
    best = ("allow", None)
    for verdict, rule in rules:
        name, begin = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + begin):
            if best[1] is None or len(rule) > len(best[1]):
                best = (verdict, rule)
    return host, path, best[1], best[0]


def test_verdicts_equal_a_loop_over_the_rules(spark):
    draw = random.Random(2)
    hosts = ["example.org", "a.example.org", "badexample.org", "com", "x.COM", "org", "", "é.org", ".org", "net", "org."]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12/x", "/en/2", "/de/", "/fr/a?b", "?x=/de/", "#://a.com/de/", "/de/\n"]
    urls = [draw.choice(["http://", "https://", "", "a://b://"]) + draw.choice(hosts) + draw.choice(paths) for _ in range(2000)]
    urls += [None, "", "http://org/" + "a" * 100_000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = (*RULES, ("block", "a.example.org/"), ("allow", "net/"))
    for chosen in (RULES, rules, ()):
        rows = judged_urls(pages, chosen).collect()
        assert len(rows) == len(urls)
        for row in rows:
            assert (row.host, row.path, row.rule, row.verdict) == plain_verdict(urls[row.page_id], chosen), row.url

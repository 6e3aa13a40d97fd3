"""Url rules by hand, and the learnt verdict on urls it has not seen."""

import numpy as np
import pyarrow as pa

from ledgerspark.llm.urls import DEFAULT_RULES, judge, labelled_urls, learn


def test_rules_and_parts(spark):
    urls = {
        "https://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://net/#a/": ("net", "/", "net/", "block"),
        "http://badexample.com/de/1": ("badexample.com", "/de/1", None, None),
        "http://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
        "http://a.net?x=/": ("a.net", "", None, None),
        "a.org/fr/": ("", "", None, None),
        "http://o.org/fr/://x.net/": ("o.org", "/fr/://x.net/", "org/fr/", "allow"),
        None: ("", "", None, None), "": ("", "", None, None), "http://h\nh/p\np": ("h\nh", "/p\np", None, None),
    }
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for row, (host, path, rule, verdict) in zip(judge(pages, DEFAULT_RULES).orderBy("page_id").collect(), urls.values()):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert judge(pages.limit(0), DEFAULT_RULES).count() == 0


def test_learns_from_a_labelled_table(spark):
    known = [(f"{kind}{i}.example.com", f"/{kind}/{i * 7}", verdict) for kind, verdict in (("casino", "block"), ("school", "allow")) for i in range(40)]
    pages = spark.createDataFrame([(1, "http://my-casino.test/x"), (2, "http://old-school.test/x")], "page_id long, url string")
    got = judge(pages, {}, spark.createDataFrame(known, "host string, path string, verdict string"))
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "allow"}


def test_held_out_urls_are_judged_better_than_by_allowing_all():
    table = labelled_urls()
    right = allowed = 0
    for part in range(4):
        held = np.arange(table.num_rows) % 4 == part
        model, rest = learn(table.filter(pa.array(~held))), table.filter(pa.array(held))
        blocked = np.array([v == "block" for v in rest["verdict"].to_pylist()])
        right += ((model.chance(rest["host"].combine_chunks(), rest["path"].combine_chunks()) > 0.5) == blocked).sum()
        allowed += (~blocked).sum()
    assert right >= 0.85 * table.num_rows > 1.5 * allowed

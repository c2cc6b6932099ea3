import numpy as np

from tablewright.llm.url_trust import host_links, judge_urls, spread


def _link(*hosts):
    return "".join(f'<p><A class="x" href="https://{h}/a?b">x</a>' for h in hosts) + '<a href="/local">y</a>'


PAGES = [
    (1, "http://A.Example.net/en/1?x", None), (2, "http://a.example.net/de", ""), (3, "https://example.com/de/", None), (4, "https://xexample.com/de/", None),
    (5, "http://b.org/fr/x#y", None), (6, "http://b.org", None), (7, None, None), (8, "no url", None), (9, "a://b://c/d", None), (10, "http://net?x=/", None),
    (11, "http://farm.xyz/1", _link("BAD.net", "bad.net", "worse.net")), (12, "http://bad.net/", None), (13, "http://worse.net/", None), (13, "http://worse.net/", None),
    (14, "http://blog.xyz/1", _link("b.org", "good.xyz")), (15, "http://good.xyz/", None),
]
WANT = {
    1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.example.net", "/de", "net/", "block"), 3: ("example.com", "/de/", "example.com/de/", "block"),
    4: ("xexample.com", "/de/", None, "allow"), 5: ("b.org", "/fr/x", "org/fr/", "allow"), 6: ("b.org", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
    9: ("b:", "//c/d", None, "allow"), 10: ("net", "", None, "allow"), 11: ("farm.xyz", "/1", None, "block"), 12: ("bad.net", "/", "net/", "block"),
    13: ("worse.net", "/", "net/", "block"), 14: ("blog.xyz", "/1", None, "allow"), 15: ("good.xyz", "/", None, "allow"),
}


def test_rules_and_linked_hosts(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as trust")
    rows = judge_urls(pages).collect()
    assert len(rows) == len(PAGES)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == WANT
    assert judge_urls(pages.limit(0)).collect() == []
    assert {r.verdict for r in judge_urls(pages, rules=()).collect()} == {"allow"}


def test_hosts_of_one_domain_share_trust(spark):
    urls = ["x.shop.com/de/", "y.shop.com/", "bad.co.uk/", "good.co.uk/", "1.2.3.4/", "9.2.3.4/", "a.b.c.good.co.uk/"]
    pages = spark.createDataFrame([(i, "http://" + u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = (("block", "shop.com/de/"), ("block", "bad.co.uk/"), ("block", "1.2.3.4/"))
    assert {r.page_id for r in judge_urls(pages, rules).collect() if r.verdict == "block"} == {0, 1, 2, 4}
    links = host_links(pages.selectExpr("split(url, '/')[2] as host", "html")).collect()
    up = {("x.shop.com", "shop.com"), ("y.shop.com", "shop.com"), ("a.b.c.good.co.uk", "b.c.good.co.uk"), ("b.c.good.co.uk", "c.good.co.uk"), ("c.good.co.uk", "good.co.uk")}
    assert {tuple(r) for r in links} == up | {(b, a) for a, b in up}


def test_scores_equal_the_matrix_form(spark):
    links = [(0, 1), (1, 2), (2, 0), (0, 3), (3, 1), (4, 0)]
    seeds = [(0, 1.0, 0.0), (2, 0.0, 0.5), (4, 0.25, 0.75)]
    frame = spark.createDataFrame([(f"h{a}", f"h{b}") for a, b in links], "src string, dst string")
    got = {r.host: (r.trust, r.distrust) for r in spread(frame, spark.createDataFrame([(f"h{h}", t, d) for h, t, d in seeds], "host string, trust double, distrust double")).collect()}
    for kind in (0, 1):
        out, start = np.zeros((5, 5)), np.zeros(5)
        for a, b in links:
            out[(b, a) if kind == 0 else (a, b)] = 1
        out /= np.maximum(out.sum(axis=0), 1)
        for h, *weight in seeds:
            start[h] = weight[kind]
        score = start
        for _ in range(12):
            score = start + 0.85 * out @ score
        assert np.allclose([got.get(f"h{i}", (0, 0))[kind] for i in range(5)], score)

import pytest

from starload.llm import url_filter as uf

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    path = rest[cut:]
    end = min([path.find(c) for c in "?#" if c in path] or [len(path)])
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), path[:end]


def expected(urls):
    parts = [split(u) for u in urls]
    fits = []
    for host, path in parts:
        best = [(len(r), v, r) for v, r in RULES for h, p in [r.split("/", 1)]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        fits.append(max(best)[1:] if best else (None, None))
    votes = {}
    for (host, _), (verdict, _) in zip(parts, fits):
        votes[host] = votes.get(host, 0) + {"block": 1, "allow": -1, None: 0}[verdict]
    return [(h, p, rule, verdict or ("block" if votes[h] > 0 else "allow")) for (h, p), (verdict, rule) in zip(parts, fits)]


# Addresses made up for the test.
ODD = ["http://A.Example.ORG/en/1?x#y", "http://example.org/es/", "https://x.com?a/b", "https://x.com#a", "x.com/de/", None, "",
       "http://y.com/de/1", "http://y.com/de/2", "http://y.com/en/2", "http://y.com/fr/2", "http://notorg/fr/", "a://b://c/d", "http://org", "http://org/", "http://É.com/\n/x",
       "http://z.com/de/", "http://z.com/"]


@pytest.mark.parametrize("max_bytes", [1 << 20, 0])
def test_verdicts_equal_plain_python(spark, max_bytes):
    urls = ODD + [f"http://h{i % 97}.com/{'de' if i % 3 else 'en'}/{i}" for i in range(500)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = uf.judge_urls(pages, RULES, max_bytes=max_bytes).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == expected(urls)


def test_no_pages(spark):
    assert uf.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20000).selectExpr("cast(id as string) key", "id % 7 = 0 listed")
    cascade = uf.build_cascade(keys, bits_per_key=3)
    assert len(cascade.levels) > 2
    wrong = keys.filter(cascade.contains(keys["key"]) != keys["listed"])
    assert wrong.count() == 0


def test_keys_that_no_level_tells_apart_end_the_cascade(spark):
    keys = spark.createDataFrame([("a.org", True), ("a.org", False), ("b.org", True)], "key string, listed boolean")
    assert uf.build_cascade(keys) is None

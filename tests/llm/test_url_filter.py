import random
from collections import Counter
from itertools import combinations

from fareweek.llm.queries import HOST_RULES
from fareweek.llm.url_filter import judge_urls

PAGES = "page_id long, url string, host string"
LABELS = "page_id long, unwanted boolean"


def test_longest_host_rule_decides(spark):
    cases = {
        "http://a.COM/x": ("a.com", "/x", "com/", "allow"),
        "https://sub.example.com/en/1?q=/#x": ("sub.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/fr/a": ("b.net", "/fr/a", "net/fr/", "block"),
        "http://b.net/de/a": ("b.net", "/de/a", None, "allow"),
        "http://b.com": ("b.com", "", None, "allow"),
        "http://b.net?u=http://c.com/en/": ("b.net", "", None, "allow"),
        "b.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://É.com/\n/en": ("É.com", "/\n/en", "com/", "allow"),
    }
    pages = spark.createDataFrame([(i, url, "own") for i, url in enumerate(cases)], PAGES)
    got = judge_urls(pages, spark.createDataFrame([], LABELS), HOST_RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == dict(enumerate(cases.values()))
    assert judge_urls(pages.limit(0), spark.createDataFrame([], LABELS), []).count() == 0


def test_learns_a_combination_and_not_its_parts(spark):
    urls = [f"http://{host}.org/{folder}/{i}" for i in range(30) for host in ("good", "mixed") for folder in ("news", "ads")]
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)] + [(None, "http://mixed.org/ads/x", None)], PAGES)
    labels = spark.createDataFrame([(i, "mixed.org/ads" in url) for i, url in enumerate(urls) if i % 3] + [(0, None), (9999, True)], LABELS)
    got = judge_urls(pages, labels, []).collect()
    assert len(got) == len(urls) + 1
    assert all((r.verdict == "block") == (r.host == "mixed.org" and r.path.startswith("/ads/")) for r in got)


def test_learns_from_every_part_of_the_url(spark):
    marks = ["http://a.org/en/casino/{}", "http://a.org/en/{}?id=1&aff=x", "http://a.org/en/free-pills-{}.html", "http://ads.b.c.d.a.org/en/{}", "http://a.org/en/{}?sort=paid"]
    plain = ["http://a.org/en/news/{}", "http://a.org/en/{}?id=1", "http://b.c.d.a.org/en/free-{}.html", "http://a.org/en/{}?sort=new"]
    urls = [(url.format(i), url in marks) for i in range(20) for url in marks + plain]
    pages = spark.createDataFrame([(i, url, None) for i, (url, _) in enumerate(urls)], PAGES)
    labels = spark.createDataFrame([(i, unwanted) for i, (_, unwanted) in enumerate(urls) if i < 120], LABELS)
    got = judge_urls(pages, labels, [], min_support=0.05, min_confidence=0.9).collect()
    assert {r.page_id: r.verdict == "block" for r in got} == {i: unwanted for i, (_, unwanted) in enumerate(urls)}


def test_blocks_what_counting_every_combination_blocks(spark):
    pick = random.Random(5)
    rows = [(pick.choice("abc"), pick.choice("news ads".split()), pick.choice("x y z".split()), pick.choice("12")) for _ in range(160)]
    unwanted = [pick.random() < (0.9 if (host, folder) == ("a", "ads") or word + value == "y2" else 0.3) for host, folder, word, value in rows]
    tokens = [[f"host {h}", f"folder {f}", f"word {w}", f"value {v}"] for h, f, w, v in rows]
    parts = [[part for size in range(1, 5) for part in combinations(row, size)] for row in tokens]
    seen, bad = Counter(), Counter()
    for row, marked in zip(parts[:120], unwanted, strict=False):
        seen.update(row)
        bad.update(row if marked else [])
    rules = {part for part in bad if bad[part] >= 6 and bad[part] / seen[part] >= 0.7}
    want = {i: any(part in rules for part in row) for i, row in enumerate(parts)}
    assert 10 < sum(want.values()) < 150

    pages = spark.createDataFrame([(i, f"http://{h}.org/{f}/{w}?k={v}", None) for i, (h, f, w, v) in enumerate(rows)], PAGES)
    labels = spark.createDataFrame(list(enumerate(unwanted[:120])), LABELS)
    got = judge_urls(pages, labels, [], min_support=0.05, min_confidence=0.7).collect()
    assert {r.page_id: r.verdict == "block" for r in got} == want

"""Importance resampling, address rules and ranked search against brute force.

All rows are made up here; they include nulls, empty and long texts, repeated
rows, ties and columns whose names clash with those that the operators add.
"""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from courtline.llm import importance, search, url_filter
from courtline.llm.url_filter import SiteRule
from courtline.plans.workspace import run_folder

RND = random.Random(7)
WORDS = ["The", "the", "é", "ÉT", "don't", "x_y", "12", "a"] + [f"w{int(i**1.5)}" for i in range(120)]


def _text(n):
    return " ".join(RND.choice(WORDS) for _ in range(n))


TEXTS = [None, "", " .,\n", "one", _text(19), _text(20), "a  a\nA\x00b", _text(6000), *[_text(RND.randint(5, 60)) for _ in range(60)]]
TARGET = ["the w1 w5 w11 don't", None, "", "é w1 w1 the a"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "score", "rank") for i, t in enumerate(TEXTS)] + [(9, TEXTS[9], "score", "rank")] * 3
    return spark.createDataFrame(rows, "doc_id long, text string, score string, rank string").repartition(5)


def _features(text, order):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [crc32(" ".join(words[i : i + n]).encode()) % 500 for n in range(1, order + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("order", [1, 3])
def test_resampling_matches_brute_force(spark, docs, order, monkeypatch):
    monkeypatch.setattr(importance, "BATCH_BYTES", 300)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = importance.resample(docs, target, percent=30, order=order, buckets=500).collect()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    source = Counter(f for _, t in rows for f in _features(t, order)[1])
    wanted = Counter(f for t in TARGET for f in _features(t, order)[1])
    all_source, all_target = sum(source.values()) + 500, sum(wanted.values()) + 500
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_target))) for b in range(500)]
    expected = []
    for i, t in rows:
        words, own = _features(t, order)
        chance = (int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(gain[f] for f in own)
        expected.append((i, len(words), len(own), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
    assert sorted(tuple(r.doc[:1]) + tuple(r)[1:5] for r in found) == sorted(expected)
    eligible = sorted(((-score, i) for i, n, _, _, score in expected if n >= 20))
    drawn = sorted((r.rank, -r.score, r.doc.doc_id) for r in found if r.rank is not None)
    assert drawn == [(n + 1, *x) for n, x in enumerate(eligible[: 30 * len(eligible) // 100])]
    assert found[0].doc.rank == "rank"


def test_resampling_of_nothing(spark, docs):
    none = spark.createDataFrame([], "text string")
    assert importance.resample(docs.limit(0), none).count() == 0
    assert importance.resample(docs, none).count() == docs.count()


RULES = [SiteRule("block", "net"), SiteRule("allow", "example.net", "/en/"), SiteRule("block", "example.com", "/de/"), SiteRule("allow", "org", "/fr/")]
URLS = [
    None, "", "no scheme.net/", "http://", "https://NET", "https://NET/", "http://a.b.net/x?y#z", "http://example.net/en/1.html", "http://www.Example.net/en",
    "http://notexample.com/de/1", "http://m.example.com/de/1#top", "http://example.com/en/x.net/de/", "http://x.org/fr/", "http://xorg/fr/", "http://example.com?q=/de/",
    "http://example.com/pictures/é.jpg", "http://example.com/pictures/.jpg/a", "http://a.com/login", "http://a.com/x/login", "http://ads.a.com/1", "http://loads.a.com/1",
    "https://x.net/" + "a/" * 30_000, "http://a.com/b/://c.net/",
]


def _fits(rule, host, path):
    return (host == rule.host or host.endswith("." + rule.host)) and path.startswith(rule.path)


def test_addresses_match_brute_force(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 2)], "page_id long, url string, verdict string")
    for r in url_filter.judge(pages, RULES).collect():
        after = r.page.url.split("://", 1)[1] if "://" in (r.page.url or "") else ""
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", after, re.S).groups()
        assert (r.host, r.path) == (host.lower(), path)
        best = max((x for x in RULES if _fits(x, r.host, r.path)), key=lambda x: len(x.name), default=None)
        assert r.rule == (best and best.name)
        if best:
            assert r.verdict == best.verdict
        else:
            assert (r.verdict == "block") == (r.page.url or "").endswith((".jpg", "com/login", "//ads.a.com/1"))
    assert url_filter.judge(pages.limit(0), RULES).count() == 0


def test_globs_match_regular_expressions():
    globs = ["*", "a*b", "*.n?t/*", "?", "??/?", "a/*b*", "x" * 70 + "*", "é?*/ñ"]
    automaton = url_filter.Automaton(globs)
    texts = ["", "a", "é", "éa/ñ", "ééé/ñ", "ab", "a/b", "a/xbx/", "w.nét/q/", "w.n/t/q", "ab/é", "x" * 70, "x" * 69, "x" * 99 + "y"]
    for text in texts:
        for glob, end in zip(globs, automaton.ends):
            host, slash, path = glob.partition("/")
            free = lambda part, any_char: "".join({"*": any_char + "*", "?": any_char}.get(c, re.escape(c)) for c in part)
            pattern = free(host, "[^/]") + slash + free(path, ".")
            assert bool(automaton.match(text) & end) == bool(re.fullmatch(pattern, text, re.S)), (glob, text)


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.mark.parametrize("block_terms, short", [(1 << 19, 1 / 32), (300, 0.2), (300, 2.0), (2000, 0.0)])
def test_search_matches_brute_force(spark, docs, monkeypatch, block_terms, short):
    monkeypatch.setattr(importance, "BATCH_BYTES", 500)
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(search, "SHORT", short)
    monkeypatch.setattr(search, "QUERY_BYTES", 200)
    asked = [(1, "the w1 w5"), (2, None), (3, "unknown"), (4, _text(40)), (5, "w1 W1 w1 one"), (6, "a the"), (6, "12"), (None, "a"), (7, "")]
    folder = f"{run_folder(spark, 'search-test')}/index"
    search.build_index(docs, folder)
    queries = spark.createDataFrame(asked, "item_id long, text string")
    found = search.search(spark, folder, queries, k=5).orderBy("item_id", "rank").collect()

    rows = [(r.doc_id, Counter(_terms(r.text))) for r in docs.collect()]
    rows = [(i, c) for i, c in rows if c]
    n_docs, n_terms = len(rows), sum(sum(c.values()) for _, c in rows)
    holders = Counter(t for _, c in rows for t in c)
    expected = []
    for item in (1, 3, 4, 5, 6):
        query = [t for i, text in asked if i == item for t in _terms(text)]
        scores = []
        for i, c in rows:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in query if t in c)
            scores.append((-score, i))
        expected += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5]) if s < 0]
    assert [tuple(r) for r in found] == expected


def test_search_of_nothing(spark, docs):
    folder = run_folder(spark, "search-test")
    search.build_index(docs.limit(0), f"{folder}/none")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(spark, f"{folder}/none", queries).count() == 0
    search.build_index(docs, f"{folder}/some")
    assert search.search(spark, f"{folder}/some", queries.limit(0)).count() == 0

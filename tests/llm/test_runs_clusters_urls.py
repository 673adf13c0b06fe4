"""Periodic runs, k-means on whole numbers and URL rules against plain versions. All rows are made
up for the tests."""

import hashlib
import math
import random

import numpy as np

from cadenza.llm import centroids, periodic_runs
from cadenza.llm.url_filter import TokenRules, UrlRule, host_and_path, judge_pages


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start + q >= max(6, 4 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted((s, q, n) for (s, n), q in found.items())


def looped_texts():
    draw = random.Random(4)
    texts = [" ".join(draw.choice("ab") for _ in range(draw.randint(1, 90))) for _ in range(150)]
    for period in (1, 2, 3, 7, 31, 64, 200):
        loop = [f"w{draw.randint(0, 999)}" for _ in range(period)]
        lead = [f"v{i}" for i in range(draw.randint(0, 40))]
        texts.append(" ".join(lead + loop * 4 + loop[:period // 2] + lead[::-1]))
    return texts + ["", " \t\n ", "x " * 5, "x  x\nx\tx x x", "é É é É é É é É", None]


def test_runs_equal_those_of_a_plain_search(spark):
    texts = looped_texts()
    docs = spark.createDataFrame([(i, t, [1], 5) for i, t in enumerate(texts)], "doc_id long, text string, pieces array<int>, number int")
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        dropped = {k for s, q, n in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in rows[i].runs] == runs, text
        assert rows[i].text == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_pieces_of_many_tiles_meet(spark):
    text = " ".join(["a", "b", "c"] * 50_000 + [f"w{i}" for i in range(50_000)] + ["z"] * 70_000)
    docs = spark.createDataFrame([(1, text), (1, text), (None, "y y y y y y")], "doc_id long, text string")
    rows = periodic_runs.run_summary(docs).collect()
    assert sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows) == [
        (0, 1, 0, 6, 1, 6000), (1, 2, 0, 150_000, 3, 50_000_000), (1, 2, 0, 150_000, 3, 50_000_000)]
    assert periodic_runs.run_summary(docs.limit(0)).count() == 0


def plain_clusters(rows, k, rounds):
    order = sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in order[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))
    for _ in range(rounds):
        groups = [[v for _, v in rows if near(v)[1] == j] for j in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return {i: near(v)[::-1] for i, v in rows}


def test_clusters_equal_those_of_plain_k_means(spark):
    draw = random.Random(5)
    for size in (1.0, 3e30):
        vectors = [[float(np.float32(draw.choice([0, 1, 2, draw.random()]) * size)) for _ in range(3)] for _ in range(150)]
        vectors[20:60] = [vectors[0]] * 40
        odd = [(900, None), (901, []), (902, [1.0, None, 2.0]), (903, [1.0, float("nan"), 2.0]), (904, [1.0, float("inf"), 1.0]), (905, [1.0] * 4)]
        table = spark.createDataFrame([(i, v, 1) for i, v in [*enumerate(vectors), *odd]], "vec_id long, embedding array<float>, cluster int")
        found = centroids.cluster_vectors(table, k=9, rounds=4, width=3).collect()
        expected = plain_clusters([(i, [math.floor(x * 1024) for x in v]) for i, v in enumerate(vectors)], 9, 4)
        assert {r.vec_id: r.cluster for r in found} == {i: c for i, (c, _) in expected.items()}
        longest = (1 << 63) - 1
        assert all(r.distance == min(expected[r.vec_id][1], longest) for r in found)
        assert {r.inertia for r in found} == {min(sum(d for _, d in expected.values()), longest)}
    assert centroids.cluster_vectors(table.where("vec_id > 899"), width=3).count() == 0


def test_tree_finds_ties_and_leaves_out_far_centroids():
    draw = np.random.default_rng(6)
    points = np.unique(draw.integers(-4, 5, (60, 2)), axis=0)
    tree = centroids.build_tree(points)
    vectors = draw.integers(-6, 7, (500, 2))
    label, distance = centroids.nearest(vectors, points, tree)
    squares = ((vectors[:, None] - points[None]) ** 2).sum(2)
    assert (label == squares.argmin(1)).all() and (distance == squares.min(1)).all()


def test_url_parts():
    assert host_and_path("HTTP://WWW.Ä.Com/En?x#y") == ("www.Ä.com", "/En")
    assert host_and_path("a://b://c/d") == ("b:", "//c/d")
    assert host_and_path("no scheme/en") == host_and_path(None) == host_and_path("") == ("", "")
    assert host_and_path("x://host#frag/en") == ("host", "")


def test_rules_decide_first_and_teach_the_rest(spark):
    rules = [UrlRule("allow", "com"), UrlRule("block", "bad.com", "/shop/"), UrlRule("allow", "www.bad.com", "/shop/help")]
    urls = ["http://a.bad.com/shop/1", "http://bad.com/shop/2", "http://www.bad.com/shop/help", "http://notbad.com/shop/1",
            "http://www.bad.com/shop/x", "http://bad.com", None, "", "//x"]
    urls += [f"http://s{i}.bad.com/shop/pills/{i}" for i in range(40)] + [f"http://n{i}.org/news/{i}" for i in range(40)]
    urls += ["http://new.org/pills/9", "http://new.org/news/pills", "http://new.org/news/9", "http://new.org/shop/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_pages(pages, rules).collect()}
    assert [got[i].rule for i in range(9)] == ["bad.com/shop/", "bad.com/shop/", "www.bad.com/shop/help", "com/", "bad.com/shop/", None, None, None, None]
    assert [got[i].verdict for i in range(9)] == ["block", "block", "allow", "allow", "block", "block", "allow", "allow", "allow"]
    assert got[5].pattern == ".bad"  # most pages of the site are blocked by hand
    last = [got[i] for i in range(len(urls) - 4, len(urls))]
    assert [r.verdict for r in last] == ["block", "block", "allow", "block"] and last[0].pattern == "/pills"
    assert judge_pages(pages.limit(0), rules).count() == 0


def test_token_rules_keep_the_shortest_combinations():
    rules = TokenRules([["a", "b"], ["a"], ["b", "c"], ["c", "b", "d"]])
    assert rules.find({"a", "b", "c"}) == {"a"} and rules.find({"b", "c", "d"}) == {"b", "c"} and rules.find({"b", "d"}) is None
    assert sum(map(len, rules.index.values())) == 2

"""Vector, graph and page operators against plain versions on small rows built here."""

import numpy as np
import pytest

from bidscope.llm import hosts, neighbours, similar_vectors
from bidscope.llm.components import components


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with near and exact copies, and vectors that take no part."""
    random = np.random.default_rng(3)
    base = random.normal(size=(60, 16))
    rows = [base, base[:20] + random.normal(size=(20, 16)) * 0.03, base[:15], base[:20] + random.normal(size=(20, 16)) * 0.06]
    rows = [(i, [float(x) for x in v], int(i % 2 if i % 7 else 0)) for i, v in enumerate(np.concatenate(rows).astype(np.float32))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, []]
    rows += [(500 + i, v, 0) for i, v in enumerate(odd)] + [(600, rows[0][1], None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).cache()


def usable(rows):
    return {r.vec_id: np.array(r.embedding, float) for r in rows
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}


@pytest.mark.parametrize("cell", [4000, 12])
def test_near_duplicate_vectors(vectors, monkeypatch, cell):
    monkeypatch.setattr(similar_vectors, "CELL", cell)
    rows = vectors.collect()
    good, label = usable(rows), {r.vec_id: r.label for r in rows}
    links = {r.vec_id: set() for r in rows}
    for a, x in good.items():
        for b, y in good.items():
            if a != b and label[a] is not None and label[a] == label[b] and x @ y >= 0.98 * np.linalg.norm(x) * np.linalg.norm(y):
                links[a].add(b)
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors.near_duplicate_vectors(vectors).collect()}
    assert got == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert sum(map(len, links.values())) > 30


def test_nearest(vectors):
    good = usable(vectors.collect())
    got = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    for query in [i for i in good if i % 20 == 0]:
        best = sorted((-(good[i] * good[query]).sum(), i) for i in good if i != query)[:7]
        assert sorted(got.pop(query)) == [(k + 1, i) for k, (_, i) in enumerate(best)]
    assert not got


def test_a_repeated_query_is_asked_once(vectors):
    asked = vectors.where("vec_id in (20, 40)")
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(neighbours.nearest(vectors, asked.union(asked), k=5)) == rows(neighbours.nearest(vectors, asked, k=5))


def test_components(spark):
    edges = [(5, 4), (4, 9), (9, 9), (20, 21), (21, 22), (22, 23), (23, 24), (24, 2), (None, 3), (7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {4: 4, 5: 4, 9: 4} | dict.fromkeys([2, 20, 21, 22, 23, 24], 2)


def test_pages(spark):
    urls = ["http://a.COM/x?q#f", "https://www.example.com/en/1", "http://m.example.com/en/", "http://example.com", None, "no address",
            "http://b.net/es/2", "http://bad.org/7", "http://good.org/8", "http://new.org/9"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("http://bad.org/x", 1)] * 40 + [("http://good.org/x", 0)] * 40, "url string, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_pages(pages, outcomes).collect()}
    assert got == {
        0: ("a.com", "/x", "com/", "allow"), 1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("m.example.com", "/en/", "example.com/en/", "block"), 3: ("example.com", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("b.net", "/es/2", "net/es/", "block"), 7: ("bad.org", "/7", None, "block"),
        8: ("good.org", "/8", None, "allow"), 9: ("new.org", "/9", None, "allow")}
    assert hosts.judge_pages(pages.limit(0), outcomes.limit(0)).count() == 0


def test_registered_domains(spark):
    parents = {"a.b.co.uk": ("b.co.uk", "co.uk"), "b.com": ("b.com", "com"), "x.y.b.com": ("b.com", "com"), "t.co": ("t.co", "co"),
               "co.kr": ("co.kr", "co.kr"), "b.or.kr": ("b.or.kr", "or.kr"), "local": ("local", "local"), "": ("", "")}
    rows = hosts._with_parents(spark.createDataFrame([(h,) for h in parents], "host string")).collect()
    assert {r.host: (r.domain, r.suffix) for r in rows} == parents


def test_pages_of_hosts_without_labels(spark):
    """A host without labels follows its domain, else its suffix."""
    urls = ["http://new.bad.org/1", "http://new.good.org/2", "http://other.org/3", "http://new.worse/4", "http://other.better/5", "http://a.else/6"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = [(f"http://{sub}.{name}/x", bad) for sub in "abc" for name, bad in (("bad.org", 1), ("good.org", 0)) for _ in range(30)]
    labelled += [(f"http://{name}{i}.{suffix}/x", bad) for i in range(20) for name, suffix, bad in (("p", "worse", 1), ("q", "better", 0)) for _ in range(9)]
    rows = hosts.judge_pages(pages, spark.createDataFrame(labelled, "url string, bad int")).collect()
    assert {r.host: r.verdict for r in rows} == {
        "new.bad.org": "block", "new.good.org": "allow", "other.org": "allow", "new.worse": "block", "other.better": "allow", "a.else": "allow"}

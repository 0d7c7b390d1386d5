"""The URL filter and the neighbour search, against plain Python versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.llm import url_filter, vector_graph


def test_rules_decide_before_the_model(spark):
    urls = {
        "https://a.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://b.net/x#y": ("b.net", "/x", "net/", "block"),
        "http://b.net": ("b.net", "", None, None),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "x://wiki.org/fr/a://b": ("wiki.org", "/fr/a://b", "org/fr/", "allow"),
        "no scheme/at/all": ("", "", None, None),
        "": ("", "", None, None),
        "http://long.org/" + "a" * 100_000: ("long.org", "/" + "a" * 100_000, None, None),
    }
    pages = spark.createDataFrame([*enumerate(urls), (99, None)], "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.labelled_urls(spark)).collect()}
    assert len(found) == len(urls) + 1 and (found[99].host, found[99].path) == ("", "")
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")


def test_model_tells_unseen_urls_apart(spark):
    bad = ["https://mega-casino.example.org/play", "http://www.cheap-pills-shop.example.com/fr/1", "http://free-casino.example.org/x"]
    good = ["https://www.geology-museum.example.org/en/1", "http://city-school.example.com/fr/1", "http://kirchengeschichte.example.org/x"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(bad + good)], "page_id long, url string")
    found = url_filter.judge_urls(pages, url_filter.labelled_urls(spark), rules=[]).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block"] * 3 + ["allow"] * 3
    assert url_filter.judge_urls(pages.limit(0), url_filter.labelled_urls(spark)).count() == 0


def test_neighbours_near_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 700)
    random = np.random.default_rng(6)
    vectors = random.normal(size=(1_500, 16)) * random.uniform(0.5, 2, (1_500, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    odd = [(9_000, None, 0), (9_020, [0.0] * 16, 0), (9_040, [float("nan")] * 16, 0), (9_060, [None] + [1.0] * 15, 0), (9_080, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = vector_graph.nearest(table, F.col("vec_id") % 20 == 0).toPandas()
    assert set(found.query_id) == set(range(0, 1_500, 20))
    hits = 0
    for query, near in found.sort_values("rank").groupby("query_id"):
        score = vectors @ vectors[query]
        assert query not in set(near.vec_id) and list(near["rank"]) == list(range(1, 21))
        assert np.allclose(score[near.vec_id], near.score)
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1_500), -score.round(9)))[:20]) & set(near.vec_id))
    assert hits / len(found) > 0.95
    equal = found[found.query_id == 120].sort_values("rank").vec_id
    assert list(equal[equal.between(100, 159)]) == sorted(equal[equal.between(100, 159)])
    few = vector_graph.nearest(table.where("vec_id < 5"), F.col("vec_id") == 0)
    assert few.count() == 4
    assert vector_graph.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("case", ["near-equal group", "one long vector"])
def test_neighbours_at_very_different_scales(spark, case):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(3_000, 32))
    if case == "near-equal group":
        vectors[:2_000] = vectors[0] * (1 + 1e-4 * random.normal(size=(2_000, 32)))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if case == "one long vector":
        vectors[7] *= 10_000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_graph.nearest(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query in range(0, 3_000, 20):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:20]) & set(found.vec_id[found.query_id == query]))
    assert hits / 3_000 > 0.95

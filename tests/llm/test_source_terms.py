"""The source comparison against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from modelyard.llm import source_terms
from modelyard.llm.source_terms import source_divergence
from tests.llm.conftest import DOCUMENTS

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, min_documents, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        terms = TERM.findall((r.text or "").translate(LOWER))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        whole = sum((counts[lang, s] for s in names), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        of, all_shares = {s: shares(counts[lang, s]) for s in names}, shares(whole)
        for s in names:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o) for o in names if o != s]
            terms = [(all_shares[t] - of[s][t], t) for t in kept if counts[lang, s][t] and of[s][t] > all_shares[t]]
            by_text = lambda row: (row[0], row[1].encode())
            for part, found in (("pair", sorted(pairs, key=by_text)), ("term", sorted(terms, key=by_text)[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def _found(df):
    rows = [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_divergence_equals_plain_counting(docs, odd_docs, empty_docs, monkeypatch):
    monkeypatch.setattr(source_terms, "WINDOW", 1_000)
    monkeypatch.setattr(source_terms, "COUNTED", 50)
    rows = docs.collect()
    assert _found(source_divergence(docs)) == _expected(rows, 30, 50)
    assert _found(source_divergence(docs, min_documents=3, top=5)) == _expected(rows, 3, 5)
    renamed = odd_docs.withColumnRenamed("n_chars", "term").withColumn("number", F.lit("x"))
    assert _found(source_divergence(renamed, 1)) == _expected(odd_docs.collect(), 1, 50)
    assert source_divergence(empty_docs).count() == 0


def test_terms_that_share_a_digest_are_told_apart(docs):
    weak = lambda *columns: F.xxhash64(*columns) % 50
    assert _found(source_divergence(docs, 3, 50, weak)) == _expected(docs.collect(), 3, 50)


def test_ties_go_by_text_and_language_without_common_terms_has_no_distance(spark):
    rows = [(1, "b ä Z a", "xx", "one", 0), (2, "c", "xx", "two", 0), (3, "lonely", "yy", "one", 0), (4, "", "yy", "two", 0)]
    table = spark.createDataFrame(rows, DOCUMENTS)
    found = _found(source_divergence(table, 1, 2))
    assert found == _expected(table.collect(), 1, 2)
    assert [r[3] for r in sorted(found, key=lambda r: r[5]) if r[:3] == ("xx", "one", "term")] == ["a", "b"]
    assert {r[4] for r in _found(source_divergence(table, 2))} == {0}


def test_shares_stay_exact_beyond_64_bit_products(spark):
    counts, total = [0, 7, 3 * 10**12, 10**13], 10**13 + 46
    want = [1 + 10**9 * (n + 5) // total for n in counts]
    assert source_terms._share(np.array(counts), total, np.floor_divide).tolist() == want
    table = spark.createDataFrame([(n, total) for n in counts], "n long, total long")
    assert [r[0] for r in table.select(source_terms._share(F.col("n"), F.col("total"))).collect()] == want

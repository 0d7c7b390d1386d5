"""Corpus operators on texts, against plain Python versions of what they return."""

from __future__ import annotations

import os
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelyard.llm import (
    curriculum, language_centroids, licence_rules, near_duplicates, packing, quality_neighbours,
    quality_votes, section_tokens,
)
from modelyard.llm.term_vectors import labelled_sample
from modelyard.llm.text_arrays import byte_ngram_counts, shingle_set, word_hashes
from modelyard.llm.word_tokens import WordTokens, read_vocabulary
from tests.llm.conftest import DOCUMENTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@given(st.text(alphabet="ab \n\t\xa0é,'1", max_size=60))
@settings(max_examples=200, deadline=None)
def test_equal_words_have_equal_hashes(text):
    words = WORD.findall(text)
    hashes = word_hashes(text.encode()).tolist()
    assert len(hashes) == len(words)
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


def test_long_texts_hash_and_count_like_short_ones():
    unit = b"alpha beta gamma delta "
    assert len(set(word_hashes(unit * 40_000).tolist())) == 4
    assert set(shingle_set(word_hashes(unit * 40_000), 3)) == set(shingle_set(word_hashes(unit * 2), 3))
    assert byte_ngram_counts(unit * 40_000, 3, 256).sum() == len(unit) * 40_000 - 2


@given(st.text(alphabet="ab \n\xa0é,'1。\u3000", max_size=60))
@settings(max_examples=300, deadline=None)
def test_word_tokens_equal_the_tokenizer(tokenizer, text):
    test_word_tokens_equal_the_tokenizer.tokens = tokens = getattr(
        test_word_tokens_equal_the_tokenizer, "tokens", None
    ) or WordTokens(read_vocabulary())
    marked = f"{text}<|endoftext|>{text} <|endoftext|> x"
    ids, with_marks = (np.frombuffer(i, "<u4") for i in tokens.encode_all([text, marked]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert with_marks.tolist() == tokenizer.encode(marked, add_special_tokens=False).ids
    if text:
        starts, ends = section_tokens.token_spans(ids, tokens.byte_length, text.encode())
        covered = [(int(a), int(b)) for a, b in zip(starts, ends)]
        assert covered[0][0] == 0 and covered[-1][1] == len(text)
        assert all(b >= c for (_, b), (c, _) in zip(covered, covered[1:]))


def test_tokens_over_a_boundary_follow_the_rule():
    starts, ends, bounds = np.array([0, 2, 6]), np.array([2, 6, 8]), np.array([0, 3, 5, 8])
    count = lambda rule: section_tokens.assign_tokens(starts, ends, bounds, rule).tolist()
    assert count(section_tokens.Crossing.FIRST) == [2, 0, 1]
    assert count(section_tokens.Crossing.LAST) == [1, 0, 2]
    assert count(section_tokens.Crossing.MOST) == [1, 1, 1]


def test_line_tokens_add_up(docs, odd_docs, empty_docs, tokenizer):
    for table in (docs, odd_docs):
        rows = table.collect()
        want = Counter()
        for r in rows:
            want[r.doc_id] += len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
        found = section_tokens.count_line_tokens(table).groupBy("doc_id").sum("tokens").collect()
        assert {r[0]: r[1] for r in found} == dict(want)
    assert section_tokens.count_line_tokens(empty_docs).count() == 0


def _components(rows, words, percent):
    """Linked groups by comparing every pair."""
    sets, parent = {}, {}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for r in rows:
        found = WORD.findall((r.text or "").translate(lower))
        sets[r.doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
        parent[r.doc_id] = r.doc_id

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j]:
                common = len(sets[i] & sets[j])
                if 100 * common >= percent * len(sets[i] | sets[j]) and root(i) != root(j):
                    parent[max(root(i), root(j))] = min(root(i), root(j))
    return {i: (len(sets[i]), root(i)) for i in ids}


def test_near_duplicates_equal_brute_force(spark, docs, odd_docs, empty_docs):
    edited = [f"{' '.join(f'w{i}' for i in range(40))} end{k % 7} {'x ' * (k % 3)}" for k in range(30)]
    family = spark.createDataFrame([(5_000 + i, t, None, None, 0) for i, t in enumerate(edited)], DOCUMENTS)
    table = docs.unionByName(family)
    for rule in (near_duplicates.Rule(3, 85), near_duplicates.Rule()):
        want = _components(table.collect(), rule.shingle_words, rule.percent)
        found = near_duplicates.near_duplicates(table, rule).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    kept = near_duplicates.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([None, 0, 1, 2, 3, 4, 5, 6])
    assert near_duplicates.near_duplicates(empty_docs).count() == 0


def test_unrelated_pages_of_one_template_stay_apart(spark):
    """Made-up pages that share half of their text, some of them real copies."""
    shared = " ".join(f"menu{i}" for i in range(60))
    own = [" ".join(f"p{k - k % 50 if k % 50 == 7 else k}w{i}" for i in range(70)) for k in range(600)]
    pages = [(k, f"{shared} {text}{' end' * (k % 3)}", None, None, 0) for k, text in enumerate(own)]
    table = spark.createDataFrame(pages, DOCUMENTS)
    rule = near_duplicates.Rule(3, 85)
    found = near_duplicates.near_duplicates(table, rule).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(table.collect(), 3, 85)
    classes = near_duplicates.sketch_documents(table, rule).withColumnRenamed("doc_id", "rep")
    # Texts are only read of families.
    assert near_duplicates._families(classes, rule).count() < 60


def test_rows_that_share_an_id_count_by_their_text(spark):
    texts = ["one text of five words here", "another text that is unlike it", "One text of five words here", None, "a third text with this id"]
    rows = [(i, t, n, n) for n, (i, t) in enumerate(zip([7, 7, 3, 7, None], texts))]
    table = spark.createDataFrame(rows, "doc_id long, text string, number int, component_id int")
    kept = near_duplicates.keep_one_of_each(table)
    assert kept.columns == table.columns
    assert sorted(r.number for r in kept.collect()) == [1, 2, 3, 4]


def test_large_families_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 8_000)
    monkeypatch.setattr(near_duplicates, "BAND_BLOCK", 4)
    texts = [" ".join(f"w{i}" for i in range(k, k + 60)) for k in range(25)]
    table = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCUMENTS)
    found = near_duplicates.near_duplicates(table, near_duplicates.Rule(3, 85)).collect()
    assert {r.component_id for r in found} == {0}


def test_estimate_corrects_chance_collisions():
    random = np.random.default_rng(2)
    pool = np.unique(random.integers(0, 2**63, 4_000, dtype=np.uint64))
    for common in (0, 1_000, 1_800):
        a, b = pool[:2_000], pool[2_000 - common : 4_000 - common]
        share = (near_duplicates.registers(a, 2_048) == near_duplicates.registers(b, 2_048)).mean()
        jaccard = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert near_duplicates.estimated_jaccard(share, len(a), len(b)) == pytest.approx(jaccard, abs=0.05)


@given(st.text(alphabet="ab \n*é", max_size=80))
@settings(max_examples=200, deadline=None)
def test_measures_equal_plain_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    again = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in again for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    want = (len(words), sum(map(len, words)), text.count("*"), len(lines) - len(set(lines)), len(inside))
    assert quality_votes.measure_text(text.encode())[:5] == want


def test_votes_find_a_bad_minority():
    patterns, counts = ["+++++++", "-++++++", "--+++++", "+++--++"], [900, 10, 50, 40]
    good = quality_votes.estimate_quality(patterns, counts)
    assert good[0] > 0.95 and good[2] < 0.1 and good[3] < 0.1


def test_vote_filter_keeps_rows_whole(docs, odd_docs, empty_docs):
    kept = quality_votes.keep_good_texts(docs)
    assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0
    assert 0.7 * docs.count() < kept.count() < docs.count()
    assert not [r for r in quality_votes.keep_good_texts(odd_docs).collect() if not (r.text or "").strip()]
    assert quality_votes.keep_good_texts(empty_docs).count() == 0


def test_samples_hold_the_smallest_hashes_of_each_label(spark):
    common = spark.range(20_000).selectExpr("id doc_id", "'common' label", "concat('t', id) text")
    rare = spark.range(20_000, 20_030).selectExpr("id doc_id", "'rare' label", "concat('t', id) text")
    repeated = spark.range(9_000).selectExpr("7L doc_id", "'common' label", "'t7' text")
    unnamed = spark.range(500).selectExpr("cast(null as long) doc_id", "'rare' label", "'none' text")
    rows = common.union(rare).union(repeated).union(unnamed)
    found = labelled_sample(rows, "label", rows, 50).collect()
    hashes = common.select("doc_id", F.xxhash64("doc_id")).collect()
    smallest = {r[0] for r in sorted(hashes, key=lambda r: r[1])[:50]}
    assert {r.doc_id for r in found} == smallest | set(range(20_000, 20_030))
    assert len(found) == 80 and all(r.text == f"t{r.doc_id}" for r in found)


def test_languages_of_held_out_texts(spark, mid_dir, odd_docs, empty_docs):
    table = spark.read.parquet(f"{mid_dir}/documents.parquet")
    model = language_centroids.fit_languages(table.where("doc_id % 3 != 0"))
    found = table.where("doc_id % 3 = 0 and text is not null and lang is not null").select(
        "lang", language_centroids.language(model, "text").alias("found")
    ).collect()
    assert np.mean([r.lang == r.found.lang for r in found]) > 0.97
    odd = odd_docs.select("doc_id", language_centroids.language(model, "text").alias("found")).collect()
    assert {r.doc_id for r in odd if r.found.lang is None} == {0, 1, 2}
    assert all(0 <= r.found.score <= 1 for r in odd)
    nothing = language_centroids.fit_languages(empty_docs)
    assert odd_docs.select(language_centroids.language(nothing, "text").alias("f")).where("f.lang is null").count() == 10


def test_quality_of_held_out_texts(spark, mid_dir, odd_docs, empty_docs):
    table = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").selectExpr("doc_id", "quality as label")
    model = quality_neighbours.fit_neighbours(labels.where("doc_id % 3 != 0"), table)
    scored = table.join(labels.where("doc_id % 3 = 0"), "doc_id").select(
        "label", quality_neighbours.quality_score(model, "text").alias("score")
    ).toPandas()
    good, bad = (scored[scored.label == k].score.to_numpy() for k in (1, 0))
    assert (np.subtract.outer(good, bad) > 0).mean() > 0.9
    assert odd_docs.select(quality_neighbours.quality_score(model, "text").alias("s")).where("s between 0 and 1").count() == 10
    assert quality_neighbours.keep_good_texts(empty_docs, model).count() == 0
    untaught = quality_neighbours.fit_neighbours(labels.limit(0), table)
    assert {r[0] for r in odd_docs.select(quality_neighbours.quality_score(untaught, "text")).collect()} == {0.5}
    assert quality_neighbours.keep_good_texts(odd_docs, untaught).count() == odd_docs.count()


def test_packed_pieces_rebuild_every_document(docs, odd_docs, empty_docs, tokenizer):
    for table in (docs, odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])):
        packed = packing.pack_pieces(packing.encode_pieces(table)).toPandas()
        texts = {r.doc_id: r.text or "" for r in table.collect()}
        for doc_id, pieces in packed.sort_values("start").groupby("doc_id"):
            ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
            assert ids == tokenizer.encode(texts.pop(doc_id), add_special_tokens=False).ids + [0]
            assert (pieces.length[1:] == 2_048).all() and list(pieces.piece) == list(range(len(pieces)))
        assert not texts
        for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
            ends = (sequence.offset + sequence.length).tolist()
            assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 2_048
        assert packed.sequence_id.nunique() <= 1.03 * packed.length.sum() / 2_048 + 1
    assert packing.pack_pieces(packing.encode_pieces(empty_docs)).count() == 0


def test_packing_keeps_every_capacity():
    lengths = np.sort(np.random.default_rng(4).integers(1, 60, 400))[::-1]
    capacity = packing.Capacity(tokens=100, documents=3, attention=5_000)
    sequence, offset = packing.best_fit(lengths, capacity)
    for s in np.unique(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 5_000
        assert sorted(offset[sequence == s]) == [0, *np.cumsum(own)[:-1]]


def test_packing_takes_sorted_pieces_in_small_batches():
    rng = np.random.default_rng(5)
    blocks = [np.sort(rng.integers(1, 2_049, n))[::-1] for n in (700, 1, 900)]
    table = pa.table({
        "length": np.concatenate(blocks), "block": np.repeat([0, 3, 4], [len(b) for b in blocks]),
    })
    packed = list(packing.pack_sorted(iter(table.to_batches(max_chunksize=37)), packing.Capacity()))
    assert max(batch.num_rows for batch in packed) <= 37
    packed = pa.Table.from_batches(packed)
    wanted = [packing.best_fit(b, packing.Capacity()) for b in blocks]
    sequences = np.concatenate([s + (n << 32) for n, (s, _) in zip((0, 3, 4), wanted)])
    assert packed["sequence_id"].to_pylist() == sequences.tolist()
    assert packed["offset"].to_pylist() == np.concatenate([o for _, o in wanted]).tolist()


def test_sources_meet_their_targets(docs, odd_docs, empty_docs):
    placed = curriculum.place_documents(docs).toPandas()
    assert len(placed) == docs.count()
    placed["taken"] = placed["size"] * placed.positions.map(len)
    by = placed.groupby("source", dropna=False)
    assert by.target.first().sum() == pytest.approx(placed["size"].sum())
    assert (by.target.first() <= 3 * by["size"].sum() + 1e-6).all()
    assert ((by.taken.sum() - by.target.first()).abs() <= 2 * by["size"].max()).all()
    assert all(0 <= p < 1 for positions in placed.positions for p in positions)
    assert curriculum.place_documents(odd_docs).count() == 10
    assert curriculum.training_order(docs).columns == docs.columns
    assert curriculum.place_documents(empty_docs).count() == 0
    clashing = docs.withColumnsRenamed({"n_chars": "position", "lang": "Size"}).withColumn("positions", F.lit("x"))
    ordered = curriculum.training_order(clashing)
    assert ordered.columns == clashing.columns
    assert set(ordered.distinct().collect()) <= set(clashing.collect())


def test_growing_weight_moves_a_source_back(spark):
    rows = [(i, "a b c", None, "early" if i % 2 else "late", 0) for i in range(400)]
    schedule = spark.createDataFrame([("early", [3.0, 1.0]), ("late", [1.0, 3.0])], "source string, phases array<double>")
    placed = curriculum.place_documents(spark.createDataFrame(rows, DOCUMENTS), schedule).toPandas()
    first_half = placed.explode("positions").dropna(subset="positions").groupby("source").positions.apply(lambda p: (p < 0.5).mean())
    assert first_half["early"] == pytest.approx(0.75, abs=0.06) and first_half["late"] == pytest.approx(0.25, abs=0.06)


def test_licences_follow_their_sentences(spark, empty_docs):
    mit = [s for i, s in licence_rules.read_rows(licence_rules.SENTENCES) if i in ("mit-grant", "mit-notice")]
    texts = [
        "Some words.\nReleased under the MIT License.\nMore words.",
        f"{mit[0]}\n\n{mit[1]}.".replace("documentation files", "documentation\nfiles"),
        f"{mit[1]}. {mit[0]}",
        "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.",
        "The licence of MIT is discussed here.", "", None,
    ]
    table = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCUMENTS)
    found = {r.doc_id: r.licences for r in licence_rules.scan_licences(table).collect()}
    assert found == {0: ["MIT"], 1: ["MIT"], 2: [], 3: ["Apache-2.0", "CC-BY-NC-4.0"], 4: [], 5: [], 6: []}
    assert licence_rules.scan_licences(empty_docs).count() == 0


def _licences(spark, texts, **lists):
    table = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCUMENTS)
    return [r.licences for r in licence_rules.scan_licences(table, **lists).orderBy("doc_id").collect()]


def test_each_licence_is_found_from_its_own_sentences(spark):
    known = dict(licence_rules.read_rows(licence_rules.SENTENCES))
    rules = licence_rules.read_rows(licence_rules.RULES)
    texts = [".\n\n".join(known[i].rstrip(":") for i in ids.split()) + "." for _, ids in rules]
    assert _licences(spark, texts) == [[licence] for licence, _ in rules]
    own = {"known": [("a", "Use it: freely"), ("b", "Rule 2: never")], "rules": [("A", "a"), ("B", "b")]}
    assert _licences(spark, ["Use it: freely.", "Rule 2. Never!", "Use it: now."], **own) == [["A"], ["B"], []]


def test_licence_sentences_are_found_however_their_lines_wrap(spark):
    rows = licence_rules.read_rows(licence_rules.SENTENCES)
    wrapped = [
        (i, textwrap.fill(s.rstrip(":") + ".", width, break_long_words=False))
        for i, s in rows for width in (12, 20, 30, 40, 60, 72)
    ]
    table = spark.createDataFrame([(n, t) for n, (_, t) in enumerate(wrapped)], "doc_id long, text string")
    found = licence_rules.scan_licences(table).orderBy("doc_id").collect()
    assert [[f.sentence for f in row.found] for row in found] == [[i] for i, _ in wrapped]
    grant, notice = (s for i, s in rows if i in ("mit-grant", "mit-notice"))
    texts = [
        f"# MIT License\n# Copyright (c) Some Name\n# {grant}\n#\n# {notice}.", "It isn't under the\nMIT License.",
        "A package\nLicensed under the Apache\nLicense, Version 2.0\nMore words", "From MIT. License: none",
    ]
    assert _licences(spark, texts) == [["MIT"], [], ["Apache-2.0"], []]


def test_licence_sentences_are_found_with_any_padding(spark):
    known = dict(licence_rules.read_rows(licence_rules.SENTENCES))
    padded = "\n".join(known[i].replace(" ", " " * 60 + "# ") for i in ("mit-grant", "mit-notice"))
    assert _licences(spark, [padded]) == [["MIT"]]
    own = {"known": [("a", "Use it")], "rules": [("A", "a")]}
    assert _licences(spark, ["Use" + " " * 50 + "it."], **own) == [["A"]]


def test_licences_of_notices_as_projects_print_them(spark):
    notices = {
        "GPL-2.0-or-later": """
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
""",
        "LGPL-2.1-or-later": """
# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
""",
        "MPL-2.0": """
/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
""",
        "ISC": """ISC License

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
        "Apache-2.0": """
                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions.
""",
    }
    assert _licences(spark, notices.values()) == [[name] for name in notices]
    long_text = "Some words about nothing. " * 40_000
    assert _licences(spark, [long_text + notices["ISC"] + long_text]) == [["ISC"]]


def test_filtering_licences_searches_each_text_once(spark):
    table = spark.createDataFrame([(1, "MIT License.")], "doc_id long, text string")
    found = licence_rules.scan_licences(table).where(F.array_contains("licences", "MIT"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1 and found.count() == 1

"""Near-duplicate documents by HyperMinHash sketches, banding and exact verification.

Each document becomes a set of hashed word shingles. Documents with equal sets form a class
and only its smallest id goes on. For each of ``bands * band_rows`` permutations a sketch keeps
the smallest hash, compressed to its count of leading zeros and the mantissa bits behind
them. Sketches are compared among the classes that agree in one whole band of registers. Those
whose collision-corrected share of equal registers comes near the threshold form families.
Texts are read for families only, and the full sets of their members decide.

Work never lists all pairs of a group: of a band's members, as of a family's, only the links
that hold them together are returned. Groups too large for one task are cut into blocks, and
each pair of blocks is compared by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.components import connected_components
from modelyard.llm.text_arrays import ASCII_LOWER, mix, shingle_set, word_hashes
from modelyard.workspace import checkpointed

#: Bits kept behind the leading one of a register's smallest hash.
MANTISSA_BITS = 10
#: A comparison costs a document about as much as this many shingles.
DOCUMENT_WEIGHT = 2_000
#: The weight of a block: documents of one family that a task holds at once.
BLOCK_WEIGHT = 4_000_000
#: Sketches of one band that are compared at once.
BAND_BLOCK = 4_096


@dataclass(frozen=True)
class Rule:
    """When two documents are near duplicates, and how candidates are found.

    ``percent`` is the least Jaccard similarity in whole percent. With 28 bands of 6
    registers a pair at 85 % is missed about once in 600,000 times, and at 80 % once in
    5,000. ``slack`` is how far an estimate may lie below the threshold before the full
    sets are compared: about five standard deviations of 168 registers.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 28
    band_rows: int = 6
    slack: float = 0.15


@lru_cache
def _multipliers(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(11)
    return (
        random.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
        random.integers(0, 2**32, count, dtype=np.uint32),
    )


def registers(shingles: np.ndarray, count: int) -> np.ndarray:
    """The compressed sketch of a non-empty set: ``count`` 16-bit registers."""
    factors, offsets = _multipliers(count)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 512):
        part = short[start : start + 512, None] * factors
        part += offsets
        np.minimum(least, part.min(axis=0), out=least)
    fraction, length = np.frexp(np.maximum(least, 1).astype(np.float64))
    mantissa = ((fraction * 2 - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    return ((32 - length).astype(np.uint16) << MANTISSA_BITS) + mantissa


def estimated_jaccard(equal_share, size_a, size_b):
    """Jaccard similarity from the share of equal registers, without chance collisions.

    Two unrelated smallest hashes fall into the same register value with probability
    ``ab / (a + b)^2`` times the mean relative width of a value, ``2^-bits / (2 ln 2)``.
    """
    chance = size_a * size_b / (size_a + size_b) ** 2.0 / 2**MANTISSA_BITS / (2 * np.log(2))
    return np.clip((equal_share - chance) / (1 - chance), 0, 1)


def _shingles(text: bytes | None, words: int) -> np.ndarray:
    return shingle_set(word_hashes((text or b"").translate(ASCII_LOWER)), words)


def sketch_documents(docs: DataFrame, rule: Rule) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, sketch, bands``: set size, 128-bit set hash, registers, band keys.

    Texts without a word have no set hash, registers and bands.
    """

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                found = _shingles(text, rule.shingle_words)
                if not len(found):
                    rows.append((0, None, None, None, None))
                    continue
                sketch = registers(found, rule.bands * rule.band_rows)
                cells = sketch.astype(np.uint64)
                keys = np.arange(rule.bands, dtype=np.uint64)
                for column in cells.reshape(rule.bands, rule.band_rows).T:
                    keys = mix(keys * np.uint64(65_537) + column + np.uint64(1))
                rows.append((
                    len(found),
                    int(found.sum(dtype=np.uint64).view(np.int64)),
                    int(mix(found ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64).view(np.int64)),
                    sketch.tobytes(),
                    keys.view(np.int64),
                ))
            count, set_a, set_b, sketch, bands = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(count, pa.int64()),
                    pa.array(set_a, pa.int64()),
                    pa.array(set_b, pa.int64()),
                    pa.array(sketch, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sketches, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"
    )


def _likely(i: int, cells: np.ndarray, size: np.ndarray, side: np.ndarray, rule: Rule) -> np.ndarray:
    """Which sets behind number ``i`` may be near duplicates of it, by size and sketch.

    Sets of two different blocks are only compared across them.
    """
    later = slice(i + 1, None)
    low, high = np.minimum(size[i], size[later]), np.maximum(size[i], size[later])
    likely = 100 * low >= rule.percent * high
    if (side != side[0]).any():
        likely &= side[later] != side[i]
    if likely.any():
        alike = estimated_jaccard((cells[later] == cells[i]).mean(axis=1), size[i], size[later])
        likely &= alike >= rule.percent / 100 - rule.slack
    return likely


def _likely_links(ids: np.ndarray, cells: np.ndarray, size: np.ndarray, side: np.ndarray, rule: Rule) -> list[tuple]:
    """Links that join up the members of one band whose sketches are alike."""
    group, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        apart = group[i + 1 :] != group[i]
        if not apart.any():
            continue
        near = np.flatnonzero(apart & _likely(i, cells, size, side, rule)) + i + 1
        if len(near):
            joined, first = np.unique(group[near], return_index=True)
            links += [(ids[i], ids[j]) for j in near[first]]
            group[np.isin(group, joined)] = group[i]
    return links


def _families(classes: DataFrame, rule: Rule) -> DataFrame:
    """``(node, family)`` for the classes with a likely near duplicate."""
    keys = classes.select(F.col("rep").alias("u"), F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.ceil(F.count("*") / BAND_BLOCK).alias("blocks"), F.count("*").alias("n"))
    members = (
        keys.join(shared.where("n > 1").drop("n"), "band")
        .withColumn("side", F.pmod(F.xxhash64("u"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("u", "band", F.least("side", "other").alias("first"), F.greatest("side", "other").alias("second"), "side")
    )
    group = ["band", "first", "second"]
    sketched = members.join(classes.select(F.col("rep").alias("u"), "n_shingles", "sketch"), "u")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in chain(batches, [None]):
            table = kept if batch is None else pa.Table.from_batches([*(kept.to_batches() if kept else []), batch])
            if not table:
                continue
            keys = np.column_stack([table.column(name).to_numpy() for name in group])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            # The last group may go on in the next batch.
            kept = table.slice(cuts[-2]) if batch is not None else None
            table = table.slice(0, cuts[-2]) if batch is not None else table
            if not table:
                continue
            ids, size, side = (table.column(name).to_numpy() for name in ("u", "n_shingles", "side"))
            cells = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(len(ids), -1)
            links = []
            for a, b in zip(cuts, cuts[1:] if batch is None else cuts[1:-1]):
                links += _likely_links(ids[a:b], cells[a:b], size[a:b], side[a:b], rule)
            u, v = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    links = sketched.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "u long, v long")
    found = connected_components(links)
    return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())


def _link_block(table: pa.Table, rule: Rule) -> pa.Table:
    """Links that join up the near duplicates among the documents of one pair of blocks."""
    ids = table.column("doc_id").to_numpy()
    side = table.column("side").to_numpy()
    sets = [_shingles(t, rule.shingle_words) for t in table.column("text").cast(pa.binary()).to_pylist()]
    size = np.array([len(s) for s in sets])
    cells = np.stack([registers(s, rule.bands * rule.band_rows) for s in sets])
    places = np.unique(np.concatenate(sets), return_inverse=True)[1]
    places = np.split(places, np.cumsum(size)[:-1])
    present = np.zeros(1 + max(p.max() for p in places), bool)
    group = np.arange(len(ids))
    links = []
    for i in range(len(ids) - 1):
        likely = (group[i + 1 :] != group[i]) & _likely(i, cells, size, side, rule)
        if not likely.any():
            continue
        present[places[i]] = True
        for j in np.flatnonzero(likely) + i + 1:
            if group[j] == group[i]:
                continue
            common = np.count_nonzero(present[places[j]])
            if 100 * common >= rule.percent * (size[i] + size[j] - common):
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
        present[places[i]] = False
    u, v = zip(*links) if links else ((), ())
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def _links(docs: DataFrame, classes: DataFrame, rule: Rule) -> DataFrame:
    """Verified links between class representatives that keep components connected."""
    members = checkpointed(
        _families(classes, rule)
        .join(classes.select(F.col("rep").alias("node"), "n_shingles"), "node")
        .withColumnRenamed("root", "family")
    )
    blocks = members.groupBy("family").agg(
        F.ceil(F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT) / BLOCK_WEIGHT).cast("int").alias("blocks")
    )
    dealt = (
        members.join(blocks, "family")
        .withColumn("side", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .select("family", F.col("node").alias("doc_id"), "side", "blocks")
    )
    # Both joins with texts are merge joins at any size: the other side grows with the corpus.
    texts = docs.select("doc_id", "text").join(dealt.hint("merge"), "doc_id").dropDuplicates(["doc_id"])
    pairs = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("side", "other").alias("first"), F.greatest("side", "other").alias("second"),
        "doc_id", "side", "text",
    )
    return pairs.groupBy("family", "first", "second").applyInArrow(
        lambda table: _link_block(table, rule), "u long, v long"
    )


def near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    A document links to another if ``100 * common >= percent * union`` over their full
    shingle sets. ``component_id`` is the smallest id reachable over links, and ``kept``
    marks the document that has it. Texts that are null or hold no word link to nothing.
    ``doc_id`` identifies a document: repeated rows get equal results, and rows without an
    id stay alone and are kept. Only ``doc_id`` and ``text`` are read; other columns, also
    of clashing names, don't matter. An empty table gives an empty result.
    """
    sketches = checkpointed(sketch_documents(docs, rule))
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = checkpointed(
        filled.groupBy("set_a", "set_b")
        .agg(F.min(F.struct("doc_id", "n_shingles", "sketch", "bands")).alias("one"))
        .select("set_a", "set_b", F.col("one.doc_id").alias("rep"), "one.n_shingles", "one.sketch", "one.bands")
    )
    roots = connected_components(_links(docs, classes, rule))
    component = classes.join(roots, F.col("rep") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("root", "rep").alias("component")
    )
    return (
        sketches.drop("sketch", "bands")
        .join(component, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
        .select(
            "doc_id", "n_shingles", "component_id",
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def keep_one_of_each(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``docs`` without its near duplicates, with their columns unchanged.

    Of each group the row with the smallest ``doc_id`` stays; one without an id only if no other
    has one. Rows count by their text alone: different texts stay although they share an id, and
    so do all texts that are null or hold no word.
    """
    # Rows are told apart by a number of their own, as ids may repeat.
    numbered = checkpointed(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    texts = numbered.select(F.col("number").alias("doc_id"), "row.text")
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "number")
    chosen = (
        near_duplicates(texts, rule).select(F.col("doc_id").alias("number"), "component_id")
        .join(numbered.select("number", order.alias("order")), "number")
        .groupBy("component_id").agg(F.min("order")["number"].alias("number"))
    )
    return numbered.join(chosen.select("number"), "number", "left_semi").select("row.*")

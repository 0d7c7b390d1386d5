"""How far the sources of each language differ in the terms they use.

Every task counts terms over its own documents and stores the counts with their texts. From then
on only 64-bit digests of the terms are shuffled. For the digests of terms that are common
enough to keep, the smallest and the largest text tell whether two terms share a digest; such
digests are counted anew by text. Otherwise texts are joined back only to the terms reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.text_arrays import ASCII_LOWER
from modelyard.workspace import checkpointed

#: Runs of ASCII letters and of all characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
_NO_TERM = re.compile(rb"[^A-Za-z\x80-\xff]")
#: Bytes of a text read at once; texts are cut between terms.
WINDOW = 1 << 20
#: Distinct terms a task counts before it passes the counts on.
COUNTED = 500_000
#: Occurrences added to those of every term before shares are taken.
ADDED = 5
#: Cells of the table of terms by sources that a task compares at once.
CELLS = 1 << 20


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased terms of a text, window by window."""
    start = 0
    while start < len(text):
        cut = _NO_TERM.search(text, start + WINDOW) if len(text) - start > WINDOW else None
        end = cut.start() if cut else len(text)
        yield TERM.findall(text[start:end].translate(ASCII_LOWER))
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, occurrences, documents``, with one or more rows for each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (occurrences, documents) in counts.items():
                n = len(occurrences)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                        pa.array(list(occurrences), pa.binary()).cast(pa.string()),
                        pa.array(list(occurrences.values()), pa.int64()),
                        pa.array([documents[term] for term in occurrences], pa.int64()),
                    ],
                    names=["lang", "source", "term", "occurrences", "documents"],
                )
            counts.clear()

        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for group, text in zip(zip(langs, sources), batch.column(2).cast(pa.binary()).to_pylist()):
                occurrences, documents = counts.setdefault(group, (Counter(), Counter()))
                seen: set[bytes] = set()
                for terms in _terms(text):
                    occurrences.update(terms)
                    seen.update(terms)
                documents.update(seen)
            if sum(len(found[0]) for found in counts.values()) > COUNTED:
                yield from rows()
        yield from rows()

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, occurrences long, documents long"
    )


def _common(counts: DataFrame, keys: list[str], min_documents: int) -> DataFrame:
    """One row for each term in at least ``min_documents``: its count in all and by source."""
    often = (
        counts.groupBy(*keys).agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("total"))
        .where(F.col("documents") >= min_documents).drop("documents")
    )
    return (
        counts.join(checkpointed(often), keys)
        .groupBy(*keys, "number").agg(F.sum("occurrences").alias("occurrences"), F.first("total").alias("total"))
        .groupBy(*keys)
        .agg(F.first("total").alias("total"), F.collect_list(F.struct("number", "occurrences")).alias("found"))
    )


def _share(occurrences, total, divide=lambda a, b: F.call_function("div", a, b)):
    """Billionths of a group's terms that are this one, for columns or arrays of 64-bit numbers.

    ``total`` has ``ADDED`` for each term. Dividing in three steps keeps every product in 64 bits.
    """
    rest, share = occurrences + ADDED, 0
    for _ in range(3):
        rest = rest * 1_000
        share = share * 1_000 + divide(rest, total)
        rest = rest % total
    return share + 1


def _distances(languages: DataFrame, common: DataFrame) -> DataFrame:
    """``lang, one, other, value``: summed differences between the sources of a language.

    A task adds up its terms, so only one row for each pair of sources leaves it. It holds one
    number for each such pair, as the result does.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in np.unique(langs):
                rows = batch.filter(pa.array(langs == lang))
                totals = np.array(rows.column(1)[0].as_py(), np.int64)
                total = sums.setdefault(lang, np.zeros((len(totals), len(totals)), np.int64))
                kept_terms = rows.column(2)[0].as_py()
                step = max(1, CELLS // len(totals))
                terms = rows.column(3).drop_null()
                for at in range(0, len(terms), step):
                    found = terms.slice(at, step)
                    cells = found.flatten()
                    counts = np.zeros((len(found), len(totals)), np.int64)
                    row = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
                    counts[row, cells.field("number").to_numpy()] = cells.field("occurrences").to_numpy()
                    shares = _share(counts, totals + ADDED * kept_terms, np.floor_divide)
                    for one in range(len(totals)):
                        total[one] += np.abs(shares - shares[:, one : one + 1]).sum(axis=0)
        for lang, total in sums.items():
            one, other = np.nonzero(~np.eye(len(total), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(one), pa.string()), pa.array(one), pa.array(other), pa.array(total[one, other])],
                names=["lang", "one", "other", "value"],
            )

    rows = common.join(languages, "lang").select("lang", "totals", "kept_terms", "found")
    return (
        rows.unionByName(languages, allowMissingColumns=True)
        .mapInArrow(compare, "lang string, one long, other long, value long")
        .groupBy("lang", "one", "other")
        .agg(F.sum("value").alias("value"))
    )


def source_divergence(
    docs: DataFrame, min_documents: int = 30, top: int = 50, digest: Callable[..., Column] = F.xxhash64
) -> DataFrame:
    """``lang, source, part, item, value, rank``: where each source departs from its language.

    A term is a run of ASCII letters and characters beyond ASCII, with A-Z lower-cased. Each
    language keeps the terms in at least ``min_documents`` of its documents. With ``n`` of a group's
    ``N`` kept occurrences and ``V`` kept terms, a term's share is
    ``1 + floor(10^9 (n + 5) / (N + 5 V))``.

    Rows of part ``pair`` compare the source with each other source of the language: ``value``
    adds up the differences between their shares over all kept terms. Rows of part ``term`` name
    the ``top`` terms that the source uses more than its language does, and by how much. Ranks go
    by falling value, then by item.

    Null texts, languages and sources count as empty. Each row is a document, also if it repeats
    another; further columns don't matter. A language with no kept term has distances of 0; one
    with a single source has no pairs. An empty table gives an empty result. ``digest`` maps the
    columns of language and term to a long.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_source = Window.partitionBy("lang").orderBy("source")
    groups = checkpointed(
        docs.select("lang", "source").distinct().withColumn("number", F.row_number().over(by_source) - 1)
    )
    counts = checkpointed(
        count_terms(docs).join(groups, ["lang", "source"])
        .select(digest("lang", "term").alias("digest"), "number", "lang", "term", "occurrences", "documents")
    )
    common = checkpointed(_common(counts, ["digest"], min_documents))
    names = checkpointed(
        counts.join(common.select("digest"), "digest", "left_semi")
        .select("digest", F.struct("lang", "term").alias("name")).distinct()
        .groupBy("digest").agg(F.min("name").alias("name"), F.max("name").alias("last"))
    )
    common = common.join(names.where("name = last").select("digest", "name.lang"), "digest").withColumn(
        "split", F.lit(None).cast("string")
    )
    shared = names.where("name != last").select("digest")
    if not shared.isEmpty():
        apart = _common(counts.join(shared, "digest", "left_semi"), ["digest", "lang", "term"], min_documents)
        common = common.unionByName(apart.withColumnRenamed("term", "split"))
    common = checkpointed(common)

    by_group = common.select("lang", F.inline("found")).groupBy("lang", "number").agg(F.sum("occurrences").alias("total"))
    by_group = groups.join(by_group, ["lang", "number"], "left").fillna(0, "total")
    by_lang = common.groupBy("lang").agg(F.count("*").alias("kept_terms"), F.sum("total").alias("lang_total"))
    sources = checkpointed(by_group.join(by_lang, "lang", "left").fillna(0, ["kept_terms", "lang_total"]))
    languages = sources.groupBy("lang").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("number", "total"))), lambda s: s["total"]).alias("totals"),
        F.first("kept_terms").alias("kept_terms"),
    )

    other = groups.select("lang", F.col("number").alias("other"), F.col("source").alias("item"))
    pairs = (
        _distances(languages, common).withColumnRenamed("one", "number")
        .join(groups, ["lang", "number"]).join(other, ["lang", "other"])
        .withColumn("part", F.lit("pair"))
    )
    used_more = (
        common.select("lang", "digest", "split", F.col("total").alias("everywhere"), F.inline("found"))
        .join(sources, ["lang", "number"])
        .withColumn("added", ADDED * F.col("kept_terms"))
        .withColumn(
            "value",
            _share(F.col("occurrences"), F.col("total") + F.col("added"))
            - _share(F.col("everywhere"), F.col("lang_total") + F.col("added")),
        )
        .where("value > 0")
    )
    group = Window.partitionBy("lang", "source")
    # The last value that makes the list; texts are only needed from there on, to order equal values.
    least = (
        used_more.select("lang", "source", "value")
        .withColumn("rank", F.row_number().over(group.orderBy(F.desc("value")))).where(F.col("rank") <= top)
        .groupBy("lang", "source").agg(F.min("value").alias("least"))
    )
    terms = (
        used_more.join(least, ["lang", "source"]).where("value >= least")
        .join(names.select("digest", "name.term"), "digest")
        .withColumn("item", F.coalesce("split", "term")).withColumn("part", F.lit("term"))
    )
    rank = F.row_number().over(group.orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("rank", rank).select(columns)
        .unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top).select(columns))
    )

"""Mixes sources to target weights that change while training goes on.

Each source has a weight for every phase of the training. The integral of its weights decides how
many words it gives, and its running share decides when: a document's place in the source's
demand is carried back through that integral to a position from 0 to 1. Documents are then
sorted by position. A source that has fewer words than it must give starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How often a document is used at most.
MOST_REPEATS = 3
#: Parts of a source, by hash, whose word counts are known exactly. A source's taken words are
#: within about one part, or one document, of its target.
PARTS = 512
#: Weights over three equal phases: sources of weight 1 fade, of weight 3 grow.
PHASES = [[1.5, 1.0, 0.5], [2.0, 2.0, 2.0], [1.5, 3.0, 4.5]]


def word_count(text: str) -> Column:
    """Words between white space in column ``text``; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_schedule(sources: DataFrame) -> DataFrame:
    """``source, phases``: the rows of ``PHASES`` in turn, by source name, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    phases = F.array(*[F.array(*map(F.lit, p)) for p in PHASES])
    return sources.select("source", F.element_at(phases, (place % len(PHASES) + 1).cast("int")).alias("phases"))


def source_targets(sized: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row for each source: its size, its target, and what positions are read from.

    ``parts`` maps the parts of the source to the words before them and in them, and
    ``reached`` has the share of the target given before each phase. Targets add up to the
    size of all sources. Those that would exceed ``MOST_REPEATS`` times their size stop there,
    and the others take over by weight.
    """
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sources = (
        parts.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .groupBy("source")
        .agg(
            F.sum("words").alias("source_size"),
            F.map_from_entries(F.collect_list(F.struct("part", F.struct("before", "words")))).alias("parts"),
        )
    )
    weighted = (
        sources.alias("s")
        .join(schedule.alias("w"), F.expr("s.source <=> w.source"))
        .select("s.*", "w.phases", F.aggregate("w.phases", F.lit(0.0), lambda a, x: a + x).alias("weight"))
    )
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    most = MOST_REPEATS * F.col("source_size")
    level = (
        F.sum("source_size").over(Window.partitionBy(F.lit(1)))
        - F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighted.withColumn("level", level)
        .withColumn("open_level", F.when(F.col("level") * F.col("weight") < most, F.col("level")))
        .withColumn("level", F.max("open_level").over(Window.partitionBy(F.lit(1))))
        .select(
            "source", "source_size", "parts",
            F.least(most.cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"),
            F.transform(
                F.sequence(F.lit(0), F.size("phases")),
                lambda k: F.aggregate(F.slice("phases", F.lit(1), k), F.lit(0.0), lambda a, x: a + x) / F.col("weight"),
            ).alias("reached"),
        )
    )


#: What placing adds to a document.
NEW = ["size", "source_size", "target", "positions"]


def _position(share: Column) -> Column:
    """When a source with the phases in ``reached`` has given ``share`` of its target."""
    phase = F.size(F.filter("reached", lambda x: x <= share))
    low, high = F.element_at("reached", phase), F.element_at("reached", phase + 1)
    return (phase - 1 + (share - low) / (high - low)) / (F.size("reached") - 1)


def _placed_rows(docs: DataFrame, schedule: DataFrame | None) -> DataFrame:
    """``row, size, source_size, target, positions``, with all columns of ``docs`` in ``row``."""
    hashed = F.pmod(F.xxhash64("doc_id", "text"), F.lit(PARTS * 2**20))
    sized = docs.select(
        F.struct("*").alias("row"), "source", word_count("text").alias("size"),
        F.floor(hashed / 2**20).cast("int").alias("part"), ((hashed % 2**20) / 2**20).alias("within"),
    )
    totals = sized.select("source", "part", "size")
    if schedule is None:
        schedule = rotating_schedule(docs.select("source").distinct())
    sources = source_targets(totals, schedule)
    part = F.element_at("parts", F.col("part"))
    demand = part["before"] + F.col("within") * part["words"]
    rounds = F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda k: F.col("demand") + k * F.col("source_size"))
    return (
        sized.alias("d")
        .join(sources.alias("s"), F.expr("d.source <=> s.source"))
        .withColumn("demand", demand)
        .withColumn(
            "positions",
            F.transform(
                F.filter(rounds, lambda x: x < F.col("target")), lambda x: _position(x / F.col("target"))
            ),
        )
        .select("row", *NEW)
    )


def place_documents(docs: DataFrame, schedule: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``size, source_size, target, positions``, in no order.

    ``positions`` has a number from 0 to 1 for each time that the document is used; it is
    empty for those left out. ``schedule`` has ``source, phases`` (positive weights) for every
    source, by default ``rotating_schedule``. Null is a source too. Empty texts have size 0 and
    are placed once if their source's demand covers their part. The order within a source is a
    hash of id and text, so reruns agree and repeated rows stand together. A column of ``docs``
    with one of the four new names is replaced.
    """
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in NEW]
    return _placed_rows(docs, schedule).select(*kept, *NEW)


def training_order(docs: DataFrame, schedule: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` as often as they are used, sorted by training position.

    All columns stay as they are, whatever their names.
    """
    placed = _placed_rows(docs, schedule).select("row", F.explode("positions").alias("position"))
    return placed.orderBy("position", F.xxhash64("row.doc_id")).select("row.*")

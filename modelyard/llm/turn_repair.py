"""Repairs the role structure of conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns in alternation,
ending with the assistant. The cheapest edits follow from costs that run backwards from the last
turn, one number for each state the repaired conversation can be in. Conversations of any length
are cut into chunks that run in parallel. Each chunk starts from the costs that hold at the end
of a conversation, which is only a guess for inner chunks. Chunks whose later neighbour came to
other costs run again, until all guesses are right up to a constant, which changes no decision.
The edits are then traced forwards through all chunks, again from guessed states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from modelyard.workspace import checkpointed

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The role, other than system, that may follow in each state.
FOLLOWS = "uuau"
#: Costs after the last turn: what is still missing there has to be inserted.
CLOSING = (0, 2 * INSERT, INSERT, 0)
#: A chunk has at most ``2 ** CHUNK_BITS`` turns.
CHUNK_BITS = 12
SPACE = r"\x20\x09-\x0D"
_LAST = 2**63 - 1


@lru_cache(maxsize=None)
def _decide(code: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], list[tuple[str, int]]]:
    """Costs before a turn, less the smallest, and the edits and next state for each state.

    ``code`` is the turn's role initial, upper-case or ``=`` for a truncated turn. Of equally cheap
    edits the first in the alphabet wins. There are few distinct costs, so answers are kept.
    """
    role, late = code.lower(), TRUNCATED * (code in "SUA=")
    steps = []
    for state, follows in enumerate(FOLLOWS):
        options = {"D-": (DELETE + after[state], state)}
        if (state, role) in NEXT:
            options["K" + role] = (late + after[NEXT[state, role]], NEXT[state, role])
        options["R" + follows] = (REROLE + late + after[NEXT[state, follows]], NEXT[state, follows])
        steps.append(options)
    best = [min(cost for cost, _ in options.values()) for options in steps]
    for _ in FOLLOWS:
        best = [min(cost, INSERT + best[NEXT[s, FOLLOWS[s]]]) for s, cost in enumerate(best)]
    moves = []
    for state in range(len(best)):
        edits = ""
        while True:
            inserted = NEXT[state, FOLLOWS[state]]
            options = steps[state] | {"I" + FOLLOWS[state]: (INSERT + best[inserted], inserted)}
            edit = min(name for name, (cost, _) in options.items() if cost == best[state])
            edits, state = edits + edit, options[edit][1]
            if edit[0] != "I":
                break
        moves.append((edits, state))
    return tuple(cost - min(best) for cost in best), moves


def costs_before(codes: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a run of turns, given those after it; both are relative."""
    for code in reversed(codes):
        after = _decide(code, after)[0]
    return after


def trace(codes: str, after: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """The edits for each turn of a run and the state behind it."""
    moves = []
    for code in reversed(codes):
        after, move = _decide(code, after)
        moves.append(move)
    edits = []
    for move in reversed(moves):
        edit, state = move[state]
        edits.append(edit)
    return edits, state


def closing_edits(state: int) -> str:
    """What to insert behind the last turn."""
    return {0: "", 1: "IuIa", 2: "Ia", 3: ""}[state]


def _costs(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split()))


@F.pandas_udf(StringType())
def _before(codes: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([c and " ".join(map(str, costs_before(c, _costs(a)))) for c, a in zip(codes, after)])


@F.pandas_udf(StringType())
def _state(codes: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([c and str(trace(c, _costs(a), int(s))[1]) for c, a, s in zip(codes, after, state)])


@F.pandas_udf(ArrayType(StringType()))
def _edits(codes: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.Series:
    found = []
    for code, costs, start, ends in zip(codes, after, state, last):
        edits, end = trace(code, _costs(costs), int(start))
        found.append([*edits, closing_edits(end) if ends else ""])
    return pd.Series(found)


def _settle(chunks: DataFrame, name: str, guess: str, order: Column, run: Callable[[Column, Column], Column]) -> DataFrame:
    """``chunks`` with ``name``: what the neighbouring chunk hands over, ``guess`` for the first.

    ``run`` gives what a chunk hands on. All chunks start from the guess; those that were
    handed something else run again, until none was.
    """
    neighbour = Window.partitionBy("conv_id").orderBy(order)
    chunks = checkpointed(chunks.withColumn(name, F.lit(guess)).withColumn("result", run(F.col("codes"), F.lit(guess))))
    while True:
        handed = chunks.withColumn("handed", F.coalesce(F.lag("result").over(neighbour), F.lit(guess)))
        wrong = F.col("handed") != F.col(name)
        if handed.where(wrong).isEmpty():
            return chunks.drop("result")
        again = run(F.when(wrong, F.col("codes")), F.col("handed"))
        chunks = checkpointed(
            handed.withColumn("result", F.when(wrong, again).otherwise(F.col("result")))
            .withColumn(name, F.col("handed")).drop("handed")
        )


def _chunk_edits(turns: DataFrame, chunk_bits: int) -> DataFrame:
    """``conv_id, place, edits`` for ``turns`` (``conv_id, place, code``) and behind the last ones."""
    conversation = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = checkpointed(
        turns.groupBy("conv_id", F.shiftright("place", chunk_bits).alias("chunk"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "code"))).alias("rows"))
        .select(
            "conv_id", "chunk", F.col("rows.place").alias("places"), F.col("rows")[0]["place"].alias("start"),
            F.array_join("rows.code", "").alias("codes"),
        )
        .withColumn("first", F.lag("chunk").over(conversation).isNull())
        .withColumn("last", F.lead("chunk").over(conversation).isNull())
    )
    closing = " ".join(map(str, CLOSING))
    parts = chunks.where("not (first and last)").select("conv_id", "chunk", "start", "codes")
    parts = _settle(parts, "after", closing, F.desc("chunk"), _before)
    parts = _settle(parts, "state", "0", F.asc("chunk"), lambda codes, state: _state(codes, F.col("after"), state))
    settled = chunks.where("first and last").withColumn("after", F.lit(closing)).withColumn("state", F.lit("0"))
    settled = settled.unionByName(chunks.join(parts.select("start", "after", "state"), "start"))
    places = F.concat("places", F.array(F.lit(_LAST)))
    settled = settled.select("conv_id", places.alias("place"), _edits("codes", "after", "state", "last").alias("edits"))
    return settled.select("conv_id", F.inline(F.arrays_zip("place", "edits"))).where("edits != ''")


def repair_turns(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """The cheapest edits of every conversation, one row for each, in order of ``place, step``.

    ``turns`` needs ``conv_id, turn, role, text``; other columns don't matter, and an empty table
    gives an empty result. Turns go by number, those without one first, and equal numbers by role
    and text. A null role or text counts as empty. ``fault`` is ``blank`` (no visible character),
    ``duplicate`` (role and text came earlier in the conversation) or ``truncated`` (the last
    visible character ends no sentence).

    ``edit`` is ``K`` for a turn kept as it is, ``R`` for one given the other ``role``, ``D`` for a
    deleted one (always done to blank and duplicate turns; ``role`` is null) and ``I`` for an inserted
    turn without text. ``cost`` is that edit's share, with what a truncated turn adds if it stays.
    ``old_role`` and ``turn`` are null for inserted turns.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    ordered = checkpointed(
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *filled)
        .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id())
    )
    # Joined by place, which is unique, so a turn repeated any number of times makes no hot key.
    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )
    judged = checkpointed(
        ordered.join(firsts.select("place", F.lit(True).alias("first")), "place", "left")
        .select(
            "conv_id", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("code"),
            fault.alias("fault"),
        )
    )
    removed = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    late = F.col("fault") == "truncated"
    marked = F.when(late, F.translate("code", "sua-", "SUA=")).otherwise(F.col("code"))
    left = judged.where(~removed).withColumn("code", marked)
    edits = _chunk_edits(left, chunk_bits).unionByName(
        judged.where(removed).select("conv_id", "place", F.lit("D-").alias("edits"))
    )
    found = (
        edits.join(judged.select("place", "fault"), "place", "left")
        .join(ordered.select("place", "turn", F.col("role").alias("old_role"), "text"), "place", "left")
        .select("*", F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"))).alias("step", "one"))
        .withColumn("edit", F.substring("one", 1, 1))
    )
    own = F.col("edit") != "I"
    given = F.when(F.substring("one", 2, 1) == "u", "user").otherwise("assistant")
    cost = F.when(F.col("edit") == "D", DELETE).otherwise(
        F.when(own, F.when(late, TRUNCATED).otherwise(0)).otherwise(INSERT) + F.when(F.col("edit") == "R", REROLE).otherwise(0)
    )
    return found.select(
        "conv_id", "place", "step", "edit", cost.alias("cost"), F.when(own, F.col("fault")).alias("fault"),
        F.when(own, F.col("turn")).alias("turn"), F.when(own, F.col("old_role")).alias("old_role"),
        F.when(F.col("edit") == "K", F.col("old_role")).when(F.col("edit") != "D", given).alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"),
    )


def _report(conv_id, rows) -> tuple:
    """The report row of one conversation, reading its edits one at a time."""
    count = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal = cost = distinct = 0
    first = turn = before = None
    audit, digest, between = [], hashlib.sha256(), ""
    for _, edit, price, fault, number, old_role, role, text in rows:
        audit.append(edit)
        cost += price
        if fault:
            count[fault] += 1
        if edit != "I":
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if number is not None and number != turn:
                first, turn, distinct = number if first is None else first, number, distinct + 1
        if edit != "D":
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
    gaps = turn - first + 1 - distinct if distinct else 0
    return conv_id, gaps, *count.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``edits``, as ``repair_turns`` gives them.

    ``gaps`` counts the turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count turns by fault, and ``illegal`` neighbours whose roles may not follow each
    other. ``cost`` is that of all edits, ``audit`` has their letters in order, and
    ``repaired_sha256`` is the digest of the repaired lines ``role:text``. That digest needs the turns
    of a conversation one after the other, so one task reads them, without holding them.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names, kinds = ["conv_id", *counts, "audit", "repaired_sha256"], [pa.int64()] * 7 + [pa.string()] * 2

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = (_report(conv_id, group) for conv_id, group in groupby(rows, key=itemgetter(0)))
        while part := list(islice(found, 1_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*part), kinds)], names=names)

    schema = f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    return (
        edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
        .select("conv_id", "edit", "cost", "fault", "turn", "old_role", "role", "text")
        .mapInArrow(report, schema)
    )

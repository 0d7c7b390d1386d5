"""Conversation repair against a search over all edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelyard.llm import turn_repair
from modelyard.llm.turn_repair import repair_report, repair_turns

SPACE = " \t\n\v\f\r"
TURNS = "conv_id long, turn long, role string, text string, place string"


def _cheapest(turns):
    """(cost, audit, repaired lines) by trying every edit; ``turns`` holds (role, text, removed, late)."""
    ends = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, state, inserted=0):
        found = []
        if i == len(turns):
            if state in ("", "a"):
                return 0, "", ()
        else:
            role, text, removed, late = turns[i]
            cost, audit, lines = best(i + 1, state)
            found.append((2 + cost, "D" + audit, lines))
            if not removed:
                for new, price, edit in ((role, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R")):
                    if new and new[0] in ends[state]:
                        cost, audit, lines = best(i + 1, new[0])
                        found.append((price + 5 * late + cost, edit + audit, (f"{new}:{text}", *lines)))
        for new in ("user", "assistant"):
            if inserted < 3 and new[0] in ends[state]:
                cost, audit, lines = best(i, new[0], inserted + 1)
                found.append((5 + cost, "I" + audit, (f"{new}:", *lines)))
        return min(found, default=(10**9, "", ()))

    return best(0, "")


def _expected(rows):
    out = {}
    for conv_id in {r[0] for r in rows}:
        own = [(r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv_id]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in own:
            visible = text.strip(SPACE)
            fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated"
            if fault == "truncated" and visible[-1] in ".!?":
                fault = None
            else:
                faults[fault] += 1
            seen.add((role, text))
            turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        numbers = {r[0] for r in own} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        cost, audit, lines = _cheapest(tuple(turns))
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        out[conv_id] = (gaps, *faults.values(), illegal, cost, audit, digest)
    return out


@given(st.text("sua-SUA=", max_size=9), st.data())
def test_chunks_from_settled_costs_give_the_same_edits(codes, data):
    cut = data.draw(st.integers(0, len(codes)))
    whole, end = turn_repair.trace(codes, turn_repair.CLOSING, 0)
    late, state = turn_repair.trace(codes[:cut], turn_repair.costs_before(codes[cut:], turn_repair.CLOSING), 0)
    rest, last = turn_repair.trace(codes[cut:], turn_repair.CLOSING, state)
    assert (late + rest, last) == (whole, end)
    names = {"s": "system", "u": "user", "a": "assistant", "-": "tool"}
    turns = tuple((names[c.lower().replace("=", "-")], str(i), False, c in "SUA=") for i, c in enumerate(codes))
    audit = "".join(whole) + turn_repair.closing_edits(end)
    assert audit[::2] == _cheapest(turns)[1]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why? \n", "cut off", "", " \t", None, "So.\x85", "Really?", "end. "]
    found = []
    for conv_id, size in enumerate([0, 1, 2, 3, 5, 8, 13, 40, 40, 90]):
        turns = [pick.choice([None, t, t, t, t]) for t in range(size)]
        found += [(conv_id, t, pick.choice(roles), f"{pick.choice(['', i])}{pick.choice(texts) or ''}" or None) for i, t in enumerate(turns)]
    found += found[5:9] + [(50, t, "user", "The same words.") for t in range(30)]
    # Only the last turn tells the costs that all the truncated ones before it need.
    found += [(51, t, "tool", f"{t} and") for t in range(30)] + [(51, 30, "user", "Done.")]
    return [(*r, "x") for r in found]


@pytest.mark.parametrize("chunk_bits", [2, 12])
def test_report_equals_a_search_over_all_edits(spark, rows, chunk_bits):
    edits = repair_turns(spark.createDataFrame(rows, TURNS).repartition(3), chunk_bits)
    assert {r[0]: tuple(r[1:]) for r in repair_report(edits).collect()} == _expected(rows)


def test_edits_hold_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello.", ""), (1, 1, "user", "Hello.", ""), (1, 2, "tool", "Good day.", ""), (2, 5, "assistant", "Yes.", "")]
    edits = repair_turns(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", "place", "step").collect()
    assert [(r.conv_id, r.edit, r.role, r.text, r.fault, r.cost) for r in edits] == [
        (1, "K", "user", "Hello.", None, 0), (1, "D", None, "Hello.", "duplicate", 2),
        (1, "R", "assistant", "Good day.", None, 1), (2, "D", None, "Yes.", None, 2),
    ]
    assert repair_report(repair_turns(spark.createDataFrame([], TURNS))).count() == 0
    missing = spark.createDataFrame([(None, None, None, None, None)], TURNS)
    assert [(r.conv_id, r.blank, r.audit) for r in repair_report(repair_turns(missing)).collect()] == [(None, 1, "D")]

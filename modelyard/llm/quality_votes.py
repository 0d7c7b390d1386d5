"""Quality rules whose votes are weighed by how reliable they prove to be.

Each rule looks at one ratio of a text and votes to accept it, to reject it, or abstains.
No labels are used: expectation-maximisation over the counts of all vote patterns estimates how
often each rule rejects good and bad texts, and gives the probability that a text with a
given pattern is good. There are at most ``3 ** len(RULES)`` patterns, however many texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.text_arrays import WHITESPACE, word_hashes, word_ngrams

#: Words in a row that count as a repeated passage when they come twice in a text.
PASSAGE_WORDS = 5
#: ASCII characters that mark-up and junk use much more than prose does.
SYMBOLS = b"#*$%&|<>"
#: The probability of being good from which a text is kept.
KEEP_FROM = 0.5

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_marks",
]

_BYTES = np.arange(256)
_IN_WORD_START = ~np.isin(_BYTES, list(WHITESPACE)) & ((_BYTES < 0x80) | (_BYTES >= 0xC0))
_IS_SYMBOL = np.isin(_BYTES, list(SYMBOLS))
_IS_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_IS_MARK = np.isin(_BYTES, list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


@dataclass(frozen=True)
class VotingRule:
    """``part / whole`` up to ``accept`` is a vote for the text, above ``reject`` one against."""

    name: str
    part: str
    whole: str
    accept: float
    reject: float

    def vote(self) -> Column:
        part, whole = F.col(self.part), F.col(self.whole)
        return (
            F.when(part > self.reject * whole, "-").when(part <= self.accept * whole, "+").otherwise("0")
        )


RULES = [
    VotingRule("symbols", "n_symbols", "n_words", 0.05, 0.2),
    VotingRule("marks", "n_marks", "word_chars", 0.07, 0.1),
    VotingRule("capitals", "n_upper", "word_chars", 0.15, 0.4),
    VotingRule("repeated passages", "n_repeat_words", "n_words", 0.05, 0.15),
    VotingRule("repeated lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    VotingRule("long words", "word_chars", "n_words", 9, 14),
    VotingRule("short words", "n_words", "word_chars", 0.34, 0.5),
]


def _repeated_words(words: np.ndarray) -> int:
    """Words inside passages that come twice or more, first places included."""
    passages = word_ngrams(words, PASSAGE_WORDS)
    ordered = np.sort(passages)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(passages, again))
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + PASSAGE_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def measure_text(data: bytes) -> tuple[int, ...]:
    """The ``MEASURES`` of one UTF-8 text."""
    words = word_hashes(data)
    bytes_found = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.strip(WHITESPACE)]
    return (
        len(words),
        int(bytes_found[_IN_WORD_START].sum()),
        int(bytes_found[_IS_SYMBOL].sum()),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        int(bytes_found[_IS_UPPER].sum()),
        int(bytes_found[_IS_MARK].sum()),
    )


def _measures(texts: pa.Array) -> pa.Array:
    rows = [measure_text(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
    columns = zip(*rows) if rows else [[] for _ in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


def measures(text: str) -> Column:
    """A struct of the ``MEASURES`` of column ``text``; a null text measures 0 throughout."""
    schema = ", ".join(f"{name}: long" for name in MEASURES)
    # Spark would run a deterministic function once more for each filter on its result.
    return F.arrow_udf(_measures, f"struct<{schema}>").asNondeterministic()(text)


def votes(measured: str) -> Column:
    """One character for each rule: ``+`` for the text, ``-`` against, ``0`` undecided."""
    return F.concat(*[
        VotingRule(r.name, f"{measured}.{r.part}", f"{measured}.{r.whole}", r.accept, r.reject).vote()
        for r in RULES
    ])


def estimate_quality(patterns: list[str], counts: list[int]) -> np.ndarray:
    """The probability of being good for each vote pattern, by expectation-maximisation.

    It starts from "good texts get no vote against them". The pseudo-counts keep a rule
    that never rejected from being taken for infallible.
    """
    against = np.array([[v == "-" for v in p] for p in patterns], float)
    voted = np.array([[v != "0" for v in p] for p in patterns], float)
    weight = np.array(counts, float)
    good = np.where(against.any(axis=1), 0.1, 0.9)
    for _ in range(500):
        log_odds = np.zeros(len(patterns))
        for belief, sign, usual in ((good, 1, 0.02), (1 - good, -1, 0.3)):
            share = weight * belief
            rate = (share @ against + 10 * usual) / (share @ voted + 10)
            log_odds += sign * (
                against @ np.log(rate) + (voted - against) @ np.log(1 - rate)
                + np.log((share.sum() + 1) / (weight.sum() + 2))
            )
        before, good = good, 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        if np.abs(good - before).max() < 1e-9:
            break
    return good


def quality_by_votes(voted: DataFrame) -> DataFrame:
    """``votes, quality`` for each pattern in column ``votes``; at most ``3 ** len(RULES)`` rows."""
    found = voted.groupBy("votes").count().orderBy("votes").collect()
    quality = estimate_quality([r[0] for r in found], [r[1] for r in found]) if found else []
    rows = [(r[0], float(q)) for r, q in zip(found, quality)]
    return voted.sparkSession.createDataFrame(rows, "votes string, quality double")


def unfit(measured: str) -> Column:
    """Whether a text is out before any vote: under ten words, or over a fifth of them repeated."""
    words, repeated = F.col(f"{measured}.n_words"), F.col(f"{measured}.n_repeat_words")
    return (words < 10) | (100 * repeated > 20 * words)


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is probably good, with their columns unchanged.

    Null texts and texts without a word go. ``unfit`` is not asked: about one good text in forty is
    short or repeats itself, and the votes tell it from the bad ones. Repeated rows share a verdict. The texts are
    measured twice, once to weigh the rules and once to filter, as that moves no text.
    """
    voted = docs.select(measures("text").alias("measured")).select(votes("measured").alias("votes"))
    good = quality_by_votes(voted).where(F.col("quality") >= KEEP_FROM).select("votes")
    row = docs.select(F.struct("*").alias("row"), measures("text").alias("measured"))
    kept = row.where("measured.n_words > 0").withColumn("votes", votes("measured"))
    return kept.join(F.broadcast(good), "votes", "left_semi").select("row.*")

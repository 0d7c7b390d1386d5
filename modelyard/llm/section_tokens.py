"""Token counts of sections, from whole documents encoded once.

Encoding sections one by one gives other tokens at their edges than the model will see. Here a
document is encoded as a whole, each token keeps the characters that it covers, and the
token counts for the section in which they lie. A token over a boundary goes by a rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelyard.llm.word_tokens import read_vocabulary, worker_tokens

#: Texts encoded at once.
BATCH = 256


class Crossing(Enum):
    """The section that gets a token which covers characters of several."""

    FIRST = "the one with its first character"
    LAST = "the one with its last character"
    MOST = "the one with most of its characters, the first of equals"


def token_spans(ids: np.ndarray, byte_length: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First character, and character behind the last, of each token of a UTF-8 text.

    Tokens that hold parts of one character all cover it.
    """
    ends = np.cumsum(byte_length[ids])
    leads = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    characters = np.concatenate(([0], np.cumsum(leads)))
    return characters[ends - byte_length[ids] + 1] - 1, characters[ends]


def assign_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, crossing: Crossing
) -> np.ndarray:
    """Tokens per section; section ``i`` covers characters ``bounds[i]`` to ``bounds[i + 1]``."""
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, ends - 1, "right") - 1
    owner = last if crossing is Crossing.LAST else first.copy()
    if crossing is Crossing.MOST:
        for t in np.flatnonzero(first != last):
            edges = np.clip(bounds[first[t] : last[t] + 2], starts[t], ends[t])
            owner[t] = first[t] + np.diff(edges).argmax()
    return np.bincount(owner, minlength=len(bounds) - 1)


def count_line_tokens(
    docs: DataFrame, crossing: Crossing = Crossing.MOST, vocabulary: str | None = None
) -> DataFrame:
    """``doc_id, section, start, length, tokens`` for each line of each text in ``docs``.

    A line includes its line feed, so lines cover the text and their tokens add up to the
    document's. ``start`` and ``length`` are in characters. A null or empty text has one empty
    section. Each row of ``docs`` counts by itself, so repeated rows give repeated sections.
    ``vocabulary`` is a rank file's content, see ``read_vocabulary``.
    """
    vocabulary = vocabulary or read_vocabulary()

    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokens(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                bounds, counts = [], []
                for text, ids in zip(texts, tokens.encode_all(texts)):
                    lines = np.cumsum([0] + [len(line) for line in text.split("\n")])
                    lines[1:-1] += np.arange(1, len(lines) - 1)
                    lines[-1] = len(text)
                    if len(lines) > 2 and lines[-2] == lines[-1]:
                        lines = lines[:-1]
                    spans = token_spans(np.frombuffer(ids, "<u4"), tokens.byte_length, text.encode())
                    bounds.append(lines)
                    counts.append(assign_tokens(*spans, lines, crossing))
                size = [len(c) for c in counts]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(np.repeat(np.arange(len(texts)), size))),
                        pa.array(np.concatenate([np.arange(n) for n in size]), pa.int32()),
                        pa.array(np.concatenate([b[:-1] for b in bounds]), pa.int64()),
                        pa.array(np.concatenate([np.diff(b) for b in bounds]), pa.int64()),
                        pa.array(np.concatenate(counts), pa.int64()),
                    ],
                    names=["doc_id", "section", "start", "length", "tokens"],
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        sections, "doc_id long, section int, start long, length long, tokens long"
    )

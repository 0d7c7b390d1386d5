"""Packs documents into training sequences of power-of-two lengths that never mix documents.

A document's token count is a sum of powers of two. Cutting it by that sum, longest piece first,
gives pieces that are whole sequences by themselves: none needs padding, and attention never
reaches from one document into another. Training draws each batch from sequences of one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.spaced_tokens import read_tokenizer, worker_tokens

#: The id that ends each document.
END_OF_DOCUMENT = 1
#: Texts whose pieces leave a task together.
BATCH = 256
#: Bits of a sequence id below its length class.
NUMBER_BITS = 58


def binary_lengths(total: int, longest: int = 2_048) -> list[int]:
    """``total`` as falling powers of two, none above ``longest`` (a power of two)."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_by_length(docs: DataFrame, longest: int = 2_048, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids, sequence_id, offset``: one row per sequence.

    ``start`` counts the document's ids before the piece and ``doc_tokens`` all its ids with
    ``END_OF_DOCUMENT``; ``ids`` holds little-endian 32-bit numbers. Each piece fills its
    sequence, so ``offset`` is 0. Sequence ids rise with the length: in their order, sequences of
    equal length lie together. ``doc_id`` and ``text`` are read, whatever other columns there
    are. A null text counts as empty and gives one sequence of one id; each row of ``docs``
    counts by itself, also if it repeats or has no ``doc_id``. An empty table gives an empty result.
    """
    tokenizer = tokenizer or read_tokenizer()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokens(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                rows = []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    ids = tokens.encode(text or "") + end
                    start, total = 0, len(ids) // 4
                    for length in binary_lengths(total, longest):
                        rows.append((row, start, length, total, ids[4 * start : 4 * (start + length)]))
                        start += length
                row, start, length, total, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row)), pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    cut = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        pieces, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
    length_class = F.shiftleft(F.length(F.bin("length")).cast("long") - 1, NUMBER_BITS)
    return cut.withColumn("sequence_id", length_class + F.monotonically_increasing_id()).withColumn(
        "offset", F.lit(0).cast("long")
    )

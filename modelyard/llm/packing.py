"""Packs tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths). Pieces go in by falling length. Each goes to the open sequence that can take it
under every capacity and is left with the smallest weighted residual.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.word_tokens import read_vocabulary, worker_tokens

#: Texts encoded at once.
BATCH = 256
#: The id that ends each document.
END_OF_DOCUMENT = 0
#: Pieces packed together. Each block leaves about one sequence short, one in thousands.
BLOCK_PIECES = 16_000


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most, and how much each residual weighs.

    The defaults bind on tokens alone: any pieces that fit by tokens also fit by documents
    and by attention cost.
    """

    tokens: int = 2_048
    documents: int = 2_048
    attention: int = 2_048**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def encode_pieces(docs: DataFrame, length: int = 2_048, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids``: documents as token ids, long ones in pieces.

    Each document ends with ``END_OF_DOCUMENT``; a null text counts as empty. Documents longer
    than ``length`` are cut so that only their first piece may be shorter. ``ids`` holds
    little-endian 32-bit numbers, and ``start`` counts the document's ids before the piece.
    Each row of ``docs`` counts by itself.
    """
    vocabulary = vocabulary or read_vocabulary()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokens(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                rows = []
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for row, ids in enumerate(tokens.encode_all(texts)):
                    ids += end
                    total = len(ids) // 4
                    bounds = [0, *range((total - 1) % length + 1, total + 1, length)]
                    rows += [
                        (row, i, a, b - a, ids[4 * a : 4 * b])
                        for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
                    ]
                row, piece, start, size, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids binary"
    )


class BestFit:
    """Places pieces in sequences, a few at a time; their lengths fall and are within capacity.

    Of open sequences with equally many free tokens, the one opened last is looked at.
    """

    def __init__(self, capacity: Capacity):
        self.capacity = capacity
        self.free = np.arange(capacity.tokens + 1)
        self.newest: list[list[int]] = [[] for _ in self.free]
        self.documents = np.full(len(self.free), capacity.documents)
        self.attention = np.full(len(self.free), capacity.attention, np.int64)
        self.taken: list[tuple[int, int]] = []

    def _show(self, tokens: int) -> None:
        """Let ``tokens`` free stand for its newest open sequence, or for none."""
        newest = self.newest[tokens]
        top = self.taken[newest[-1]] if newest else (self.capacity.documents, self.capacity.attention)
        self.documents[tokens], self.attention[tokens] = top

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of each of the next pieces."""
        capacity, free, documents, attention = self.capacity, self.free, self.documents, self.attention
        w_tokens, w_documents, w_attention = capacity.weights
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for i, length in enumerate(lengths.tolist()):
            left = (
                w_tokens * ((free[length:] - length) / capacity.tokens) ** 2
                + w_documents * ((capacity.documents - documents[length:] - 1) / capacity.documents) ** 2
                + w_attention * ((capacity.attention - attention[length:] - length**2) / capacity.attention) ** 2
            )
            fits = (documents[length:] < capacity.documents) & (attention[length:] + length**2 <= capacity.attention)
            best = int(np.where(fits, left, np.inf).argmin())
            if fits[best]:
                tokens = best + length
                chosen = self.newest[tokens].pop()
                self._show(tokens)
            else:
                tokens, chosen = capacity.tokens, len(self.taken)
                self.taken.append((0, 0))
            sequence[i], offset[i] = chosen, capacity.tokens - tokens
            self.taken[chosen] = (self.taken[chosen][0] + 1, self.taken[chosen][1] + length**2)
            self.newest[tokens - length].append(chosen)
            self._show(tokens - length)
        return sequence, offset


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` fall and are within capacity."""
    return BestFit(capacity).place(lengths)


def pack_sorted(batches: Iterator[pa.RecordBatch], capacity: Capacity) -> Iterator[pa.RecordBatch]:
    """Pack pieces that come by ``block`` and falling length, holding one batch at a time."""
    block, fit = None, BestFit(capacity)
    for whole in batches:
        for at in range(0, whole.num_rows, BATCH):
            batch = whole.slice(at, BATCH)
            blocks = batch.column("block").to_numpy()
            lengths = batch.column("length").to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            placed = []
            for a, b in zip(bounds, bounds[1:]):
                if blocks[a] != block:
                    block, fit = blocks[a], BestFit(capacity)
                sequence, offset = fit.place(lengths[a:b])
                placed.append((sequence + (int(block) << 32), offset))
            sequence, offset = map(np.concatenate, zip(*placed))
            batch = batch.drop_columns(["block"])
            yield batch.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a training sequence.

    ``pieces`` needs ``doc_id, piece, start, length`` and may have more columns; it is read
    twice, so store it first. Blocks of about ``BLOCK_PIECES`` are packed apart from each
    other, however many pieces there are and however often a ``doc_id`` repeats.
    Spark sorts each block, and a task holds one batch of it at a time. No piece may exceed a
    capacity by itself. An empty table gives an empty result.
    """
    blocks = max(1, math.ceil(pieces.count() / BLOCK_PIECES))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    block = F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(blocks))
    return (
        pieces.withColumn("block", block)
        .repartition("block")
        .sortWithinPartitions("block", F.desc("length"), F.asc_nulls_last("doc_id"), "start")
        .mapInArrow(lambda batches: pack_sorted(batches, capacity), f"{columns}, sequence_id long, offset long")
    )

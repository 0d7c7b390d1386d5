"""Sinks that keep a result table current, replay-safe across restarts.

Structured Streaming hands each micro-batch to ``foreachBatch`` with its batch id and
may hand the same batch again after a failure. Each sink writes the table version
named after the batch id, built only from versions before it, so a replayed batch
rewrites the same version with the same content: nothing is counted twice or lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from modelyard.workspace import VersionedTable, finished_versions, write_table


def _before(table: VersionedTable, batch_id: int) -> DataFrame | None:
    earlier = [v for v in finished_versions(table.spark, table.folder) if v < batch_id]
    return table.spark.read.parquet(f"{table.folder}/v={earlier[-1]}") if earlier else None


class UpsertSink:
    """Replace the rows of ``keys`` present in each batch; keep all others."""

    def __init__(self, table: VersionedTable, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        previous = _before(self.table, batch_id)
        merged = batch
        if previous is not None:
            merged = previous.join(batch.select(*self.keys), self.keys, "left_anti").unionByName(batch)
        self.table.write(merged, version=batch_id)


class BatchSink:
    """Store ``reduce(batch)`` as the version named after the batch."""

    def __init__(self, table: VersionedTable, reduce: Callable[[DataFrame], DataFrame]):
        self.table = table
        self.reduce = reduce

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(self.reduce(batch), version=batch_id)


def merge_batches(
    table: VersionedTable, batches: VersionedTable, merge: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> None:
    """Fold the batches stored since ``table``'s version into its next one.

    The new version has the number of the last batch in it, so a repeated call, or a
    run that stopped before merging, neither skips a batch nor takes one twice.
    """
    done = table.current_version()
    new = [v for v in finished_versions(batches.spark, batches.folder) if done is None or v > done]
    if new:
        stored = batches.spark.read.parquet(*[f"{batches.folder}/v={v}" for v in new])
        table.write(merge(table.read(), stored), version=new[-1])


class BatchFilesSink:
    """Write each batch's output into its own folder, replacing it on replay."""

    def __init__(self, folder: str, split: Callable[[DataFrame], dict[str, DataFrame]]):
        self.folder = folder.rstrip("/")
        self.split = split

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        for name, part in self.split(batch).items():
            write_table(part, f"{self.folder}/{name}/batch={batch_id}")

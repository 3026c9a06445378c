"""Exactly-once streaming sinks backed by plain Parquet.

Micro-batch n overwrites the folder ``batch=n``, including any partial output from a failed attempt.
Spark replays an uncommitted batch with the same ID and rows, so no data is lost or duplicated.
Readers only see committed folders.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from forecourt.sources.storage import delete_owned_path, list_done_folders, scratch

Transform = Callable[[DataFrame], DataFrame]

_CHANGES, _SNAPSHOTS = "changes", "snapshots"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamTable:
    """A streaming sink table in ``folder``. Batches are appended unless one of these is set:

    - ``keys``: upsert each batch by these columns. Only changed rows are written and are merged on
      read to get the latest row per key, so a small batch does not rewrite a large table. A full
      snapshot is written every ``snapshot_every`` batches, and reads start from the latest one.
    - ``combine``: maintain an aggregate table. Each batch replaces it with the result of applying
      ``combine`` to the union of the existing and new rows.

    Folders written by this instance are deleted once they are two snapshots old, which bounds their
    number in a long-running stream. Folders from previous runs are not deleted.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str] = ()
    combine: Transform | None = None
    snapshot_every: int = 100
    _written: dict[int, str] = field(default_factory=dict, init=False, compare=False)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. If ``keys`` is set, the rows must be unique by those columns."""
        batch_type, source_batches = _CHANGES, {}
        if self.combine or (self.keys and (batch_id + 1) % self.snapshot_every == 0):
            source_batches = self._batches(before=batch_id)
            versions = [
                *self._versions(source_batches),
                rows.withColumn("batch", lit(batch_id)),
            ]
            batch_type = _SNAPSHOTS
            rows = (self.combine or _identity)(self._latest(versions))
        rows.write.parquet(self._path(batch_type, batch_id), mode="overwrite")
        self._written[batch_id] = self._path(batch_type, batch_id)
        # Retain the snapshot's source batches for a possible replay and for in-flight reads.
        for expired_id in [
            written_id
            for written_id in self._written
            if written_id < min(source_batches, default=0)
        ]:
            delete_owned_path(self.spark, self._written.pop(expired_id))

    def read(self) -> DataFrame | None:
        """Return the table's current rows, or None if no batch has been committed."""
        batches = self._batches(before=math.inf)
        if not batches:
            return None
        versions = self._versions(batches)
        return (
            versions[0].drop("batch") if len(batches) == 1 else self._latest(versions)
        )

    def follow(
        self, stream_df: DataFrame, transform_batch: Transform = _identity, **trigger
    ) -> StreamingQuery:
        """Start a streaming query that writes to the table, resuming from any checkpoint."""

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            with scratch(self.spark):
                self.write(transform_batch(rows), batch_id)

        writer = (
            stream_df.writeStream.outputMode("update" if self.keys else "append")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, stream_df: DataFrame, transform_batch: Transform = _identity
    ) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self.follow(stream_df, transform_batch, availableNow=True).awaitTermination()
        df = self.read()
        return (
            transform_batch(self.spark.createDataFrame([], stream_df.schema))
            if df is None
            else df
        )

    def _path(self, batch_type: str, batch_id: int | str) -> str:
        return f"{self.folder}/{batch_type}/batch={batch_id}"

    def _batches(self, before: float) -> dict[int, str]:
        """Map batch ID to type for the latest snapshot and later changes, below ID ``before``."""

        def list_committed_ids(batch_type: str, after: int = -1) -> list[int]:
            names = list_done_folders(self.spark, self._path(batch_type, "*"))
            batch_ids = sorted(int(name.partition("=")[2]) for name in names)
            return [batch_id for batch_id in batch_ids if after < batch_id < before]

        snapshot_ids = list_committed_ids(_SNAPSHOTS)[-1:]
        change_ids = list_committed_ids(_CHANGES, *snapshot_ids)
        return dict.fromkeys(snapshot_ids, _SNAPSHOTS) | dict.fromkeys(
            change_ids, _CHANGES
        )

    def _versions(self, batches: Mapping[int, str]) -> list[DataFrame]:
        """Read the batches into one DataFrame per batch type, including the ``batch`` column."""

        def read_batches(batch_type: str) -> DataFrame:
            paths = [
                self._path(batch_type, batch_id)
                for batch_id in batches
                if batches[batch_id] == batch_type
            ]
            return self.spark.read.option(
                "basePath", f"{self.folder}/{batch_type}"
            ).parquet(*paths)

        return [
            read_batches(batch_type) for batch_type in sorted(set(batches.values()))
        ]

    def _latest(self, dfs: Sequence[DataFrame]) -> DataFrame:
        versions = reduce(DataFrame.unionByName, dfs)
        if not self.keys:
            return versions.drop("batch")
        value_columns = [
            name for name in versions.columns if name not in (*self.keys, "batch")
        ]
        latest = max_by(struct(*value_columns), "batch").alias("latest")
        return versions.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")

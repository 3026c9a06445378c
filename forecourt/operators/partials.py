"""Tree aggregation of per-partition partial results, such as weights or counts."""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

_RESULTS_PER_MERGE = 16
_MAX_COLLECTED_BYTES = 128 << 20
_FEW_OBJECTS = 30_000


def merged_partials(
    rows: DataFrame,
    tasks: int,
    summarize: Callable[[Iterator[pa.RecordBatch]], Any],
    merge: Callable[[Any, Any], Any],
    result_bytes: int,
    finish: Callable[[Any], Any] | None = None,
) -> Any:
    """Apply ``summarize`` to each of up to ``tasks`` partitions and ``merge`` the results pairwise.

    ``result_bytes`` is the estimated size of one partial result. If the results are few and small
    enough, they are collected to the driver; otherwise the executors reduce them to one first.
    Results must consist of plain values and arrays. Returns None if there are no partitions.
    If ``finish`` is given, merging always runs on the executors, and only the output of applying
    it to the merged result is collected.
    """

    def serialize_result(result: Any) -> pa.RecordBatch:
        partition_id = TaskContext.get().partitionId()
        return pa.record_batch(
            {"task": [partition_id], "result": [pickle.dumps(result)]}
        )

    def merge_results(batches: Iterable[pa.RecordBatch]) -> Any:
        results = (
            pickle.loads(value.as_py())
            for batch in batches
            for value in batch["result"]
        )
        return reduce(merge, results, next(results, None))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_gc()
        yield serialize_result(summarize(batches))

    def merge_partition(
        batches: Iterator[pa.RecordBatch], is_final: bool
    ) -> Iterator[pa.RecordBatch]:
        if (merged := merge_results(batches)) is not None:
            yield serialize_result(finish(merged) if finish and is_final else merged)

    results = rows.mapInArrow(summarize_partition, "task bigint, result binary")
    if finish or tasks > min(_MAX_COLLECTED_BYTES // result_bytes, _RESULTS_PER_MERGE):
        while tasks > 1:
            tasks = max(tasks // _RESULTS_PER_MERGE, 1)
            shuffled_df = results.repartition(tasks).sortWithinPartitions("task")
            results = shuffled_df.mapInArrow(
                partial(merge_partition, is_final=tasks == 1), results.schema
            )
    return merge_results(results.toArrow().to_batches())


def freeze_gc() -> None:
    """Exclude loaded modules from the garbage collection that runs after every task.

    Scanning them each time takes a worker about as long as running a short task.
    """
    if len(gc.get_objects()) > _FEW_OBJECTS:
        gc.collect()
        gc.freeze()

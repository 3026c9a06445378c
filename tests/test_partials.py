"""Tests for driver and worker overhead when running many short tasks."""

import gc

from pyspark import TaskContext

from forecourt.operators.partials import merged_partials


def test_many_partial_results_are_merged_on_executors(spark):
    def add_on_executor(left, right):
        return left + right if TaskContext.get() else None

    df = spark.range(1000, numPartitions=40)
    assert (
        merged_partials(
            df, 40, lambda batches: sum(map(len, batches)), add_on_executor, 8
        )
        == 1000
    )


def test_worker_gc_skips_imported_modules(spark):
    def count_gc_objects(batches):
        list(batches)
        return len(gc.get_objects())

    assert (
        merged_partials(spark.range(2, numPartitions=2), 2, count_gc_objects, max, 8)
        < 35_000
    )

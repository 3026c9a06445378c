"""Tests for running actions concurrently on one Spark session."""

import threading
import time

import pytest

from forecourt.session import computed_once, run_concurrently


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(3, timeout=30)

    def make_blocking_action(result):
        return lambda: (barrier.wait(), result)[1]

    assert run_concurrently(spark, *map(make_blocking_action, "abc")) == ["a", "b", "c"]


def test_exception_is_raised_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_computed_once_caches_per_instance_across_threads(spark):
    class Run:
        @computed_once
        def table(self):
            time.sleep(0.1)
            return object()

    run = Run()
    assert len(set(run_concurrently(spark, *[lambda: run.table] * 4))) == 1
    assert Run().table is not run.table

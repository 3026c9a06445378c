"""The Spark session that the jobs are tuned for, and running several jobs on it at once."""

import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# No job needs these for a right result.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or fetch a session. Without ``master``, ``spark-submit`` decides where it runs."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions side by side, so that each fills the cores the others leave idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [action.result() for action in running]


def computed_once(compute: Callable[[Any], Any]) -> property:
    """A cached property for which actions that run together wait, instead of each computing it."""
    name = compute.__name__

    @wraps(compute)
    def get(owner: Any) -> Any:
        cache = vars(owner)
        with cache.setdefault(f"{name}_lock", threading.Lock()):
            if name not in cache:
                cache[name] = compute(owner)
        return cache[name]

    return property(get)

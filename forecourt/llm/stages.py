"""Helpers for passing intermediate results between job stages."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from forecourt.sources.storage import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark clean up the upstream shuffle files.

    Later stages recover from the materialized table, so a long job retains only one stage's shuffle
    files at a time.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def sum_arrays(partials: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the flattened arrays in column ``sums`` element-wise, collecting only the total."""
    sums = (
        partials.select(posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    collected, total = sums.toArrow(), np.zeros(shape)
    total.flat[collected["pos"].to_numpy()] = collected["total"].to_numpy()
    return total

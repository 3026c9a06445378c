"""Distributed connected components using alternating small-star and large-star steps.

Follows Kiveris et al., *Connected Components in MapReduce and Beyond*, 2014. The steps never
increase the edge count, and the number of iterations is polylogarithmic in the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from forecourt.llm.stages import store
from forecourt.operators.joins import lookup, ensure_size_estimate


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``vertex`` to its ``root``, the smallest vertex in its component.

    ``raw_edges`` has two columns of the same type. Self-loops and edges with a null endpoint are
    ignored.
    """
    oriented = raw_edges.select(
        greatest(*raw_edges.columns).alias("high"),
        least(*raw_edges.columns).alias("low"),
    )
    edges = store(oriented.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = store(_large_star(store(_small_star(edges))))
    return edges.toDF("vertex", "root")


def _min_lower_neighbour(edges: DataFrame) -> DataFrame:
    return ensure_size_estimate(edges.groupBy("high").agg(F.min("low").alias("least")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and all its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_lower_neighbour(edges), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of that vertex and its neighbours."""
    joined = lookup(
        edges,
        _min_lower_neighbour(edges).withColumnRenamed("high", "low"),
        ["low"],
        "left",
    )
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every vertex with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("is_high", "vertex")
    )
    not_converged = (count("*") > 1) & (F.max("is_high") == 1)
    return (
        endpoints.groupBy("vertex")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )

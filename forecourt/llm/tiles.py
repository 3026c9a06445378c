"""Tiled vector search: compare every query block against every shard of the collection.

Each task loads one shard and streams query blocks against it, so a shard is shuffled once
regardless of the number of queries. The task emits a short candidate list per query. Lists are
merged by tree aggregation, which bounds how many are held for a query at any step.
"""

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from forecourt.llm.runs import lengths_to_offsets, run_offsets
from forecourt.llm.stages import store

Arrays = dict[str, np.ndarray]
# Takes a query block and a shard. Returns the query row index (in ascending order), id and score
# of each hit.
TileSearch = Callable[[Arrays, Arrays], tuple[np.ndarray, np.ndarray, np.ndarray]]

_LISTS_PER_MERGE = 32


@dataclass(frozen=True)
class Blocks:
    """A materialized ``table`` of serialized ``arrays`` per ``block``, numbered ``[0, count)``."""

    table: DataFrame
    count: int


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    # Spark orders NaN above infinity.
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def pack_vectors(
    vectors: DataFrame, block_size: int, prepare: Callable[[Arrays], Arrays] = dict
) -> Blocks:
    """Partition ``id`` and ``vector`` into materialized blocks of about ``block_size`` rows.

    Each block stores the output of ``prepare``, which receives ascending ``ids`` and a zero-padded
    matrix of ``vectors``. Rows are hash-partitioned by id, so duplicate vectors spread across all
    blocks. Null ids are dropped, and a duplicated id keeps its lexicographically smallest vector.
    """

    def serialize_block(group: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        np.savez(buffer, **prepare(_as_arrays(group)))
        return pa.table({"block": group["block"][:1], "arrays": [buffer.getvalue()]})

    valid_rows = vectors.select(col("id").cast("bigint"), "vector").filter(
        col("id").isNotNull()
    )
    n_blocks = max(math.ceil(valid_rows.count() / block_size), 1)
    assigned = valid_rows.withColumn(
        "block", pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    )
    groups = assigned.repartitionById(n_blocks, "block").groupBy("block")
    return Blocks(
        store(groups.applyInArrow(serialize_block, "block int, arrays binary")),
        n_blocks,
    )


def search_tiles(
    queries: Blocks, shards: Blocks, search: TileSearch, k: int, score_type: str
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Hits are ranked by descending score, with ties broken by ascending id.
    """

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_id = None
        for row in (
            batch.slice(idx, 1) for batch in batches for idx in range(len(batch))
        ):
            if not row["asks"][0].as_py():
                shard = _deserialize_block(row)
                shard_id = row["block"][0]
                task_id = row["task"][0]
            elif row["task"][0] == task_id:
                query_block = _deserialize_block(row)
                rows, ids, scores = search(query_block, shard)
                # Negate scores so that an ascending struct sort puts the best hits first.
                hits = pa.StructArray.from_arrays([-scores, ids], ["cost", "id"])
                offsets = lengths_to_offsets(
                    np.bincount(rows, minlength=len(query_block["ids"]))
                )
                hit_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), hits)
                columns = [
                    query_block["ids"],
                    pa.repeat(shard_id, len(hit_lists)),
                    hit_lists,
                ]
                yield pa.record_batch(columns, ["query_id", "branch", "hits"])

    schema = f"query_id bigint, branch int, hits array<struct<cost: {score_type}, id: bigint>>"
    top_k = _merge(
        colocate_queries_with_shards(queries, shards).mapInArrow(search_shard, schema),
        shards.count,
        k,
    )
    return top_k.select("query_id", posexplode("hits")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.id",
        (0 - col("col.cost")).alias("score"),
    )


def colocate_queries_with_shards(queries: Blocks, shards: Blocks) -> DataFrame:
    """Build one partition per task: a shard followed by its query blocks, flagged by ``asks``.

    A shard's queries are split across multiple tasks only if there are fewer shards than cores.
    """
    parallelism = queries.table.sparkSession.sparkContext.defaultParallelism
    fanout = max(min(parallelism // shards.count, queries.count), 1)
    block = col("block")
    n_tasks = shards.count * fanout

    def replicate(blocks: Blocks, task_ids: Column, is_query: bool) -> DataFrame:
        return blocks.table.select(
            "*", explode(task_ids).alias("task"), lit(is_query).alias("asks")
        )

    shard_df = replicate(
        shards, sequence(block * fanout, block * fanout + fanout - 1), False
    )
    query_df = replicate(
        queries, sequence(block % fanout, lit(n_tasks - 1), lit(fanout)), True
    )
    return (
        shard_df.union(query_df)
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("task", "asks")
    )


def _merge(hits_df: DataFrame, n_branches: int, k: int) -> DataFrame:
    def top_k(hits: Column) -> Column:
        return F.slice(sort_array(hits), 1, k).alias("hits")

    hits_df = hits_df.select("query_id", "branch", top_k(col("hits")))
    while n_branches > 1:
        parent = floor(col("branch") / _LISTS_PER_MERGE).alias("branch")
        hits_df = hits_df.groupBy("query_id", parent).agg(
            top_k(flatten(collect_list("hits")))
        )
        n_branches = math.ceil(n_branches / _LISTS_PER_MERGE)
    return hits_df


def _as_arrays(table: pa.Table) -> Arrays:
    table = table.sort_by("id")
    ids = table["id"].to_numpy()
    list_array = table["vector"].combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    components = list_array.flatten().to_numpy()
    vectors = np.zeros((len(ids), lengths.max()), components.dtype)
    vectors[np.arange(lengths.max()) < lengths[:, None]] = components
    run_starts = run_offsets(ids)[:-1]
    if len(run_starts) < len(ids):
        ids, vectors = (
            ids[run_starts],
            vectors[np.lexsort((*vectors.T[::-1], ids))[run_starts]],
        )
    return {"ids": ids, "vectors": vectors}


def _deserialize_block(block: pa.RecordBatch) -> Arrays:
    return dict(np.load(io.BytesIO(block["arrays"][0].as_py())))

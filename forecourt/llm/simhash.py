"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

The top levels of each tree are built from a sample and assign all distinct fingerprints to shards,
which overlap at their boundaries. Each shard builds the rest of the tree and runs an exact pair
search. The sample affects only the partitioning, never the results.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64
from xxhash import xxh64_intdigest

from forecourt.functions.draws import uniform
from forecourt.llm.components import connected_components
from forecourt.llm.runs import flatten_bytes, lengths_to_offsets, offsets_to_segment_ids
from forecourt.llm.stages import store
from forecourt.llm.texts import map_texts, split_words
from forecourt.llm.vantage_tree import (
    grow,
    link_shard,
    route_to_leaves,
    build_bit_bands,
)
from forecourt.operators.joins import lookup, ensure_size_estimate

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_POINTS = 1 << 15

_HASH_SEED = 42
_SAMPLED_PER_SHARD = 64
# Once the sample reaches this cap, shard size increases instead of shard count.
_MAX_SAMPLE = 1 << 22
# A traversal visits most of the tree regardless of input size, so amortize it over many batches.
_BATCHES_PER_DESCENT = 100
_SHARDS_PER_BATCH = 256
_ROLES = ("residents", "visitors")
_BITS_OF_BYTES = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text as a ``bigint``.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Shingles are
    space-joined word n-grams with A-Z lowercased, and every occurrence counts. A text with too few
    words forms a single shingle, and null or blank text has fingerprint 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components formed by linking fingerprints that differ in at most
    ``max_distance`` bits. Grouping depends only on the text, so ids may be duplicated or null.
    """
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed_docs = store(docs.select(col("doc_id").alias("member"), simhash))
    grouped = _with_representatives(hashed_docs, max_distance, shard_points)
    return grouped.select("member", "fingerprint", "leader").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    Keeps exactly one row with the smallest ``doc_id`` (nulls last), even if ids or entire rows are
    duplicated.
    """
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("content"),
    )
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed_docs = store(docs.select(row_key.alias("member"), simhash))
    grouped = _with_representatives(hashed_docs, max_distance, SHARD_POINTS).filter(
        "has_company"
    )
    is_representative = (col("member") == col("leader")).alias("leads")
    key_counts = grouped.groupBy("member", is_representative).count()
    duplicate_keys = store(
        key_counts.filter(~col("leads") | (col("count") > 1)).drop("count")
    )

    keyed_rows = docs.select(row_key.alias("member"), struct("*").alias("row"))
    deduplicated = lookup(keyed_rows, duplicate_keys, ["member"], "left_anti")
    repeated_representatives = duplicate_keys.filter("leads")
    if not repeated_representatives.isEmpty():
        repeated_rows = lookup(
            keyed_rows, repeated_representatives, ["member"], "left_semi"
        )
        deduplicated = deduplicated.union(repeated_rows.dropDuplicates(["member"]))
    return deduplicated.select("row.*")


def hamming_links(
    points: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``points`` is a materialized table of distinct ``fingerprint`` values. Each shard reduces its
    pairs to one edge per fingerprint, which avoids quadratic output for large duplicate clusters.
    """
    n_points = points.count()
    bands = build_bit_bands(max_distance)
    sample_fraction = min(
        _SAMPLED_PER_SHARD / shard_points, _MAX_SAMPLE / max(n_points, 1), 1
    )
    sample_df = points.select("fingerprint").filter(
        uniform(col("fingerprint")) < sample_fraction
    )
    sample = sample_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    leaf_size = min(_SAMPLED_PER_SHARD, shard_points)
    trees, leaf_counts = zip(
        *(grow(sample, band, max_distance, leaf_size) for band in bands)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_DESCENT):
            values = (
                pa.concat_batches(batch_group)["fingerprint"].to_numpy().view(np.uint64)
            )
            assignments = (
                (leaf * len(trees) + tree_idx, primaries.tobytes(), replicas.tobytes())
                for tree_idx, tree in enumerate(trees)
                for leaf, primaries, replicas in route_to_leaves(
                    tree, values, values[:0]
                )
            )
            for rows in batched(assignments, _SHARDS_PER_BATCH):
                shard_ids, *point_columns = map(list, zip(*rows))
                yield pa.record_batch(
                    [np.int32(shard_ids), *point_columns], ["shard", *_ROLES]
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        primaries, replicas = (
            flatten_bytes(shard[role].combine_chunks())[0].view(np.uint64)
            for role in _ROLES
        )
        band = bands[shard["shard"][0].as_py() % len(bands)]
        members, roots = link_shard(primaries, replicas, band, max_distance).view(
            np.int64
        )
        return pa.table({"fingerprint": members, "linked": roots})

    schema = "shard int, residents binary, visitors binary"
    assigned = points.select("fingerprint").mapInArrow(assign_shards, schema)
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(sum(leaf_counts) / 8), min(sum(leaf_counts), parallelism)
    )
    by_shard = assigned.repartitionById(n_partitions, "shard").groupBy("shard")
    return by_shard.applyInArrow(find_shard_edges, "fingerprint bigint, linked bigint")


def _with_representatives(
    hashed_docs: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Add ``leader`` (the group's minimum ``member``) and ``has_company`` (group size > 1)."""
    by_hash = hashed_docs.groupBy("fingerprint")
    distinct = store(
        by_hash.agg(F.min("member").alias("first"), count("*").alias("rows"))
    )
    roots = connected_components(hamming_links(distinct, max_distance, shard_points))
    components = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    with_roots = lookup(distinct, components, ["fingerprint"], "left")
    # Most documents have no duplicates, so they need no entry in the lookup table.
    duplicates = with_roots.filter(col("root").isNotNull() | (col("rows") > 1))
    groups = store(
        duplicates.withColumn("root", coalesce("root", "fingerprint")).drop("rows")
    )
    representatives = ensure_size_estimate(
        groups.groupBy("root").agg(F.min("first").alias("leader"))
    )
    labels = ensure_size_estimate(
        lookup(groups, representatives, ["root"]).drop("first")
    )
    return lookup(hashed_docs, labels, ["fingerprint"], "left").select(
        "member",
        "fingerprint",
        coalesce("leader", "member").alias("leader"),
        col("root").isNotNull().alias("has_company"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts)
    delimited_words = pc.binary_join_element_wise(
        words.values.cast(pa.string()), "", " "
    )
    content, word_starts = flatten_bytes(delimited_words)
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_offsets = lengths_to_offsets(n_shingles)
    text_ids = offsets_to_segment_ids(shingle_offsets)
    first_word_idx = (
        np.arange(len(text_ids)) + (words.offsets - shingle_offsets)[text_ids]
    )
    ends = (
        word_starts[
            np.minimum(first_word_idx + shingle_words, words.offsets[text_ids + 1])
        ]
        - 1
    )

    buffer = content.tobytes()
    spans = zip(word_starts[first_word_idx].tolist(), ends.tolist())
    hashes = np.array(
        [xxh64_intdigest(buffer[a:b], _HASH_SEED) for a, b in spans], "<u8"
    )
    # Building a histogram per byte takes one eighth of the work of counting individual bits.
    bin_offsets = text_ids.astype(np.int64) * 256
    n_bins = len(texts) * 256
    hists = [
        np.bincount(bin_offsets + b, minlength=n_bins)
        for b in hashes[:, None].view("u1").T
    ]
    bit_counts = np.hstack(
        [hist.reshape(-1, 256).astype(float) @ _BITS_OF_BYTES for hist in hists]
    )
    majority_bits = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8")[:, 0])

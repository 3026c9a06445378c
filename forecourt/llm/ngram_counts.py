"""Distributed lookup of training-set n-gram counts for every token in a corpus.

The counts grow with the corpus, so they are never collected on one node. Documents are stored in
blocks. Each block sends its distinct n-grams and local counts to hash-partitioned shards, which
respond with the global totals. This pre-aggregation avoids skew: even a very frequent n-gram is
shuffled only once per block. N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)
from xxhash import xxh3_64_intdigest

from forecourt.functions.arrays import retain_freed_memory
from forecourt.llm.runs import (
    flatten_bytes,
    split_bytes,
    argsort_hashes,
    lengths_to_offsets,
    pack_counts,
    run_offsets,
    splitmix64,
    unpack_counts,
)
from forecourt.llm.stages import store
from forecourt.llm.texts import chunk_slices, sanitize_text, split_words

BLOCK_BYTES = 6 << 20

_TOKENS_PER_SHARD = 1 << 20
_SHARDS_PER_TASK = 4
# Text boundary sentinels. They cannot collide with words, which are non-empty and have no spaces.
_END, _START = b"", b" "


class TokenBlock(NamedTuple):
    """A block of consecutive documents, each stored in ``tokens`` as word hashes and an end token."""

    ids: pa.Array
    trains: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, padding with ``fill_value``."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def grams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        hashes = self.tokens
        for _ in range(1, order):
            hashes = (
                splitmix64(self.previous(hashes, xxh3_64_intdigest(_START)))
                + self.tokens
            )
        return hashes


class Grouping(NamedTuple):
    """A grouping by hash, given by a stable sort ``order`` and the group offsets in ``runs``."""

    order: np.ndarray
    runs: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "Grouping":
        order = argsort_hashes(hashes)
        return cls(order, run_offsets(hashes[order]))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` within each group."""
        return np.diff(lengths_to_offsets(values[self.order])[self.runs])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-group ``values`` to one value per element, in the original order."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = np.repeat(values, np.diff(self.runs))
        return result


# For each order from 1, a block's tokens grouped by n-gram and the training count for each token.
NgramCounts = Iterator[tuple[Grouping, np.ndarray]]


@dataclass(frozen=True)
class CountedCorpus:
    """Materialised blocks, their global n-gram counts (``answers``) and training-set totals."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    documents: int
    tokens: int
    vocabulary: int

    def per_block(
        self, func: Callable[[TokenBlock, NgramCounts], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its n-gram counts."""
        orders = range(1, self.order + 1)

        def iter_counts(block: TokenBlock, responses: pa.Table) -> NgramCounts:
            for order in orders:
                # Shards cover ascending hash ranges, so sorting by shard aligns totals with groups.
                counts = responses.filter(
                    responses["order"].to_numpy() == order
                ).sort_by("shard")
                groups = Grouping.of(block.grams(order))
                yield groups, groups.spread(
                    unpack_counts(counts["totals"].combine_chunks())
                )

        def process_block(packed_block: pa.Table, responses: pa.Table) -> pa.Table:
            block = _unpack_block(packed_block.to_batches()[0])
            return func(block, iter_counts(block, responses))

        cogrouped = self.blocks.groupBy("block").cogroup(self.answers.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)


def count_ngrams(
    docs: DataFrame, is_training: Column, order: int, block_bytes: int = BLOCK_BYTES
) -> CountedCorpus:
    """Count all n-grams up to ``order`` in the rows where ``is_training`` is true.

    Orders are processed sequentially, so only one order's hashes are on disk at a time.
    """
    blocks = store(_pack_documents(docs, is_training, block_bytes))
    sizes = blocks.select(inline(arrays_zip("trains", "lengths")))
    train_length = when(col("trains"), col("lengths"))
    n_docs, n_tokens, corpus_tokens = (
        total or 0
        for total in sizes.agg(
            count(train_length), F.sum(train_length), F.sum("lengths")
        ).head()
    )
    n_shards = max(
        math.ceil(corpus_tokens / _TOKENS_PER_SHARD), _default_parallelism(docs)
    )
    responses = [
        store(_lookup_global_counts(blocks, n, n_shards)) for n in range(1, order + 1)
    ]
    vocab_size = responses[0].agg(F.sum("distinct")).head()[0] or 0
    all_responses = reduce(DataFrame.union, responses).drop("distinct")
    return CountedCorpus(blocks, all_responses, order, n_docs, n_tokens, vocab_size)


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _pack_documents(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _pack_block(batch[rows])
                for rows in chunk_slices(batch["text"], block_bytes)
            )
        # Release Arrow's memory: later stages reuse these workers but allocate through NumPy.
        pa.default_memory_pool().release_unused()

    rows = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text(col("text")).alias("text"),
        coalesce(is_training, lit(False)).alias("trains"),
    )
    schema = (
        "ids array<bigint>, trains array<boolean>, lengths array<bigint>, "
        "vocabulary binary, words binary"
    )
    return rows.mapInArrow(pack_batches, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def _pack_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    def wrap_in_list(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    words = split_words(batch["text"])
    encoded = words.values.cast(pa.large_binary()).dictionary_encode()
    vocabulary = [_END, *encoded.dictionary.to_numpy(zero_copy_only=False)]
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
    token_ids = np.insert(encoded.indices.to_numpy() + 1, words.offsets[1:], 0)
    return pa.record_batch(
        {
            "ids": wrap_in_list(batch["doc_id"]),
            "trains": wrap_in_list(batch["trains"]),
            "lengths": wrap_in_list(np.diff(words.offsets) + 1),
            "vocabulary": pa.array([hashes.tobytes()]),
            "words": pack_counts(token_ids, np.array([0, len(token_ids)])),
        }
    )


def _unpack_block(row: pa.RecordBatch) -> TokenBlock:
    retain_freed_memory()
    hashes = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
    return TokenBlock(
        row["ids"].flatten(),
        row["trains"].flatten().to_numpy(zero_copy_only=False),
        lengths_to_offsets(row["lengths"].flatten().to_numpy()),
        hashes[unpack_counts(row["words"])],
    )


def _lookup_global_counts(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the global ``totals`` of each block's n-grams, with one row per block and shard."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_count_requests(batch.slice(i, 1), order, n_shards)
                for i in range(len(batch))
            )

    n_partitions = max(
        math.ceil(n_shards / _SHARDS_PER_TASK), _default_parallelism(blocks)
    )
    requests = blocks.mapInArrow(
        build_requests, "block bigint, shard int, hashes binary, counts binary"
    )
    by_shard = requests.repartitionById(n_partitions, "shard").groupBy("shard")
    schema = "block bigint, shard int, totals binary, distinct bigint"
    return by_shard.applyInArrow(_aggregate_shard_counts, schema).withColumn(
        "order", lit(order)
    )


def _build_count_requests(
    row: pa.RecordBatch, order: int, n_shards: int
) -> pa.RecordBatch:
    block = _unpack_block(row)
    ngrams = block.grams(order)
    groups = Grouping.of(ngrams)
    hashes = ngrams[groups.order[groups.runs[:-1]]]
    counts = groups.totals(np.repeat(block.trains, np.diff(block.offsets)))
    shard_ids = ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)
    shard_offsets = run_offsets(shard_ids)
    return pa.record_batch(
        {
            "block": pa.repeat(row["block"][0], len(shard_offsets) - 1),
            "shard": shard_ids[shard_offsets[:-1]],
            "hashes": split_bytes(hashes, shard_offsets),
            "counts": pack_counts(counts, shard_offsets),
        }
    )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    """Sum one shard's n-gram counts and return the totals for each request in ``questions``.

    ``distinct`` is the shard's number of distinct training n-grams in the first row, otherwise 0.
    """
    hash_bytes, offsets = flatten_bytes(questions["hashes"].combine_chunks())
    groups = Grouping.of(hash_bytes.view(np.uint64))
    totals = groups.totals(unpack_counts(questions["counts"].combine_chunks()))
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "totals": pack_counts(groups.spread(totals), offsets // 8),
            "distinct": np.count_nonzero(totals) * (np.arange(len(questions)) == 0),
        }
    )

"""Weighted mixing of sources into shuffled shards, using only Spark SQL.

Each source's documents are randomly ordered, repeated if needed to reach the target, and split into
blocks with equal word counts. A splitting tree allocates each shard a number of blocks from each
source. A permutation assigns disjoint blocks to the shards, which are then shuffled locally.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from forecourt.functions.draws import SEED
from forecourt.llm.splitting_tree import allocate_quotas
from forecourt.llm.stages import store
from forecourt.llm.texts import WORD_PATTERN
from forecourt.operators.joins import lookup, ensure_size_estimate
from forecourt.operators.ordering import ranked, running_totals

# A prime larger than any block count, so modular multiplication by it permutes the block indices.
_STRIDE = 2**61 - 1


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan, stored as materialised DataFrames that contain no document text.

    ``sizes`` has each input row's ``document`` key and ``size``. ``sources`` has the
    ``source_size`` and ``target`` for each ``origin``. ``placements`` has the ``shard``,
    ``position``, ``block`` and included fraction (``share``) of every copy of a ``document``. The
    ``document`` and ``origin`` join keys are structs, which makes joins on their fields null-safe.
    """

    sizes: DataFrame
    sources: DataFrame
    placements: DataFrame
    shards: int

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken``.

        The ``copies`` array lists each copy's ``shard``, sort ``position`` within that shard,
        source ``block`` and number of ``words``.
        """

        def with_word_count(copy: Column) -> Column:
            return copy.withField(
                "words", _fraction_to_words(copy["share"], col("size"))
            ).dropFields("share")

        placement = struct("shard", "position", "block", "share")
        by_doc = self.placements.groupBy("document").agg(
            collect_list(placement).alias("copies")
        )
        joined = self.sizes.join(by_doc, "document", "left").withColumn(
            "origin", _origin()
        )
        copies = transform(sort_array(coalesce("copies", array())), with_word_count)
        rows = lookup(joined, self.sources, ["origin"]).withColumn("copies", copies)
        total_words = aggregate(
            "copies.words", lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        report_cols = ["document.doc_id", "size", "source_size", "target"]
        return rows.select(*report_cols, total_words.alias("taken"), "copies")

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return one row of ``docs`` per planned copy, with one shuffled partition per shard.

        For partial copies, ``text`` is truncated to the planned number of words.
        """
        rows = docs.select(_document_key(), struct("*").alias("row"))
        sharded = lookup(rows, self.placements, ["document"]).repartitionById(
            self.shards, "shard"
        )
        words = regexp_extract_all(
            "row.text", lit(rf"[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
        )
        prefix = array_join(
            F.slice(words, 1, _fraction_to_words(col("share"), size(words))), ""
        )
        text = when(col("share") < 1, prefix).otherwise(col("row.text"))
        truncated = sharded.withColumn("row", col("row").withField("text", text))
        return truncated.sortWithinPartitions("position").select("row.*")


def plan_mix(
    docs: DataFrame,
    weigh: Callable[[DataFrame], DataFrame],
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1 << 12,
    shard_words: int = 1 << 22,
    min_shards: int = 8,
    seed: int = SEED,
    tolerance: float = 0.01,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs`` (``doc_id``, ``source``, ``text``).

    ``weigh`` adds a ``weight`` column to a DataFrame with one row per ``source``; null counts as a
    source. Each source is capped at ``max_epochs`` times its word count, and any shortfall is
    redistributed to the others by weight. Documents are included whole unless the source would miss
    its target by more than the fraction ``tolerance``, in which case its last copy is truncated to
    fit. A ``tolerance`` of 1 disables truncation.

    Null texts and texts without words are excluded. Word counting needs no per-word memory. Rows
    with the same id, source and text are sampled together, and empty input gives an empty plan. The
    plan is deterministic for the given rows and seed, regardless of row order or partitioning.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    sizes = store(docs.select(_document_key(), word_count.alias("size")))
    source_sizes = sizes.groupBy("document.source").agg(
        F.sum("size").alias("source_size")
    )
    targets = allocate_source_targets(store(weigh(source_sizes)), budget, max_epochs)
    sources = targets.select(
        struct("source").alias("origin"),
        xxhash64("source", col("source").isNull()).alias("stream"),
        "source_size",
        "target",
        ceil(F.round(col("target")) / block_words).alias("quota"),
    )
    n_blocks = sources.agg(F.sum("quota")).head()[0] or 0
    n_shards = max(math.ceil(n_blocks * block_words / shard_words), min_shards)
    block_shards = store(_assign_blocks_to_shards(sources, n_blocks, n_shards, seed))
    copies = _split_into_blocks(
        sizes, sources, max_epochs, block_words, tolerance, seed
    )
    position = xxhash64(lit(seed), "epoch", "document").alias("position")
    assigned_copies = lookup(copies, block_shards, ["stream", "block"])
    placements = assigned_copies.select("document", "shard", position, "block", "share")
    return MixPlan(sizes, sources, store(placements), n_shards)


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    ranked_sources = ranked(sources, [], [col("source").asc_nulls_last()])
    weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked_sources.select(
        *sources.columns, lit(list(weights))[weight_idx].alias("weight")
    )


def allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` word count to a materialised DataFrame of ``source_size`` and ``weight``.

    Sources with a null or non-positive weight get a target of 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_epochs
    level = 0.0
    n_capped = None
    while True:
        is_capped = cap <= weight * level
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = try_divide(remaining, F.sum(when(~is_capped, weight)))
        stats = sources.agg(
            count_if(is_capped).alias("n_full"), next_level.alias("level")
        ).head()
        if stats.n_full == n_capped or stats.level is None:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(stats.level, level)
        n_capped = stats.n_full


def _document_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("content")).alias(
        "document"
    )


def _origin() -> Column:
    return struct(col("document.source").alias("source"))


def _fraction_to_words(fraction: Column, word_count: Column) -> Column:
    return rint(fraction * word_count).cast("bigint")


def _split_into_blocks(
    sizes: DataFrame,
    sources: DataFrame,
    max_epochs: int,
    block_words: int,
    tolerance: float,
    seed: int,
) -> DataFrame:
    """Return each document copy with its included ``share`` and the block at its midpoint."""
    totals = (
        sizes.filter(col("size") > 0)
        .groupBy("document")
        .agg(F.sum("size").alias("words"))
    )
    sort_key = xxhash64(lit(seed), "document")
    keyed_docs = store(totals.withColumns({"origin": _origin(), "turn": sort_key}))
    offsets = running_totals(keyed_docs, ["origin"], ["turn", "document"], "words")
    rows = lookup(ensure_size_estimate(offsets), sources, ["origin"])
    copies = rows.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
    start = col("epoch") * col("source_size") + col("preceding")
    words = col("words")
    remaining = F.round(col("target")) - start
    is_truncated = least(remaining, words - remaining) > tolerance * F.round(
        col("target")
    )
    fraction = when(is_truncated, remaining / words).when(remaining > words / 2, 1.0)
    block = floor((start + words * col("share") / 2) / block_words).alias("block")
    selected = copies.withColumn("share", fraction).filter(col("share").isNotNull())
    return selected.select("document", "epoch", "stream", block, "share")


def _assign_blocks_to_shards(
    sources: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each ``block`` of each ``stream``."""
    quotas = sources.select("stream", "quota")
    allocations = lookup(
        store(allocate_quotas(quotas, n_blocks, n_shards, seed)), quotas, ["stream"]
    )
    slots = sequence(col("first"), col("first") + col("count") - 1)
    permuted_slot = col("slot").cast("decimal(18)") * _STRIDE + xxhash64(
        lit(seed), "stream"
    )
    block = pmod(permuted_slot, col("quota")).cast("bigint").alias("block")
    return allocations.withColumn("slot", explode(slots)).select(
        "stream", block, "shard"
    )

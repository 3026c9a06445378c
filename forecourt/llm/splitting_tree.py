"""Allocate exact block quotas to shards using a tree of multivariate hypergeometric draws.

Each node bisects its shard range and samples, without replacement, how many of each source's blocks
go to the left child. Shards end up evenly sized, with the same source mix as after a global
shuffle, and every quota is met exactly. Only counts are processed, using Spark expressions, and all
randomness is derived from hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from forecourt.functions.draws import uniform
from forecourt.llm.expressions import powers_of_two, let, running_sums
from forecourt.llm.stages import store

_LEVELS_PER_STAGE = 6
# Tail cutoff in standard deviations. Probabilities beyond it are negligible at double precision.
_TAIL = 10


def allocate_quotas(
    quotas: DataFrame, total_blocks: int, shards: int, seed: int
) -> DataFrame:
    """Assign each ``shard`` ``count`` slots of a ``stream``'s ``quota``, starting at ``first``.

    ``total_blocks`` is the sum of the quotas. Each tree node is one row, with 24 bytes per stream.
    """
    first = lit(0).cast("bigint").alias("first")
    slots = struct("stream", first, col("quota").alias("count"))
    root = quotas.filter(col("quota") > 0).agg(
        sort_array(collect_list(slots)).alias("claims")
    )
    nodes = root.select(lit(0).alias("shard"), lit(shards).alias("shards"), "claims")
    children = _split_node(total_blocks, shards, seed)
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = store(nodes).repartition(
                quotas.sparkSession.sparkContext.defaultParallelism
            )
        nodes = nodes.select(inline(children))
    return nodes.select("shard", inline("claims"))


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of ``successes`` in ``draws`` from a ``population``, seeded by ``key``.

    Uses the Gumbel-max trick: add Gumbel noise to each outcome's log probability and take the
    argmax. This needs only the ratios of consecutive probabilities.
    """
    mean = draws / greatest(population, lit(1)) * successes
    margin = _TAIL * (sqrt(mean) + 1)
    lower = greatest(lit(0), draws + successes - population, floor(mean - margin))
    upper = least(successes, draws, ceil(mean + margin))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("noisy"), outcome.alias("outcome"))

    def update_state(acc: Column, k: Column) -> Column:
        score = acc["log_weight"] - log(-log(uniform(key, k)))
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        best = greatest(acc["best"], make_candidate(score, k))
        return make_state(acc["log_weight"] + log(ratio), best)

    initial_state = make_state(lit(0.0), make_candidate(lit(float("-inf")), lower))
    return aggregate(sequence(lower, upper), initial_state, update_state)["best"][
        "outcome"
    ]


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """Sample the number of ``draws`` per category in ``counts`` by repeated bisection."""

    def make_range(low: Column, high: Column, drawn: Column) -> Column:
        return struct(low.alias("low"), high.alias("high"), drawn.alias("drawn"))

    def sample_from_prefix_sums(sums: Column) -> Column:
        def bisect(interval: Column) -> Column:
            low = interval["low"]
            high = interval["high"]
            drawn = interval["drawn"]
            mid = shiftright(low + high, 1)
            params = array(
                sums[high] - sums[low], sums[mid] - sums[low], xxhash64(key, mid)
            )
            halves = let(
                let(params, lambda p: hypergeometric(p[0], p[1], drawn, p[2])),
                lambda n: array(
                    make_range(low, mid, n), make_range(mid, high, drawn - n)
                ),
            )
            return when(high - low > 1, halves).otherwise(array(interval))

        size = F.size(sums) - 1
        initial_ranges = array(make_range(lit(0), size, draws.cast("bigint")))
        ranges = aggregate(
            powers_of_two(size),
            initial_ranges,
            lambda acc, _: flatten(transform(acc, bisect)),
        )
        return F.slice(ranges["drawn"], 1, size)

    padded_counts = concat(array(lit(0).cast("bigint")), counts)
    return let(let(padded_counts, running_sums), sample_from_prefix_sums)


def _split_node(total_blocks: int, total_shards: int, seed: int) -> Column:
    """Split a node (``shard``, ``shards``, ``claims``) into two children. Leaves are unchanged."""
    shard = col("shard")
    shards = col("shards")
    slots = col("claims")
    half = shiftright(shards, 1)
    per_shard, remainder = divmod(total_blocks, total_shards)
    draws = half.cast("bigint") * per_shard + greatest(
        least(half, remainder - shard), lit(0)
    )

    def make_slots(src: Column, first: Column, count: Column) -> Column:
        return struct(
            src["stream"].alias("stream"), first.alias("first"), count.alias("count")
        )

    def make_node(first_shard: Column, size: Column, node_slots: Column) -> Column:
        non_empty = F.filter(node_slots, lambda s: s["count"] > 0)
        return struct(
            first_shard.alias("shard"), size.alias("shards"), non_empty.alias("claims")
        )

    def make_children(drawn: Column) -> Column:
        left = zip_with(slots, drawn, lambda s, n: make_slots(s, s["first"], n))
        right = zip_with(
            slots, drawn, lambda s, n: make_slots(s, s["first"] + n, s["count"] - n)
        )
        nodes = array(
            make_node(shard, half, left), make_node(shard + half, shards - half, right)
        )
        return F.filter(nodes, lambda child: child["shards"] > 0)

    key = xxhash64(lit(seed), shard, shards)
    return let(multivariate_hypergeometric(slots["count"], draws, key), make_children)

"""Test source mixing: target allocation, sampling distributions and sharding."""

import math
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, repeat, spark_partition_id, when

from forecourt.llm import jobs, mixing, stages
from forecourt.llm.splitting_tree import (
    allocate_quotas,
    hypergeometric,
    multivariate_hypergeometric,
)
from forecourt.sources.storage import materialize
from forecourt.sources.tables import create_small_df
from tests.llm.corpus import assert_jvm_only, words
from tests.support import physical_plan, read_rows, to_sorted_tuples

WEIGHT_FN = partial(mixing.cycled_weights, weights=(5, 2, 1))


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        if not (
            over_cap := [
                name
                for name in uncapped_weights
                if uncapped_weights[name] * scale > 2 * sizes[name]
            ]
        ):
            return targets | {
                name: weight * scale for name, weight in uncapped_weights.items()
            }
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            del uncapped_weights[name]


def whole(value):
    return lit(value).cast("bigint")


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, trials = [3, 0, 5, 1, 4], 20_000
    sample_col = multivariate_hypergeometric(
        array(*map(whole, counts)), whole(6), col("id")
    )
    observed = {
        tuple(row[0]): row[1]
        for row in spark.range(trials).groupBy(sample_col).count().collect()
    }
    probs = {
        key: math.prod(map(math.comb, counts, key)) / math.comb(13, 6)
        for key in observed
    }
    assert all(sum(key) == 6 for key in observed) and sum(
        probs.values()
    ) == pytest.approx(1)
    chi_squared = sum(
        (observed[key] - trials * p) ** 2 / (trials * p) for key, p in probs.items()
    )
    assert chi_squared < 2 * len(probs)


def test_large_population_samples_have_expected_mean_and_std(spark):
    sample_col = hypergeometric(whole(10**7), whole(10**6), whole(4 * 10**6), col("id"))
    samples = np.array(spark.range(400).select(sample_col).collect())
    expected_std = math.sqrt(4e6 * 0.1 * 0.9 * 0.6)
    assert abs(samples.mean() - 4e5) < expected_std / 5
    assert samples.std() == pytest.approx(expected_std, rel=0.15)


def test_allocation_balances_shards_and_fills_quotas_with_disjoint_slots(spark):
    quotas = {10: 3000, 11: 0, 12: 1, 13: 777, 14: 1234}
    quotas_df = create_small_df(spark, quotas.items(), "stream bigint, quota bigint")
    slots, shard_sizes = defaultdict(list), Counter()
    for shard, stream, first_slot, count in allocate_quotas(
        quotas_df, 5012, shards=75, seed=1
    ).collect():
        slots[stream] += range(first_slot, first_slot + count)
        shard_sizes[shard] += count
    assert all(
        sorted(slots[stream]) == list(range(quota)) for stream, quota in quotas.items()
    )
    assert sorted(shard_sizes) == list(range(75)) and set(shard_sizes.values()) == {
        66,
        67,
    }


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir", "odd_corpus"])
def test_each_source_is_within_one_percent_of_target(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = read_rows(folder, "documents")
    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = Counter()
    sources = {(doc["doc_id"], len(words(doc["text"]))): doc["source"] for doc in docs}
    for doc in docs:
        sizes[doc["source"]] += len(words(doc["text"]))
    targets = reference_targets(sizes)
    truncations = Counter()
    for row in jobs.source_mix(spark, folder).collect():
        source = sources[row.doc_id, row.size]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        truncations[source] += row.taken not in (0, row.size, 2 * row.size)
        sampled_words[source], max_doc_size[source] = sampled_words[
            source
        ] + row.taken, max(max_doc_size[source], row.size)
    assert all(
        abs(sampled_words[name] - targets[name]) <= max_doc_size[name] / 2 + 1
        for name in sizes
    )
    assert all(
        abs(sampled_words[name] - targets[name]) <= targets[name] / 100 + 1
        for name in sizes
    )
    assert max(truncations.values()) <= 1


def test_redistributes_excess_budget_from_capped_sources(spark):
    rows = [
        ("a", 10, 5.0),
        ("b", 45, 2.0),
        ("c", 145, 1.0),
        ("d", 0, 1.0),
        ("e", 0, None),
    ]
    sources = create_small_df(
        spark, rows, "source string, source_size bigint, weight double"
    )

    def compute_targets(budget):
        return [
            row.target
            for row in sorted(
                mixing.allocate_source_targets(sources, budget, 2).collect()
            )
        ]

    assert compute_targets(1.5) == pytest.approx([20, 90, 190, 0, 0])
    assert compute_targets(0.08) == pytest.approx([10, 4, 2, 0, 0])
    assert compute_targets(3) == pytest.approx([20, 90, 290, 0, 0])


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(
    spark, request, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        stages,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    source = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 5).cast("string"))
    text = repeat(lit("word "), (col("id") % 17).cast("int"))
    docs = spark.range(6000).select("id", source, text).toDF("doc_id", "source", "text")
    plan_mix = partial(mixing.plan_mix, weigh=WEIGHT_FN, budget=1.5, block_words=32)
    mix = plan_mix(docs)
    mixed = mix.documents(docs).withColumn("shard", spark_partition_id()).toPandas()
    assert_jvm_only("".join([*plans, physical_plan(mix.report())]))

    mixed["size"] = mixed["doc_id"] % 17
    sampled_words = {
        row.doc_id: row.taken for row in mix.report().collect() if row.taken
    }
    assert mixed.groupby("doc_id")["size"].sum().to_dict() == sampled_words
    sizes = mixed.pivot_table("size", "shard", "source", "sum").to_numpy()
    assert sizes.sum(axis=1) == pytest.approx([sizes.sum() / 8] * 8, rel=0.05)
    assert (
        abs(sizes / sizes.sum(axis=1)[:, None] - sizes.sum(axis=0) / sizes.sum()).max()
        < 0.09
    )
    assert (mixed["source"] == mixed["source"].shift()).mean() < 0.3

    request.getfixturevalue("as_if_large")
    assert to_sorted_tuples(
        plan_mix(docs.repartition(5)).placements
    ) == to_sorted_tuples(mix.placements)


def test_report_matches_allocated_quotas_and_output_word_counts(
    spark, tiny_dir, as_if_large
):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    mix = mixing.plan_mix(docs, WEIGHT_FN, 1.5, block_words=4000, min_shards=3)
    sources = {row.origin.source: row for row in mix.sources.collect()}
    docs_by_id = {row.doc_id: row for row in docs.collect()}
    copies = sorted(
        (*copy, row.doc_id) for row in mix.report().collect() for copy in row.copies
    )
    streams = {doc_id: sources[row.source].stream for doc_id, row in docs_by_id.items()}
    sampled_blocks = {
        (shard, streams[doc_id], block) for shard, _, block, _, doc_id in copies
    }
    n_blocks = sum(row.quota for row in sources.values())
    allocations = allocate_quotas(mix.sources, n_blocks, 3, seed=42).collect()
    quotas = Counter(
        {(shard, stream): count for shard, stream, _, count in allocations}
    )
    # A source's last block may be too short to contain any document's midpoint.
    used = Counter(block[:2] for block in sampled_blocks)
    assert used <= quotas and (quotas - used).total() <= len(sources) < len(
        sampled_blocks
    )
    assert len({block[1:] for block in sampled_blocks}) == len(sampled_blocks)

    output_rows = mix.documents(docs).collect()
    assert [(len(words(row.text)), row.doc_id) for row in output_rows] == [
        copy[3:] for copy in copies
    ]
    assert all(docs_by_id[row.doc_id].text.startswith(row.text) for row in output_rows)

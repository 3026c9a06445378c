"""Scalability and skew handling, tested on small skewed tables."""

import hashlib
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    least,
    lit,
    log,
    percentile,
    row_number,
    sha2,
    spark_partition_id,
    stddev,
    when,
    xxhash64,
)

from forecourt.functions.student import two_sided_p_value
from forecourt.models.stored_network import StoredNetwork
from forecourt.operators import ordering, quantiles, significance, splits
from forecourt.operators.dictionary import WordLookup
from forecourt.operators.joins import BROADCAST_LIMIT_SETTING, fits_broadcast, lookup
from forecourt.operators.partitions import (
    SINGLE_TASK_LIMIT_SETTING,
    deduplicate_with_counts,
    explode_copies,
)
from forecourt.plans import descriptions, exploration, preparation
from forecourt.plans.pricing_sql import STORED_NETWORK_SCORING
from forecourt.sources.storage import materialize, get_input_bytes
from forecourt.sources.tables import read_table, create_small_df
from tests.support import (
    assert_same_rows,
    physical_plan,
    run_sql,
    to_sorted_tuples,
    write_table,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and a third are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    value = (xxhash64("id") % 5000).cast("double")
    return spark.range(0, 30_000, 1, 16).select(
        "id", key.alias("key"), value.alias("value")
    )


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("excess", "join"), [(2, "ShuffledHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_above_broadcast_limit_splits_hot_keys(
    spark, lopsided, as_if_large, configure, how, excess, join
):
    lookup_df = materialize(
        spark.range(0, 500, 2).select(col("id").alias("key"), lit("x"))
    )
    configure({BROADCAST_LIMIT_SETTING: str(get_input_bytes(lookup_df) // excess)})
    actual = lookup(lopsided, lookup_df, ["key"], how)
    assert_same_rows(actual, lopsided.join(lookup_df, "key", how))
    assert join in physical_plan(actual)
    hot_key_filter = "key IS NULL" if how == "left_anti" else "key = 0"
    hot_key_df = materialize(actual.withColumn("task", spark_partition_id())).filter(
        hot_key_filter
    )
    assert hot_key_df.select("task").distinct().count() > 1


def test_lookup_redistributes_hot_key_from_single_partition(spark, as_if_large):
    hot_key_df = spark.range(0, 20_000, 1, 1).select(lit(7).cast("bigint").alias("key"))
    lookup_df = materialize(spark.range(100).select(col("id").alias("key"), lit("x")))
    actual = lookup(hot_key_df, lookup_df, ["key"])
    assert actual.count() == 20_000
    assert largest_task_share(actual) < 0.2


def test_fits_broadcast_uses_row_count_for_highly_compressed_table(spark):
    df = materialize(spark.range(3_000_000).select(lit(0).alias("key")))
    assert get_input_bytes(df) < 1 << 20 and not fits_broadcast(df)


def test_broadcast_limit_applies_to_size_on_disk(lopsided, configure):
    df = materialize(lopsided.withColumn("note", sha2(col("id").cast("string"), 256)))
    configure({BROADCAST_LIMIT_SETTING: str(get_input_bytes(df))})
    assert fits_broadcast(df.select("key")) and not fits_broadcast(df.union(df))


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_distributed_ranking_matches_window_row_number(lopsided, as_if_large, groups):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(lit(0), *groups)
    expected = lopsided.select(
        "*",
        row_number().over(window.orderBy(*order_by)).cast("bigint").alias("rank"),
        count("*").over(window).alias("total"),
    )
    actual = ordering.ranked(lopsided, groups, order_by)
    assert_same_rows(actual, expected)
    assert len(actual.inputFiles()) == 8
    assert_same_rows(
        ordering.ranked(lopsided, groups, order_by, 9000),
        expected.filter("rank <= 9000"),
    )


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_ranking_uses_single_task_only_within_size_limit(lopsided, configure, groups):
    input_bytes = get_input_bytes(materialize(lopsided))

    def rank_with_size_limit(limit):
        configure({SINGLE_TASK_LIMIT_SETTING: str(limit)})
        return ordering.ranked(lopsided, groups, [desc("value"), "id"])

    single_task_df = rank_with_size_limit(input_bytes)
    distributed_df = rank_with_size_limit(input_bytes - 1)
    assert "Exchange" not in physical_plan(
        single_task_df
    ) and "Coalesce" not in physical_plan(distributed_df)
    assert_same_rows(single_task_df, distributed_df)


def test_quartiles_are_exact_when_group_spans_partitions(lopsided, as_if_large):
    quartile_exprs = [
        percentile("value", p).alias(name) for name, p in quantiles.QUARTILES.items()
    ]
    expected = lopsided.groupBy("key").agg(
        stddev("value").alias("stddev"), *quartile_exprs
    )
    actual = quantiles.describe(lopsided, ["key"], "value")
    assert_same_rows(actual.select(expected.columns), expected)


def test_explode_copies_distributes_duplicates_across_tasks(spark):
    df = spark.range(40_000).select(least("id", lit(5)).alias("key"))
    exploded_df = explode_copies(materialize(deduplicate_with_counts(df)))
    assert_same_rows(exploded_df.drop("copy"), df)
    assert exploded_df.distinct().count() == 40_000
    assert largest_task_share(exploded_df) <= 1.5 / min(
        spark.sparkContext.defaultParallelism, 20
    )


@pytest.mark.parametrize(
    ("unknown", "expected"),
    [("keep", ["A", "c", "A"]), ("drop", ["A", "A"]), ("null", ["A", None, None, "A"])],
)
def test_word_lookup_is_consistent_for_small_and_large_dictionaries(
    spark, either_size, unknown, expected
):
    dictionary_df = create_small_df(
        spark, [("a", "A"), ("b", None)], "word string, value string"
    )
    rows = [(1, list("abca")), (1, list("abca")), (2, [])]
    df = create_small_df(spark, rows, "id int, words array<string>")
    actual = WordLookup(dictionary_df).translate(df, col("words"), "words", unknown)
    assert to_sorted_tuples(actual.select("id", "words")) == [
        (1, expected),
        (1, expected),
        (2, []),
    ]


def test_word_lookup_uses_join_when_dictionary_has_too_many_rows(spark, monkeypatch):
    monkeypatch.setattr("forecourt.operators.joins._LEAST_ROW_BYTES", 20 << 20)
    dictionary_df = create_small_df(
        spark, [("a", "A"), ("b", "B")], "word string, value string"
    )
    df = create_small_df(spark, [(list("bac"),)], "words array<string>")
    actual = WordLookup(dictionary_df).translate(df, col("words"), "words", "keep")
    assert to_sorted_tuples(actual) == [
        (["B", "A", "c"],)
    ] and "Arrow" not in physical_plan(actual)


def test_join_based_scoring_of_oversized_network_matches_sql(
    spark, awkward_dir, either_size
):
    network = StoredNetwork(
        read_table(spark, awkward_dir, "model_weights"), max_cells=0
    )
    scored_df = network.transform(read_table(spark, awkward_dir, "test_listings"))
    assert_same_rows(scored_df, run_sql(STORED_NETWORK_SCORING, awkward_dir))


def test_min_p_values_with_pruning_match_exhaustive_search(spark):
    rng = random.Random(11)
    columns = {
        f"column_{index}": [
            [float(rng.randrange(12)) for _ in range(rng.choice([1, 1, 2, 2, 3, 6]))]
            for _ in range(60)
        ]
        for index in range(8)
    }

    def sum_of_squares(values):
        return float(np.var(values) * len(values))

    def t_test(a, b):
        dof = len(a) + len(b) - 2
        variance = (
            (sum_of_squares(a) + sum_of_squares(b)) / dof * (1 / len(a) + 1 / len(b))
        )
        return float(np.mean(a) - np.mean(b)) / variance**0.5, dof

    moments = [
        (
            name,
            str(index),
            len(values),
            len(values),
            float(np.mean(values)),
            sum_of_squares(values),
        )
        for name, categories in columns.items()
        for index, values in enumerate(categories)
    ]
    t_test_results = [
        (name, *t_test(a, b))
        for name, categories in columns.items()
        for a, b in combinations(categories, 2)
        if sum_of_squares(a) + sum_of_squares(b) > 0
    ]
    expected = (
        create_small_df(
            spark, t_test_results, "column_name string, t double, df bigint"
        )
        .groupBy("column_name")
        .agg(log(F.min(two_sided_p_value(col("t"), col("df")))).alias("least_p"))
    )
    schema = "column_name string, category string, n long, size long, mean double, squares double"
    # Each threshold is just above its column's minimum p-value, so most tile pairs are pruned.
    thresholds = {
        name: 1.01 * math.exp(min_log_p) for name, min_log_p in expected.collect()
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(significance, "_TILE", 3)
        actual = significance.min_p_values(
            create_small_df(spark, moments, schema), thresholds
        )
    assert_same_rows(actual.withColumn("least_p", log("least_p")), expected)


def test_all_pairs_are_pruned_when_variance_increases_with_mean(spark):
    moments_df = spark.range(20_000).select(
        lit("column").alias("column_name"),
        col("id").cast("string").alias("category"),
        lit(5).alias("size"),
        (1e6 + 10 * col("id")).alias("mean"),
        ((1e5 + col("id")) ** 2).alias("squares"),
    )
    assert significance.find_candidate_pairs(
        moments_df, {"column": 0.1 / 2e8}
    ).isEmpty()


def test_clean_corpus_is_unchanged_when_stopwords_exceed_inline_limit(
    spark, awkward_dir, monkeypatch
):
    jvm_df = descriptions.clean_corpus(spark, awkward_dir)
    assert "Python" not in physical_plan(jvm_df)
    monkeypatch.setattr("forecourt.operators.corpus._MAX_LISTED_WORDS", 1)
    assert_same_rows(descriptions.clean_corpus(spark, awkward_dir), jvm_df)


@pytest.mark.parametrize(
    "job",
    [
        preparation.clean_listings,
        preparation.label_encode,
        preparation.median_fill,
        preparation.scaler_statistics,
        exploration.correlation_matrix,
        exploration.log_histograms,
        exploration.price_box_outliers,
        exploration.unseen_categories,
    ],
)
def test_attribute_jobs_prune_description_column_and_avoid_python_udfs(
    spark, tiny_dir, configure, job
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    plan = physical_plan(job(spark, tiny_dir))
    assert "description" not in plan and "Python" not in plan and "Arrow" not in plan


def write_listing_part_files(data_dir, ids_by_part):
    """Write one file of labelled listings per list of IDs. Each file becomes an input split."""
    write_table(data_dir, "test_listings", [])
    for part, ids in enumerate(ids_by_part):
        listings = [
            {"sell_id": sell_id, "description": f"слово {sell_id}"} for sell_id in ids
        ]
        write_table(
            data_dir / f"train_listings.parquet/part={part}", "train_listings", listings
        )
    for table_name in ("stopwords", "lemmas"):
        write_table(data_dir, table_name, [])


@pytest.mark.parametrize(
    "job", [descriptions.lemmatize_descriptions, descriptions.description_sequences]
)
class TestRowWiseJobsOnLargeInputs:
    @pytest.fixture(autouse=True)
    def even_parts(self, spark, monkeypatch):
        monkeypatch.setattr(
            "forecourt.operators.partitions._UNPROBED_BYTES_PER_CORE", 0
        )
        n_cores = spark.sparkContext.defaultParallelism
        return [range(100 * part, 100 * part + 100) for part in range(n_cores)]

    def test_balanced_splits_are_not_shuffled(self, spark, tmp_path, even_parts, job):
        write_listing_part_files(tmp_path, even_parts)
        assert "Exchange" not in physical_plan(job(spark, tmp_path))

    def test_split_skewed_by_duplicates_is_rebalanced(
        self, spark, tmp_path, even_parts, job
    ):
        write_listing_part_files(tmp_path, [*even_parts[1:], [7] * 5000])
        assert largest_task_share(job(spark, tmp_path)) < 1.2 / len(even_parts)


def test_sample_is_complete_when_most_rows_are_duplicates(spark):
    df = spark.range(100_000).select(least("id", lit(20)).alias("sell_id"))
    hash_ordered_ids = sorted(
        range(21), key=lambda key: hashlib.md5(b"42:%d" % key).hexdigest()
    )
    sampled_rows = splits.sample_rows(df, 3).orderBy("draw").collect()
    assert [row["sell_id"] for row in sampled_rows] == hash_ordered_ids[:3]


def test_extreme_listings_pushes_filters_down_to_scan(spark, tiny_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    plan = physical_plan(exploration.extreme_listings(spark, tiny_dir))
    assert plan.count("PushedFilters: [Or(EqualTo(mileage") == 2

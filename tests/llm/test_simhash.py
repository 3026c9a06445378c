"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from forecourt.llm import jobs, vantage_tree
from forecourt.llm.components import connected_components
from forecourt.llm.simhash import drop_near_duplicates, fingerprint, hamming_links
from forecourt.sources.storage import materialize
from forecourt.sources.tables import create_small_df
from tests.llm.corpus import documents, generate_text, words
from tests.support import read_rows, to_sorted_tuples


def plain_fingerprint(text):
    tokens = words(text)
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(num_nodes, edges):
    labels, (left, right) = np.arange(num_nodes), np.array(edges)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
    return labels


def brute_force_near_pairs(fingerprints, max_distance):
    return np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "a b c",
        "A  b\tc\r\nd",
        "a b c d e",
        "É é x",
        generate_text(0, 900),
    ]
    actual = (
        documents(spark, texts).select("doc_id", fingerprint(col("text"))).collect()
    )
    assert [value % 2**64 for _, value in sorted(actual)] == list(
        map(plain_fingerprint, texts)
    )


def test_simhash_groups_match_brute_force(spark, small_dir):
    docs = sorted(read_rows(small_dir, "documents"), key=lambda row: row["doc_id"])
    fingerprints = np.array([plain_fingerprint(row["text"]) for row in docs], np.uint64)
    labels = reference_connected_components(
        len(docs), brute_force_near_pairs(fingerprints, 4)
    )
    ids = np.array([doc["doc_id"] for doc in docs])
    expected = list(zip(ids, (f"{value:016x}" for value in fingerprints), ids[labels]))
    assert sorted(jobs.simhash_groups(spark, small_dir).collect()) == expected
    assert len(set(labels)) < len(set(fingerprints)) < len(docs)


@pytest.mark.parametrize("distance", [3, 4])
def test_hamming_links_preserve_connectivity_across_shards(spark, distance):
    rng = random.Random(distance)

    def flip_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    values = [rng.getrandbits(64) for _ in range(1500)]
    values += [flip_bits(value, distance + i % 2) for i, value in enumerate(values)]
    values += [
        flip_bits(values[0], rng.randrange(9), bit_width=20) for _ in range(1500)
    ]
    fingerprints = np.unique(np.array(values, np.uint64))
    points_df = create_small_df(
        spark, zip(fingerprints.view(np.int64).tolist()), "fingerprint bigint"
    )
    edges = hamming_links(materialize(points_df), distance, shard_points=400).toArrow()
    endpoints = [
        np.searchsorted(fingerprints, column.to_numpy().view(np.uint64))
        for column in edges.columns
    ]
    expected = reference_connected_components(
        len(fingerprints), brute_force_near_pairs(fingerprints, distance)
    )
    assert (
        reference_connected_components(len(fingerprints), endpoints) == expected
    ).all()
    assert len(edges) < 10 * len(fingerprints)


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 1 << 16, np.uint64)
    comparisons = 0
    for band in vantage_tree.build_bit_bands(4):
        tree, _ = vantage_tree.grow(points, band, 4, leaf_points=128)
        leaves = vantage_tree.route_to_leaves(tree, points, points[:0])
        comparisons += sum(
            len(members) * (len(members) / 2 + len(replicas))
            for _, members, replicas in leaves
        )
    assert comparisons < 0.06 * len(points) ** 2 / 2


def test_connected_components_handles_long_paths_and_large_stars(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 400))]
    edges += [(7, 7), (None, 5), (-1, -2), (-2, -1)]
    actual = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).collect()
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
    assert sorted(actual) == sorted((expected | {-1: -2}).items())


@pytest.mark.usefixtures("either_size")
def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 3000)
    second_text = generate_text(2)
    third_text = generate_text(3)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text.upper()),
        (3, third_text),
        (None, generate_text(4)),
    ]
    rows += [(7, second_text)] * 3 + [(9, None), (8, " ")]
    docs = create_small_df(spark, rows, "doc_id bigint, text string").withColumn(
        "row", lit("extra")
    )
    expected = [
        (3, f"{long_text} more"),
        (3, third_text),
        (7, second_text),
        (8, " "),
        (None, generate_text(4)),
    ]
    assert sorted(to_sorted_tuples(drop_near_duplicates(docs)), key=repr) == sorted(
        ((*row, "extra") for row in expected), key=repr
    )

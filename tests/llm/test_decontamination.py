"""Test winnowing-based decontamination against a brute-force sliding-window reference."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, size

from forecourt.llm import decontamination, jobs
from forecourt.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
)
from forecourt.llm.jobs_sql import BENCHMARK_OVERLAP
from forecourt.llm.terms import term_keys
from tests.llm.corpus import assert_jvm_only, documents, items, generate_text, terms
from tests.support import assert_same_rows, physical_plan, run_sql


def reference_contamination(text, benchmark, span):
    words = terms(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(map(terms, benchmark)):
        length = min(len(item), span)
        windows = {
            tuple(item[i : i + length]) for i in range(len(item) - length + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + length]) in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(hit_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return (
        len(words),
        len(hit_positions),
        [(run[0][1], run[-1][1] + 1) for run in runs],
        sorted(matched_ids),
    )


def test_overlap_matches_sql_on_sample_tables(spark, small_dir):
    actual = jobs.benchmark_overlap(spark, small_dir).toArrow()
    assert_same_rows(actual, run_sql(BENCHMARK_OVERLAP, small_dir))
    assert 0 < sum(actual["contaminated"].to_pylist()) < len(actual) / 5


def test_overlap_matches_sql_on_edge_cases(spark, odd_corpus, either_size):
    actual = jobs.benchmark_overlap(spark, odd_corpus)
    assert_same_rows(actual, run_sql(BENCHMARK_OVERLAP, odd_corpus))


@pytest.mark.parametrize(
    ("scheme", "lengths"),
    [
        (Winnowing(), [10, 11, 30, 60]),
        (Winnowing(), range(4, 13)),
        (Winnowing(13, 3), [7, 12, 13, 200]),
        (Winnowing(3, 5), [0, 1, 2, 3, 4]),
    ],
)
def test_finds_all_shared_spans_with_frequent_hash_ties(spark, scheme, lengths):
    rng = random.Random(scheme.span)
    benchmark = [" ".join(rng.choices("ab" if n > 3 else "bcd", k=n)) for n in lengths]
    texts = [" ".join(rng.choices("aAb" * 9 + "cd", k=n)) for n in range(120)]
    texts += ["a " * 50, *benchmark]
    rows = find_contamination(
        documents(spark, texts), items(spark, benchmark), scheme
    ).collect()
    expected = [
        (n, *reference_contamination(text, benchmark, scheme.span))
        for n, text in enumerate(texts)
    ]
    assert sorted(rows) == expected


def test_drops_ten_word_but_not_nine_word_overlaps_at_every_offset(spark):
    words = [f"w{n}" for n in range(40)]
    excerpts = [
        words[start : start + length] for length in (10, 9) for start in range(31)
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(n, n)} {', '.join(excerpt)}"
            for n, excerpt in enumerate(excerpts)
        ],
    )
    clean_df = drop_contaminated(
        docs.withColumn("row", lit(1)), items(spark, [" ".join(words)])
    )
    assert clean_df.columns == ["doc_id", "text", "row"]
    assert sorted(row["doc_id"] for row in clean_df.collect()) == list(range(31, 62))


def test_fingerprint_density_is_two_sevenths(spark):
    words_df = documents(spark, [generate_text(1, 20_000)]).select(
        term_keys(col("text")).alias("words")
    )
    sizes_df = words_df.select(
        size(Winnowing().fingerprints(col("words"))), size("words")
    )
    n_fingerprints, n_words = sizes_df.head()
    assert n_fingerprints / n_words == pytest.approx(2 / 7, rel=0.03)


def test_term_keys_collide_only_for_ascii_case_pairs(spark):
    characters = [chr(code) for code in range(0x11000) if not 0xD800 <= code < 0xE000]
    text = " ".join(characters)
    (keys,) = documents(spark, [text]).select(term_keys(col("text"))).head()
    assert (
        len(set(keys))
        == len(set(zip(keys, terms(text), strict=True)))
        == len(keys) - 26
    )


def test_runs_in_jvm_without_shuffling_text(spark, tiny_dir, monkeypatch):
    plans, original_store = [], decontamination.store

    def record_plan_and_store(df):
        plans.append(physical_plan(df))
        return original_store(df)

    monkeypatch.setattr(decontamination, "store", record_plan_and_store)
    final_plan = physical_plan(jobs.benchmark_overlap(spark, tiny_dir))
    assert_jvm_only("".join([*plans, final_plan]))
    assert plans[-1].count("Exchange hash") == 1 and "Exchange hash" not in final_plan

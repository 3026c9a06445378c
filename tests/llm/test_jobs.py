"""Test behaviour shared by all corpus jobs: handling edge-case and empty tables."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import jobs, runs
from tests.support import physical_plan, read_rows

PER_DOCUMENT_JOBS = [
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.piece_ids,
    jobs.secret_findings,
    jobs.simhash_groups,
    jobs.source_mix,
    jobs.languages,
    jobs.benchmark_overlap,
]
OTHER_JOBS = [
    jobs.exact_neighbours,
    jobs.approximate_neighbours,
    jobs.page_texts,
    jobs.importance_sample,
    jobs.lexical_matches,
]


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS)
def test_returns_one_complete_row_per_edge_case_document(
    spark, odd_corpus, as_if_large, job
):
    result_df = job(spark, odd_corpus)
    assert "CartesianProduct" not in physical_plan(result_df)
    actual = result_df.toArrow()
    input_rows = read_rows(odd_corpus, "documents")
    assert Counter(actual["doc_id"].to_pylist()) == Counter(
        row["doc_id"] for row in input_rows
    )
    non_null_columns = set(actual.column_names) - {"doc_id", "component_id"}
    assert all(actual[name].null_count == 0 for name in non_null_columns)
    assert "score" not in non_null_columns or np.isfinite(actual["score"]).all()


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS + OTHER_JOBS)
def test_returns_no_rows_for_empty_tables(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@given(st.lists(st.integers(0, 2**63 - 1)), st.integers(0, 100))
def test_packed_counts_round_trip_from_any_split(counts, split_index):
    split_index = min(split_index, len(counts))
    packed = runs.pack_counts(
        np.array(counts, np.int64), np.array([0, split_index, len(counts)])
    )
    assert runs.unpack_counts(packed).tolist() == counts
    assert runs.unpack_counts(packed[1:]).tolist() == counts[split_index:]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_argsort_hashes_matches_stable_sort(values):
    expected = sorted(range(len(values)), key=values.__getitem__)
    assert runs.argsort_hashes(np.array(values, np.uint64)).tolist() == expected

"""Test matrix-based BM25 scoring against SQL joins and exact integer arithmetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import impact_tiles, jobs
from forecourt.llm.jobs_sql import LEXICAL_MATCHES
from forecourt.llm.lexical_search import search_documents
from forecourt.sources.storage import load_table
from tests.llm.corpus import documents, items
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


def test_ranks_match_sql_on_sample_tables(spark, medium_dir):
    assert_same_rows(
        jobs.lexical_matches(spark, medium_dir), run_sql(LEXICAL_MATCHES, medium_dir)
    )


def test_ranks_match_sql_on_edge_cases(spark, odd_corpus, either_size):
    assert_same_rows(
        jobs.lexical_matches(spark, odd_corpus), run_sql(LEXICAL_MATCHES, odd_corpus)
    )


def test_ranks_match_sql_with_small_tiles_and_multiple_scans(spark, tiny_dir):
    docs, queries = (
        load_table(spark, tiny_dir, name) for name in ("documents", "benchmark")
    )
    actual = search_documents(
        docs.repartition(5), queries, tile_size=7, bytes_per_scan=5000
    )
    assert_same_rows(actual, run_sql(LEXICAL_MATCHES, tiny_dir))


def test_scores_match_hand_computed_values(spark):
    docs = documents(spark, ["Red car, red door", "blue car", "?", None])
    # With 2 documents and 6 terms in total, the length norms are m = 10 + 120 and m = 10 + 60.
    red_score = 693 * (2 * 10**9 // 3040)
    car_score = 182 * (10**9 // 2040)
    assert to_sorted_tuples(
        search_documents(docs, items(spark, ["RED red car", "green"]))
    ) == [
        (0, 1, 0, red_score + car_score),
        (0, 2, 1, 182 * (10**9 // 1560)),
    ]


def test_breaks_ties_across_tiles_by_lowest_doc_id(spark):
    docs = documents(
        spark, ["other words" if n % 3 else "the same text" for n in range(300)]
    )
    actual = search_documents(docs, items(spark, ["same"]), k=4, tile_size=16).orderBy(
        "rank"
    )
    assert [row["doc_id"] for row in actual.collect()] == [0, 3, 6, 9]


@pytest.mark.parametrize(
    ("texts", "asked"), [([], ["word"]), (["word"], []), (["a"], ["b"])]
)
def test_returns_no_rows_without_shared_terms(spark, texts, asked):
    assert (
        search_documents(documents(spark, texts), items(spark, asked)).collect() == []
    )


def test_scores_are_exact_beyond_double_precision():
    terms = np.arange(5000)
    weights = 10**8 + 2 * terms + 1
    impacts = 999_999 - 2 * terms
    tile = impact_tiles.document_tile([(7, 5000, terms, np.ones_like(terms))])
    ((actual,),) = impact_tiles.score_tile(
        impact_tiles.build_item_block({0: {*terms}}, weights), tile, impacts
    )
    expected = sum(int(w) * int(i) for w, i in zip(weights, impacts))
    assert int(actual) == expected > 2**53


def test_length_norms_do_not_overflow_on_large_corpus():
    tile = impact_tiles.document_tile([(1, 10**8, [0], [1])])
    impacts = impact_tiles.compute_impacts(tile, 10**11, 10**17, impact_tiles.Bm25())
    assert impacts.tolist() == [10**9 // (1000 + 8 * 9010)]


@given(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 6))
def test_top_k_cells_matches_stable_sort(scores, k):
    top_columns = sorted(range(len(scores)), key=lambda column: -scores[column])[:k]
    _, columns = impact_tiles.top_k_cells(np.array([scores]), k)
    assert columns.tolist() == sorted(
        column for column in top_columns if scores[column]
    )

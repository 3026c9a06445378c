"""Tests for the correctness and per-task overhead of word lookups."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from forecourt.operators import dictionary
from forecourt.operators.dictionary import WordLookup
from forecourt.operators.joins import BROADCAST_LIMIT_SETTING, lookup
from forecourt.sources.storage import materialize
from forecourt.sources.tables import create_small_df


def test_task_does_not_allocate_python_object_per_dictionary_entry(spark):
    entries_df = materialize(
        spark.range(100_000).selectExpr("concat('w', id) AS word", "id AS value")
    )
    df = entries_df.selectExpr("array(word) AS words")
    _, lookup_batch = WordLookup(entries_df).for_task(df, "words", "values")
    # Warm up: each process loads the broadcast once, during its first task.
    list(lookup_batch([pa.array([["w1"]])]))
    tracemalloc.start()
    (values,) = lookup_batch([pa.array([["w7", "unheard", None, "w99999"], []])])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert values.to_pylist() == [[7, 99_999], []] and peak_bytes < 100_000


def test_lookup_resolves_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        dictionary, "_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    index = dictionary._build_hash_index(
        pa.table({"word": ["a", None, "b", "c"], "value": [1, 2, 3, 4]})
    )
    values = dictionary._lookup_words(
        pa.array([["c", "d", "a", None, "b"]]), index, "null"
    )
    assert values.to_pylist() == [[4, None, 1, None, 3]]


def test_joins_only_rare_words_when_dictionary_exceeds_broadcast_limit(
    spark, configure, monkeypatch
):
    configure({BROADCAST_LIMIT_SETTING: "70"})
    join_inputs = []
    entries = [("a", 1, 900), ("b", 2, 40), ("c", 3, 2), ("d", 4, 1)]
    monkeypatch.setattr(
        dictionary, "lookup", lambda *args: join_inputs.append(args[0]) or lookup(*args)
    )
    entries_df = create_small_df(spark, entries, "word string, value int, n int")
    texts = ["A, b a", "d a c x", "d a c x", "c", "", None]
    df = create_small_df(spark, enumerate(texts), "id int, text string")
    df, lookup_batch = WordLookup(entries_df, col("n")).for_task(df, "text", "values")
    (values,) = lookup_batch([df.toArrow().sort_by("id")["values"].combine_chunks()])
    assert list(map(set, values.to_pylist())) == [
        {1, 2},
        {1, 3, 4},
        {1, 3, 4},
        {3},
        set(),
        set(),
    ]
    assert sorted(row["word"] for row in join_inputs[0].collect()) == [
        "c",
        "c",
        "d",
        "x",
    ]

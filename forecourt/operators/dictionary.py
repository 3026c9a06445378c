"""Map the words of a text through a lookup table, preserving order and duplicates."""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType

from forecourt.functions.text import TOKEN_DELIMITERS, lowercase_text, tokenize
from forecourt.operators.joins import fits_broadcast, lookup, select_broadcast_subset
from forecourt.sources.storage import materialize

UnknownWordPolicy = Literal["keep", "drop", "null"]
BatchLookupFn = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]

_MARKS_TO_SPACES = bytes.maketrans(
    TOKEN_DELIMITERS.encode(), b" " * len(TOKEN_DELIMITERS)
)


class WordLookup:
    """A lookup table from ``word`` to ``value``, with one row per word.

    A table within the broadcast limit is broadcast, so lookups need no shuffle. They use an Arrow
    UDF because Spark map lookups are linear scans. A larger table is joined to the words of each
    distinct text. If ``uses`` provides word frequencies, :meth:`for_task` still broadcasts the most
    frequent words and joins only the rest.
    """

    def __init__(self, entries_df: DataFrame, uses: Column | None = None):
        source_df = entries_df
        entries_df = entries_df.select("word", "value")
        self._result_type = ArrayType(entries_df.schema["value"].dataType)
        self._shared = None
        self._entries = entries_df.withColumn("known", lit(True))
        self._common = None
        broadcast = entries_df.sparkSession.sparkContext.broadcast
        if fits_broadcast(entries_df):
            self._shared = broadcast(_build_hash_index(entries_df.toArrow()))
        elif uses is not None:
            common_df = select_broadcast_subset(
                source_df, uses, octet_length(concat_ws("", "word", "value"))
            )
            self._common = broadcast(
                _build_hash_index(common_df.select("word", "value").toArrow())
            )

    def translate(
        self, df: DataFrame, words: Column, output_col: str, unknown: UnknownWordPolicy
    ) -> DataFrame:
        """Add ``output_col``, an array of the values looked up for the non-null array ``words``.

        ``unknown`` controls whether out-of-vocabulary words are kept, dropped or mapped to null.
        With "keep" and "drop", words whose value is null are dropped. With "null", the output stays
        aligned with ``words``.
        """
        if self._shared is None:
            return self._by_join(df, words, output_col, unknown)
        translate_udf = arrow_udf(self._translation(unknown), self._result_type)
        return df.withColumn(output_col, translate_udf(words))

    def for_task(
        self, df: DataFrame, column: str, output_col: str
    ) -> tuple[DataFrame, BatchLookupFn]:
        """Return ``df`` with ``output_col``, and a function mapping it to the known words' values.

        Use this when a task processes the values further in Python. With :meth:`translate`, it
        would need a second Python worker, which then stays on the executor and holds its memory.
        ``column`` may contain word arrays or raw text, which Spark transfers to Python much faster.
        The order of a row's values is not guaranteed, and repeated words may be deduplicated.
        """
        source = col(column)
        is_tokenized = isinstance(df.schema[column].dataType, ArrayType)
        lookup_input, words = (
            (source, source)
            if is_tokenized
            else (lowercase_text(source), tokenize(source))
        )
        if self._shared is not None:
            return df.withColumn(output_col, lookup_input), self._translation("drop")
        if self._common is None:
            return self._by_join(df, words, output_col, "drop"), iter
        digest = unhex(sha2(to_json(source) if is_tokenized else source, 256))
        return self._in_two_parts(
            df.withColumn("_text", digest), lookup_input, output_col
        )

    def _in_two_parts(
        self, keyed_df: DataFrame, lookup_input: Column, output_col: str
    ) -> tuple[DataFrame, BatchLookupFn]:
        """Implement :meth:`for_task` with common words broadcast and rare ones joined per ``_text``."""
        common_index = self._common

        @arrow_udf("array<string>")
        def extract_rare_words(texts: pa.Array) -> pa.Array:
            word_lists = _words(texts)
            is_rare = _places(word_lists.flatten(), common_index.value).is_null()
            row_indices = word_lists.value_parent_indices().filter(is_rare).to_numpy()
            return _group_values_by_row(
                word_lists.flatten().filter(is_rare), row_indices, len(word_lists)
            )

        def lookup_and_merge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts, rare_values in (batch.flatten() for batch in batches):
                parts = (
                    _lookup_words(_words(texts), common_index.value, "drop"),
                    rare_values,
                )
                values = pa.concat_arrays([part.flatten() for part in parts])
                row_indices = np.concatenate(
                    [part.value_parent_indices() for part in parts]
                )
                yield _group_values_by_row(values, row_indices, len(texts))

        rare_words_df = keyed_df.select(
            "_text", explode(extract_rare_words(lookup_input)).alias("word")
        )
        matched_df = lookup(
            materialize(rare_words_df.distinct()), self._entries, ["word"]
        )
        rare_values_df = materialize(
            matched_df.groupBy("_text").agg(collect_list("value").alias("_rare"))
        )
        payload = struct(lookup_input.alias("given"), "_rare")
        joined_df = lookup(keyed_df, rare_values_df, ["_text"], "left").withColumn(
            output_col, payload
        )
        return joined_df.drop("_text", "_rare"), lookup_and_merge

    def _translation(self, unknown: UnknownWordPolicy) -> BatchLookupFn:
        broadcast_index = self._shared

        def translate_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _lookup_words(_words(texts), broadcast_index.value, unknown)
                for texts in batches
            )

        return translate_words

    def _by_join(
        self, df: DataFrame, words: Column, output_col: str, unknown: UnknownWordPolicy
    ) -> DataFrame:
        keyed_df = df.withColumn("_text", unhex(sha2(to_json(words), 256)))
        distinct_texts_df = materialize(
            keyed_df.select("_text", words.alias("words")).dropDuplicates(["_text"])
        )
        exploded_df = distinct_texts_df.select(
            "_text", posexplode("words").alias("place", "word")
        )
        value = col("value")
        if unknown == "keep":
            value = when(col("known"), value).otherwise(col("word"))
        ordered_values = sort_array(
            collect_list(struct("place", value.alias("value")))
        )["value"]
        # Texts are deduplicated, so each group holds one text's words however many rows share it.
        translated_df = materialize(
            lookup(exploded_df, self._entries, ["word"], "left")
            .groupBy("_text")
            .agg(
                (
                    ordered_values
                    if unknown == "null"
                    else array_compact(ordered_values)
                ).alias("_values")
            )
        )
        values = coalesce("_values", array().cast(self._result_type))
        joined_df = lookup(keyed_df, translated_df, ["_text"], "left")
        return joined_df.withColumn(output_col, values).drop("_text", "_values")


def _group_values_by_row(
    values: pa.Array, row_indices: np.ndarray, count: int
) -> pa.Array:
    """Group ``values`` by row index into a list array with ``count`` rows."""
    offsets = np.append(0, np.bincount(row_indices, minlength=count).cumsum()).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(row_indices, stable=True))
    )


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def _build_hash_index(entries: pa.Table) -> pa.RecordBatch:
    """Build an Arrow index sorted by word ``hash``, so tasks avoid a Python object per word."""
    valid_entries = entries.filter(entries["word"].is_valid())
    index = valid_entries.append_column(
        "hash", [_hashes(valid_entries["word"])]
    ).sort_by("hash")
    return pa.record_batch(
        {name: index[name].combine_chunks() for name in index.column_names}
    )


def _places(words: pa.Array, index: pa.RecordBatch) -> pa.Array:
    """Return each word's position in ``index``, or null if it is absent.

    Hash collisions are resolved by comparing the full strings.
    """
    encoded = words.dictionary_encode()
    index_hashes = index["hash"].to_numpy()
    query_hashes = _hashes(encoded.dictionary)
    positions = np.searchsorted(index_hashes, query_hashes)
    pending = np.arange(len(query_hashes))
    is_found = np.zeros(len(query_hashes), bool)
    while len(pending := pending[positions[pending] < len(index_hashes)]):
        pending = pending[index_hashes[positions[pending]] == query_hashes[pending]]
        candidates = index["word"].take(positions[pending])
        is_found[pending] = pc.equal(candidates, encoded.dictionary.take(pending))
        pending = pending[~is_found[pending]]
        positions[pending] += 1
    return pa.array(positions, mask=~is_found).take(encoded.indices)


def _words(texts: pa.Array) -> pa.Array:
    """Split strings on delimiters into non-empty tokens. List arrays are returned unchanged."""
    if pa.types.is_list(texts.type):
        return texts
    # The delimiters are ASCII, so their bytes never occur inside a multi-byte UTF-8 character.
    validity, offsets, data = texts.buffers()
    normalized_data = pa.py_buffer(data.to_pybytes().translate(_MARKS_TO_SPACES))
    buffers = [validity, offsets, normalized_data]
    normalized_texts = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    tokens = pc.split_pattern(normalized_texts, " ")
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    list_offsets = np.append(0, np.cumsum(is_non_empty))[tokens.offsets.to_numpy()]
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), tokens.values.filter(is_non_empty)
    )


def _lookup_words(
    texts: pa.Array, index: pa.RecordBatch, unknown: UnknownWordPolicy
) -> pa.Array:
    words = texts.flatten()
    positions = _places(words, index)
    values = index["value"].take(positions)
    if unknown == "keep":
        values = pc.if_else(positions.is_valid(), values, words)
    offsets = np.append(0, np.cumsum(texts.value_lengths().to_numpy()))
    if unknown != "null":
        is_valid = values.is_valid().to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.cumsum(is_valid))[offsets]
        values = values.drop_null()
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

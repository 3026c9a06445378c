"""Apply vectorized functions to a text column in chunks of bounded size."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from forecourt.functions.arrays import retain_freed_memory
from forecourt.llm.runs import flatten_bytes, lengths_to_offsets

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 20


class Words(NamedTuple):
    """The flattened words of a batch of texts, with each text's start offset."""

    values: pa.Array
    offsets: np.ndarray


def sanitize_text(text: Column) -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes``. Texts are never split, so a slice may be larger."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes)), len(texts)
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of texts cleaned by :func:`sanitize_text`."""

    @arrow_udf(return_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        retain_freed_memory()
        for texts in batches:
            yield from (func(texts[chunk]) for chunk in chunk_slices(texts))

    return map_chunks(sanitize_text(text))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of ``texts`` and each text's start offset."""
    content, _ = flatten_bytes(texts)
    points = np.frombuffer(str(content, "utf-8").encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def map_characters(points: np.ndarray, convert: Callable[[str], int]) -> np.ndarray:
    """Convert every code point, calling ``convert`` once per distinct value."""
    distinct_points = np.flatnonzero(np.bincount(points))
    lookup_table = np.zeros(distinct_points.max(initial=0) + 1, np.uint32)
    lookup_table[distinct_points] = [convert(chr(point)) for point in distinct_points]
    return lookup_table[points]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words matching :data:`WORD_PATTERN`, with A-Z lowercased."""
    return drop_empty_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def drop_empty_words(word_lists: pa.Array) -> Words:
    """Flatten an array of string lists, dropping empty strings."""
    values = word_lists.flatten()
    mask = pc.binary_length(values).to_numpy() > 0
    offsets = lengths_to_offsets(mask)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return Words(values if mask.all() else values.filter(mask), offsets)

"""Tokenize text into terms (runs of letters and digits) to match documents to benchmark items.

All non-alphanumeric ASCII characters are separators, and only A-Z are lowercased.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    decode,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    zeroifnull,
)

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()
# Java regexes use a lookup table for individually listed characters but test ranges sequentially.
_ESCAPED_SEPARATORS = "".join(rf"\x{code:02x}" for code in _SEPARATORS)


def split_terms(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield each text's terms as UTF-8 bytes. Null text yields an empty list."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").translate(_NORMALIZATION_TABLE).split()


def term_keys(text: Column) -> Column:
    """Return a string key per term, equal if and only if the terms are. Null text has no keys.

    In Spark, ``translate`` on A-Z is 20 times slower than ``lower``, but ``lower`` also changes
    non-ASCII letters. The UTF-8 bytes are therefore decoded as Latin-1 first. Lowercasing then
    conflates only the lead bytes of characters with different encoded lengths, so keys stay unique.
    """
    lowercased = lower(decode(coalesce(text, lit("")).cast("binary"), "ISO-8859-1"))
    return regexp_extract_all(lowercased, lit(f"[^{_ESCAPED_SEPARATORS}]+"), 0)


def count_terms(text: Column) -> Column:
    """Count the terms in a text, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(f"[^{_ESCAPED_SEPARATORS}]+"))).cast(
        "bigint"
    )

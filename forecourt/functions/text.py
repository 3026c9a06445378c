"""Text column expressions. All run in the JVM and process the full text without truncation."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
)

# Latin transliteration of each Russian letter. Uppercase letters use the same mapping.
CYRILLIC_TO_LATIN = {
    "а": "a",
    "б": "b",
    "в": "v",
    "г": "g",
    "д": "d",
    "е": "e",
    "ё": "e",
    "ж": "zh",
    "з": "z",
    "и": "i",
    "й": "j",
    "к": "k",
    "л": "l",
    "м": "m",
    "н": "n",
    "о": "o",
    "п": "p",
    "р": "r",
    "с": "s",
    "т": "t",
    "у": "u",
    "ф": "f",
    "х": "kh",
    "ц": "z",
    "ч": "ch",
    "ш": "sh",
    "щ": "sh",
    "ы": "y",
    "э": "e",
    "ю": "yu",
    "я": "ya",
}
# Hard and soft signs become an underscore when uppercase and are dropped when lowercase.
_SIGN_TRANSLITERATION = {"Ъ": "_", "Ь": "_", "ъ": "", "ь": ""}
_TRANSLITERATION = {
    **CYRILLIC_TO_LATIN,
    **{letter.upper(): latin for letter, latin in CYRILLIC_TO_LATIN.items()},
    **_SIGN_TRANSLITERATION,
}

# Space, tab, newline, and all ASCII punctuation and symbols except the apostrophe.
TOKEN_DELIMITERS = f" \t\n{string.punctuation}".replace("'", "")
# Java matches an enumerated character class with one lookup, which is twice as fast as ranges.
_WORD_SEPARATORS = "".join(f"\\{delimiter}" for delimiter in TOKEN_DELIMITERS)
# Matches a space, an ASCII digit, or anything except a letter, number, underscore or whitespace.
_NON_WORD_PATTERN = r"[\P{L}&&[ 0-9[^\p{N}_\p{IsWhite_Space}]]]"
# Matches a run of non-word characters, except a single space, which needs no replacement.
_NON_WORD_RUN_PATTERN = rf"{_NON_WORD_PATTERN}(?:{_NON_WORD_PATTERN}+|(?<! ))"
_REPEATED_CHAR_PATTERN = r"(?d)(.)\1\1++"


def transliterate(text: Column) -> Column:
    """Transliterate Russian text to lowercase Latin: "Владельцы" becomes "vladelzy"."""
    # One pass applies the single-character mappings and lowercases the other letters.
    # The dropped signs must come last, as translate() deletes characters with no replacement.
    replacements = [
        latin if len(latin) < 2 else letter.lower()
        for letter, latin in _TRANSLITERATION.items()
    ]
    transliterated = translate(text, "".join(_TRANSLITERATION), "".join(replacements))
    for letter, latin in CYRILLIC_TO_LATIN.items():
        if len(latin) > 1:
            transliterated = replace(transliterated, lit(letter), lit(latin))
    return lower(transliterated)


def transliterate_column_name(column_name: str) -> str:
    """Transliterate a column name using the same rules as :func:`transliterate`."""
    return column_name.translate(str.maketrans(_TRANSLITERATION)).lower()


def normalize(text: Column) -> Column:
    """Lowercase the text and replace runs of punctuation, symbols and ASCII digits with a space."""
    return lower(trim(regexp_replace(_null_to_empty(text), _NON_WORD_RUN_PATTERN, " ")))


def collapse_repeated_chars(text: Column) -> Column:
    """Collapse each run of three or more identical characters, except newlines, to one."""
    return regexp_replace(text, _REPEATED_CHAR_PATTERN, "$1")


def extract_long_words(text: Column, min_length: int = 3) -> Column:
    """Split on Unicode whitespace and keep tokens of at least ``min_length`` characters."""
    return regexp_extract_all(text, lit(rf"\P{{IsWhite_Space}}{{{min_length},}}"), 0)


def split_on_spaces(text: Column) -> Column:
    """Split on ASCII spaces and drop empty tokens."""
    return array_remove(split(text, " "), "")


def lowercase_text(text: Column) -> Column:
    """Lowercase the text for :func:`tokenize` to split on :data:`TOKEN_DELIMITERS`. Never null."""
    return lower(_null_to_empty(text))


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens for vocabulary counts. Null input returns an empty array."""
    return array_remove(split(lowercase_text(text), f"[{_WORD_SEPARATORS}]+"), "")


def is_single_token(word: Column) -> Column:
    """Check whether :func:`tokenize` would leave a non-empty word unchanged."""
    return ~word.rlike(f"[{_WORD_SEPARATORS}]") & (lower(word) == word)


def is_in_values(word: Column, values: list[str]) -> Column:
    """Test membership like ``isin``, avoiding its multiple JVM calls per value."""
    return Column(word._jc.isInCollection(values))


def pad_left(ids: Column, length: int) -> Column:
    """Keep the last ``length`` IDs, left-padding with zeros if there are fewer."""
    return F.slice(concat(array_repeat(lit(0), length), ids), -length, length)


def _null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))

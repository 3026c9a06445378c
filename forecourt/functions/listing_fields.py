"""Parsers for listing fields that store numbers as strings. Malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

# Sentinel that seller forms store for an engine with no displacement, and its replacement.
UNDEFINED_DISPLACEMENT = "undefined LTR"
ZERO_DISPLACEMENT = "0.0 LTR"
# Placeholder for a trim name that contains only engine details.
NO_TRIM = "no_val"
# Length of a unit suffix including its leading space, e.g. " BHP" or " LTR".
_UNIT_LENGTH = 4


def ownership_months(text: Column) -> Column:
    """Months in a Russian duration: "3 года и 2 месяца" is 38, "8 месяцев" 8 and "5 лет" 60.

    A missing text is 0 months. A text that lacks the numbers its form calls for is null.
    """
    first, second = (
        regexp_extract(text, pattern, 1).try_cast("int").cast("bigint")
        for pattern in ("([0-9]+)", "^[^0-9]*+[0-9]++[^0-9]++([0-9]+)")
    )
    months = (
        when(text.isNull(), 0)
        .when(regexp_count(text, lit("и")) == 1, first * 12 + second)
        .when(text.contains("мес"), first)
        .otherwise(first * 12)
    )
    return months.try_cast("int")


def presence_flag(value: Column) -> Column:
    """Return 1 if the value is not null, otherwise 0."""
    return value.isNotNull().cast("int")


def engine_power(text: Column) -> Column:
    """Parse engine power as an integer from a string like "190 BHP"."""
    return _extract_number_before_unit(text, "[0-9]{1,9}").try_cast("int")


def normalize_displacement(text: Column) -> Column:
    """Replace the undefined-displacement sentinel with the string for zero litres."""
    return when(text == UNDEFINED_DISPLACEMENT, ZERO_DISPLACEMENT).otherwise(text)


def engine_litres(text: Column) -> Column:
    """Parse engine displacement as a double from a string like "2.0 LTR"."""
    number = _extract_number_before_unit(
        normalize_displacement(text), r"[0-9]{1,9}(?:\.[0-9]+)?"
    )
    return number.try_cast("double")


def shorten_trim_name(name: Column) -> Column:
    """Strip engine and gearbox details from a trim name: "K22 2.0d AT 4WD" becomes "K22 4WD"."""
    litres_pattern = r"[0-9]\.[0-9]"
    base_name = (
        when(
            name.rlike(f" {litres_pattern}"),
            regexp_replace(name, f"(?s) {litres_pattern}.*", ""),
        )
        .when(name.rlike(litres_pattern), NO_TRIM)
        .otherwise(substring_index(name, " AT", 1))
    )
    return concat(base_name, when(name.contains("4WD"), " 4WD").otherwise(""))


def _extract_number_before_unit(text: Column, pattern: str) -> Column:
    return regexp_extract(text, rf"(?s)\A *({pattern}) *.{{{_UNIT_LENGTH}}}\z", 1)

"""Strict parsers for numbers, dates and timestamps. Malformed input returns null.

Spark's casts trim whitespace and accept signs, exponents and partial dates, so each parser
validates the format of the entire string before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import DataType

# Regular expressions for the accepted formats. Numeric range is limited only by the target type.
INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+([.][0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
MONTH_DAY_YEAR_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
TIMESTAMP_PATTERN = ISO_DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches; ``rlike`` alone also accepts substring matches."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def parse_integer(
    text: Column, data_type: DataType | str = "bigint", pattern: str = INTEGER_PATTERN
) -> Column:
    """Parse an integer written in plain digits."""
    return when(is_full_match(text, pattern), text).try_cast(data_type)


def parse_decimal(
    text: Column,
    data_type: DataType | str = "decimal(38,0)",
    pattern: str = DECIMAL_PATTERN,
) -> Column:
    """Parse a number with an optional fraction, rounded half away from zero to the type's scale."""
    return when(is_full_match(text, pattern), text).try_cast(data_type)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return when(is_full_match(text, ISO_DATE_PATTERN), text).try_cast("date")


def parse_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd or M/d/yyyy format."""
    year_first = regexp_replace(text, MONTH_DAY_YEAR_PATTERN, "$3-$1-$2")
    return (
        when(is_full_match(text, ISO_DATE_PATTERN), text)
        .when(is_full_match(text, MONTH_DAY_YEAR_PATTERN), year_first)
        .try_cast("date")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in yyyy-MM-dd HH:mm:ss format as TIMESTAMP_NTZ."""
    return when(is_full_match(text, TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")

"""Parse numbers from manually entered text. Invalid input returns null instead of raising an error."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_DECIMAL = (
    r"^\p{IsWhite_Space}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
)


def _extract(text: Column | str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def parse_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse an integer with an optional minus sign and all-zero fraction (``12.0``). Return null on overflow."""
    is_integer = F.regexp_like(text, F.lit(r"^-?[0-9]+(\.0+)?\z"))
    return F.when(is_integer, F.substring_index(text, ".", 1).try_cast(data_type))


def parse_zone(text: Column | str) -> Column:
    """Normalize an electoral zone to an integer string: ``031`` and ``31.0`` both become ``31``."""
    return _extract(text, r"^0*([1-9][0-9]*|0)(?:\.0+)?\z")


def parse_coordinate(text: Column | str) -> Column:
    """Parse the leading number, treating the first comma as a decimal point: ``-4,75° S`` becomes -4.75."""
    normalized = F.regexp_replace(text, "^([^,]*),", "$1.")
    return finite_or_null(_extract(normalized, _LEADING_DECIMAL).try_cast("double"))


def parse_voter_count(text: Column | str) -> Column:
    """Parse a place list's eligible voter count: ``412.0`` is 412, but values below 20 are in thousands."""
    number = _extract(text, r"^([0-9]{1,6}(?:\.[0-9]{1,3})?)\z").cast("decimal(9,3)")
    return F.floor(F.when(number < 20, number * 1000).otherwise(number)).cast("bigint")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


def nan_to_null(number: Column | str) -> Column:
    return F.nanvl(number, F.lit(None).cast("double"))


def sum_or_zero(number: Column | str) -> Column:
    """Sum the non-null values, returning 0 for an all-null group."""
    return F.coalesce(F.sum(number), F.lit(0))

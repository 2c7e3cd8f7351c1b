"""Strict numeric parsing and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_INTEGER_PATTERN = r"^[+-]?\d+\z"


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid.

    A plain cast would also accept `NaN` and `12f`.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optionally signed integer as `data_type`; return null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def format_double(col_name: str) -> Column:
    """Format a double as its shortest round-trip string, e.g. `40.0` or `1.0E7`.

    Before Java 19, a cast emits extra digits for some values in scientific notation (2e23 becomes
    `1.9999999999999998E23`), so shorter representations are tried first for that notation.
    """
    quoted = f"`{col_name}`"
    candidates = f"transform(array('%.14E', '%.15E', '%.16E'), form -> format_string(form, {quoted}))"
    shortest = F.expr(f"get(filter({candidates}, text -> double(text) = {quoted}), 0)")
    normalized = F.regexp_replace(shortest, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
    cast_string = F.expr(f"string({quoted})")
    return F.coalesce(F.when(cast_string.contains("E"), normalized), cast_string)

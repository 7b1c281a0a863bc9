"""Strict numeric parsing, truncation and deterministic random numbers."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    expr,
    greatest,
    lit,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

INTEGER = r"[+-]?[0-9]++"
PLAIN_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
ANY_DECIMAL_PATTERN = PLAIN_DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]++)?"


def _parse_number(column: str, pattern: str, data_type: str) -> Column:
    return expr(
        rf"CASE WHEN `{column}` RLIKE r'^ *{pattern} *\z' "
        f"THEN try_cast(`{column}` AS {data_type}) END"
    )


def parse_integer(column: str, data_type: str = "bigint") -> Column:
    """Parse digits with an optional sign and surrounding spaces; return null if malformed or out of range."""
    return _parse_number(column, INTEGER, data_type)


def parse_decimal(column: str, data_type: str = "double") -> Column:
    """Parse a number like :func:`parse_integer`, but allow a fractional part.

    A plain cast would also accept ``1e5``, ``NaN``, ``Infinity`` and ``1d``.
    """
    return _parse_number(column, PLAIN_DECIMAL_PATTERN, data_type)


def nan_to_null(column: str) -> Column:
    """Replace NaN with null."""
    return expr(f"nanvl(`{column}`, NULL)")


def truncate(value: Column) -> Column:
    """Cast to an integer, truncating toward zero."""
    return value.cast("bigint")


def truncated_mean(column: str, window: WindowSpec | None = None) -> Column:
    """Return the mean of the non-null integers, truncated toward zero without floating-point error."""
    total, count = F.sum(column), F.count(column)
    if window is not None:
        total = total.over(window)
        count = count.over(window)
    return call_function("div", total, greatest(count, lit(1)))


def root_mean_square(error: Column) -> Column:
    """Return the root mean square of the non-null errors in a group."""
    return sqrt(avg(F.pow(error, 2)))


def deterministic_rand(seed: int, *columns: str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the column values."""
    return (
        shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), *columns), 11) / 2.0**53
    )

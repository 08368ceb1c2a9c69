"""Strict number parsing and human-readable number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DOUBLE_DIGITS = 17


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, or null if invalid. A plain cast would also accept ' 1' or '+1'."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, or null if invalid. A plain cast would also accept 'NaN' or '1e5'."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def format_decimal(value: Column, scale: int) -> Column:
    """Format ``value`` with exactly ``scale`` decimal places and no thousands separators."""
    return F.translate(F.format_number(value, scale), ",", "")


def plain_decimal(value: Column) -> Column:
    """Format ``value`` as the shortest decimal string that round-trips, such as 40.0 or 0.0005.

    Casting to string would give scientific notation (5.0E-4) and sometimes more digits than needed.
    """
    magnitude = F.abs(value)
    candidates = F.transform(
        F.lit([f"%.{precision}e" for precision in range(DOUBLE_DIGITS)]),
        lambda fmt: F.printf(fmt, magnitude),
    )
    shortest = F.get(
        F.filter(candidates, lambda text: text.try_cast("double") == magnitude), 0
    )
    digits = F.translate(F.substring_index(shortest, "e", 1), ".", "")
    exponent = F.substring_index(shortest, "e", -1).cast("int")

    integer_width = F.greatest(exponent + 1, F.lit(1))
    shifted = F.concat(F.repeat(F.lit("0"), -exponent), digits)
    padded = F.rpad(shifted, F.greatest(F.length(shifted), integer_width + 1), "0")
    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    return F.concat(
        sign,
        F.left(padded, integer_width),
        F.lit("."),
        F.substr(padded, integer_width + 1),
    )

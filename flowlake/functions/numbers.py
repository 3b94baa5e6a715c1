"""Column expressions on numbers: parsing dirty text, money, flags and tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.functions.text import ASCII_WHITESPACE

# A plain decimal number: optional minus sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  \z so that a trailing
# newline does not pass.
_DECIMAL_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
_DIGITS_ONLY = r"^[0-9]+\z"

# Exact money arithmetic: prices are carried as decimals with this scale.
MONEY_SCALE = 6
MONEY_TYPE = T.DecimalType(38, MONEY_SCALE)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(column: Column | str) -> Column:
    """Text to double when, ignoring surrounding white space, it is a number.

    Accepts ``70``, ``72.5``, ``1e2``, ``-5`` and `` 180 ``; ``NaN`` gives NaN.
    Anything else (``60-70``, ``70, 72``, ``6 ft``, empty) and NULL give NULL.
    """
    t = F.btrim(_col(column), F.lit(ASCII_WHITESPACE))
    return F.when(t.rlike(_DECIMAL_NUMBER) | (t == "NaN"), t.try_cast("double"))


def parse_digits(column: Column | str) -> Column:
    """Text to double only when it consists of the digits 0-9 alone."""
    c = _col(column)
    return F.when(c.rlike(_DIGITS_ONLY), c.try_cast("double"))


def is_positive(column: Column | str) -> Column:
    """Non-NULL, not NaN and above 0 (Spark orders NaN above every number)."""
    c = _col(column)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def filter_positive(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows whose every listed measure is non-NULL, not NaN and above 0."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & is_positive(name)
    return df.where(cond)


def money(column: Column | str) -> Column:
    """A price or amount as an exact decimal, for sums that must not drift."""
    return _col(column).cast(MONEY_TYPE)


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Unrounded quantity times price, as double."""
    return (_col(quantity) * _col(price)).cast("double")


def exact_line_total(quantity: Column | str, price: Column | str) -> Column:
    """quantity * price as an exact decimal, the input of exact money sums."""
    return _col(quantity).cast(T.DecimalType(18, 0)) * money(price)


def round_half_up(column: Column, scale: int = 2) -> Column:
    """Round half away from zero (exact on decimals) and return a double."""
    return F.round(column, scale).cast("double")


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """round(part / whole * 100, scale), half away from zero; NULL when whole is 0."""
    ratio = F.try_divide(part * F.lit(100), whole)
    return F.round(ratio, scale).cast("double")


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def is_missing(column: Column | str, dtype: T.DataType) -> Column:
    """NULL test, plus a NaN test for float and double columns."""
    c = _col(column)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()

"""Exact parsing and aggregation of monetary amounts and integers, without floating-point rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    ltrim,
    pmod,
    raise_error,
    regexp_extract,
    rpad,
    trim,
    when,
)

# Capture groups: sign, integer part, fractional part, exponent.
_MONEY_PATTERN = (
    r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)
_MICRO_DIGITS = 6
_OVERFLOW_DIGITS = 20


def to_micro(text: Column) -> Column:
    """Parse a currency amount into micro-units, truncating toward zero. Return null on invalid input or overflow.

    The decimal point is shifted within the digit string. A cast would round long fractions, and a double
    would turn 2.01 into 2009999.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _MONEY_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    shift = (
        concat(exponent, lit(".0")).try_cast("double")
        + _MICRO_DIGITS
        - F.length(fraction)
    )
    length = least(
        greatest(F.length(digits) + shift, lit(0)), lit(_OVERFLOW_DIGITS)
    ).cast("int")
    sign_if_valid = when(text.rlike(_MONEY_PATTERN), sign)
    return concat(sign_if_valid, lit("0"), rpad(digits, length, "0")).try_cast("bigint")


def from_micro(micro: Column) -> Column:
    """Convert micro-units to an exact decimal amount in currency units."""
    return (micro.cast("decimal(19,0)") * expr("0.000001BD")).cast("decimal(19,6)")


def try_parse_unsigned(
    text: Column, data_type: str = "bigint", max_digits: int | None = None
) -> Column:
    """Parse a string of ASCII digits as a number, returning null on any other input or on overflow."""
    quantifier = "+" if max_digits is None else f"{{1,{max_digits}}}"
    return when(text.rlike(rf"\A[0-9]{quantifier}\z"), text.try_cast(data_type))


def parse_long_strict(
    text: Column, field_name: str, data_type: str = "bigint"
) -> Column:
    """Parse ``text`` as an integer, failing the job on an invalid value. Null or blank input returns null."""
    error_message = concat(lit(f"{field_name} is not a whole number: "), text)
    return coalesce(
        text.try_cast(data_type), when(trim(text) != "", raise_error(error_message))
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding down even for negative values."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def sums(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in column_names]


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return sum_or_zero(when(condition, value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def zero_if_null(value: Column | str) -> Column:
    """Coalesce a null ``value`` to 0."""
    return coalesce(value, lit(0))

"""Numeric parsing, division and rounding that give the same results with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*+[+-]?+\d++\.?+\d*+\s*+\z"
_FRACTION_ONLY_PATTERN = r"\A\s*+[+-]?+\.\d++\s*+\z"


def truncated_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a decimal string and truncate it toward zero: ``1.5``, ``-1.9`` and ``.5`` give 1, -1 and 0.

    Return null for anything else, such as ``1e3``, the empty string or a number that overflows ``data_type``.
    """
    integer_part = F.substring_index(text, ".", 1).try_cast(data_type)
    return (
        # Fast path: nearly all values are plain integers, which need no regex match.
        F.when(integer_part.cast("string") == text, integer_part)
        .when(text.rlike(_FRACTION_ONLY_PATTERN), 0)
        .when(text.rlike(_DECIMAL_PATTERN), integer_part)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator == 0, 0.0).otherwise(numerator / denominator)


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def offset_ratio(numerator: Column, denominator: Column, offset: float = 1.0) -> Column:
    """Return ``numerator / (denominator + offset)`` without integer overflow, or null if the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double") + offset)


def nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)


def round_half_even(number: Column, places: int = 4) -> Column:
    """Round a double by its exact binary value, as Python's ``round`` does. Supports up to ten decimal places.

    ``bround`` uses the shortest decimal representation instead, so it treats 0.12345 as a tie although the double is
    slightly larger. This function breaks apparent ties using the floating-point error of the scaling step, which it
    computes exactly by splitting the double into high and low parts.
    """
    scale = float(10**places)
    scaled = number * scale
    high_part = number.cast("float").cast("double")
    scaling_error = (high_part * scale - scaled) + (number - high_part) * scale
    tie_breaker = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(scaling_error) / 4
    ).otherwise(0.0)
    return F.rint(scaled + tie_breaker) / scale


def mean_and_std(values: Column) -> tuple[Column, Column]:
    """Return the mean and population standard deviation of an array, ignoring null and NaN; null if none remain."""
    valid_values = F.filter(
        values, lambda number: number.isNotNull() & ~F.isnan(number)
    )

    def array_mean(terms: Column) -> Column:
        return F.try_divide(
            F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x), F.size(terms)
        )

    mean = array_mean(valid_values)
    return mean, F.sqrt(
        array_mean(F.transform(valid_values, lambda number: (number - mean) ** 2))
    )

"""Amounts, normal band, score and alarm as Column expressions.

All of them stay inside Spark's generated code; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score of a value inside the normal band and outside it.  A score of at
# least ALARM_LEVEL raises an alarm.
INSIDE_SCORE = 0.2
OUTSIDE_SCORE = 0.8
ALARM_LEVEL = 0.5


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_float32(value) -> Column:
    """Round a number to the nearest 32-bit float, and keep it rounded.

    Catalyst treats long -> float -> double as a chain of widening casts and
    folds it into long -> double, which would skip the rounding.  ``nanvl``
    (never NaN here) sits between the casts so the float value survives.
    """
    f = col(value).cast("float")
    return F.nanvl(f, f)


def amount(value="transaction_value") -> Column:
    """The amount as the shipped detector reads it: a 32-bit float.

    Integer cents above 2^24 lose precision here, on purpose.
    """
    return to_float32(value)


def float_diff_squared(a, b) -> Column:
    """(a - b)^2 with the difference taken in 32-bit float, squared in double."""
    return F.pow((col(a).cast("float") - col(b).cast("float")).cast("double"), 2)


def normal_band(mean, sigma, k: float = 1.0) -> tuple[Column, Column]:
    """Lower and upper edge of ``mean -/+ k * sigma``."""
    mean, sigma = col(mean), col(sigma)
    return mean - F.lit(k) * sigma, mean + F.lit(k) * sigma


def esf_score(value, lower, upper) -> Column:
    """0.2 inside the band (edges included), 0.8 outside, null with no band."""
    value, lower, upper = col(value), col(lower), col(upper)
    return (
        F.when(lower.isNull() | upper.isNull(), F.lit(None).cast("double"))
        .when((value >= lower) & (value <= upper), F.lit(INSIDE_SCORE))
        .otherwise(F.lit(OUTSIDE_SCORE))
    )


def alarm_flag(esf) -> Column:
    """1 when the score reaches the alarm level, else 0 (also with no score)."""
    return F.when(col(esf) >= ALARM_LEVEL, 1).otherwise(0).cast("int")


def outside_band(value, mean, sigma, k: float = 1.0) -> Column:
    """True when ``value`` lies strictly outside ``mean -/+ k*sigma``."""
    lower, upper = normal_band(mean, sigma, k)
    v = col(value).cast("double")
    return (v < lower) | (v > upper)


def population_sigma_from_sums(n, s1, s2) -> Column:
    """Population standard deviation from exact count, sum and sum of squares.

    ``sqrt(n*s2 - s1^2) / n`` with the numerator computed on exact decimals,
    so the result does not depend on the order rows were added in.
    """
    n, s1, s2 = col(n), col(s1), col(s2)
    num = (n.cast("decimal(38,0)") * s2.cast("decimal(38,0)")) - (
        s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)")
    )
    return F.when(n > 0, F.sqrt(num.cast("double")) / n.cast("double"))


def m2_from_sums(n, s1, s2) -> Column:
    """Sum of squared deviations from the mean, ``(n*s2 - s1^2) / n``, exact numerator."""
    n, s1, s2 = col(n), col(s1), col(s2)
    num = (n.cast("decimal(38,0)") * s2.cast("decimal(38,0)")) - (
        s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)")
    )
    return F.when(n > 0, num.cast("double") / n.cast("double"))

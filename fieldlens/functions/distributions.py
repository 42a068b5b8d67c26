"""Tail probabilities and quantiles of the normal and Student's t distributions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    least,
    lit,
    log,
    reflect,
    signum,
    sqrt,
    try_divide,
    when,
)

# Commons Math ships with Spark. Tail probabilities are computed once per test, so reflection is cheap enough.
_COMMONS_MATH_SPECIAL_PACKAGE = "org.apache.commons.math3.special"

# Acklam's rational approximation of the normal quantile (relative error 1.2e-9), lowest power first.
_CENTRAL_NUMERATOR_COEFFS = (
    2.506628277459239,
    -30.66479806614716,
    138.3577518672690,
    -275.9285104469687,
    220.9460984245205,
    -39.69683028665376,
)
_CENTRAL_DENOMINATOR_COEFFS = (
    1.0,
    -13.28068155288572,
    66.80131188771972,
    -155.6989798598866,
    161.5858368580409,
    -54.47609879822406,
)
_TAIL_NUMERATOR_COEFFS = (
    2.938163982698783,
    4.374664141464968,
    -2.549732539343734,
    -2.400758277161838,
    -0.3223964580411365,
    -0.007784894002430293,
)
_TAIL_DENOMINATOR_COEFFS = (
    1.0,
    3.754408661907416,
    2.445134137142996,
    0.3224671290700398,
    0.007784695709041462,
)
_TAIL_THRESHOLD = 0.02425


def evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``x`` using Horner's method. Coefficients are ordered lowest power first."""
    value = lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        value = value * x + coefficient
    return value


def normal_quantile(p: Column) -> Column:
    """Return the standard normal inverse CDF at ``p``. Uses only arithmetic, so it is cheap enough to run per row."""
    q = p - 0.5
    q_squared = q * q
    central_approx = (
        q
        * evaluate_polynomial(q_squared, _CENTRAL_NUMERATOR_COEFFS)
        / evaluate_polynomial(q_squared, _CENTRAL_DENOMINATOR_COEFFS)
    )
    tail_prob = least(p, 1 - p)
    t = sqrt(-2 * log(tail_prob))
    tail_approx = evaluate_polynomial(t, _TAIL_NUMERATOR_COEFFS) / evaluate_polynomial(
        t, _TAIL_DENOMINATOR_COEFFS
    )
    return when(tail_prob >= _TAIL_THRESHOLD, central_approx).otherwise(
        -signum(q) * tail_approx
    )


def normal_upper_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""
    return _call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2


def t_two_sided_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of the statistic ``t`` under Student's t distribution."""
    x = try_divide(degrees_of_freedom, degrees_of_freedom + t * t)
    return _call_special_function(
        "Beta", "regularizedBeta", x, degrees_of_freedom / 2, lit(0.5)
    )


def _call_special_function(
    class_name: str, method_name: str, first_arg: Column, *other_args: Column
) -> Column:
    args = [arg.cast("double") for arg in (first_arg, *other_args)]
    result = reflect(
        lit(f"{_COMMONS_MATH_SPECIAL_PACKAGE}.{class_name}"), lit(method_name), *args
    )
    return when(first_arg.isNotNull(), result.cast("double"))

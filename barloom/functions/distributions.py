"""Tail probabilities, computed in the JVM by the Commons Math library that ships with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, reflect, when


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    args = [arg.cast("double") for arg in args]
    return reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method_name), *args
    ).cast("double")


def normal_cdf(z: Column) -> Column:
    """Return the standard normal CDF at ``z``."""
    return when(
        F.abs(z) < math.inf,
        _call_special_function("Erf", "erfc", z / -math.sqrt(2)) / 2,
    )


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of the Student's t statistic ``t`` with ``dof`` degrees of freedom."""
    t_squared, half = t * t, lit(0.5)
    # Equivalent forms of the incomplete beta function: one is numerically stable near zero, the other in the tails.
    central_p_value = 1 - _call_special_function(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), half, dof / 2
    )
    tail_p_value = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, half
    )
    return when(t_squared < 1, central_p_value).when(
        t_squared <= math.inf, tail_p_value
    )


def chi_squared_sf(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared survival function (upper-tail probability) at ``statistic``."""
    return when(
        statistic < math.inf,
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2),
    )


def f_test_two_sided_p_value(ratio: Column, dof: Column) -> Column:
    """Return the two-sided F-test p-value, with ``dof`` degrees of freedom in both numerator and denominator."""
    beta_x = least(ratio, lit(1.0)) / (1 + ratio)
    return when(
        ratio < math.inf,
        2 * _call_special_function("Beta", "regularizedBeta", beta_x, dof / 2, dof / 2),
    )

"""Significance of a simple-regression slope.

With one predictor, the two-sided Student-t p-value of the slope is the
regularized incomplete beta function ``I(1 - R^2; (n - 2) / 2, 1 / 2)``,
which Spark evaluates with the commons-math3 library that it ships.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BETA_CLASS = "org.apache.commons.math3.special.Beta"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.reflect(F.lit(BETA_CLASS), F.lit("regularizedBeta"), x, a, b).cast("double")


def slope_p_value(n: Column, r2: Column) -> Column:
    """Two-sided p-value of a simple-regression slope from n and R^2.

    Null when n < 3 or R^2 is null (constant x or y).
    """
    one_minus = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - r2))
    df_half = (n - 2).cast("double") / 2.0
    p = regularized_beta(one_minus, df_half, F.lit(0.5))
    return F.when((n >= 3) & r2.isNotNull(), p)

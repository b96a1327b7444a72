"""Column-expression helpers shared by the operators.

All arithmetic that can divide by zero goes through :func:`div`, so that the
ANSI-mode session never raises and undefined results become NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Small constant added to some denominators, exactly where the battery
# formulas add it (voltage efficiency and stability, thermal stress, power
# efficiency, resistance, coulombic efficiency, separation).
EPS = 1e-10


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(num, den) -> Column:
    """``num / den`` that is NULL for a zero or NULL divisor (never raises)."""
    return F.try_divide(col(num), col(den))


def div_or_zero(num, den) -> Column:
    """``num / den`` that is 0 for a zero divisor and NULL for a NULL operand."""
    n, d = col(num), col(den)
    return F.when(n.isNull() | d.isNull(), F.lit(None).cast("double")).when(d == 0, F.lit(0.0)).otherwise(n / d)


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value passes unchanged."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def all_present(c) -> Column:
    """Aggregate: true when no row of the group has a NULL in ``c``."""
    return F.count_if(col(c).isNull()) == 0


def guarded_corr(x, y) -> Column:
    """Aggregate Pearson r over rows where both are non-NULL.

    NULL under two such rows or when either side is constant there.
    """
    x, y = col(x), col(y)
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x)
    yy = F.when(both, y)
    sx = F.stddev_pop(xx)
    sy = F.stddev_pop(yy)
    return F.when((F.count(xx) >= 2) & (sx > 0) & (sy > 0),
                  F.try_divide(F.covar_pop(xx, yy), sx * sy))


def clamp_corr(r) -> Column:
    """Rounding can push |r| a hair above 1; clamp it back."""
    r = col(r)
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))


def scott_bandwidth(std: float, n: int) -> float:
    return std * n ** (-1.0 / 5.0)


SQRT_2PI = math.sqrt(2.0 * math.pi)

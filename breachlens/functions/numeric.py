"""Numeric column helpers: feature transforms, clamping, rounding and formatting.

Rounding follows the exact binary value of the double with ties to even,
which is what the served predictions and report strings use: 2.675 is stored
as 2.67499999... and rounds to 2.67.  Spark's ``round`` and ``bround`` round
the decimal text instead (2.68), while ``format_number`` formats through
``java.text.DecimalFormat``, which rounds the exact value half-even, so the
helpers here are built on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    col = _col(c)
    return ~F.isnan(col) & (col != F.lit(INF)) & (col != F.lit(-INF))


def finite_non_negative(c) -> Column:
    """Non-null, not NaN, not infinite and >= 0.  Spark orders NaN above
    every number, so ``NaN >= 0`` alone would be true."""
    col = _col(c)
    return col.isNotNull() & is_finite(col) & (col >= 0)


def round_half_even(c, decimals: int = 2) -> Column:
    """Round a double on its exact binary value, ties to even; NaN and
    infinities pass through unchanged."""
    col = _col(c)
    text = F.regexp_replace(F.format_number(col, decimals), ",", "")
    return F.when(is_finite(col), text.cast("double")).otherwise(col)


def served_hours(c) -> Column:
    """The prediction clamped at zero: NaN, negatives and -0.0 become 0.0."""
    col = _col(c)
    return F.when(~F.isnan(col) & (col > 0), col).otherwise(F.lit(0.0))


def log1p_feature(c) -> Column:
    """ln(1 + x), as used for loss (in millions) and for affected users."""
    return F.log1p(_col(c).cast("double"))


def loss_per_user_usd(loss, users) -> Column:
    """Dollars lost per affected user, 0.0 when no user was affected.  The
    loss is multiplied by one million before dividing."""
    loss_c, users_c = _col(loss), _col(users)
    return F.when(users_c > 0, (loss_c * F.lit(1_000_000.0)) / users_c.cast("double")).otherwise(F.lit(0.0))


def format_grouped(c, decimals: int) -> Column:
    """Number with comma groups of three digits and a fixed number of decimals."""
    return F.format_number(_col(c), decimals)


def format_plain(c, decimals: int) -> Column:
    """Number with a fixed number of decimals and no group separators."""
    return F.regexp_replace(F.format_number(_col(c), decimals), ",", "")

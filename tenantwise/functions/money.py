"""Money, ratio and rounding expressions.

Money is ``decimal(18,2)``: sums are then exact and do not depend on how rows
are split across partitions.  Ratios are computed in double precision after
the sums, and a zero or NULL divisor gives NULL (never an error under ANSI
mode).  Spark's ``round`` rounds half up, which is the rounding used for every
reported figure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c) -> Column:
    """Raw number -> decimal(18,2), rounded half up to cents; junk -> NULL."""
    return _col(c).try_cast(MONEY)


def abs_money(c) -> Column:
    return F.abs(to_money(c))


def money(c) -> Column:
    """Re-type an exact decimal expression (product, sum) as money."""
    return _col(c).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def sum_money(c) -> Column:
    """Sum as money; NULLs add nothing and an empty sum is 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def ratio(num, den) -> Column:
    """num / den in double precision; NULL when den is 0 or either is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num, den) -> Column:
    """Percentage num / den x 100; NULL on a zero divisor."""
    return ratio(num, den) * F.lit(100.0)


def ratio_or_zero(num, den) -> Column:
    """Dashboard form: a zero or missing divisor gives 0 instead of NULL."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def round_half_up(c, digits: int) -> Column:
    return F.round(_col(c).cast("double"), digits)

"""Exact decimal arithmetic.

Spark rounds decimals half away from zero (``round``), which is the rule
the reports use.  Percentages and means are computed on decimals, never
on doubles: the numerator is made a decimal and multiplied by 100 before
the division, so ``23 / 80`` gives 28.8 and not the 28.7 a double path
produces.  Division goes through ``try_divide`` so a zero denominator
gives NULL under ANSI mode instead of failing the query.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType




def _col(c):
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, places: int, precision: int = 18) -> Column:
    """Round to ``places`` decimals, halves away from zero, as decimal(precision, places)."""
    return F.round(_col(c), places).cast(DecimalType(precision, places))


def to_money(c) -> Column:
    """Any number as a 2-place decimal, rounded half away from zero in one step.

    A double is taken at its shortest decimal form (1.005 is 1.005, so it
    becomes 1.01).
    """
    return _col(c).cast(DecimalType(14, 2))


def percent(num, den, places: int) -> Column:
    """100 × num / den rounded half away from zero; NULL when den is 0 or NULL.

    ``num`` and ``den`` may be counts or 2-place amounts.  Both are made
    decimal(24,2), which leaves Spark ten decimals of quotient before the
    final rounding.
    """
    n = _col(num).cast(DecimalType(24, 2))
    d = _col(den).cast(DecimalType(24, 2))
    return round_half_up(F.try_divide(n * F.lit(Decimal(100)), d), places)


def exact_mean(c, places: int, precision: int = 18) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded to ``places``.

    ``avg`` keeps only four extra decimals and would round twice; this
    divides the exact sum by the count instead.
    """
    x = _col(c)
    return round_half_up(F.try_divide(F.sum(x), F.count(x).cast(DecimalType(20, 0))), places, precision)


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")

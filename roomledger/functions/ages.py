"""Age arithmetic done exactly, inside Spark expressions.

Ages are whole days between a birthday and a report date.  Years are days
divided by 365.25 and rounded to two places, halves away from zero.  A double
division rounds wrongly at exact halves (16,071 days over 160 students is
0.275 years exactly, which doubles turn into 0.27), so the rounding is done in
integers instead:

    x / 365.25 in hundredths    =  400 * S / (1461 * n)
    rounded half away from zero =  sign(S) * ((800 * |S| + 1461 * n) div (2922 * n))

for a total of S days over n students.  The result is a ``decimal(9,2)``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

YEARS_TYPE = "decimal(9,2)"


def as_date(value: _dt.date | str | Column) -> Column:
    """A report date given as a ``date``, an ISO string or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def age_days(as_of: _dt.date | str | Column, birthday: str | Column = "birthday") -> Column:
    """Whole days from ``birthday`` to ``as_of``; negative for a future birthday."""
    b = F.col(birthday) if isinstance(birthday, str) else birthday
    return F.datediff(as_date(as_of), b).cast("int")


def mean_years(total_days: Column, count: Column) -> Column:
    """``round(total_days / (count * 365.25), 2)``, halves away from zero, exactly."""
    return _hundredths_to_years(_rounded_hundredths(total_days.cast("bigint"), count.cast("bigint")))


def years(days: Column) -> Column:
    """``round(days / 365.25, 2)`` for one age in days, halves away from zero."""
    return _hundredths_to_years(_rounded_hundredths(days.cast("bigint"), F.lit(1).cast("bigint")))


def _rounded_hundredths(s: Column, n: Column) -> Column:
    numerator = F.lit(800).cast("bigint") * F.abs(s) + F.lit(1461).cast("bigint") * n
    denominator = F.lit(2922).cast("bigint") * n
    # SQL integral division; both operands are non-negative, so it is floor division.
    return F.signum(s).cast("bigint") * F.call_function("div", numerator, denominator)


def _hundredths_to_years(hundredths: Column) -> Column:
    return (hundredths.cast("decimal(18,0)") / F.lit(100)).cast(YEARS_TYPE)

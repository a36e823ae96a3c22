"""Integer arithmetic with the truncating semantics the reports are defined by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(num: Column, den: Column) -> Column:
    """Integer quotient truncated toward zero: 7 div 2 = 3 and -7 div 2 = -3.

    Spark's ``/`` returns a double and ``floor`` rounds toward minus infinity, so
    both are wrong for negative totals; ``div`` truncates.
    """
    return F.call_function("div", num.cast("bigint"), den.cast("bigint"))


def guarded_div(num: Column, den: Column, fallback: Column) -> Column:
    """``num div den``, or ``fallback`` when ``den`` is zero."""
    return F.when(den == 0, fallback.cast("bigint")).otherwise(int_div(num, den))


def truncated_mean(col: Column) -> Column:
    """Aggregate: mean of the non-NULL values truncated toward zero; NULL when none.

    Used where an average of integers must itself be an integer.  ``count`` of an
    all-NULL input is 0 and ``sum`` is NULL, so the quotient is NULL without error.
    """
    return F.when(F.count(col) > 0, int_div(F.sum(col), F.count(col)))


def percent_text(part: Column, whole: Column) -> Column:
    """Whole-number share text such as ``'37%'``: part / whole x 100, rounded half away
    from zero, in that order.  A NULL part gives a bare ``'%'``.

    The quotient is taken in double precision before multiplying, because
    multiplying first can round differently (29 / 200 gives 14, not 15).  A zero
    whole gives a NULL share and so a bare ``'%'`` instead of failing the job.
    """
    share = F.try_divide(part.cast("double"), whole.cast("double"))
    pct = F.round(share * F.lit(100.0), 0)
    return F.concat_ws("", pct.cast("bigint").cast("string"), F.lit("%"))

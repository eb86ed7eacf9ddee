"""Exact money measures shared by the reports.

Money stays ``decimal`` end to end. Means and ratios are computed as an exact
decimal quotient and rounded half away from zero, never through ``avg`` (which
rounds a decimal mean to a fixed scale first) or through doubles. Operand
types are chosen so that Spark's decimal division keeps at least 14 places
before the final rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"
COUNT = "decimal(20,0)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: Column | str) -> Column:
    """Sum of a money column as ``decimal(20,2)``; NULLs skipped, all-NULL gives NULL."""
    return F.sum(col(c)).cast(MONEY_SUM)


def div_round(num: Column, den: Column, places: int = 2, precision: int = 20) -> Column:
    """``round(num / den, places)``, half away from zero; NULL when ``den`` is 0 or NULL."""
    return F.round(F.try_divide(num, den), places).cast(f"decimal({precision},{places})")


def mean_of(c: Column | str, places: int = 2, integral: bool = False) -> Column:
    """Exact mean of the non-NULL values (sum / count), rounded half away from zero.

    Set ``integral`` for integer columns so the sum is divided as a decimal.
    """
    c = col(c)
    total = F.sum(c.cast(COUNT)) if integral else F.sum(c)
    return div_round(total, F.count(c).cast(COUNT), places)


def ratio(num: Column, den: Column, places: int = 2, integral: bool = False) -> Column:
    """``num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL."""
    if integral:
        num, den = num.cast(COUNT), den.cast(COUNT)
    return div_round(num, den, places)


def percent(part: Column, whole: Column, places: int = 2, integral: bool = False) -> Column:
    """``100 × part / whole`` rounded half away from zero; NULL when ``whole`` is 0 or NULL."""
    if integral:
        part, whole = part.cast(COUNT), whole.cast(COUNT)
    return div_round(part * F.lit(100), whole, places)


def revenue(total_price: Column | str = "total_price",
            shipping_cost: Column | str = "shipping_cost",
            tax_amount: Column | str = "tax_amount") -> Column:
    """Line revenue (REV): price plus shipping plus tax, NULL when any part is NULL."""
    return col(total_price) + col(shipping_cost) + col(tax_amount)

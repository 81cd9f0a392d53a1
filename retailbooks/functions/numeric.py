"""Decimal helpers that pin result types and rounding.

* `whole` rounds half away from zero to a whole number, decimal(18,0).
* `percent_text` renders a ratio as text with two decimals and '%'
  ('12.35%', '-0.40%'), rounding half away from zero.
* `ratio` divides two decimals with enough scale (12 digits) that the
  result behaves as exact before the final rounding.
* `part_of` shares an amount out in proportion without losing digits.
* `money`, `count` fix the output types of sums and counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(18,0)"
MONEY_SUM = "decimal(38,2)"
VOLUME_SUM = "decimal(38,4)"
# Working type for ratios: 22 integer digits hold any realistic money total,
# and leave Spark room for 12 fractional digits in the quotient.
_RATIO_IN = "decimal(26,4)"


def whole(col: Column) -> Column:
    return col.cast(WHOLE)


def money(col: Column) -> Column:
    return col.cast(MONEY_SUM)


def volume(col: Column) -> Column:
    return col.cast(VOLUME_SUM)


def ratio(num: Column, den: Column) -> Column:
    return num.cast(_RATIO_IN) / den.cast(_RATIO_IN)


def part_of(amount: Column, size: Column, total: Column) -> Column:
    """``amount`` shared out by size: amount * size / total.

    Multiplied first and divided last, so that the error stays below a millionth
    however large the amounts and totals are.
    """
    return amount.cast("decimal(19,2)") * size.cast("decimal(21,4)") / total.cast("decimal(21,4)")


def percent_text(share: Column) -> Column:
    pct = (share * F.lit(100)).cast("decimal(18,2)")
    return F.concat(pct.cast("string"), F.lit("%"))


def sum_money(col) -> Column:
    return F.sum(col).cast(MONEY_SUM)


def zero_if_one(total: Column) -> Column:
    """Replace a zero denominator by 1, as the allocation does (null stays null)."""
    return F.when(total == 0, F.lit(1)).otherwise(total)

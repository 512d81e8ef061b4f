"""Money and odds arithmetic.

Amounts are stored in cents and odds as decimal odds x 100. Euros are exact
decimals; odds are doubles, as the promotion rules compare them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_eur(c: str | Column) -> Column:
    """Cents to euros as ``decimal(18,2)``, exact; NULL stays NULL."""
    return (_col(c).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def leg_odds(c: str | Column = "quota") -> Column:
    """Stored odds x 100 to decimal odds as a double (150 -> 1.5)."""
    return _col(c).cast("double") / F.lit(100.0)


def round_half_up_3(c: Column) -> Column:
    """Round half up at the third decimal; values above 1e15 stay unrounded.

    ``floor(p * 1000 + 0.5) / 1000`` is used instead of ``round`` so that the
    result on exact ties does not depend on the engine's rounding mode.
    """
    return F.when(c.isNull(), F.lit(None).cast("double")).when(
        F.abs(c) > F.lit(1e15), c
    ).otherwise(F.floor(c * F.lit(1000.0) + F.lit(0.5)).cast("double") / F.lit(1000.0))


def decimal_comma(c: str | Column) -> Column:
    """Format a decimal with a decimal comma, no grouping, trailing zeros cut down to one decimal.

    10.00 -> '10,0', 12.50 -> '12,5', 33.75 -> '33,75'; NULL -> ''.
    """
    s = _col(c).cast("string")
    s = F.when(s.contains("."), F.regexp_replace(s, r"0+$", "")).otherwise(F.concat(s, F.lit(".")))
    s = F.regexp_replace(s, r"\.$", ".0")
    return F.coalesce(F.translate(s, ".", ","), F.lit(""))

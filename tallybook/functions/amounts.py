"""Money expressions.

Balances are ``debit - credit``: positive means the partner owes us. Sums are
exact decimals: ``decimal(18,2)`` amounts add up into ``decimal(28,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.sources.schemas import TOTAL


def total(c: Column | str) -> Column:
    """Sum of a money column as ``decimal(28,2)``; NULL when all inputs are NULL."""
    return F.sum(F.col(c) if isinstance(c, str) else c).cast(TOTAL)


def debit_part(x: Column | str, dtype=TOTAL) -> Column:
    """Positive part of a signed amount; NULL gives 0."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(x > 0, x).otherwise(F.lit(0)).cast(dtype)


def credit_part(x: Column | str, dtype=TOTAL) -> Column:
    """Negated negative part of a signed amount; NULL gives 0."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(x < 0, -x).otherwise(F.lit(0)).cast(dtype)

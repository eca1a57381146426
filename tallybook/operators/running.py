"""Running totals and positions, in two levels.

A window over all rows of a key sends them to one task, which a partner with a
third of the ledger would overload. So the rows of a key are cut into slices
that follow the order, such as days. :func:`totals_before` adds up each slice
and gives what precedes it; :func:`running_totals` then runs within slices,
starting from that. Rows are shuffled once, by key and slice, and all sums are
exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OWN = "_own_row"


def _amount(df: DataFrame, source: str | None) -> Column:
    """What a row adds to a total: 1 to a position, else its decimal, NULL counting 0."""
    if source is None:
        return F.lit(1).cast("long")
    kind = df.schema[source].dataType
    if not isinstance(kind, T.DecimalType):
        raise TypeError(f"{source} must be a decimal column")
    return F.coalesce(F.col(source), F.lit(0)).cast(T.DecimalType(38, kind.scale))


def totals_before(df: DataFrame, keys: list[str], slices: list[str], totals: dict[str, str | None]) -> DataFrame:
    """Per key and slice: the totals of the key's earlier slices (no row for its first one).

    ``slices`` are columns in ascending order, NULLs first; ``totals`` maps an
    output column to the decimal column that it adds up, or to None for a
    count of rows.
    """
    sums = df.groupBy(*keys, *slices).agg(*[F.sum(_amount(df, source)).alias(out) for out, source in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, *slices, *[F.sum(out).over(earlier).alias(out) for out in totals])
    return before.where(F.col(next(iter(totals))).isNotNull())


def running_totals(
    df: DataFrame, before: DataFrame, keys: list[str], slices: list[str], order: list[Column], totals: dict[str, str | None]
) -> DataFrame:
    """Add to each row the ``totals`` of its key up to and including it.

    ``before`` comes from :func:`totals_before` over the same rows. ``order``
    puts the rows of one slice in a total order, and agrees with the slices.
    Totals keep the scale of what they add up, in a ``decimal(28, s)``;
    positions are ``bigint`` from 1. ``df`` is read once here and once for
    ``before``: give it as a written table if it is costly.
    """
    own = df.withColumns({_OWN: F.lit(True), **{out: _amount(df, source) for out, source in totals.items()}})
    both = own.unionByName(before.withColumn(_OWN, F.lit(False)), allowMissingColumns=True)
    window = Window.partitionBy(*keys, *slices).orderBy(F.col(_OWN).asc(), *order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def result(out, source):
        total = F.sum(out).over(window)
        return (total if source is None else total.cast(T.DecimalType(28, df.schema[source].dataType.scale))).alias(out)

    ran = both.select(*df.columns, _OWN, *[result(out, source) for out, source in totals.items()])
    return ran.where(_OWN).drop(_OWN)

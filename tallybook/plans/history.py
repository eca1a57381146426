"""Balance history by month.

Month-end balances and restatements are cumulative sums over a dense grid of
months per partner and company. The grid of one key is bounded by the
calendar span of the ledger (a few dozen months), so the per-key window
never grows with the number of lines, however skewed the partners are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.amounts import credit_part, debit_part, total
from tallybook.operators.scope import counted_lines
from tallybook.plans.postings import line_postings
from tallybook.sources.ledger import Ledger
from tallybook.sources.schemas import TOTAL
from tallybook.spec import ReportSpec

KEYS = ["partner_id", "company_id"]


def month_of(c) -> F.Column:
    return F.trunc(c, "month")


def dense_cumulative(
    deltas: DataFrame, keys: list[str], values: list[str], last_month: date, first_month: date | None = None
) -> DataFrame:
    """Cumulative sums of monthly ``values`` on a gap-free month grid per key.

    ``deltas`` has ``keys``, ``month`` (first day) and the monthly amounts.
    The grid of a key runs from its first month (or ``first_month`` if that
    is later) through ``last_month``; the sums include every earlier month.
    """
    last = F.lit(last_month.replace(day=1))
    first = deltas.groupBy(*keys).agg(F.min("month").alias("_first")).where(F.col("_first") <= last)
    grid = first.select(
        *keys, F.explode(F.sequence(F.col("_first"), last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    joined = grid.join(deltas, [*keys, "month"], "left")
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(
        *keys,
        "month",
        *[F.sum(F.coalesce(F.col(v), F.lit(0))).over(w).cast(TOTAL).alias(v) for v in values],
    )
    if first_month is not None:
        out = out.where(F.col("month") >= F.lit(first_month.replace(day=1)))
    return out


def monthly_closing_balances(ledger: Ledger, spec: ReportSpec, through: date) -> DataFrame:
    """Closing balance per partner, company and month end, carried through quiet months."""
    rows = line_postings(ledger, spec).where(F.col("date") <= F.lit(through))
    deltas = rows.groupBy(*KEYS, month_of("date").alias("month")).agg(total("balance").alias("balance"))
    cum = dense_cumulative(deltas, KEYS, ["balance"], through)
    return cum.select(
        *KEYS,
        F.last_day("month").alias("month_end"),
        debit_part("balance").alias("debit"),
        credit_part("balance").alias("credit"),
        "balance",
    )


def monthly_movement_summary(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Gross debits, credits, net movement and line count per partner, company and month."""
    rows = line_postings(ledger, spec)
    return rows.groupBy(*KEYS, month_of("date").alias("month")).agg(
        total("debit").alias("debit"),
        total("credit").alias("credit"),
        total("balance").alias("balance"),
        F.countDistinct("source_id").alias("line_count"),
    )


def first_reported_month(doc_create: F.Column) -> F.Column:
    """First month whose report could include a document keyed in at ``doc_create``.

    A month is reported on the 10th of the following month: a document keyed
    in before that day counts in the month's first report.
    """
    m = F.trunc(doc_create, "month")
    early = doc_create < F.date_add(m, 9).cast("timestamp")
    return F.when(early, F.add_months(m, -1)).otherwise(m)


def late_entry_restatement(
    ledger: Ledger, spec: ReportSpec, first_month: date, last_month: date
) -> DataFrame:
    """Month-end balances as first reported versus as known now, where they differ."""
    lines = counted_lines(ledger, spec).select(
        *KEYS, "balance", month_of("date").alias("_m"), "doc_create_date"
    )
    lines = lines.withColumn(
        "_known", F.greatest(F.col("_m"), first_reported_month(F.col("doc_create_date")))
    )
    now = lines.groupBy(*KEYS, F.col("_m").alias("month")).agg(total("balance").alias("now"))
    rep = lines.groupBy(*KEYS, F.col("_known").alias("month")).agg(total("balance").alias("reported"))
    deltas = now.join(rep, [*KEYS, "month"], "full")
    cum = dense_cumulative(deltas, KEYS, ["now", "reported"], last_month, first_month)
    return cum.where(F.col("now") != F.col("reported")).select(
        *KEYS,
        F.last_day("month").alias("month_end"),
        F.col("reported").alias("balance_as_reported"),
        F.col("now").alias("balance_now"),
        (F.col("now") - F.col("reported")).cast(TOTAL).alias("restatement"),
    )

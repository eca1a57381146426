"""Open items and how they settle each other, oldest first.

Laid end to end in order of age, the debts of an account cover a stretch of
money, and so do its credits. A debt and a credit settle each other where their
stretches overlap. To find overlaps without comparing all debts with all
credits, the stretch of an account is cut into equal sections with a bounded
number of items each. So an account with a third of all lines is matched by many
tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.amounts import total
from tallybook.operators.running import running_totals, totals_before
from tallybook.operators.scope import counted_lines
from tallybook.session import saved
from tallybook.sources.ledger import Ledger
from tallybook.sources.schemas import TOTAL
from tallybook.spec import ReportSpec

ACCOUNT = ["partner_id", "company_id", "account_id"]
SECTION_ITEMS = 5000


def open_items(ledger: Ledger, date_end: date) -> DataFrame:
    """Posted partner lines up to ``date_end`` with ``open``, what reconciliations leave of their balance.

    A reconciliation counts if both of its lines do and share partner, company
    and account. Debts are above 0, credits below.
    """
    lines = counted_lines(ledger, ReportSpec(date_end=date_end, doc_state="posted")).where(F.col("date") <= F.lit(date_end))
    lines = saved(lines.select("source_id", *ACCOUNT, "internal_type", "date", "doc_name", "balance"), "posted_lines")
    owner = F.struct(*ACCOUNT)
    debit, credit = (lines.select(F.col("source_id").alias(f"{s}_line_id"), owner.alias(s)) for s in ("debit", "credit"))
    pairs = ledger.table("reconciliations").join(debit, "debit_line_id").join(credit, "credit_line_id").where("debit = credit")
    sides = F.array(
        F.struct(F.col("debit_line_id").alias("source_id"), (-F.col("amount")).alias("settled")),
        F.struct(F.col("credit_line_id").alias("source_id"), F.col("amount").alias("settled")),
    )
    settled = pairs.select(F.explode(sides).alias("side")).groupBy("side.source_id").agg(total("side.settled").alias("settled"))
    left = F.col("balance") + F.coalesce("settled", F.lit(0))
    return lines.join(settled, "source_id", "left").withColumn("open", left.cast(TOTAL)).drop("settled")


def matches(items: DataFrame) -> DataFrame:
    """``(debit_line_id, credit_line_id, partner_id, company_id, account_id, amount)``: what open ``items`` settle, oldest first.

    ``items`` is read twice, so it comes from a written table.
    """
    items = items.where("open <> 0").select(
        *ACCOUNT, "source_id", "date", (F.col("open") > 0).alias("debt"), F.abs("open").cast(TOTAL).alias("amount")
    )
    keys, stop = [*ACCOUNT, "debt"], {"stop": "amount"}
    before = totals_before(items, keys, ["date"], stop)
    laid = running_totals(items, before, keys, ["date"], [F.col("source_id").asc()], stop)

    # Only the common stretch of debts and credits is settled.
    sums = items.groupBy(*ACCOUNT).agg(
        F.least(total(F.when(F.col("debt"), F.col("amount"))), total(F.when(~F.col("debt"), F.col("amount")))).alias("common"),
        F.min("debt").alias("credits_only"),
        F.max("debt").alias("debts"),
        F.ceil(F.count("*") / SECTION_ITEMS).alias("sections"),
    )
    width = (F.floor(F.col("common") * 100 / F.col("sections")) + 1) / 100
    sums = sums.where("debts AND NOT credits_only").select(*ACCOUNT, "common", width.cast(TOTAL).alias("width"))
    laid = laid.join(sums, ACCOUNT).withColumn("start", F.col("stop") - F.col("amount")).where("start < common")
    laid = laid.withColumn("stop", F.least("stop", "common"))
    laid = laid.withColumn("section", F.explode(F.expr("sequence(start div width, (stop - 0.01BD) div width)")))

    # Between two neighbouring ends lies one debt and one credit: those that end next.
    ends = laid.select(
        *ACCOUNT,
        "section",
        F.least(F.col("stop"), (F.col("section") + 1) * F.col("width")).alias("end"),
        (F.col("section") * F.col("width")).alias("first"),
        F.when(F.col("debt"), F.col("source_id")).alias("debit_line_id"),
        F.when(~F.col("debt"), F.col("source_id")).alias("credit_line_id"),
    )
    by = Window.partitionBy(*ACCOUNT, "section").orderBy("end", F.col("debit_line_id").asc_nulls_last())
    after = by.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = ends.select(
        *[F.first(c, ignorenulls=True).over(after).alias(c) for c in ("debit_line_id", "credit_line_id")],
        *ACCOUNT,
        (F.col("end") - F.coalesce(F.lag("end").over(by), F.col("first"))).alias("amount"),
    )
    pieces = pieces.where("amount > 0 AND debit_line_id IS NOT NULL AND credit_line_id IS NOT NULL")
    return pieces.groupBy("debit_line_id", "credit_line_id", *ACCOUNT).agg(total("amount").alias("amount"))

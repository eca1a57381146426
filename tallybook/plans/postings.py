"""The shared postings table.

Every report is an aggregate or a projection of one DataFrame: the counted
ledger lines (``row_kind = 'line'``) plus, on request, the attributed draft
payments (``row_kind = 'draft_payment'``), in one ledger-shaped schema. The
layout only changes the grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.amounts import total
from tallybook.operators.drafts import account_usage, attributed_drafts
from tallybook.operators.scope import counted_lines
from tallybook.session import saved
from tallybook.sources.ledger import Ledger
from tallybook.sources.schemas import MONEY
from tallybook.spec import ReportSpec


def line_postings(ledger: Ledger, spec: ReportSpec, mark: bool = False) -> DataFrame:
    """Counted lines; with ``mark``, see :func:`counted_lines`."""
    lines = counted_lines(ledger, spec, mark)
    return lines.select(
        F.lit("line").alias("row_kind"),
        "source_id",
        "partner_id",
        "company_id",
        "account_id",
        "code",
        "account_name",
        "date",
        "debit",
        "credit",
        "balance",
        "amount_currency",
        "currency_id",
        F.col("doc_state").alias("state"),
        "branch_id",
        "partner_branch_id",
        "analytic_account_id",
        "payment_id",
        F.lit(None).cast("string").alias("payment_type"),
        "name",
        "ref",
        "doc_name",
        "doc_type",
        "delivery_date",
        "notice_no",
        "move_id",
        *(["internal_type", "counted"] if mark else []),
    )


def draft_postings(ledger: Ledger, spec: ReportSpec, usage: DataFrame | None = None) -> DataFrame:
    """Attributed drafts; their foreign amount is NULL so foreign sums stay the lines'."""
    d = attributed_drafts(ledger, spec, usage)
    return d.select(
        F.lit("draft_payment").alias("row_kind"),
        "source_id",
        "partner_id",
        "company_id",
        "account_id",
        "code",
        "account_name",
        "date",
        "debit",
        "credit",
        "balance",
        F.lit(None).cast(MONEY).alias("amount_currency"),
        "currency_id",
        F.lit("draft").alias("state"),
        "branch_id",
        "partner_branch_id",
        F.lit(None).cast("long").alias("analytic_account_id"),
        F.lit(None).cast("long").alias("payment_id"),
        "payment_type",
        F.lit(None).cast("string").alias("name"),
        "ref",
        "doc_name",
        F.lit(None).cast("string").alias("doc_type"),
        F.col("date").alias("delivery_date"),
        "notice_no",
        F.lit(None).cast("long").alias("move_id"),
    )


def with_drafts(ledger: Ledger, spec: ReportSpec, marked: DataFrame) -> DataFrame:
    """The lines that count in ``marked`` and the drafts, put on accounts that partners have there.

    ``marked`` is read twice, so it comes from a written table.
    """
    lines = marked.where("counted").drop("internal_type", "counted")
    return lines.unionByName(draft_postings(ledger, spec, account_usage(marked)), allowMissingColumns=True)


def postings(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Counted lines, plus attributed drafts when the request includes them."""
    if not spec.include_drafts:
        return line_postings(ledger, spec)
    return with_drafts(ledger, spec, saved(line_postings(ledger, spec, mark=True), "postings"))


def summed_postings(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Postings for reports that only add them up.

    With drafts, the lines are first added up per partner, company, account
    and part of the period. That small table is written, and gives both the
    balances and the accounts that drafts may go to from one scan of the
    lines. Each of its rows has the latest date of its part.
    """
    if not spec.include_drafts:
        return line_postings(ledger, spec)
    part = F.lit(0)
    for edge in (spec.date_start, spec.date_end):
        if edge is not None:
            after = F.col("date") >= F.lit(edge) if edge is spec.date_start else F.col("date") > F.lit(edge)
            part = part + after.cast("int")
    keys = ["row_kind", "partner_id", "company_id", "account_id", "code", "account_name", "internal_type", "counted"]
    lines = line_postings(ledger, spec, mark=True)
    amounts = ["debit", "credit", "balance", "amount_currency"]
    sums = lines.groupBy(*keys, part.alias("part")).agg(F.max("date").alias("date"), *[total(a).alias(a) for a in amounts])
    return with_drafts(ledger, spec, saved(sums.drop("part"), "line_totals"))

"""Statements of account.

Per partner and company (partner layout) or per partner, company, account
code and name (account layout): a brought-forward row netting everything
before the period, then every counted line of the period (and, on request,
every attributed draft payment), with a running balance.

The scoped lines are written once, without their details where they only count
towards a brought-forward row. Everything else reads that table: the
brought-forward rows, the totals of each day, the accounts that partners use
(for drafts) and the period's rows, which are shuffled once, by layout key and
day. So a partner with a large share of the ledger is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.amounts import credit_part, debit_part, total
from tallybook.functions.labels import (
    ENGLISH,
    LabelSet,
    document_label,
    draft_payment_label,
    line_description,
    notice_number,
    type_rank,
)
from tallybook.operators.drafts import account_usage, attach_payments
from tallybook.operators.running import running_totals, totals_before
from tallybook.plans.balances import layout_keys, with_layout_columns, with_partner_names
from tallybook.plans.postings import draft_postings, line_postings
from tallybook.session import saved
from tallybook.sources.ledger import Ledger
from tallybook.sources.schemas import TOTAL
from tallybook.spec import ReportSpec

STATEMENT_COLUMNS = [
    "partner_id",
    "partner_name",
    "company_id",
    "code",
    "account_name",
    "row_kind",
    "source_id",
    "doc_date",
    "ref",
    "automatic_seq",
    "partner_branch_id",
    "type",
    "type_seq",
    "delivery_date",
    "analytic_account_id",
    "debit",
    "credit",
    "balance",
    "fc_debit",
    "fc_credit",
    "fc_balance",
]


# Detail columns a statement row carries from its posting; NULL on opening rows.
DETAIL_COLUMNS = {
    "source_id": "source_id",
    "date": "doc_date",
    "doc_name": "automatic_seq",
    "name": "name",
    "ref": "ref",
    "doc_type": "doc_type",
    "payment_id": "payment_id",
    "payment_type": "payment_type",
    "partner_branch_id": "partner_branch_id",
    "delivery_date": "delivery_date",
    "analytic_account_id": "analytic_account_id",
    "notice_no": "notice_no",
}


def _shaped(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """Postings up to the period's end, without details before it; lines that don't count keep their account only."""
    is_open = F.col("date") < F.lit(spec.date_start)
    marked = "counted" in postings.columns
    detailed = ~is_open & F.col("counted") if marked else ~is_open
    in_time = F.col("date") <= F.lit(spec.date_end)
    if marked:
        postings = postings.withColumn("counted", F.col("counted") & in_time)
    else:
        postings = postings.where(in_time)
    return postings.select(
        "partner_id",
        "company_id",
        "account_id",
        "code",
        "account_name",
        F.when(is_open, F.lit("opening")).otherwise(F.col("row_kind")).alias("row_kind"),
        *[F.when(detailed, F.col(c)).alias(name) for c, name in DETAIL_COLUMNS.items()],
        "debit",
        "credit",
        "balance",
        F.when(F.col("row_kind") == "line", F.col("amount_currency")).alias("fc"),
        *(["internal_type", "counted"] if marked else []),
    )


def _brought_forward(rows: DataFrame, spec: ReportSpec) -> DataFrame:
    """One row per layout key: the net of everything before the period."""
    keys = layout_keys(spec)
    sums = rows.where(F.col("row_kind") == "opening").groupBy(*keys).agg(total("balance").alias("balance"), total("fc").alias("fc"))
    if spec.hide_zero:
        sums = sums.where(F.col("balance") != 0)
    return with_layout_columns(sums, spec).select(
        *["partner_id", "company_id", "code", "account_name"],
        F.lit("opening").alias("row_kind"),
        debit_part("balance").alias("debit"),
        credit_part("balance").alias("credit"),
        "balance",
        "fc",
    )


def _unlabelled_rows(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Opening, line and draft rows of the statement, from a written table of its postings.

    With ``hide_zero``, brought-forward rows of nothing are left out.
    """
    spec.require_period()
    rows = saved(_shaped(line_postings(ledger, spec, mark=spec.include_drafts), spec), "statement")
    if spec.include_drafts:
        drafts = _shaped(draft_postings(ledger, spec, account_usage(rows)), spec)
        rows = rows.where("counted").drop("internal_type", "counted").unionByName(drafts)
    period = rows.where(F.col("row_kind") != "opening").drop("account_id")
    return period.unionByName(_brought_forward(rows, spec), allowMissingColumns=True)


def _labelled(ledger: Ledger, rows: DataFrame, labels: LabelSet) -> DataFrame:
    """Statement rows with their description, type label, rank and split foreign amounts."""
    j = attach_payments(ledger, rows)
    kind = F.col("row_kind")
    opening, line = kind == "opening", kind == "line"
    zero = F.lit(0).cast(TOTAL)
    name, doc_type, payment = F.col("name"), F.col("doc_type"), F.col("payment_id")
    direction, payment_name = F.col("payment_direction"), F.col("payment_name")
    described = line_description(
        labels, name, F.col("ref"), doc_type, F.col("automatic_seq"), payment, direction, payment_name
    )
    return j.select(
        "partner_id",
        "company_id",
        "code",
        "account_name",
        "row_kind",
        "source_id",
        "doc_date",
        F.when(opening, F.lit(labels.brought_forward)).when(line, described).otherwise(F.col("ref")).alias("ref"),
        "automatic_seq",
        "partner_branch_id",
        F.when(line, document_label(labels, name, doc_type, payment, direction))
        .when(~opening, draft_payment_label(labels, F.col("payment_type")))
        .alias("type"),
        F.when(line, type_rank(doc_type, payment)).when(~opening, F.lit(2)).cast("int").alias("type_seq"),
        "delivery_date",
        "analytic_account_id",
        F.col("debit").cast(TOTAL).alias("debit"),
        F.col("credit").cast(TOTAL).alias("credit"),
        F.col("balance").cast(TOTAL).alias("balance"),
        F.when(line | opening, debit_part("fc")).otherwise(zero).alias("fc_debit"),
        F.when(line | opening, credit_part("fc")).otherwise(zero).alias("fc_credit"),
        F.when(line | opening, F.col("fc")).otherwise(zero).cast(TOTAL).alias("fc_balance"),
        F.when(line, notice_number(doc_type, F.col("notice_no"))).otherwise(F.col("notice_no")).alias("notice_no"),
    )


def statement_rows(ledger: Ledger, spec: ReportSpec, labels: LabelSet = ENGLISH) -> DataFrame:
    """Opening, line and draft rows of the statement, without running balances."""
    return _labelled(ledger, _unlabelled_rows(ledger, spec), labels).drop("notice_no")


def opening_first() -> Column:
    return F.when(F.col("row_kind") == "opening", F.lit(0)).otherwise(F.lit(1)).asc()


def date_order() -> list[Column]:
    """Opening first, then date, document number (NULL last), kind, id."""
    return [
        opening_first(),
        F.col("doc_date").asc(),
        F.col("automatic_seq").asc_nulls_last(),
        F.col("row_kind").asc(),
        F.col("source_id").asc(),
    ]


def doc_no_order() -> list[Column]:
    """Opening first, then document number (NULL last), date, kind, id."""
    return [
        opening_first(),
        F.col("automatic_seq").asc_nulls_last(),
        F.col("doc_date").asc(),
        F.col("row_kind").asc(),
        F.col("source_id").asc(),
    ]


def extended_order() -> list[Column]:
    """Within a day: notice number, type rank, document number, partner branch."""
    return [
        opening_first(),
        F.col("doc_date").asc(),
        F.col("notice_no").asc_nulls_last(),
        F.col("type_seq").asc_nulls_last(),
        F.col("automatic_seq").asc_nulls_last(),
        F.col("partner_branch_id").asc_nulls_last(),
        F.col("source_id").asc(),
        F.col("row_kind").asc(),
    ]


# Document numbers sort within groups of equal first characters: about a thousand numbers like INV/2024/012345.
NUMBER_PREFIX = 12

ORDERS = {"date": date_order, "doc_no": doc_no_order, "extended": extended_order}


def _slices(order: str) -> dict[str, Column]:
    """What cuts a statement into parts that follow its order: days, or groups of document numbers."""
    if order != "doc_no":
        return {"_day": F.col("doc_date")}
    number = F.col("automatic_seq")
    return {
        "_period": F.col("row_kind") != "opening",
        "_unnumbered": number.isNull(),
        "_numbers": F.left(number, F.lit(NUMBER_PREFIX)),
    }


def statement(
    ledger: Ledger,
    spec: ReportSpec,
    labels: LabelSet = ENGLISH,
    order: str = "date",
    with_position: bool = False,
) -> DataFrame:
    """Statement rows with ``running_balance`` (and ``position``) per layout key.

    With ``hide_zero``, brought-forward rows of nothing are left out.
    """
    rows = _unlabelled_rows(ledger, spec)
    keys, slices = layout_keys(spec), _slices(order)
    totals = {"running_balance": "balance"}
    if with_position:
        totals["position"] = None
    before = totals_before(rows.withColumns(slices), keys, list(slices), totals)
    detailed = _labelled(ledger, rows, labels).withColumns(slices)
    out = with_partner_names(ledger, running_totals(detailed, before, keys, list(slices), ORDERS[order](), totals))
    return out.select(*STATEMENT_COLUMNS, *totals, *(["notice_no"] if order == "extended" else []))

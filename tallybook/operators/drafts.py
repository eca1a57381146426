"""Draft payments: turning unposted payments into ledger-shaped rows.

A draft payment has no journal lines yet. To count it in a report it is
attributed to one of its partner's control accounts: receivable for a
customer payment, payable otherwise, chosen among the accounts the partner
has lines on (any state or date). The partner's default account wins when it
is a candidate, else the lowest code, then id. The payment's company is the
partner's, or a configured default for shared partners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.labels import ENGLISH, LabelSet, draft_payment_label
from tallybook.operators.scope import branch_filter, currency_filter, partner_scope, scoped_accounts
from tallybook.sources.ledger import Ledger
from tallybook.sources.schemas import MONEY
from tallybook.spec import ReportSpec


def wanted_account_type(partner_type: Column) -> Column:
    return F.when(partner_type == "customer", F.lit("receivable")).otherwise(F.lit("payable"))


USAGE_COLUMNS = ["partner_id", "account_id", "code", "internal_type", "account_name"]


def partner_account_usage(ledger: Ledger) -> DataFrame:
    """Distinct (partner, receivable or payable account) pairs over all current lines."""
    accounts = ledger.table("accounts").select(
        F.col("id").alias("account_id"), "code", "internal_type", F.col("name").alias("account_name")
    )
    lines = ledger.current("move_lines").where(F.col("partner_id").isNotNull()).select("partner_id", "account_id")
    return account_usage(lines.join(ledger.small_or_plain("accounts", accounts), "account_id"))


def account_usage(lines: DataFrame) -> DataFrame:
    """The same from lines that are at hand, with their accounts' fields."""
    return lines.where(F.col("internal_type").isin("receivable", "payable")).select(*USAGE_COLUMNS).distinct()


def chosen_accounts(ledger: Ledger, usage: DataFrame | None = None) -> DataFrame:
    """Per partner and account type: the single account drafts go to.

    Columns ``partner_id, internal_type, account_id, code, account_name,
    candidate_count``.
    """
    usage = partner_account_usage(ledger) if usage is None else usage
    partners = ledger.dimension("partners").select(
        F.col("id").alias("_pid"), "receivable_account_id", "payable_account_id"
    )
    u = usage.join(partners, usage["partner_id"] == F.col("_pid"), "left")
    default = F.when(F.col("internal_type") == "receivable", F.col("receivable_account_id")).otherwise(
        F.col("payable_account_id")
    )
    rank = F.when(F.col("account_id") == default, F.lit(0)).otherwise(F.lit(1))
    best = F.min(F.struct(rank.alias("r"), "code", "account_id", "account_name"))
    return (
        u.groupBy("partner_id", "internal_type")
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("candidate_count"))
        .select(
            "partner_id",
            "internal_type",
            F.col("_best.account_id").alias("account_id"),
            F.col("_best.code").alias("code"),
            F.col("_best.account_name").alias("account_name"),
            "candidate_count",
        )
    )


def current_drafts(ledger: Ledger) -> DataFrame:
    """Current payments in state draft."""
    return ledger.current("payments").where(F.col("state") == "draft")


def attach_payments(ledger: Ledger, rows: DataFrame) -> DataFrame:
    """Add ``payment_name`` and ``payment_direction`` of the payment that each of ``rows`` stems from.

    Only rows with a ``payment_id`` are joined: all others would meet in the
    task of the NULL key. ``rows`` is read twice, so it comes from a written
    table.
    """
    payments = ledger.current("payments").select(
        F.col("id").alias("_payment"),
        F.col("name").alias("payment_name"),
        F.col("payment_type").alias("payment_direction"),
    )
    has = F.col("payment_id").isNotNull()
    linked = rows.where(has).join(payments, F.col("payment_id") == F.col("_payment"), "left").drop("_payment")
    return linked.unionByName(rows.where(~has), allowMissingColumns=True)


def draft_amounts(payment_type: Column, amount: Column) -> list[Column]:
    """Outbound debits the amount, inbound credits it; balance is signed by direction.

    A payment that is neither (a transfer) has 0 debit, 0 credit and a
    negative balance.
    """
    return [
        F.when(payment_type == "outbound", amount).otherwise(F.lit(0)).cast(MONEY).alias("debit"),
        F.when(payment_type == "inbound", amount).otherwise(F.lit(0)).cast(MONEY).alias("credit"),
        F.when(payment_type == "outbound", amount).otherwise(-amount).cast(MONEY).alias("balance"),
    ]


def draft_payment_rows(ledger: Ledger, labels: LabelSet = ENGLISH) -> DataFrame:
    """Each current draft payment as a statement-shaped row."""
    p = current_drafts(ledger)
    zero = F.lit(0).cast(MONEY)
    return p.select(
        F.col("id").alias("payment_id"),
        "partner_id",
        F.col("payment_date").alias("doc_date"),
        F.col("payment_date").alias("delivery_date"),
        F.col("communication").alias("ref"),
        F.col("name").alias("automatic_seq"),
        "partner_branch_id",
        "notice_no",
        draft_payment_label(labels, F.col("payment_type")).alias("type"),
        F.lit(2).cast("int").alias("type_seq"),
        *draft_amounts(F.col("payment_type"), F.col("amount")),
        zero.alias("fc_debit"),
        zero.alias("fc_credit"),
        zero.alias("fc_balance"),
    )


def attributed_drafts(ledger: Ledger, spec: ReportSpec, usage: DataFrame | None = None) -> DataFrame:
    """Draft payments in scope, each on an account and a company.

    ``single`` attribution puts a draft on one account; ``fan_out`` counts it
    once per candidate account (kept for comparison with figures produced
    that way). Drafts whose
    partner has no candidate account are left out (see the unmatched-drafts
    audit). Requests for posted documents only include no drafts. ``usage``
    gives the accounts that partners use, if the caller knows them already.
    """
    p = current_drafts(ledger).where(
        F.col("partner_id").isNotNull() & branch_filter(F.col("branch_id"), spec.branches)
    )
    if spec.doc_state == "posted":
        p = p.where(F.lit(False))
    if spec.partner_branches is not None:
        p = p.where(F.col("partner_branch_id").isin(list(spec.partner_branches)))
    p = partner_scope(ledger, spec, p)
    p = p.withColumn("_wanted", wanted_account_type(F.col("partner_type")))
    partners = ledger.dimension("partners").select(
        F.col("id").alias("_pid"), F.col("company_id").alias("_partner_company")
    )
    p = p.join(partners, p["partner_id"] == F.col("_pid"), "left").withColumn(
        "company_id", F.coalesce(F.col("_partner_company"), F.lit(spec.default_company).cast("long"))
    )
    if spec.companies:
        p = p.where(F.col("company_id").isin(list(spec.companies)))
    if spec.currency is not None:
        companies = ledger.dimension("companies").select(
            F.col("id").alias("_cc_company"), F.col("currency_id").alias("_company_currency")
        )
        p = p.join(companies, p["company_id"] == F.col("_cc_company"), "left").where(
            currency_filter(F.col("currency_id"), F.col("_company_currency"), spec.currency)
        )
    usage = partner_account_usage(ledger) if usage is None else usage
    cand = usage if spec.draft_attribution == "fan_out" else chosen_accounts(ledger, usage)
    cand = cand.select(
        F.col("partner_id").alias("_cand_partner"),
        F.col("internal_type").alias("_cand_type"),
        "account_id",
        "code",
        "account_name",
    ).join(scoped_accounts(ledger, spec).select("account_id"), "account_id", "left_semi")
    p = p.join(
        cand,
        (p["partner_id"] == F.col("_cand_partner")) & (p["_wanted"] == F.col("_cand_type")),
    )
    return p.select(
        F.col("id").alias("source_id"),
        "partner_id",
        "company_id",
        "account_id",
        "code",
        "account_name",
        F.col("payment_date").alias("date"),
        *draft_amounts(F.col("payment_type"), F.col("amount")),
        "currency_id",
        "branch_id",
        "partner_branch_id",
        F.col("name").alias("doc_name"),
        F.col("communication").alias("ref"),
        "payment_type",
        "notice_no",
    )

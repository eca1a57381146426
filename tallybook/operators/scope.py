"""Scoping a report: which lines, documents and accounts count.

A ledger line counts in a report when it carries a partner and a non-zero
balance, sits on a control account (a code used by some receivable or
payable account), and its current document is in the requested state and
carries a branch. The request narrows that further by company, branch,
partner branch, analytic account, currency, partner or cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.sources.ledger import Ledger
from tallybook.spec import ROLE_ACCOUNT_TYPE, ROLES, ReportSpec


def role_codes(ledger: Ledger, roles) -> DataFrame:
    """Distinct codes of accounts whose type belongs to one of ``roles``."""
    types = [ROLE_ACCOUNT_TYPE[r] for r in roles]
    return ledger.table("accounts").where(F.col("internal_type").isin(types)).select("code").distinct()


def scoped_accounts(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Accounts whose lines count: ``account_id, code, account_name, internal_type``.

    Codes match across companies: an account counts when its code is the
    code of any account of a requested role. Explicit codes restrict to those
    codes (and still to the roles' codes when the roles were narrowed).
    """
    acc = ledger.table("accounts").select(
        F.col("id").alias("account_id"),
        "code",
        F.col("name").alias("account_name"),
        "internal_type",
    )
    narrowed = set(spec.roles) != set(ROLES)
    if spec.codes is None or narrowed:
        acc = acc.join(ledger.small_or_plain("accounts", role_codes(ledger, spec.roles)), "code", "left_semi")
    if spec.codes is not None:
        acc = acc.where(F.col("code").isin(list(spec.codes)))
    return ledger.small_or_plain("accounts", acc)


def state_filter(state: Column, doc_state: str | None) -> Column:
    """Exact state when requested, else anything but cancelled."""
    if doc_state is None:
        return state != "cancel"
    return state == doc_state


def branch_filter(branch: Column, branches) -> Column:
    """Chosen branches, or any branch at all when none were chosen."""
    if branches:
        return branch.isin(list(branches))
    return branch.isNotNull()


def currency_filter(currency: Column, company_currency: Column, wanted) -> Column | None:
    """Lines in one currency; a NULL line currency means the company's own.

    ``wanted`` is a currency id, ``"company"`` for each company's own
    currency, or None for no filter. Nothing is converted.
    """
    if wanted is None:
        return None
    if wanted == "company":
        return currency.isNull() | (currency == company_currency)
    return (currency == F.lit(wanted)) | (currency.isNull() & (company_currency == F.lit(wanted)))


def scoped_moves(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Current documents in scope, with the header fields reports show."""
    m = ledger.current("moves")
    cond = state_filter(F.col("state"), spec.doc_state) & branch_filter(F.col("branch_id"), spec.branches)
    if spec.partner_branches is not None:
        cond &= F.col("partner_branch_id").isin(list(spec.partner_branches))
    if spec.companies:
        cond &= F.col("company_id").isin(list(spec.companies))
    m = m.where(cond)
    if spec.hide_reversed:
        from tallybook.operators.credit_notes import hidden_pair_ids

        m = m.join(hidden_pair_ids(ledger, spec), m["id"] == F.col("_hidden_id"), "left_anti")
    return m.select(
        F.col("id").alias("move_id"),
        F.col("name").alias("doc_name"),
        F.col("type").alias("doc_type"),
        F.col("state").alias("doc_state"),
        "branch_id",
        "partner_branch_id",
        F.col("company_id").alias("doc_company_id"),
        "delivery_date",
        "notice_no",
        F.col("create_date").alias("doc_create_date"),
        "reversed_entry_id",
    )


def partner_scope(ledger: Ledger, spec: ReportSpec, df: DataFrame, col: str = "partner_id") -> DataFrame:
    """One partner, or a cohort of a salesperson's customers and/or vendors."""
    if spec.partner is not None:
        return df.where(F.col(col) == F.lit(spec.partner))
    if spec.salesperson is not None or spec.cohort_customers or spec.cohort_suppliers:
        p = ledger.table("partners")
        cond = F.lit(True)
        if spec.salesperson is not None:
            cond &= F.col("salesperson_id") == F.lit(spec.salesperson)
        types = []
        if spec.cohort_customers:
            types.append("customer")
        if spec.cohort_suppliers:
            types.append("vendor")
        if types:
            cond &= F.col("partner_type").isin(types) | F.col("partner_type").isNull()
        cohort = ledger.small_or_plain("partners", p.where(cond).select(F.col("id").alias("_cohort_id")))
        return df.join(cohort, F.col(col) == F.col("_cohort_id"), "left_semi")
    return df


def counted_lines(ledger: Ledger, spec: ReportSpec, mark: bool = False) -> DataFrame:
    """Current partner lines that count in the report, with account and document fields.

    Dates are not cut here; the report shapes cut by period themselves. With
    ``mark``, the other lines on receivable and payable accounts stay as well
    and ``counted`` tells them apart, so that one scan also shows which
    accounts each partner uses.
    """
    spec.validate()
    lines = partner_scope(ledger, spec, ledger.current("move_lines").where(F.col("partner_id").isNotNull()))
    wanted = F.col("balance") != 0
    if spec.analytic is not None:
        wanted &= F.col("analytic_account_id").isin(list(spec.analytic))
    if spec.currency is not None:
        companies = ledger.dimension("companies").select(
            F.col("id").alias("_cc_company"), F.col("currency_id").alias("_company_currency")
        )
        lines = lines.join(companies, lines["company_id"] == F.col("_cc_company"), "left")
        wanted &= currency_filter(F.col("currency_id"), F.col("_company_currency"), spec.currency)
    accounts, moves = scoped_accounts(ledger, spec), scoped_moves(ledger, spec)
    if mark:
        lines = lines.withColumn("_wanted", wanted)
        accounts = _control_accounts(ledger, accounts)
        moves = moves.withColumn("_doc_counts", F.lit(True))
    else:
        lines = lines.where(wanted)
    lines = lines.select(
        F.col("id").alias("source_id"),
        "move_id",
        "partner_id",
        "company_id",
        "account_id",
        "analytic_account_id",
        "payment_id",
        "currency_id",
        "date",
        "name",
        "ref",
        "debit",
        "credit",
        "balance",
        "amount_currency",
        *(["_wanted"] if mark else []),
    )
    lines = lines.join(accounts, "account_id").join(moves, "move_id", "left" if mark else "inner")
    if mark:
        flags = ["_wanted", "_account_counts", "_doc_counts"]
        counted = F.col(flags[0]) & F.col(flags[1]) & F.col(flags[2])
        lines = lines.withColumn("counted", F.coalesce(counted, F.lit(False))).drop(*flags)
    return lines


def _control_accounts(ledger: Ledger, scoped: DataFrame) -> DataFrame:
    """All receivable and payable accounts and the ``scoped`` ones, with a flag on the latter."""
    scoped = scoped.select(F.col("account_id").alias("_scoped"))
    every = ledger.table("accounts").join(scoped, F.col("id") == F.col("_scoped"), "left")
    every = every.where(F.col("_scoped").isNotNull() | F.col("internal_type").isin(list(ROLE_ACCOUNT_TYPE.values())))
    return ledger.small_or_plain(
        "accounts",
        every.select(
            F.col("id").alias("account_id"),
            "code",
            F.col("name").alias("account_name"),
            "internal_type",
            F.col("_scoped").isNotNull().alias("_account_counts"),
        ),
    )

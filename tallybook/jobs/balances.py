"""Closing-balance jobs: what each partner owes, or is owed, at a date.

Every job reads the ledger under ``path`` and returns one row per partner and
company (partner layout, receivables and payables netted) or per partner,
company, account code and account name (account layout), with the net
balance split into debit and credit by sign and the foreign-currency amounts
alongside. The variants differ only in their :class:`ReportSpec`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.jobs.ingest import ledger_ingest
from tallybook.jobs.sql_parts import attributed_drafts, counted, d, dec, split
from tallybook.plans.balances import closing_balances, ranked
from tallybook.session import work_path
from tallybook.sources.ledger import load_ingested_ledger, load_ledger
from tallybook.spec import ReportSpec

DATE_START = date(2024, 1, 1)
DATE_END = date(2024, 12, 31)


def _closing(spark: SparkSession, path: str, spec: ReportSpec) -> DataFrame:
    return closing_balances(load_ledger(spark, path), spec)


def closing_balances_partner(spark, path, date_end=DATE_END):
    """Per partner and company: receivables and payables netted at ``date_end``."""
    return _closing(spark, path, ReportSpec(date_end=date_end))


def closing_balances_account(spark, path, date_end=DATE_END):
    """Per partner, company, account code and name at ``date_end``."""
    return _closing(spark, path, ReportSpec(date_end=date_end, layout="account"))


def closing_balances_drafts_partner(spark, path, date_end=DATE_END):
    """Partner layout, counting draft payments as if posted (one account each)."""
    return _closing(spark, path, ReportSpec(date_end=date_end, include_drafts=True))


def closing_balances_drafts_account(spark, path, date_end=DATE_END):
    """Account layout, counting draft payments as if posted (one account each)."""
    return _closing(spark, path, ReportSpec(date_end=date_end, layout="account", include_drafts=True))


def closing_balances_drafts_fan_out(spark, path, date_end=DATE_END):
    """Partner layout with each draft counted once per candidate account.

    The multiple counting is kept for comparison with figures produced that
    way; the single attribution is the one to report.
    """
    spec = ReportSpec(date_end=date_end, include_drafts=True, draft_attribution="fan_out")
    return _closing(spark, path, spec)


def closing_balances_posted_only(spark, path, date_end=DATE_END):
    """Posted documents only."""
    return _closing(spark, path, ReportSpec(date_end=date_end, doc_state="posted"))


def closing_balances_draft_state(spark, path, date_end=DATE_END):
    """Documents still in draft only: what unposted work would change."""
    return _closing(spark, path, ReportSpec(date_end=date_end, doc_state="draft"))


def closing_balances_foreign_currency(spark, path, date_end=DATE_END, currency=2):
    """Lines kept in one currency (NULL-currency lines when it is the company's own)."""
    return _closing(spark, path, ReportSpec(date_end=date_end, currency=currency))


def closing_balances_company_currency(spark, path, date_end=DATE_END):
    """Lines kept in each company's own currency."""
    return _closing(spark, path, ReportSpec(date_end=date_end, currency="company"))


def closing_balances_hide_zero(spark, path, date_end=DATE_END):
    """Without settled partners, numbered by partner name."""
    df = _closing(spark, path, ReportSpec(date_end=date_end, hide_zero=True))
    return ranked(df)


def summary_sorted_by_balance(spark, path, date_end=DATE_END):
    """Numbered from the largest amount owed to the largest amount due."""
    df = _closing(spark, path, ReportSpec(date_end=date_end))
    return ranked(df, F.col("balance"))


def closing_balances_from_ingest(spark, path, date_end=DATE_END, ingested: str | None = None):
    """Closing balances from the clean tables of the ingest job, which runs first unless ``ingested`` names its output."""
    if ingested is None:
        ingested = work_path(spark, "ingest_for_balances", unique=True)
        ledger_ingest(spark, path, out=ingested)
    return closing_balances(load_ingested_ledger(spark, ingested), ReportSpec(date_end=date_end))


def closing_balances_by_branch(spark, path, date_end=DATE_END, branches=(1, 2, 3)):
    """Documents of the chosen branches (empty: any branch)."""
    return _closing(spark, path, ReportSpec(date_end=date_end, branches=tuple(branches)))


def closing_balances_by_partner_branch(spark, path, date_end=DATE_END, partner_branches=tuple(range(1, 101))):
    """Documents of the chosen partner branches."""
    spec = ReportSpec(date_end=date_end, partner_branches=tuple(partner_branches))
    return _closing(spark, path, spec)


def closing_balances_by_account_code(spark, path, date_end=DATE_END, codes=("1110", "2110")):
    """Explicit account codes, matching same-code accounts of every company."""
    if not codes:
        raise ValueError("the account code set is empty")
    spec = ReportSpec(date_end=date_end, layout="account", codes=tuple(codes))
    return _closing(spark, path, spec)


def closing_balances_salesperson_cohort(spark, path, date_end=DATE_END, salesperson=1):
    """Customers (typed customer or untyped) that one salesperson looks after."""
    spec = ReportSpec(date_end=date_end, salesperson=salesperson, cohort_customers=True)
    return _closing(spark, path, spec)


def closing_balances_payables_only(spark, path, date_end=DATE_END):
    """What we owe suppliers: payable accounts only."""
    return _closing(spark, path, ReportSpec(date_end=date_end, roles=("supplier",)))


def closing_balances_by_company(spark, path, date_end=DATE_END, companies=(1, 2)):
    """Documents of the chosen companies, grouped by the line's company."""
    return _closing(spark, path, ReportSpec(date_end=date_end, companies=tuple(companies)))


# ---------------------------------------------------------------------------
# The same results stated in SQL.


def closing_sql(
    layout: str = "partner",
    date_end: date = DATE_END,
    types=("receivable", "payable"),
    state: str = "m.state <> 'cancel'",
    extra: str = "",
    drafts: str | None = None,
    hide_zero: bool = False,
    order: str | None = None,
) -> str:
    keys = "partner_id, company_id" + (", code, account_name" if layout == "account" else "")
    rows = f"SELECT 'line' AS row_kind, {keys}, balance, amount_currency FROM counted WHERE date <= {d(date_end)}"
    ctes = counted(types, state, extra)
    if drafts:
        ctes += "," + attributed_drafts(fan_out=drafts == "fan_out")
        rows += (
            f" UNION ALL SELECT 'draft_payment', {keys}, balance, NULL FROM drafts"
            f" WHERE date <= {d(date_end)}"
        )
    code_cols = "g.code, g.account_name" if layout == "account" else "'' AS code, '' AS account_name"
    having = "WHERE g.balance <> 0" if hide_zero else ""
    pos = f", row_number() OVER (ORDER BY {order}) AS position" if order else ""
    return f"""{ctes},
r AS ({rows}),
g AS (SELECT {keys}, sum(balance) AS balance, sum(amount_currency) AS fc_balance FROM r GROUP BY {keys})
SELECT g.partner_id, p.name AS partner_name, g.company_id, {code_cols},
       {split('g.balance')}, {dec('g.balance', 'balance')},
       {split('g.fc_balance', 'fc_')}, {dec('g.fc_balance', 'fc_balance')}{pos}
FROM g LEFT JOIN partners p ON p.id = g.partner_id {having}"""


CLOSING_BALANCES_PARTNER_SQL = closing_sql()
CLOSING_BALANCES_ACCOUNT_SQL = closing_sql(layout="account")
CLOSING_BALANCES_DRAFTS_PARTNER_SQL = closing_sql(drafts="single")
CLOSING_BALANCES_DRAFTS_ACCOUNT_SQL = closing_sql(layout="account", drafts="single")
CLOSING_BALANCES_DRAFTS_FAN_OUT_SQL = closing_sql(drafts="fan_out")
CLOSING_BALANCES_POSTED_ONLY_SQL = closing_sql(state="m.state = 'posted'")
CLOSING_BALANCES_DRAFT_STATE_SQL = closing_sql(state="m.state = 'draft'")
CLOSING_BALANCES_FOREIGN_CURRENCY_SQL = closing_sql(
    extra="AND (l.currency_id = 2 OR (l.currency_id IS NULL AND "
    "(SELECT c.currency_id FROM companies c WHERE c.id = l.company_id) = 2))"
)
CLOSING_BALANCES_COMPANY_CURRENCY_SQL = closing_sql(
    extra="AND (l.currency_id IS NULL OR l.currency_id = "
    "(SELECT c.currency_id FROM companies c WHERE c.id = l.company_id))"
)
CLOSING_BALANCES_HIDE_ZERO_SQL = closing_sql(
    hide_zero=True, order="p.name ASC NULLS LAST, g.partner_id, g.company_id"
)
SUMMARY_SORTED_BY_BALANCE_SQL = closing_sql(
    order="g.balance DESC, p.name ASC NULLS LAST, g.partner_id, g.company_id"
)
CLOSING_BALANCES_BY_BRANCH_SQL = closing_sql(extra="AND m.branch_id IN (1, 2, 3)")
CLOSING_BALANCES_BY_PARTNER_BRANCH_SQL = closing_sql(extra="AND m.partner_branch_id BETWEEN 1 AND 100")
CLOSING_BALANCES_BY_ACCOUNT_CODE_SQL = closing_sql(
    layout="account",
    types=("receivable", "payable", "liquidity", "other"),
    extra="AND a.code IN ('1110', '2110')",
)
CLOSING_BALANCES_SALESPERSON_COHORT_SQL = closing_sql(
    extra="AND l.partner_id IN (SELECT id FROM partners WHERE salesperson_id = 1 "
    "AND (partner_type = 'customer' OR partner_type IS NULL))"
)
CLOSING_BALANCES_PAYABLES_ONLY_SQL = closing_sql(types=("payable",))
CLOSING_BALANCES_BY_COMPANY_SQL = closing_sql(extra="AND m.company_id IN (1, 2)")

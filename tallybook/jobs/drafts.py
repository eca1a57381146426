"""Draft-payment jobs: account usage, attribution, statement rows and totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tallybook.jobs.sql_parts import CURRENT, attributed_drafts, counted, d, dec
from tallybook.operators.drafts import (
    chosen_accounts,
    current_drafts,
    draft_payment_rows as draft_rows_operator,
    partner_account_usage as usage_operator,
    wanted_account_type,
)
from tallybook.plans.postings import draft_postings, postings
from tallybook.session import work_path
from tallybook.sources.ledger import load_ledger
from tallybook.sources.schemas import MONEY, TOTAL
from tallybook.spec import ReportSpec

DATE_START = date(2024, 1, 1)
DATE_END = date(2024, 12, 31)


def partner_account_usage(spark, path):
    """Every receivable or payable account each partner has lines on, in any state or date."""
    return usage_operator(load_ledger(spark, path)).select("partner_id", "account_id", "code", "internal_type")


def draft_payment_attribution(spark, path, default_company=1):
    """Each draft payment with a partner, on exactly one of its partner's accounts."""
    led = load_ledger(spark, path)
    p = current_drafts(led).where(F.col("partner_id").isNotNull())
    p = p.withColumn("_wanted", wanted_account_type(F.col("partner_type")))
    ch = chosen_accounts(led).select(
        F.col("partner_id").alias("_c_partner"),
        F.col("internal_type").alias("_c_type"),
        "account_id",
        "code",
        "account_name",
    )
    partners = led.dimension("partners").select(F.col("id").alias("_pid"), F.col("company_id").alias("_pc"))
    j = p.join(ch, (p["partner_id"] == F.col("_c_partner")) & (p["_wanted"] == F.col("_c_type"))).join(
        partners, p["partner_id"] == F.col("_pid"), "left"
    )
    return j.select(
        F.col("id").alias("payment_id"),
        "partner_id",
        F.coalesce(F.col("_pc"), F.lit(default_company).cast("long")).alias("company_id"),
        "account_id",
        "code",
        "account_name",
    )


def draft_payment_rows(spark, path):
    """Each current draft payment as a ledger-shaped statement row."""
    return draft_rows_operator(load_ledger(spark, path))


def draft_payment_totals(spark, path, date_start=DATE_START, date_end=DATE_END):
    """Attributed draft totals per partner, company and code for the opening, period and closing parts."""
    led = load_ledger(spark, path)
    spec = ReportSpec(date_start=date_start, date_end=date_end, include_drafts=True)
    dp = draft_postings(led, spec)
    start, end = F.lit(date_start), F.lit(date_end)
    parts = F.array(
        F.when(F.col("date") < start, F.lit("opening")),
        F.when((F.col("date") >= start) & (F.col("date") <= end), F.lit("period")),
        F.when(F.col("date") <= end, F.lit("closing")),
    )
    rows = dp.select("partner_id", "company_id", "code", "debit", "credit", "balance", F.explode(parts).alias("part"))
    return (
        rows.where(F.col("part").isNotNull())
        .groupBy("partner_id", "company_id", "code", "part")
        .agg(
            F.sum("debit").cast(TOTAL).alias("debit"),
            F.sum("credit").cast(TOTAL).alias("credit"),
            F.sum("balance").cast(TOTAL).alias("balance"),
        )
    )


POSTINGS_OUTPUT = [
    "row_kind",
    "source_id",
    "partner_id",
    "company_id",
    "account_id",
    "code",
    "date",
    "state",
    "branch_id",
    "currency_id",
    "debit",
    "credit",
    "balance",
    "amount_currency",
]


def partner_postings(spark, path, out: str | None = None):
    """Write the shared postings table (counted lines and attributed drafts) and return it.

    ``out`` defaults to a folder under the shared checkpoint folder; an
    earlier table there is replaced.
    """
    led = load_ledger(spark, path)
    p = postings(led, ReportSpec(include_drafts=True))
    p = p.select(
        *POSTINGS_OUTPUT[:-1],
        F.when(F.col("row_kind") == "draft_payment", F.lit(0))
        .otherwise(F.col("amount_currency"))
        .cast(MONEY)
        .alias("amount_currency"),
    )
    target = out or work_path(spark, "partner_postings")
    p.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*POSTINGS_OUTPUT)


# ---------------------------------------------------------------------------
# The same results stated in SQL.

PARTNER_ACCOUNT_USAGE_SQL = f"""WITH {CURRENT}
SELECT DISTINCT l.partner_id, l.account_id, a.code, a.internal_type FROM cur_lines l JOIN accounts a ON a.id = l.account_id
WHERE l.partner_id IS NOT NULL AND a.internal_type IN ('receivable', 'payable')"""

DRAFT_PAYMENT_ATTRIBUTION_SQL = f"""WITH {CURRENT},
usage AS (SELECT DISTINCT l.partner_id, l.account_id, a.code, a.name, a.internal_type FROM cur_lines l
  JOIN accounts a ON a.id = l.account_id WHERE l.partner_id IS NOT NULL AND a.internal_type IN ('receivable', 'payable')),
c AS (SELECT p.id AS payment_id, p.partner_id, COALESCE(pr.company_id, 1) AS company_id, u.account_id, u.code, u.name AS account_name,
        row_number() OVER (PARTITION BY p.id ORDER BY CASE WHEN u.account_id = CASE WHEN u.internal_type = 'receivable'
          THEN pr.receivable_account_id ELSE pr.payable_account_id END THEN 0 ELSE 1 END, u.code, u.account_id) AS rk
      FROM cur_payments p JOIN usage u ON u.partner_id = p.partner_id
        AND u.internal_type = CASE WHEN p.partner_type = 'customer' THEN 'receivable' ELSE 'payable' END
      LEFT JOIN partners pr ON pr.id = p.partner_id
      WHERE p.state = 'draft' AND p.partner_id IS NOT NULL)
SELECT payment_id, partner_id, company_id, account_id, code, account_name FROM c WHERE rk = 1"""

DRAFT_PAYMENT_ROWS_SQL = f"""WITH {CURRENT}
SELECT id AS payment_id, partner_id, payment_date AS doc_date, payment_date AS delivery_date, communication AS ref,
       name AS automatic_seq, partner_branch_id, notice_no,
       CASE WHEN payment_type = 'inbound' THEN 'Receipt voucher' ELSE 'Payment voucher' END AS type, 2 AS type_seq,
       CAST(CASE WHEN payment_type = 'outbound' THEN amount ELSE 0 END AS DECIMAL(18,2)) AS debit,
       CAST(CASE WHEN payment_type = 'inbound' THEN amount ELSE 0 END AS DECIMAL(18,2)) AS credit,
       CAST(CASE WHEN payment_type = 'outbound' THEN amount ELSE -amount END AS DECIMAL(18,2)) AS balance,
       CAST(0 AS DECIMAL(18,2)) AS fc_debit, CAST(0 AS DECIMAL(18,2)) AS fc_credit, CAST(0 AS DECIMAL(18,2)) AS fc_balance
FROM cur_payments WHERE state = 'draft'"""

DRAFT_PAYMENT_TOTALS_SQL = f"""WITH {CURRENT},{attributed_drafts()},
parts AS (
  SELECT 'opening' AS part, * FROM drafts WHERE date < {d(DATE_START)}
  UNION ALL SELECT 'period', * FROM drafts WHERE date BETWEEN {d(DATE_START)} AND {d(DATE_END)}
  UNION ALL SELECT 'closing', * FROM drafts WHERE date <= {d(DATE_END)})
SELECT partner_id, company_id, code, part, {dec('sum(debit)', 'debit')}, {dec('sum(credit)', 'credit')},
       {dec('sum(balance)', 'balance')}
FROM parts GROUP BY ALL"""

PARTNER_POSTINGS_SQL = (
    counted()
    + ","
    + attributed_drafts()
    + """
SELECT 'line' AS row_kind, source_id, partner_id, company_id, account_id, code, date, doc_state AS state, branch_id,
       currency_id, debit, credit, balance, amount_currency FROM counted
UNION ALL
SELECT 'draft_payment', d.source_id, d.partner_id, d.company_id, d.account_id, d.code, d.date, 'draft',
       p.branch_id, p.currency_id, CAST(d.debit AS DECIMAL(18,2)), CAST(d.credit AS DECIMAL(18,2)),
       CAST(d.balance AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))
FROM drafts d JOIN cur_payments p ON p.id = d.source_id"""
)

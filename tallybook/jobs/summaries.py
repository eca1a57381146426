"""Movement summaries, opening balances, rankings, sections and reconciliations.

Movement summaries give, per partner and company (or per control account
code), the opening balance before a period and the gross debits and credits
within it. The other jobs here rank, section and reconcile those figures.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.amounts import total
from tallybook.jobs.sql_parts import attributed_drafts, counted, d, dec, split
from tallybook.plans.balances import closing_balances, movement_summary, ranked
from tallybook.plans.balances import opening_balances as opening_plan
from tallybook.plans.history import (
    late_entry_restatement as restatement_plan,
)
from tallybook.plans.history import (
    monthly_closing_balances as monthly_closing_plan,
)
from tallybook.plans.history import (
    monthly_movement_summary as monthly_movement_plan,
)
from tallybook.plans.postings import line_postings
from tallybook.plans.sections import opening_separated_totals
from tallybook.plans.sections import section_totals as sections_plan
from tallybook.plans.statements import statement_rows
from tallybook.session import saved
from tallybook.sources.ledger import load_ledger
from tallybook.sources.schemas import TOTAL
from tallybook.spec import ReportSpec

DATE_START = date(2024, 1, 1)
DATE_END = date(2024, 12, 31)
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


class ReconciliationError(AssertionError):
    """Raised when figures that must agree do not."""


def _fail_if_different(df: DataFrame, what: str) -> DataFrame:
    df = saved(df, "reconciled")
    bad = df.where(F.col("difference") != 0).limit(5).collect()
    if bad:
        raise ReconciliationError(f"{what} does not reconcile for {[tuple(r[:2]) for r in bad]}")
    return df


def _period(date_start, date_end, **kw) -> ReportSpec:
    return ReportSpec(date_start=date_start, date_end=date_end, **kw)


def movement_summary_partner(spark, path, date_start=DATE_START, date_end=DATE_END):
    """Opening balance and gross period movement per partner and company."""
    return movement_summary(load_ledger(spark, path), _period(date_start, date_end))


def movement_summary_account(spark, path, date_start=DATE_START, date_end=DATE_END):
    """Opening balance and gross period movement per partner, company and account code."""
    return movement_summary(load_ledger(spark, path), _period(date_start, date_end, layout="account"))


def movement_summary_drafts_partner(spark, path, date_start=DATE_START, date_end=DATE_END):
    """Partner-layout movement summary with draft payments counted as movements."""
    spec = _period(date_start, date_end, include_drafts=True)
    return movement_summary(load_ledger(spark, path), spec)


def movement_summary_hide_zero(spark, path, date_start=DATE_START, date_end=DATE_END, drafts=True):
    """Movement summary without settled partners, numbered from the largest amount owed to the largest due."""
    spec = _period(date_start, date_end, include_drafts=drafts, hide_zero=True)
    rows = movement_summary(load_ledger(spark, path), spec)
    return ranked(rows, F.col("op_balance") + F.col("move_balance"))


def movement_summary_drafts_account(spark, path, date_start=DATE_START, date_end=DATE_END):
    """Account-layout movement summary with draft payments counted as movements."""
    spec = _period(date_start, date_end, layout="account", include_drafts=True)
    return movement_summary(load_ledger(spark, path), spec)


def movement_summary_foreign_currency(spark, path, date_start=DATE_START, date_end=DATE_END, currency=2):
    """Movement summary of lines kept in one currency, unconverted."""
    spec = _period(date_start, date_end, currency=currency)
    return movement_summary(load_ledger(spark, path), spec)


def opening_balances(spark, path, date_start=DATE_START):
    """Brought-forward row per partner and company."""
    return opening_plan(load_ledger(spark, path), ReportSpec(date_start=date_start))


def balance_rollforward_check(spark, path, date_start=DATE_START, date_end=DATE_END):
    """Opening plus period movement against the closing balance; fails on any difference."""
    led = load_ledger(spark, path)
    spec = _period(date_start, date_end)
    ms = movement_summary(led, spec).select("partner_id", "company_id", "op_balance", "move_balance")
    cb = closing_balances(led, spec).select("partner_id", "company_id", F.col("balance").alias("closing"))
    j = ms.join(cb, ["partner_id", "company_id"], "full")
    zero = F.lit(0).cast(TOTAL)
    out = j.select(
        "partner_id",
        "company_id",
        F.coalesce("op_balance", zero).alias("opening_balance"),
        F.coalesce("move_balance", zero).alias("period_balance"),
        F.coalesce("closing", zero).alias("closing_balance"),
    ).withColumn(
        "difference",
        (F.col("opening_balance") + F.col("period_balance") - F.col("closing_balance")).cast(TOTAL),
    )
    return _fail_if_different(out, "opening plus movement against closing")


def layout_consistency_check(spark, path, date_end=DATE_END):
    """Account-layout balances summed per partner and company against the partner layout."""
    led = load_ledger(spark, path)
    part = closing_balances(led, ReportSpec(date_end=date_end)).select(
        "partner_id", "company_id", F.col("balance").alias("partner_balance")
    )
    acc = (
        closing_balances(led, ReportSpec(date_end=date_end, layout="account"))
        .groupBy("partner_id", "company_id")
        .agg(total("balance").alias("account_sum"), F.count(F.lit(1)).alias("account_rows"))
    )
    zero = F.lit(0).cast(TOTAL)
    out = part.join(acc, ["partner_id", "company_id"], "full").select(
        "partner_id",
        "company_id",
        F.coalesce("partner_balance", zero).alias("partner_balance"),
        F.coalesce("account_sum", zero).alias("account_sum"),
        F.coalesce("account_rows", F.lit(0)).cast("long").alias("account_rows"),
    )
    out = out.withColumn("difference", (F.col("partner_balance") - F.col("account_sum")).cast(TOTAL))
    return _fail_if_different(out, "account layout against partner layout")


def top_debtors(spark, path, date_end=DATE_END, top=10):
    """The partners owing the most per company (ranked 1 to ``top``).

    The per-company ranking keeps only ``top`` rows per company on each task
    before the shuffle, so one company holding most partners costs little.
    """
    cb = closing_balances(load_ledger(spark, path), ReportSpec(date_end=date_end)).where(
        F.col("balance") > 0
    )
    w = Window.partitionBy("company_id").orderBy(F.col("balance").desc(), F.col("partner_id").asc())
    return (
        cb.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= top)
        .select("company_id", F.col("_rn").cast("int").alias("rank"), "partner_id", "partner_name", "balance")
    )


def section_totals(spark, path, date_end=DATE_END):
    """Per company section: sums of the already netted partner rows."""
    cb = closing_balances(load_ledger(spark, path), ReportSpec(date_end=date_end))
    return sections_plan(cb, "company_id", ["debit", "credit", "balance", "fc_debit", "fc_credit"])


def section_totals_opening_separated(spark, path, date_start=DATE_START, date_end=DATE_END):
    """Per company: brought-forward debits and credits apart from period lines."""
    rows = statement_rows(load_ledger(spark, path), _period(date_start, date_end))
    return opening_separated_totals(rows)


def monthly_closing_balances(spark, path, through=DATE_END):
    """Each partner's month-end balance per company, including quiet months."""
    return monthly_closing_plan(load_ledger(spark, path), ReportSpec(), through)


def monthly_movement_summary(spark, path):
    """Gross debits, credits, net movement and line count per partner, company and month."""
    return monthly_movement_plan(load_ledger(spark, path), ReportSpec())


def late_entry_restatement(spark, path, first_month=date(2021, 1, 1), last_month=DATE_END):
    """How back-dated documents changed month-end balances after they were first reported."""
    return restatement_plan(load_ledger(spark, path), ReportSpec(), first_month, last_month)


def approx_partner_balance_quantiles(spark, path, date_end=DATE_END, quantiles=QUANTILES, accuracy=10000):
    """Approximate quantiles of partner closing balances per company.

    ``percentile_approx`` keeps a bounded sketch per company and merges
    sketches map-side; its rank error is at most ``1 / accuracy`` of the
    company's partner count.
    """
    cb = closing_balances(load_ledger(spark, path), ReportSpec(date_end=date_end))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = cb.groupBy("company_id").agg(
        F.percentile_approx("balance", qs, accuracy).alias("_values")
    )
    return agg.select(
        "company_id", F.posexplode(F.col("_values")).alias("_i", "value")
    ).select(
        "company_id",
        F.element_at(qs, F.col("_i") + 1).alias("q"),
        F.col("value").cast(TOTAL).alias("value"),
    )


def approx_active_partners(spark, path, rsd=0.01):
    """Approximate distinct active partners per company and month (HyperLogLog++)."""
    rows = line_postings(load_ledger(spark, path), ReportSpec())
    return rows.groupBy("company_id", F.trunc("date", "month").alias("month")).agg(
        F.approx_count_distinct("partner_id", rsd).alias("partners")
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL.


def movement_sql(
    layout="partner", drafts=False, extra="", date_start=DATE_START, date_end=DATE_END
) -> str:
    keys = "partner_id, company_id" + (", code, account_name" if layout == "account" else "")
    ctes = counted(extra=extra)
    rows = f"SELECT 'line' AS row_kind, {keys}, date, debit, credit, balance, amount_currency FROM counted WHERE date <= {d(date_end)}"
    if drafts:
        ctes += "," + attributed_drafts()
        rows += f" UNION ALL SELECT 'draft_payment', {keys}, date, debit, credit, balance, NULL FROM drafts WHERE date <= {d(date_end)}"

    def part(name, cond):
        return (
            f"{name} AS (SELECT {keys}, sum(debit) AS dr, sum(credit) AS cr, sum(balance) AS b, "
            f"sum(COALESCE(amount_currency, 0)) AS f FROM r WHERE {cond} GROUP BY {keys})"
        )

    codes = "k.code, k.account_name" if layout == "account" else "'' AS code, '' AS account_name"
    cols = []
    for alias, prefix in (("op", "op_"), ("mv", "move_")):
        cols += [
            dec(f"COALESCE({alias}.dr, 0)", f"{prefix}debit"),
            dec(f"COALESCE({alias}.cr, 0)", f"{prefix}credit"),
            dec(f"COALESCE({alias}.b, 0)", f"{prefix}balance"),
            split(f"COALESCE({alias}.f, 0)", f"{prefix}fc_"),
            dec(f"COALESCE({alias}.f, 0)", f"{prefix}fc_balance"),
        ]
    using = "USING (" + keys + ")"
    return f"""{ctes},
r AS ({rows}),
{part('op', f'date < {d(date_start)}')},
{part('mv', f'date >= {d(date_start)}')},
k AS (SELECT DISTINCT {keys} FROM r)
SELECT k.partner_id, p.name AS partner_name, k.company_id, {codes}, {', '.join(cols)}
FROM k LEFT JOIN op {using} LEFT JOIN mv {using} LEFT JOIN partners p ON p.id = k.partner_id"""


MOVEMENT_SUMMARY_PARTNER_SQL = movement_sql()
MOVEMENT_SUMMARY_ACCOUNT_SQL = movement_sql(layout="account")
MOVEMENT_SUMMARY_DRAFTS_PARTNER_SQL = movement_sql(drafts=True)
MOVEMENT_SUMMARY_DRAFTS_ACCOUNT_SQL = movement_sql(layout="account", drafts=True)
MOVEMENT_SUMMARY_FOREIGN_CURRENCY_SQL = movement_sql(extra="AND l.currency_id = 2")

OPENING_BALANCES_SQL = (
    counted()
    + f""",
g AS (SELECT partner_id, company_id, sum(balance) AS b, sum(amount_currency) AS f FROM counted
      WHERE date < {d(DATE_START)} GROUP BY partner_id, company_id)
SELECT g.partner_id, p.name AS partner_name, g.company_id, '' AS code, '' AS account_name,
       {split('b')}, {dec('b', 'balance')}, {split('f', 'fc_')}, {dec('f', 'fc_balance')},
       CAST(NULL AS DATE) AS doc_date, 'Brought forward' AS ref
FROM g LEFT JOIN partners p ON p.id = g.partner_id"""
)

BALANCE_ROLLFORWARD_CHECK_SQL = (
    counted()
    + f"""
SELECT partner_id, company_id,
       {dec(f"sum(CASE WHEN date < {d(DATE_START)} THEN balance ELSE 0 END)", 'opening_balance')},
       {dec(f"sum(CASE WHEN date >= {d(DATE_START)} THEN balance ELSE 0 END)", 'period_balance')},
       {dec('sum(balance)', 'closing_balance')}, CAST(0 AS DECIMAL(28,2)) AS difference
FROM counted WHERE date <= {d(DATE_END)} GROUP BY partner_id, company_id"""
)

LAYOUT_CONSISTENCY_CHECK_SQL = (
    counted()
    + f""",
a AS (SELECT partner_id, company_id, code, account_name, sum(balance) AS b FROM counted
      WHERE date <= {d(DATE_END)} GROUP BY ALL)
SELECT partner_id, company_id, {dec('sum(b)', 'partner_balance')}, {dec('sum(b)', 'account_sum')},
       count(*) AS account_rows, CAST(0 AS DECIMAL(28,2)) AS difference
FROM a GROUP BY partner_id, company_id"""
)

TOP_DEBTORS_SQL = (
    counted()
    + f""",
g AS (SELECT partner_id, company_id, sum(balance) AS b FROM counted WHERE date <= {d(DATE_END)} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY b DESC, partner_id) AS rk FROM g WHERE b > 0)
SELECT r.company_id, CAST(rk AS INTEGER) AS rank, r.partner_id, p.name AS partner_name, {dec('b', 'balance')}
FROM r LEFT JOIN partners p ON p.id = r.partner_id WHERE rk <= 10"""
)

SECTION_TOTALS_SQL = (
    counted()
    + f""",
g AS (SELECT partner_id, company_id, sum(balance) AS b, sum(amount_currency) AS f FROM counted
      WHERE date <= {d(DATE_END)} GROUP BY ALL),
s AS (SELECT company_id, {split('b')}, b, {split('f', 'fc_')} FROM g)
SELECT company_id, {dec('sum(debit)', 'debit')}, {dec('sum(credit)', 'credit')}, {dec('sum(b)', 'balance')},
       {dec('sum(fc_debit)', 'fc_debit')}, {dec('sum(fc_credit)', 'fc_credit')}, count(*) AS row_count
FROM s GROUP BY company_id"""
)

SECTION_TOTALS_OPENING_SEPARATED_SQL = (
    counted()
    + f""",
o AS (SELECT partner_id, company_id, sum(balance) AS b FROM counted WHERE date < {d(DATE_START)} GROUP BY ALL),
rows AS (
  SELECT company_id, 1 AS is_open, CASE WHEN b > 0 THEN b ELSE 0 END AS debit,
         CASE WHEN b < 0 THEN -b ELSE 0 END AS credit, b AS balance FROM o
  UNION ALL
  SELECT company_id, 0, debit, credit, balance FROM counted
  WHERE date BETWEEN {d(DATE_START)} AND {d(DATE_END)})
SELECT company_id,
       {dec('sum(CASE WHEN is_open = 1 THEN debit ELSE 0 END)', 'op_debit')},
       {dec('sum(CASE WHEN is_open = 1 THEN credit ELSE 0 END)', 'op_credit')},
       {dec('sum(CASE WHEN is_open = 0 THEN debit ELSE 0 END)', 'debit')},
       {dec('sum(CASE WHEN is_open = 0 THEN credit ELSE 0 END)', 'credit')},
       {dec('sum(balance)', 'balance')}
FROM rows GROUP BY company_id"""
)

MONTHLY_CLOSING_BALANCES_SQL = (
    counted()
    + f""",
k AS (SELECT partner_id, company_id, min(date_trunc('month', date)) AS first FROM counted
      WHERE date <= {d(DATE_END)} GROUP BY ALL),
grid AS (SELECT partner_id, company_id, CAST(unnest(generate_series(first, DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM k),
b AS (SELECT g.partner_id, g.company_id, last_day(g.month) AS month_end,
        (SELECT COALESCE(sum(c.balance), 0) FROM counted c WHERE c.partner_id = g.partner_id
           AND c.company_id = g.company_id AND c.date <= last_day(g.month)) AS bal FROM grid g)
SELECT partner_id, company_id, month_end, {split('bal')}, {dec('bal', 'balance')} FROM b"""
)

MONTHLY_MOVEMENT_SUMMARY_SQL = (
    counted()
    + f"""
SELECT partner_id, company_id, CAST(date_trunc('month', date) AS DATE) AS month, {dec('sum(debit)', 'debit')},
       {dec('sum(credit)', 'credit')}, {dec('sum(balance)', 'balance')}, count(DISTINCT source_id) AS line_count
FROM counted GROUP BY ALL"""
)

LATE_ENTRY_RESTATEMENT_SQL = (
    counted()
    + f""",
k AS (SELECT DISTINCT partner_id, company_id FROM counted),
months AS (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS m),
v AS (
  SELECT k.partner_id, k.company_id, last_day(months.m) AS month_end,
    (SELECT COALESCE(sum(c.balance), 0) FROM counted c WHERE c.partner_id = k.partner_id AND c.company_id = k.company_id
       AND c.date <= last_day(months.m)) AS now_bal,
    (SELECT COALESCE(sum(c.balance), 0) FROM counted c WHERE c.partner_id = k.partner_id AND c.company_id = k.company_id
       AND c.date <= last_day(months.m)
       AND c.doc_create_date < CAST(months.m + INTERVAL 1 MONTH + INTERVAL 9 DAY AS TIMESTAMP)) AS rep_bal
  FROM k CROSS JOIN months)
SELECT partner_id, company_id, month_end, {dec('rep_bal', 'balance_as_reported')}, {dec('now_bal', 'balance_now')},
       {dec('now_bal - rep_bal', 'restatement')}
FROM v WHERE now_bal <> rep_bal"""
)

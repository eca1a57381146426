"""Control jobs: the month-end close, open debts by age, payments against the ledger, and document history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallybook.functions.amounts import total
from tallybook.jobs.ingest import ledger_ingest
from tallybook.jobs.sql_parts import CURRENT, counted, d, dec
from tallybook.operators.credit_notes import credit_note_mismatches
from tallybook.operators.scope import counted_lines, scoped_accounts
from tallybook.plans.balances import closing_balances, with_partner_names
from tallybook.session import work_path
from tallybook.sources.ledger import load_ingested_ledger, load_ledger
from tallybook.sources.schemas import TOTAL
from tallybook.spec import ReportSpec

DATE_END = date(2024, 12, 31)
# First and last day of age of each bucket; the last bucket has no end.
AGE_BUCKETS = {
    "days_0_30": (0, 30),
    "days_31_60": (31, 60),
    "days_61_90": (61, 90),
    "days_91_120": (91, 120),
    "days_over_120": (121, None),
}
# Payments in these states should have reached the ledger.
SETTLED_STATES = ("posted", "sent", "reconciled")


def _or_zero(column):
    return F.coalesce(column, F.lit(0)).cast(TOTAL)


def aged_balances(spark, path, date_end=DATE_END):
    """Each partner's balance per company, split by the age of the lines still open.

    A reconciliation settles part of a debit line with part of a credit line of
    the same partner and company, so it moves its amount between their ages and
    leaves the balance as it is. Unmatched payments and credit notes count with
    their sign.
    """
    led = load_ledger(spark, path)
    lines = counted_lines(led, ReportSpec(date_end=date_end)).where(F.col("date") <= F.lit(date_end))
    lines = lines.select("source_id", "partner_id", "company_id", "date", "balance")
    debit, credit = (lines.select(F.struct("*").alias(side)) for side in ("debit", "credit"))
    settled = (
        led.table("reconciliations")
        .join(debit, F.col("debit_line_id") == F.col("debit.source_id"))
        .join(credit, F.col("credit_line_id") == F.col("credit.source_id"))
        .where("debit.partner_id = credit.partner_id AND debit.company_id = credit.company_id")
        .select(
            "debit.partner_id",
            "debit.company_id",
            F.explode(
                F.array(
                    F.struct(F.col("debit.date").alias("date"), (-F.col("amount")).alias("open")),
                    F.struct(F.col("credit.date").alias("date"), F.col("amount").alias("open")),
                )
            ).alias("part"),
        )
        .select("partner_id", "company_id", "part.date", F.lit(0).cast(TOTAL).alias("balance"), "part.open")
    )
    age = F.datediff(F.lit(date_end), "date")
    rows = lines.drop("source_id").withColumn("open", F.col("balance")).unionByName(settled)
    buckets = [
        _or_zero(F.sum(F.when((age >= first) & (F.lit(True) if last is None else age <= last), F.col("open")))).alias(name)
        for name, (first, last) in AGE_BUCKETS.items()
    ]
    aged = rows.groupBy("partner_id", "company_id").agg(total("balance").alias("balance"), *buckets)
    return with_partner_names(led, aged).select("partner_id", "partner_name", "company_id", "balance", *AGE_BUCKETS)


def document_version_history(spark, path):
    """Every version of every document: when it was valid, and which columns it changed."""
    versions = load_ledger(spark, path).table("moves").dropDuplicates(["id", "write_date"])
    compared = sorted(set(versions.columns) - {"id", "write_date"})
    by_id = Window.partitionBy("id").orderBy("write_date")
    dated = versions.select(
        "*",
        F.row_number().over(by_id).alias("version"),
        F.lead("write_date").over(by_id).alias("valid_to"),
        F.lag(F.struct(*compared)).over(by_id).alias("before"),
    )
    changes = [F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in compared]
    return dated.select(
        "id",
        "version",
        F.col("write_date").alias("valid_from"),
        "valid_to",
        "state",
        "amount_total",
        F.array_compact(F.array(*changes)).alias("changed"),
    )


def payment_ledger_audit(spark, path):
    """Payments whose receivable and payable lines don't add up to what the payment says.

    ``problem`` is ``missing`` (no lines), ``unexpected`` (lines of a payment
    that shouldn't have any effect), ``amount`` (another amount or direction) or
    ``unknown`` (lines naming a payment that doesn't exist).
    """
    led = load_ledger(spark, path)
    accounts = led.table("accounts").where(F.col("internal_type").isin("receivable", "payable"))
    documents = led.current("moves").where("state <> 'cancel'").select(F.col("id").alias("move_id"))
    posted = (
        led.current("move_lines")
        .where("payment_id IS NOT NULL AND partner_id IS NOT NULL")
        .select("payment_id", "account_id", "move_id", "balance")
        .join(led.small_or_plain("accounts", accounts.select(F.col("id").alias("account_id"))), "account_id", "left_semi")
        .join(documents, "move_id", "left_semi")
        .groupBy("payment_id")
        .agg(total("balance").alias("posted"))
        .withColumn("has_lines", F.lit(True))
    )
    signed = F.when(F.col("payment_type") == "outbound", F.col("amount")).otherwise(-F.col("amount"))
    payments = led.current("payments").select(
        "id", "state", "partner_id", F.when(F.col("state").isin(*SETTLED_STATES), signed).alias("expected")
    )
    both = payments.join(posted, F.col("id") == F.col("payment_id"), "full").select(
        F.coalesce("id", "payment_id").alias("payment_id"),
        "state",
        "partner_id",
        _or_zero(F.col("expected")).alias("expected"),
        _or_zero(F.col("posted")).alias("posted"),
        F.when(F.col("id").isNull(), "unknown")
        .when(F.col("has_lines").isNull(), "missing")
        .when(_or_zero(F.col("expected")) == 0, "unexpected")
        .otherwise("amount")
        .alias("problem"),
    )
    return both.where("problem = 'unknown' OR expected <> posted")


def month_end_close(spark, path, out=None, date_end=DATE_END):
    """Close a month from the raw extracts; returns the control accounts against the partner reports.

    Under ``out`` it writes the clean and set-aside rows (``ingest``), partner
    balances (``balances``), credit notes that differ from their invoice
    (``credit_notes``) and the reconciliation (``accounts``). A rerun for the
    same date replaces them.
    """
    target = out or work_path(spark, "month_end", date_end.isoformat())
    ledger_ingest(spark, path, out=f"{target}/ingest")
    led = load_ingested_ledger(spark, f"{target}/ingest")
    closing_balances(led, ReportSpec(date_end=date_end)).write.mode("overwrite").parquet(f"{target}/balances")
    credit_note_mismatches(led).write.mode("overwrite").parquet(f"{target}/credit_notes")

    documents = led.current("moves").where("state <> 'cancel'").select(F.col("id").alias("move_id"), "branch_id")
    lines = (
        led.current("move_lines")
        .where((F.col("date") <= F.lit(date_end)) & (F.col("balance") != 0))
        .select("move_id", "account_id", "company_id", "partner_id", "balance")
        .join(scoped_accounts(led, ReportSpec()).select("account_id", "code"), "account_id")
        .join(documents, "move_id")
    )
    partner, branch = F.col("partner_id").isNotNull(), F.col("branch_id").isNotNull()
    parts = {"partner_balance": partner & branch, "without_partner": ~partner, "without_branch": partner & ~branch}
    accounts = lines.groupBy("company_id", "account_id", "code").agg(
        total("balance").alias("ledger_balance"),
        *[_or_zero(F.sum(F.when(which, F.col("balance")))).alias(name) for name, which in parts.items()],
    )
    accounts.write.mode("overwrite").parquet(f"{target}/accounts")
    return spark.read.parquet(f"{target}/accounts")


# ---------------------------------------------------------------------------
# The same results stated in SQL.

_OPEN = "b.balance - coalesce(x.amount, 0) + coalesce(y.amount, 0)"
AGED_BALANCES_SQL = (
    counted()
    + f""",
b AS (SELECT * FROM counted WHERE date <= {d(DATE_END)}),
r AS (SELECT r.* FROM reconciliations r JOIN b p ON p.source_id = r.debit_line_id JOIN b q ON q.source_id = r.credit_line_id
      WHERE p.partner_id = q.partner_id AND p.company_id = q.company_id),
o AS (SELECT b.partner_id, b.company_id, b.balance, {d(DATE_END)} - b.date AS age, {_OPEN} AS open FROM b
      LEFT JOIN (SELECT debit_line_id AS id, sum(amount) AS amount FROM r GROUP BY 1) x ON x.id = b.source_id
      LEFT JOIN (SELECT credit_line_id AS id, sum(amount) AS amount FROM r GROUP BY 1) y ON y.id = b.source_id)
SELECT o.partner_id, any_value(p.name) AS partner_name, o.company_id, {dec('sum(balance)', 'balance')},
       {dec('coalesce(sum(open) FILTER (age <= 30), 0)', 'days_0_30')},
       {dec('coalesce(sum(open) FILTER (age BETWEEN 31 AND 60), 0)', 'days_31_60')},
       {dec('coalesce(sum(open) FILTER (age BETWEEN 61 AND 90), 0)', 'days_61_90')},
       {dec('coalesce(sum(open) FILTER (age BETWEEN 91 AND 120), 0)', 'days_91_120')},
       {dec('coalesce(sum(open) FILTER (age > 120), 0)', 'days_over_120')}
FROM o LEFT JOIN partners p ON p.id = o.partner_id GROUP BY o.partner_id, o.company_id"""
)

PAYMENT_LEDGER_AUDIT_SQL = f"""WITH {CURRENT},
l AS (SELECT payment_id, sum(balance) AS s FROM cur_lines WHERE payment_id IS NOT NULL AND partner_id IS NOT NULL
      AND account_id IN (SELECT id FROM accounts WHERE internal_type IN ('receivable', 'payable'))
      AND move_id IN (SELECT id FROM cur_moves WHERE state <> 'cancel') GROUP BY 1),
e AS (SELECT id, state, partner_id, CASE WHEN state NOT IN ('posted', 'sent', 'reconciled') THEN 0
             WHEN payment_type = 'outbound' THEN amount ELSE -amount END AS x FROM cur_payments)
SELECT id AS payment_id, state, partner_id, {dec('x', 'expected')}, {dec('coalesce(s, 0)', 'posted')},
       CASE WHEN l.payment_id IS NULL THEN 'missing' WHEN x = 0 THEN 'unexpected' ELSE 'amount' END AS problem
FROM e LEFT JOIN l ON l.payment_id = e.id WHERE x <> coalesce(s, 0)
UNION ALL
SELECT payment_id, NULL, NULL, 0, {dec('s', 's')}, 'unknown' FROM l WHERE payment_id NOT IN (SELECT id FROM e)"""

MONTH_END_CLOSE_SQL = f"""WITH {CURRENT}
SELECT l.company_id, l.account_id, a.code, {dec('sum(l.balance)', 'ledger_balance')},
       {dec('coalesce(sum(l.balance) FILTER (l.partner_id IS NOT NULL AND m.branch_id IS NOT NULL), 0)', 'partner_balance')},
       {dec('coalesce(sum(l.balance) FILTER (l.partner_id IS NULL), 0)', 'without_partner')},
       {dec('coalesce(sum(l.balance) FILTER (l.partner_id IS NOT NULL AND m.branch_id IS NULL), 0)', 'without_branch')}
FROM cur_lines l JOIN cur_moves m ON m.id = l.move_id JOIN accounts a ON a.id = l.account_id
WHERE l.date <= {d(DATE_END)} AND l.balance <> 0 AND m.state <> 'cancel'
  AND a.code IN (SELECT code FROM accounts WHERE internal_type IN ('receivable', 'payable'))
GROUP BY ALL"""

"""Audit jobs: data problems that make reports wrong or unusable.

Each returns the offending rows only, so an empty result means "clean".
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tallybook.jobs.sql_parts import CURRENT, d
from tallybook.operators.credit_notes import credit_note_mismatches, hidden_notes
from tallybook.operators.drafts import chosen_accounts, current_drafts, partner_account_usage, wanted_account_type
from tallybook.operators.scope import scoped_accounts
from tallybook.sources.ledger import load_ledger
from tallybook.sources.schemas import TOTAL
from tallybook.spec import ReportSpec

DATE_START = date(2024, 1, 1)
DATE_END = date(2024, 12, 31)


def credit_note_audit(spark, path):
    """Flagged customer credit notes that do not fully reverse their invoice."""
    return credit_note_mismatches(load_ledger(spark, path))


def hidden_credit_notes(spark, path, date_start=DATE_START, date_end=DATE_END, doc_state=None):
    """The credit notes a statement of the period hides."""
    spec = ReportSpec(date_start=date_start, date_end=date_end, doc_state=doc_state)
    n = hidden_notes(load_ledger(spark, path), spec)
    return n.select(
        F.col("id").alias("note_id"), "partner_id", "reversed_entry_id", "date", "state", "amount_total"
    )


def hidden_notes_straddling_period(spark, path, date_start=DATE_START, date_end=DATE_END):
    """Hidden notes whose invoice predates the period, with the invoice's effect on the opening balance."""
    led = load_ledger(spark, path)
    spec = ReportSpec(date_start=date_start, date_end=date_end)
    notes = hidden_notes(led, spec).where(F.col("invoice.date") < F.lit(date_start)).select(
        F.col("id").alias("note_id"),
        F.col("reversed_entry_id").alias("invoice_id"),
        F.col("invoice.date").alias("invoice_date"),
        F.col("invoice.partner_id").alias("partner_id"),
    )
    effect = (
        led.current("move_lines")
        .where(F.col("partner_id").isNotNull() & (F.col("balance") != 0))
        .join(scoped_accounts(led, ReportSpec()).select("account_id"), "account_id", "left_semi")
        .groupBy(F.col("move_id").alias("_eff_move"))
        .agg(F.sum("balance").alias("_effect"))
    )
    j = notes.join(effect, F.col("invoice_id") == F.col("_eff_move"), "left")
    return j.select(
        "note_id",
        "invoice_id",
        "invoice_date",
        "partner_id",
        F.coalesce(F.col("_effect"), F.lit(0)).cast(TOTAL).alias("opening_effect"),
    )


def user_scope_audit(spark, path):
    """Users linked to no company or to no branch, who therefore cannot run the report."""
    led = load_ledger(spark, path)
    uc = led.table("user_companies").select(F.col("user_id").alias("_uc")).distinct()
    ub = led.table("user_branches").select(F.col("user_id").alias("_ub")).distinct()
    u = led.table("users")
    j = u.join(uc, u["id"] == F.col("_uc"), "left").join(ub, u["id"] == F.col("_ub"), "left")
    return j.select(
        F.col("id").alias("user_id"),
        "name",
        F.col("_uc").isNotNull().alias("has_company"),
        F.col("_ub").isNotNull().alias("has_branch"),
    ).where(~(F.col("has_company") & F.col("has_branch")))


def unbalanced_documents_audit(spark, path):
    """Documents whose lines do not balance, carry inconsistent amounts, or are missing."""
    led = load_ledger(spark, path)
    bad = (F.col("balance") != F.col("debit") - F.col("credit")) | (
        (F.col("debit") > 0) & (F.col("credit") > 0)
    )
    per_move = led.current("move_lines").groupBy("move_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("debit").cast(TOTAL).alias("total_debit"),
        F.sum("credit").cast(TOTAL).alias("total_credit"),
        F.sum(F.when(bad, 1).otherwise(0)).cast("long").alias("bad_lines"),
    )
    m = led.current("moves").select(F.col("id").alias("move_id"), "state")
    zero = F.lit(0).cast(TOTAL)
    j = m.join(per_move, "move_id", "left").select(
        "move_id",
        "state",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("total_debit", zero).alias("total_debit"),
        F.coalesce("total_credit", zero).alias("total_credit"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
    )
    return j.where(
        (F.col("total_debit") != F.col("total_credit"))
        | (F.col("bad_lines") > 0)
        | (F.col("line_count") == 0)
    )


def unmatched_draft_payments(spark, path):
    """Draft payments the reports leave out, with the reason."""
    led = load_ledger(spark, path)
    p = current_drafts(led).withColumn("_wanted", wanted_account_type(F.col("partner_type")))
    usage = partner_account_usage(led).select(
        F.col("partner_id").alias("_u_partner"), F.col("internal_type").alias("_u_type")
    ).distinct()
    j = p.join(
        usage,
        (p["partner_id"] == F.col("_u_partner")) & (p["_wanted"] == F.col("_u_type")),
        "left",
    )
    reason = (
        F.when(F.col("partner_id").isNull(), F.lit("no_partner"))
        .when(F.col("branch_id").isNull(), F.lit("no_branch"))
        .when(F.col("_u_partner").isNull(), F.lit("no_account"))
    )
    return j.select(F.col("id").alias("payment_id"), "partner_id", reason.alias("reason"), "amount").where(
        F.col("reason").isNotNull()
    )


def draft_payments_multi_account(spark, path):
    """Drafts whose partner has several candidate accounts, and the one chosen."""
    led = load_ledger(spark, path)
    p = current_drafts(led).where(F.col("partner_id").isNotNull())
    p = p.withColumn("_wanted", wanted_account_type(F.col("partner_type")))
    ch = chosen_accounts(led).where(F.col("candidate_count") >= 2)
    j = p.join(
        ch.select(
            F.col("partner_id").alias("_c_partner"),
            F.col("internal_type").alias("_c_type"),
            "candidate_count",
            F.col("account_id").alias("chosen_account_id"),
        ),
        (p["partner_id"] == F.col("_c_partner")) & (p["_wanted"] == F.col("_c_type")),
    )
    return j.select(
        F.col("id").alias("payment_id"), "partner_id", "candidate_count", "chosen_account_id"
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL.

CREDIT_NOTE_AUDIT_SQL = f"""WITH {CURRENT},
n AS (SELECT * FROM cur_moves WHERE type = 'out_refund' AND COALESCE(hide_credit_note_report, false)),
c AS (SELECT reversed_entry_id, count(*) AS k FROM n WHERE reversed_entry_id IS NOT NULL GROUP BY 1)
SELECT n.id AS note_id, n.name AS note_name, n.reversed_entry_id, n.amount_total AS note_amount,
       i.amount_total AS invoice_amount, COALESCE(c.k, 1) AS flagged_on_invoice
FROM n LEFT JOIN cur_moves i ON i.id = n.reversed_entry_id LEFT JOIN c ON c.reversed_entry_id = n.reversed_entry_id
WHERE round(n.amount_total, 2) <> COALESCE(i.amount_total, 0)"""

HIDDEN_CREDIT_NOTES_SQL = f"""WITH {CURRENT}
SELECT id AS note_id, partner_id, reversed_entry_id, date, state, amount_total FROM cur_moves
WHERE type = 'out_refund' AND COALESCE(hide_credit_note_report, false) AND state IN ('draft', 'posted')
  AND date BETWEEN {d(DATE_START)} AND {d(DATE_END)}"""

HIDDEN_NOTES_STRADDLING_PERIOD_SQL = f"""WITH {CURRENT},
ctrl AS (SELECT id FROM accounts WHERE code IN (SELECT code FROM accounts WHERE internal_type IN ('receivable', 'payable'))),
n AS (SELECT * FROM cur_moves WHERE type = 'out_refund' AND COALESCE(hide_credit_note_report, false)
      AND state <> 'cancel' AND date BETWEEN {d(DATE_START)} AND {d(DATE_END)}),
e AS (SELECT move_id, sum(balance) AS s FROM cur_lines WHERE partner_id IS NOT NULL AND balance <> 0
      AND account_id IN (SELECT id FROM ctrl) GROUP BY 1)
SELECT n.id AS note_id, i.id AS invoice_id, i.date AS invoice_date, i.partner_id,
       CAST(COALESCE(e.s, 0) AS DECIMAL(28,2)) AS opening_effect
FROM n JOIN cur_moves i ON i.id = n.reversed_entry_id LEFT JOIN e ON e.move_id = i.id
WHERE i.date < {d(DATE_START)}"""

USER_SCOPE_AUDIT_SQL = """SELECT u.id AS user_id, u.name,
  EXISTS (SELECT 1 FROM user_companies c WHERE c.user_id = u.id) AS has_company,
  EXISTS (SELECT 1 FROM user_branches b WHERE b.user_id = u.id) AS has_branch
FROM users u
WHERE NOT EXISTS (SELECT 1 FROM user_companies c WHERE c.user_id = u.id)
   OR NOT EXISTS (SELECT 1 FROM user_branches b WHERE b.user_id = u.id)"""

UNBALANCED_DOCUMENTS_AUDIT_SQL = f"""WITH {CURRENT},
a AS (SELECT m.id AS move_id, m.state, count(l.id) AS line_count,
        CAST(COALESCE(sum(l.debit), 0) AS DECIMAL(28,2)) AS total_debit,
        CAST(COALESCE(sum(l.credit), 0) AS DECIMAL(28,2)) AS total_credit,
        count(*) FILTER (WHERE l.balance <> l.debit - l.credit OR (l.debit > 0 AND l.credit > 0)) AS bad_lines
      FROM cur_moves m LEFT JOIN cur_lines l ON l.move_id = m.id GROUP BY m.id, m.state)
SELECT * FROM a WHERE total_debit <> total_credit OR bad_lines > 0 OR line_count = 0"""

_USAGE = """usage AS (SELECT DISTINCT l.partner_id, l.account_id, a.code, a.internal_type FROM cur_lines l
  JOIN accounts a ON a.id = l.account_id WHERE l.partner_id IS NOT NULL AND a.internal_type IN ('receivable', 'payable'))"""

UNMATCHED_DRAFT_PAYMENTS_SQL = f"""WITH {CURRENT}, {_USAGE},
r AS (SELECT p.id AS payment_id, p.partner_id, p.amount,
        CASE WHEN p.partner_id IS NULL THEN 'no_partner' WHEN p.branch_id IS NULL THEN 'no_branch'
             WHEN NOT EXISTS (SELECT 1 FROM usage u WHERE u.partner_id = p.partner_id AND u.internal_type =
                  CASE WHEN p.partner_type = 'customer' THEN 'receivable' ELSE 'payable' END) THEN 'no_account' END AS reason
      FROM cur_payments p WHERE p.state = 'draft')
SELECT payment_id, partner_id, reason, amount FROM r WHERE reason IS NOT NULL"""

DRAFT_PAYMENTS_MULTI_ACCOUNT_SQL = f"""WITH {CURRENT}, {_USAGE},
c AS (SELECT p.id AS payment_id, p.partner_id, u.account_id, u.code,
        CASE WHEN u.account_id = CASE WHEN u.internal_type = 'receivable' THEN pr.receivable_account_id
             ELSE pr.payable_account_id END THEN 0 ELSE 1 END AS is_default
      FROM cur_payments p JOIN usage u ON u.partner_id = p.partner_id
        AND u.internal_type = CASE WHEN p.partner_type = 'customer' THEN 'receivable' ELSE 'payable' END
      LEFT JOIN partners pr ON pr.id = p.partner_id
      WHERE p.state = 'draft' AND p.partner_id IS NOT NULL)
SELECT payment_id, partner_id, count(*) AS candidate_count, arg_min(account_id, (is_default, code, account_id)) AS chosen_account_id
FROM c GROUP BY payment_id, partner_id HAVING count(*) >= 2"""

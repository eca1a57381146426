"""SQL fragments (DuckDB dialect) stating the ledger rules independently of Spark.

They read the tables by name: ``moves``, ``move_lines``, ``payments``,
``accounts``, ``partners``, ``companies`` and so on.
"""

from __future__ import annotations

from datetime import date


def d(x: date) -> str:
    return f"DATE '{x.isoformat()}'"


CURRENT = """
cur_moves AS (SELECT * FROM moves QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
cur_lines AS (SELECT * FROM move_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
cur_payments AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)"""


def counted(types=("receivable", "payable"), state="m.state <> 'cancel'", extra: str = "") -> str:
    """CTEs up to ``counted``: current partner lines that count, with document fields."""
    tlist = ", ".join(f"'{t}'" for t in types)
    return f"""WITH {CURRENT},
ctrl_codes AS (SELECT DISTINCT code FROM accounts WHERE internal_type IN ({tlist})),
counted AS (
  SELECT l.id AS source_id, l.move_id, l.partner_id, l.company_id, l.account_id, a.code, a.name AS account_name,
         l.date, l.name, l.ref, l.debit, l.credit, l.balance, l.amount_currency, l.currency_id,
         l.analytic_account_id, l.payment_id, m.name AS doc_name, m.type AS doc_type, m.state AS doc_state,
         m.branch_id, m.partner_branch_id, m.company_id AS doc_company_id, m.delivery_date, m.notice_no,
         m.create_date AS doc_create_date
  FROM cur_lines l JOIN cur_moves m ON l.move_id = m.id JOIN accounts a ON a.id = l.account_id
  WHERE l.partner_id IS NOT NULL AND l.balance <> 0 AND a.code IN (SELECT code FROM ctrl_codes)
    AND {state} AND m.branch_id IS NOT NULL {extra}
)"""


def attributed_drafts(fan_out: bool = False, default_company: int = 1) -> str:
    """CTEs ``usage``, ``ranked_usage`` and ``drafts``: draft payments on their accounts."""
    pick = "" if fan_out else "AND u.rk = 1"
    return f"""
usage AS (
  SELECT DISTINCT l.partner_id, l.account_id, a.code, a.internal_type, a.name AS account_name
  FROM cur_lines l JOIN accounts a ON a.id = l.account_id
  WHERE l.partner_id IS NOT NULL AND a.internal_type IN ('receivable', 'payable')),
ranked_usage AS (
  SELECT u.*, row_number() OVER (PARTITION BY u.partner_id, u.internal_type ORDER BY
      CASE WHEN u.account_id = CASE WHEN u.internal_type = 'receivable' THEN p.receivable_account_id
                                    ELSE p.payable_account_id END THEN 0 ELSE 1 END, u.code, u.account_id) AS rk
  FROM usage u LEFT JOIN partners p ON p.id = u.partner_id),
drafts AS (
  SELECT pm.id AS source_id, pm.partner_id, COALESCE(p.company_id, {default_company}) AS company_id, u.account_id, u.code,
         u.account_name, pm.payment_date AS date,
         CASE WHEN pm.payment_type = 'outbound' THEN pm.amount ELSE 0 END AS debit,
         CASE WHEN pm.payment_type = 'inbound' THEN pm.amount ELSE 0 END AS credit,
         CASE WHEN pm.payment_type = 'outbound' THEN pm.amount ELSE -pm.amount END AS balance,
         pm.name AS doc_name, pm.communication AS ref, pm.partner_branch_id, pm.payment_type, pm.notice_no
  FROM cur_payments pm
  LEFT JOIN partners p ON p.id = pm.partner_id
  JOIN ranked_usage u ON u.partner_id = pm.partner_id {pick}
       AND u.internal_type = CASE WHEN pm.partner_type = 'customer' THEN 'receivable' ELSE 'payable' END
  WHERE pm.state = 'draft' AND pm.partner_id IS NOT NULL AND pm.branch_id IS NOT NULL)"""


def split(net: str, prefix: str = "") -> str:
    return (
        f"CAST(CASE WHEN {net} > 0 THEN {net} ELSE 0 END AS DECIMAL(28,2)) AS {prefix}debit, "
        f"CAST(CASE WHEN {net} < 0 THEN -{net} ELSE 0 END AS DECIMAL(28,2)) AS {prefix}credit"
    )


def dec(expr: str, alias: str) -> str:
    return f"CAST({expr} AS DECIMAL(28,2)) AS {alias}"

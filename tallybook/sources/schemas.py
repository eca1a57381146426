"""Declared schemas of the ledger tables.

Money is ``decimal(18,2)``; identifiers are ``bigint``; accounting dates are
``date``; change stamps (``create_date``, ``write_date``) are timestamps.
Columns marked optional may be missing from an extract and are then filled
with typed NULLs (the extended-schema notice numbers are the main case).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

# Of whole ledger tables that jobs write: smaller files than with Spark's default.
COMPRESSION = "zstd"
# Bytes in a row group. Spark reads a row group in one task, so a table of few files with Parquet's 128 MB would keep few cores busy.
ROW_GROUP = 16 * 2**20

_L = T.LongType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(("id", _L), ("name", _S), ("currency_id", _L)),
    "accounts": _schema(
        ("id", _L), ("code", _S), ("name", _S), ("internal_type", _S), ("company_id", _L)
    ),
    "branches": _schema(("id", _L), ("name", _S)),
    "users": _schema(("id", _L), ("name", _S), ("active", _B)),
    "user_companies": _schema(("user_id", _L), ("company_id", _L)),
    "user_branches": _schema(("user_id", _L), ("branch_id", _L)),
    "report_settings": _schema(
        ("id", _L), ("header_id", _L), ("attr_code", _S), ("attr_name", _S), ("attr_value", _S)
    ),
    "partners": _schema(
        ("id", _L),
        ("name", _S),
        ("partner_type", _S),
        ("company_id", _L),
        ("receivable_account_id", _L),
        ("payable_account_id", _L),
        ("salesperson_id", _L),
    ),
    "moves": _schema(
        ("id", _L),
        ("name", _S),
        ("type", _S),
        ("state", _S),
        ("date", _D),
        ("partner_id", _L),
        ("company_id", _L),
        ("branch_id", _L),
        ("partner_branch_id", _L),
        ("amount_total", MONEY),
        ("reversed_entry_id", _L),
        ("hide_credit_note_report", _B),
        ("delivery_date", _D),
        ("notice_no", _S),
        ("create_date", _TS),
        ("write_date", _TS),
    ),
    "move_lines": _schema(
        ("id", _L),
        ("move_id", _L),
        ("account_id", _L),
        ("partner_id", _L),
        ("company_id", _L),
        ("analytic_account_id", _L),
        ("payment_id", _L),
        ("currency_id", _L),
        ("date", _D),
        ("name", _S),
        ("ref", _S),
        ("debit", MONEY),
        ("credit", MONEY),
        ("balance", MONEY),
        ("amount_currency", MONEY),
        ("write_date", _TS),
    ),
    "payments": _schema(
        ("id", _L),
        ("name", _S),
        ("state", _S),
        ("payment_type", _S),
        ("partner_type", _S),
        ("partner_id", _L),
        ("amount", MONEY),
        ("payment_date", _D),
        ("communication", _S),
        ("currency_id", _L),
        ("branch_id", _L),
        ("partner_branch_id", _L),
        ("notice_no", _S),
        ("write_date", _TS),
    ),
    "reconciliations": _schema(("id", _L), ("debit_line_id", _L), ("credit_line_id", _L), ("amount", MONEY)),
}

# Columns an extract may lack; they read as all NULL.
OPTIONAL_COLUMNS: dict[str, frozenset[str]] = {
    "moves": frozenset({"notice_no", "delivery_date", "hide_credit_note_report"}),
    "payments": frozenset({"notice_no"}),
}

# Tables that carry several versions per id (change extracts).
VERSIONED_TABLES = ("moves", "move_lines", "payments")

# Value sets of the enumerated columns.
MOVE_TYPES = ("out_invoice", "out_refund", "in_invoice", "in_refund", "entry")
MOVE_STATES = ("draft", "posted", "cancel")
PAYMENT_STATES = ("draft", "posted", "cancel", "sent", "reconciled", "cancelled")
PAYMENT_TYPES = ("inbound", "outbound", "transfer")
PARTNER_TYPES = ("customer", "supplier", "vendor")
ACCOUNT_TYPES = ("receivable", "payable", "liquidity", "other")

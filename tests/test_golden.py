"""A small ledger whose results were worked out by hand.

Four partners in two companies; the period is February 2024. Document 5 is a
flagged credit note reversing document 2 in full. The figures below follow
from the documents by hand, not from running any code.
"""

from datetime import date
from decimal import Decimal as D

import pytest

from tallybook.operators.credit_notes import CreditNoteMismatch, credit_note_mismatches
from tallybook.plans.balances import closing_balances, movement_summary
from tallybook.plans.statements import statement
from tallybook.sources.ledger import Ledger
from tallybook.sources.schemas import SCHEMAS
from tallybook.spec import ReportSpec

START, END = date(2024, 2, 1), date(2024, 2, 29)
STAMP = "2024-03-05 00:00:00"

# (id, name, type, state, date, partner, account, debit, credit, foreign amount)
DOCS = [
    (1, "INV/1", "out_invoice", "posted", "2024-01-10", 1, 11, 1000, 0, 0),
    (2, "INV/2", "out_invoice", "posted", "2024-01-20", 1, 11, 300, 0, 0),
    (3, "BNK/1", "entry", "posted", "2024-01-25", 1, 11, 0, 400, 0),
    (4, "INV/3", "out_invoice", "posted", "2024-02-01", 1, 11, 375, 0, 100),
    (5, "CN/1", "out_refund", "posted", "2024-02-10", 1, 11, 0, 300, 0),
    (6, "INV/4", "out_invoice", "draft", "2024-02-29", 1, 11, 50, 0, 0),
    (7, "INV/5", "out_invoice", "cancel", "2024-02-15", 1, 11, 999, 0, 0),
    (8, "INV/6", "out_invoice", "posted", "2024-03-01", 1, 11, 70, 0, 0),
    (9, "BILL/1", "in_invoice", "posted", "2024-01-05", 2, 13, 0, 800, 0),
    (10, "RB/1", "in_refund", "posted", "2024-02-12", 2, 13, 120, 0, 0),
    (11, "INV/7", "out_invoice", "posted", "2024-01-15", 3, 11, 200, 0, 0),
    (12, "JE/1", "entry", "posted", "2024-02-20", 3, 11, 0, 200, 0),
    (13, "INV/8", "out_invoice", "posted", "2024-02-05", 1, 21, 60, 0, 0),
]
ACCOUNT_COMPANY = {11: 1, 13: 1, 21: 2}


def _row(table, **values):
    return tuple(values.get(f.name) for f in SCHEMAS[table].fields)


def _frame(spark, table, rows):
    return spark.createDataFrame([_row(table, **r) for r in rows], SCHEMAS[table])


def golden_ledger(
    spark,
    credit_note_total=300,
    move_changes=None,
    line_changes=None,
    extra_docs=(),
    extra_payments=(),
    account_changes=None,
    empty=False,
):
    """The ledger above, optionally changed per document, line, payment or account."""
    ts = __import__("datetime").datetime.fromisoformat(STAMP)
    moves, lines = [], []
    for i, name, typ, state, day, partner, account, dr, cr, fc in (() if empty else (*DOCS, *extra_docs)):
        d = date.fromisoformat(day)
        total = D(dr + cr) if i != 5 else D(credit_note_total)
        moves.append(
            dict(
                id=i, name=name, type=typ, state=state, date=d, partner_id=partner,
                company_id=ACCOUNT_COMPANY[account], branch_id=1, amount_total=total,
                reversed_entry_id=2 if i == 5 else None, hide_credit_note_report=(i == 5),
                create_date=ts, write_date=ts,
            )
        )
        lines.append(
            dict(
                id=i, move_id=i, account_id=account, partner_id=partner, company_id=ACCOUNT_COMPANY[account],
                payment_id=1 if i == 3 else None, currency_id=2 if fc else None, date=d,
                debit=D(dr), credit=D(cr), balance=D(dr - cr), amount_currency=D(fc) if fc else D(0),
                write_date=ts,
            )
        )
    for m in moves:
        m.update((move_changes or {}).get(m["id"], {}))
    for ln in lines:
        ln.update((line_changes or {}).get(ln["id"], {}))
    payments = [
        dict(id=1, name="IN/1", state="posted", payment_type="inbound", partner_type="customer", partner_id=1,
             amount=D(400), payment_date=date(2024, 1, 25), branch_id=1, write_date=ts),
        dict(id=2, name="IN/2", state="draft", payment_type="inbound", partner_type="customer", partner_id=1,
             amount=D(100), payment_date=date(2024, 2, 14), branch_id=1, write_date=ts),
        dict(id=3, name="OUT/1", state="draft", payment_type="outbound", partner_type="supplier", partner_id=2,
             amount=D(80), payment_date=date(2024, 1, 30), branch_id=1, write_date=ts),
        dict(id=4, name="IN/3", state="draft", payment_type="inbound", partner_type="customer", partner_id=4,
             amount=D(10), payment_date=date(2024, 2, 2), branch_id=1, write_date=ts),
    ] + [dict(p, write_date=ts) for p in extra_payments]
    accounts = [
        dict(id=11, code="1100", name="Receivables", internal_type="receivable", company_id=1),
        dict(id=13, code="2100", name="Payables", internal_type="payable", company_id=1),
        dict(id=21, code="1100", name="Receivables", internal_type="receivable", company_id=2),
    ]
    for a in accounts:
        a.update((account_changes or {}).get(a["id"], {}))
    partners = [
        dict(id=1, name="Alpha", partner_type="customer", company_id=1),
        dict(id=2, name="Beta", partner_type="vendor"),
        dict(id=3, name="Gamma", company_id=1),
        dict(id=4, name="Delta", partner_type="customer", company_id=1),
    ]
    for p in partners:
        p.update(receivable_account_id=11, payable_account_id=13)
    companies = [dict(id=1, name="One", currency_id=1), dict(id=2, name="Two", currency_id=1)]
    frames = {
        "moves": _frame(spark, "moves", moves),
        "move_lines": _frame(spark, "move_lines", lines),
        "payments": _frame(spark, "payments", payments),
        "accounts": _frame(spark, "accounts", accounts),
        "partners": _frame(spark, "partners", partners),
        "companies": _frame(spark, "companies", companies),
    }
    return Ledger(spark, frames=frames)


@pytest.fixture(scope="module")
def ledger(spark):
    return golden_ledger(spark)


def _by_partner(df, col="balance"):
    return {r["partner_id"]: r[col] for r in df.collect()}


BASE = ReportSpec(date_start=START, date_end=END, companies=(1,))


def test_closing_balances(ledger):
    assert _by_partner(closing_balances(ledger, BASE)) == {1: D("1025"), 2: D("-680"), 3: D("0")}
    assert _by_partner(closing_balances(ledger, BASE.but(hide_zero=True))) == {1: D("1025"), 2: D("-680")}
    assert _by_partner(closing_balances(ledger, BASE.but(doc_state="posted"))) == {
        1: D("975"), 2: D("-680"), 3: D("0")
    }


def test_closing_balances_in_one_currency(ledger):
    rows = closing_balances(ledger, BASE.but(currency=2)).collect()
    assert [(r["partner_id"], r["balance"], r["fc_balance"]) for r in rows] == [(1, D("375"), D("100"))]


def test_closing_balances_with_drafts(ledger):
    single = closing_balances(ledger, BASE.but(include_drafts=True))
    assert _by_partner(single) == {1: D("925"), 2: D("-600"), 3: D("0")}
    fan = closing_balances(ledger, BASE.but(include_drafts=True, draft_attribution="fan_out"))
    assert _by_partner(fan) == {1: D("825"), 2: D("-600"), 3: D("0")}


def test_movement_summary(ledger):
    rows = {r["partner_id"]: r for r in movement_summary(ledger, BASE).collect()}
    got = {p: (r["op_debit"], r["op_credit"], r["move_debit"], r["move_credit"]) for p, r in rows.items()}
    assert got == {
        1: (D("1300"), D("400"), D("425"), D("300")),
        2: (D("0"), D("800"), D("120"), D("0")),
        3: (D("200"), D("0"), D("0"), D("200")),
    }


def _running(df):
    out = {}
    for r in df.orderBy("partner_id", "running_balance").collect():
        out.setdefault(r["partner_id"], []).append(r)
    return {p: [x["running_balance"] for x in sorted(rs, key=_stmt_key)] for p, rs in out.items()}


def _stmt_key(r):
    return (r["row_kind"] != "opening", r["doc_date"] or date.min, r["automatic_seq"] or "", r["source_id"] or 0)


def test_statement_running_balances(ledger):
    got = _running(statement(ledger, BASE))
    assert got == {
        1: [D("900"), D("1275"), D("975"), D("1025")],
        2: [D("-800"), D("-680")],
        3: [D("200"), D("0")],
    }


def test_statement_hiding_full_reversal(ledger):
    got = _running(statement(ledger, BASE.but(hide_reversed=True)))
    assert got[1] == [D("600"), D("975"), D("1025")]


def test_statement_totals(ledger):
    rows = statement(ledger, BASE).collect()
    assert sum(r["debit"] for r in rows) == D("1645")
    assert sum(r["credit"] for r in rows) == D("1300")
    opening = [r for r in rows if r["row_kind"] == "opening"]
    assert (sum(r["debit"] for r in opening), sum(r["credit"] for r in opening)) == (D("1100"), D("800"))


def test_partial_reversal_blocks_hiding(spark):
    # Made-up variation: the credit note is 0.01 short of its invoice.
    led = golden_ledger(spark, credit_note_total=D("299.99"))
    assert [r["note_id"] for r in credit_note_mismatches(led).collect()] == [5]
    with pytest.raises(CreditNoteMismatch, match="CN/1"):
        statement(led, BASE.but(hide_reversed=True))

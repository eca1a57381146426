"""Small variations of the hand-worked ledger, one per tricky rule.

Every change below is made up for the test and applied to the ledger of
``test_golden``; expected figures follow from that ledger by hand.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from test_golden import BASE, END, START, golden_ledger

from tallybook.functions.labels import ENGLISH, document_label, line_description
from tallybook.operators.credit_notes import CreditNoteMismatch, credit_note_mismatches
from tallybook.operators.drafts import draft_payment_rows
from tallybook.plans.balances import closing_balances
from tallybook.plans.sections import account_headings
from tallybook.plans.statements import statement, statement_rows


def _bal(df, col="balance"):
    return {r["partner_id"]: r[col] for r in df.collect()}


def test_note_without_reversed_entry_fails_the_check(spark):
    led = golden_ledger(spark, move_changes={5: {"reversed_entry_id": None}})
    rows = credit_note_mismatches(led).collect()
    assert [(r.note_id, r.invoice_amount, r.flagged_on_invoice) for r in rows] == [(5, None, 1)]
    with pytest.raises(CreditNoteMismatch):
        statement(led, BASE.but(hide_reversed=True))


def test_two_full_notes_on_one_invoice(spark):
    second = (14, "CN/2", "out_refund", "posted", "2024-02-11", 1, 11, 0, 300, 0)
    led = golden_ledger(
        spark, extra_docs=[second], move_changes={14: {"reversed_entry_id": 2, "hide_credit_note_report": True}}
    )
    assert credit_note_mismatches(led).count() == 0
    flagged = led.current("moves").where(F.col("hide_credit_note_report")).count()
    assert flagged == 2
    rows = statement(led, BASE.but(hide_reversed=True)).where(F.col("partner_id") == 1).collect()
    assert sorted(r.running_balance for r in rows) == [D("600"), D("975"), D("1025")]


def test_zero_balance_line_with_foreign_amount_does_not_count(spark):
    extra = (15, "FX/1", "entry", "posted", "2024-02-03", 1, 11, 0, 0, 50)
    led = golden_ledger(spark, extra_docs=[extra])
    cb = {r.partner_id: (r.balance, r.fc_balance) for r in closing_balances(led, BASE).collect()}
    assert cb[1] == (D("1025"), D("100"))


def test_all_null_foreign_amounts_give_null_foreign_balance(spark):
    led = golden_ledger(spark, line_changes={9: {"amount_currency": None}, 10: {"amount_currency": None}})
    row = [r for r in closing_balances(led, BASE).collect() if r.partner_id == 2][0]
    assert (row.fc_balance, row.fc_debit, row.fc_credit) == (None, D("0"), D("0"))


def test_document_without_branch_is_left_out(spark):
    led = golden_ledger(spark, move_changes={10: {"branch_id": None}})
    assert _bal(closing_balances(led, BASE))[2] == D("-800")


def test_name_and_ref_combinations(spark):
    # (name, ref, expected description)
    cases = [
        ("n", "r", "n - r"),
        ("", None, ""),
        (None, "", ""),
        ("", "", " - "),
        (None, None, "Sales invoice no. INV/1"),
    ]
    df = spark.createDataFrame(
        [(i, n, r) for i, (n, r, _) in enumerate(cases)], "i int, name string, ref string"
    ).withColumn("doc_type", F.lit("out_invoice")).withColumn("doc_name", F.lit("INV/1"))
    null_long, null_str = F.lit(None).cast("long"), F.lit(None).cast("string")
    out = df.select(
        "i",
        line_description(
            ENGLISH, F.col("name"), F.col("ref"), F.col("doc_type"), F.col("doc_name"), null_long, null_str, null_str
        ).alias("d"),
    ).orderBy("i")
    assert [r.d for r in out.collect()] == [c[2] for c in cases]
    # A NULL document name makes the phrase NULL.
    nulldoc = df.where("i = 4").select(
        line_description(
            ENGLISH, F.col("name"), F.col("ref"), F.col("doc_type"), null_str, null_long, null_str, null_str
        ).alias("d")
    )
    assert nulldoc.first().d is None


def test_payment_line_without_name_stays_a_period_line(spark):
    pay = dict(id=5, name="IN/9", state="posted", payment_type="inbound", partner_type="customer", partner_id=3,
               amount=D("200"), payment_date=dt.date(2024, 2, 20), branch_id=1)
    led = golden_ledger(spark, line_changes={12: {"payment_id": 5}}, extra_payments=[pay])
    rows = {r.source_id: r for r in statement_rows(led, BASE).collect() if r.partner_id == 3}
    line = rows[12]
    assert (line.row_kind, line.type_seq, line.type) == ("line", 2, None)
    assert line.ref == "Receipt voucher no. (IN/9)"
    labels = led.current("move_lines").where("id = 12").select(
        document_label(ENGLISH, F.col("name"), F.lit("entry"), F.col("payment_id"), F.lit("inbound")).alias("t")
    )
    assert labels.first().t is None


def test_transfer_draft_has_no_debit_or_credit(spark):
    pay = dict(id=6, name="TR/1", state="draft", payment_type="transfer", partner_type="customer", partner_id=1,
               amount=D("25"), payment_date=dt.date(2024, 2, 3), branch_id=1)
    led = golden_ledger(spark, extra_payments=[pay])
    r = draft_payment_rows(led).where("payment_id = 6").first()
    assert (r.debit, r.credit, r.balance, r.type) == (D("0"), D("0"), D("-25"), "Payment voucher")
    assert _bal(closing_balances(led, BASE.but(include_drafts=True)))[1] == D("900")


def test_one_code_with_two_names(spark):
    led = golden_ledger(spark, account_changes={21: {"name": "Customers"}})
    acct = closing_balances(led, BASE.but(layout="account", companies=())).collect()
    names = sorted({(r.company_id, r.code, r.account_name) for r in acct if r.partner_id == 1})
    assert names == [(1, "1100", "Receivables"), (2, "1100", "Customers")]
    headings = {r.code: r.heading for r in account_headings(led).collect()}
    assert headings["1100"] == "[ 1100 ] Receivables ( One , Two )"


def test_empty_ledger_gives_empty_reports(spark):
    led = golden_ledger(spark, empty=True)
    spec = BASE.but(date_start=START, date_end=END)
    assert closing_balances(led, spec).count() == 0
    assert statement(led, spec).count() == 0


def test_period_reports_need_both_dates(spark):
    led = golden_ledger(spark)
    with pytest.raises(ValueError, match="date_start"):
        statement_rows(led, BASE.but(date_start=None))
    with pytest.raises(ValueError, match="empty"):
        closing_balances(led, BASE.but(codes=()))

"""Reports on small ledgers made up for these tests, with results worked out by hand."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from test_golden import BASE, golden_ledger

from tallybook.jobs import exports
from tallybook.operators.credit_notes import CreditNoteMismatch, flagged_notes, require_full_reversal
from tallybook.plans.balances import movement_summary


def test_every_mismatched_note_is_listed(spark):
    # 25 made-up credit notes that reverse nothing.
    notes = [(100 + i, f"CN/{100 + i}", "out_refund", "posted", "2024-02-11", 1, 11, 0, 10, 0) for i in range(25)]
    led = golden_ledger(spark, extra_docs=notes, move_changes={100 + i: {"hide_credit_note_report": True} for i in range(25)})
    with pytest.raises(CreditNoteMismatch, match="^25 credit notes") as caught:
        require_full_reversal(led, flagged_notes(led).where("id >= 100"))
    assert spark.read.parquet(caught.value.path).count() == 25


def test_codes_that_look_like_numbers_stay_apart(spark, tmp_path, monkeypatch):
    led = golden_ledger(spark, account_changes={11: {"code": "01100"}, 21: {"code": "1100"}})
    monkeypatch.setattr(exports, "load_ledger", lambda *_: led)
    rows = {r.code: r for r in exports.summary_report_export(spark, "", out=str(tmp_path), date_end=date(2024, 2, 29)).collect()}
    assert {"01100", "1100"} <= rows.keys()
    assert rows["1100"].balance == D("60") and rows["01100"].heading.startswith("[ 01100 ]")


def test_settled_partners_are_hidden_from_movements(spark):
    every = movement_summary(golden_ledger(spark), BASE).where(F.col("op_balance") + F.col("move_balance") == 0)
    shown = movement_summary(golden_ledger(spark), BASE.but(hide_zero=True))
    assert [r.partner_id for r in every.collect()] == [3]
    assert sorted((r.partner_id, r.company_id) for r in shown.collect()) == [(1, 1), (2, 1)]

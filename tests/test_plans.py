"""Plan shape: no row-at-a-time Python, no cartesian products, no unpartitioned windows."""

import pytest

from test_golden import BASE, golden_ledger

from tallybook.jobs import balances, summaries
from tallybook.operators.credit_notes import credit_note_mismatches
from tallybook.plans.balances import closing_balances, movement_summary
from tallybook.plans.statements import statement


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        balances.closing_balances_partner,
        balances.closing_balances_drafts_account,
        summaries.movement_summary_partner,
        summaries.monthly_closing_balances,
    ],
)
def test_plan_shape(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            assert "windowspecdefinition(specifiedwindowframe" not in line, line


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = balances.closing_balances_partner(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for unused in ("ref:string", "analytic_account_id", "notice_no", "communication"):
        assert unused not in plan


@pytest.mark.parametrize(
    "report, table",
    [
        (lambda ledger: closing_balances(ledger, BASE.but(include_drafts=True)), "move_lines"),
        (lambda ledger: movement_summary(ledger, BASE.but(include_drafts=True)), "move_lines"),
        (lambda ledger: statement(ledger, BASE.but(include_drafts=True)), "move_lines"),
        (credit_note_mismatches, "moves"),
    ],
    ids=["closing_balances", "movement_summary", "statement", "credit_notes"],
)
def test_large_tables_are_resolved_once(spark, monkeypatch, report, table):
    ledger, read = golden_ledger(spark), []
    current = ledger.current
    monkeypatch.setattr(ledger, "current", lambda name: read.append(name) or current(name))
    report(ledger).collect()
    assert read.count(table) == 1


def test_statement_shuffles_its_rows_once(spark):
    """One exchange by layout key and day; payments are joined with the rows that have one."""
    plan = _plan(statement(golden_ledger(spark), BASE)).split("Initial Plan")[0]
    assert "isnotnull(payment_id" in plan and "isnull(payment_id" in plan
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning(partner_id" in line and "_day" in line]
    assert 1 <= len(wide) <= 2  # the rows, and the totals of each day

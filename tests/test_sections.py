"""Statements as nested sections, on the hand-worked ledger."""

from decimal import Decimal as D

import pytest
from test_golden import BASE, golden_ledger

from tallybook.plans.sections import nested_sections


def _by_section(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.section, []).append(r)
    return {s: sorted(rows, key=lambda r: (r.partner_id or 0, r.company_id or 0, r.page or 0)) for s, rows in out.items()}


def test_company_sections(spark):
    got = _by_section(nested_sections(golden_ledger(spark), BASE.but(companies=())))
    assert got.keys() == {"1", "2"}
    one = got["1"]
    assert [(r.heading, r.op_debit, r.op_credit, r.debit, r.credit, r.balance) for r in one] == [
        ("One", D("1100"), D("800"), D("545"), D("500"), D("345"))
    ] * 3
    assert [[(x.position, x.source_id, x.running_balance) for x in r.lines] for r in one] == [
        [(1, None, D("900")), (2, 4, D("1275")), (3, 5, D("975")), (4, 6, D("1025"))],
        [(1, None, D("-800")), (2, 10, D("-680"))],
        [(1, None, D("200")), (2, 12, D("0"))],
    ]
    # Company 2 has one invoice and nothing before the period.
    assert [[(x.row_kind, x.debit) for x in r.lines] for r in got["2"]] == [[("line", D("60"))]]


def test_account_sections_keep_empty_ones(spark):
    # The payable account moves to a code of its own that has no lines in the period's scope.
    spare = {13: {"code": "2200"}}
    led = golden_ledger(spark, account_changes=spare)
    got = _by_section(nested_sections(led, BASE.but(layout="account", partner=1)))
    assert got.keys() == {"1100", "2200"}
    (empty,) = got["2200"]
    assert (empty.heading, empty.balance, empty.partner_id, empty.lines) == ("[ 2200 ] Payables ( One )", D("0"), None, [])
    assert [len(r.lines) for r in got["1100"]] == [4]


@pytest.mark.parametrize("page_rows", [1, 3])
def test_long_statements_continue_on_further_pages(spark, page_rows):
    rows = _by_section(nested_sections(golden_ledger(spark), BASE.but(partner=1), page_rows))["1"]
    assert [r.page for r in rows] == list(range(1, -(-4 // page_rows) + 1))
    assert [x.position for r in rows for x in r.lines] == [1, 2, 3, 4]
    assert max(len(r.lines) for r in rows) <= page_rows

"""Matching, collection letters and reissued statements on small ledgers made up for these tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D

import pytest
from tallybook.operators import matching
from tallybook.operators.matching import matches

ITEMS = "partner_id long, company_id long, account_id long, source_id long, date date, open decimal(28,2)"


def _oldest_first(rows):
    """Settle the oldest debt with the oldest credit of each account until one side runs out."""
    out = Counter()
    for account in {r[:3] for r in rows}:
        own = sorted((r for r in rows if r[:3] == account), key=lambda r: (r[4], r[3]))
        debts, credits = ([[r[3], abs(r[5])] for r in own if (r[5] > 0) == side and r[5]] for side in (True, False))
        while debts and credits:
            amount = min(debts[0][1], credits[0][1])
            out[debts[0][0], credits[0][0]] += amount
            for side in (debts, credits):
                side[0][1] -= amount
                if not side[0][1]:
                    side.pop(0)
    return dict(out)


@pytest.mark.parametrize("section_items", [3, 5000])
def test_matches_settle_the_oldest_first(spark, monkeypatch, section_items):
    monkeypatch.setattr(matching, "SECTION_ITEMS", section_items)
    rng = random.Random(11)
    rows = []
    for i in range(700):
        partner = rng.choice([1, 1, 1, 2, 3, 4 + i % 40])  # partner 1 has about half of all items
        amount = D(rng.choice([0, 1, 100, 100, -100, -250, rng.randint(-90000, 90000)])) / 100
        rows.append((partner, 1, rng.choice([7, 7, 8]), i, dt.date(2024, 1, rng.randint(1, 28)), amount))
    rows += [(90, 1, 7, 1000, dt.date(2024, 1, 1), D("9e15")), (90, 1, 7, 1001, dt.date(2024, 1, 2), D("-0.01"))]
    got = matches(spark.createDataFrame(rows, ITEMS)).collect()
    assert {(r.debit_line_id, r.credit_line_id): r.amount for r in got} == _oldest_first(rows)

"""Approximate jobs stay within their promised error of the exact answers."""

import math

import pytest
from compare import duck

from tallybook.jobs import summaries
from tallybook.jobs.balances import CLOSING_BALANCES_PARTNER_SQL
from tallybook.jobs.sql_parts import counted


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_balance_quantiles_within_one_percent_of_rank(spark, data_dir, dataset):
    path = f"{data_dir}/{dataset}"
    got = {(r.company_id, r.q): r.value for r in summaries.approx_partner_balance_quantiles(spark, path).collect()}
    balances = {}
    for company_id, balance in duck(path).sql(
        f"SELECT company_id, balance FROM ({CLOSING_BALANCES_PARTNER_SQL})"
    ).fetchall():
        balances.setdefault(company_id, []).append(balance)
    assert {c for c, _ in got} == set(balances)
    for (company, q), value in got.items():
        values = sorted(balances[company])
        n = len(values)
        # Ranks (1-based) that the returned value occupies among the company's balances.
        lo = sum(1 for v in values if v < value) + 1
        hi = sum(1 for v in values if v <= value)
        target = q * n
        slack = 0.01 * n + 1
        assert lo - slack <= target <= hi + slack, (company, q, value, lo, hi, target)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_active_partners_within_five_percent(spark, data_dir, dataset):
    path = f"{data_dir}/{dataset}"
    got = {(r.company_id, r.month): r.partners for r in summaries.approx_active_partners(spark, path).collect()}
    exact = dict(
        ((c, m), n)
        for c, m, n in duck(path).sql(
            counted()
            + " SELECT company_id, CAST(date_trunc('month', date) AS DATE), count(DISTINCT partner_id) "
            "FROM counted GROUP BY ALL"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert math.isclose(got[k], n, rel_tol=0.05), (k, got[k], n)

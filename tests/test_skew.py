"""A partner holding most of the ledger: its statement is still exact and spread over tasks.

The ledger is the hand-worked one plus many made-up invoices and payments of
one partner in the period.
"""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F
from test_golden import BASE, golden_ledger

from tallybook.plans.statements import statement


def _hot_docs(n=1500):
    docs = []
    for k in range(n):
        day = dt.date(2024, 2, 1) + dt.timedelta(days=k % 28)
        debit, credit = (D(k % 97 + 1), D(0)) if k % 3 else (D(0), D(k % 53 + 1))
        docs.append((1000 + k, f"HOT/{k:05d}", "out_invoice" if k % 3 else "entry", "posted", day.isoformat(),
                     1, 11, debit, credit, 0))
    return docs


def test_hot_partner_statement_is_exact(spark):
    led = golden_ledger(spark, extra_docs=_hot_docs())
    rows = statement(led, BASE).where(F.col("partner_id") == 1).collect()
    ordered = sorted(
        rows, key=lambda r: (r.row_kind != "opening", r.doc_date or dt.date.min, r.automatic_seq or "", r.source_id or 0)
    )
    running = D(0)
    for r in ordered:
        running += r.balance
        assert r.running_balance == running
    # Opening row, the three period lines of company 1, and the made-up invoices.
    assert len(ordered) == 1 + 3 + 1500


def test_hot_partner_rows_span_several_tasks(spark):
    led = golden_ledger(spark, extra_docs=_hot_docs())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = statement(led, BASE).where(F.col("partner_id") == 1)
        assert out.select(F.spark_partition_id().alias("p")).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")

"""Laws that tie the reports together, on the odd tables."""

from datetime import date

from compare import diff, rows_of_spark
from pyspark.sql import functions as F
from tallybook.plans.balances import movement_summary
from tallybook.plans.statements import statement
from tallybook.sources.ledger import load_ledger
from tallybook.spec import ReportSpec

SPEC = ReportSpec(date_start=date(2024, 1, 1), date_end=date(2024, 12, 31))


def test_statement_end_equals_opening_plus_movement(spark, data_dir):
    led = load_ledger(spark, f"{data_dir}/odd")
    ms = {(r.partner_id, r.company_id): r.op_balance + r.move_balance for r in movement_summary(led, SPEC).collect()}
    st = statement(led, SPEC)
    ends = st.groupBy("partner_id", "company_id").agg(F.sum("balance").alias("b"))
    assert {(r.partner_id, r.company_id): r.b for r in ends.collect()} == ms


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    led = load_ledger(spark, f"{data_dir}/odd")
    spec = SPEC.but(include_drafts=True)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(statement(led, spec))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows_of_spark(statement(led, spec))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff(one, seven) == ""

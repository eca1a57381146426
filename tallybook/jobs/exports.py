"""Report exports: the full reports written as files, with their section totals.

Each job writes its rows (partitioned by section, or by company and partner
for the bulk statements), then derives the section totals from the written
rows, writes them too, and returns them. Reruns replace earlier output.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tallybook.folders import write_per_partner
from tallybook.functions.amounts import credit_part, debit_part, total
from tallybook.jobs.sql_parts import counted, d, dec, split
from tallybook.operators.scope import role_codes
from tallybook.plans.balances import movement_summary
from tallybook.plans.postings import line_postings
from tallybook.plans.sections import account_headings, nested_sections, opening_separated_totals, section_totals
from tallybook.plans.statements import date_order, opening_first, statement
from tallybook.session import saved, work_path
from tallybook.sources.ledger import load_ledger
from tallybook.sources.schemas import TOTAL
from tallybook.spec import ROLES, ReportSpec

DATE_START = date(2024, 1, 1)
DATE_END = date(2024, 12, 31)


def _target(spark, out, name):
    return out or work_path(spark, "exports", name)


def statement_report_export(spark, path, out=None, date_start=DATE_START, date_end=DATE_END):
    """Partner-layout statement written per company section, with section totals and a header."""
    target = _target(spark, out, "statement_report")
    led = load_ledger(spark, path)
    rows = statement(led, ReportSpec(date_start=date_start, date_end=date_end))
    rows.write.mode("overwrite").partitionBy("company_id").parquet(f"{target}/rows")

    written = spark.read.parquet(f"{target}/rows")
    is_open = F.col("row_kind") == "opening"
    zero = F.lit(0).cast(TOTAL)
    sections = written.groupBy(F.col("company_id").cast("long").alias("company_id")).agg(
        total("debit").alias("debit"),
        total("credit").alias("credit"),
        total("balance").alias("balance"),
        total("fc_debit").alias("fc_debit"),
        total("fc_credit").alias("fc_credit"),
        F.coalesce(total(F.when(is_open, F.col("debit"))), zero).alias("opening_debit"),
        F.coalesce(total(F.when(is_open, F.col("credit"))), zero).alias("opening_credit"),
        F.count(F.lit(1)).alias("row_count"),
    )
    names = led.dimension("companies").select(F.col("id").alias("company_id"), F.col("name").alias("section_name"))
    sections = sections.join(names, "company_id", "left").select(
        "company_id",
        "section_name",
        "debit",
        "credit",
        "balance",
        "fc_debit",
        "fc_credit",
        "opening_debit",
        "opening_credit",
        "row_count",
    )
    sections.write.mode("overwrite").parquet(f"{target}/sections")
    header = spark.read.parquet(f"{target}/sections").select(
        F.lit("company").alias("dimension"), F.col("company_id").alias("id"), F.col("section_name").alias("name")
    ).unionByName(
        spark.createDataFrame(
            [("period_start", None, date_start.isoformat()), ("period_end", None, date_end.isoformat())],
            "dimension string, id long, name string",
        )
    )
    header.write.mode("overwrite").parquet(f"{target}/header")
    return spark.read.parquet(f"{target}/sections")


def summary_report_export(spark, path, out=None, date_end=DATE_END):
    """Account-layout closing balances written per account-code section, with headings and totals."""
    target = _target(spark, out, "summary_report")
    led = load_ledger(spark, path)
    rows = line_postings(led, ReportSpec(date_end=date_end)).where(F.col("date") <= F.lit(date_end))
    report = rows.groupBy("partner_id", "company_id", "code").agg(total("balance").alias("balance")).select(
        "partner_id",
        "company_id",
        "code",
        debit_part("balance").alias("debit"),
        credit_part("balance").alias("credit"),
        "balance",
    )
    report.write.mode("overwrite").partitionBy("code").parquet(f"{target}/rows")

    # Folder names like code=01100 read as numbers unless the schema is given.
    written = spark.read.schema(report.schema).parquet(f"{target}/rows")
    totals = section_totals(written, "code", ["debit", "credit", "balance"])
    sections = totals.join(account_headings(led), "code", "left").select(
        "code", "heading", "debit", "credit", "balance", "row_count"
    )
    sections.write.mode("overwrite").parquet(f"{target}/sections")
    return spark.read.parquet(f"{target}/sections")


def movement_report_export(spark, path, out=None, date_start=DATE_START, date_end=DATE_END):
    """Movement summaries written per company and per account code, without settled partners, and their totals.

    The lines are added up once, per partner, company and account; both
    layouts follow from that table.
    """
    target = _target(spark, out, "movement_report")
    spec = ReportSpec(date_start=date_start, date_end=date_end, layout="account")
    measures = [part + m for part in ("op_", "move_") for m in ("debit", "credit", "balance")]
    keys = ["partner_id", "partner_name", "company_id"]
    every = movement_summary(load_ledger(spark, path), spec).select(*keys, "code", "account_name", *measures)
    every.write.mode("overwrite").parquet(f"{target}/movements")
    every = spark.read.schema(every.schema).parquet(f"{target}/movements")

    layouts = {
        "partner": every.groupBy(*keys).agg(*[total(m).alias(m) for m in measures]).withColumn("section", F.col("company_id").cast("string")),
        "account": every.withColumn("section", F.col("code")),
    }
    totals = []
    for layout, rows in layouts.items():
        rows = rows.where("op_balance + move_balance <> 0").orderBy("section", "partner_name", "partner_id", "company_id")
        rows.write.mode("overwrite").partitionBy("section").parquet(f"{target}/{layout}")
        written = spark.read.schema(rows.schema).parquet(f"{target}/{layout}")
        totals.append(section_totals(written, "section", measures).select(F.lit(layout).alias("layout"), "*"))
    totals[0].unionByName(totals[1]).write.mode("overwrite").parquet(f"{target}/sections")
    return spark.read.parquet(f"{target}/sections")


def statement_account_report_export(spark, path, out=None, date_start=DATE_START, date_end=DATE_END):
    """Account-layout statements written per account code, brought-forward rows first, with headings and totals.

    Every receivable or payable code has a section total, also without rows.
    """
    target = _target(spark, out, "statement_account_report")
    led = load_ledger(spark, path)
    spec = ReportSpec(date_start=date_start, date_end=date_end, layout="account", hide_zero=True)
    rows = statement(led, spec)
    rows = rows.orderBy("code", opening_first(), "partner_name", "partner_id", "company_id", *date_order()[1:])
    rows.write.mode("overwrite").partitionBy("code").parquet(f"{target}/rows")

    written = spark.read.schema(rows.schema).parquet(f"{target}/rows")
    totals = opening_separated_totals(written, "code")
    counts = written.groupBy("code").agg(F.count("*").alias("row_count"))
    codes = role_codes(led, ROLES).join(account_headings(led), "code", "left")
    sections = codes.join(totals, "code", "left").join(counts, "code", "left").fillna(0)
    sections.select(
        "code", "heading", "op_debit", "op_credit", "debit", "credit", "balance", "row_count"
    ).write.mode("overwrite").parquet(f"{target}/sections")
    return spark.read.parquet(f"{target}/sections")


def statement_sections(spark, path, date_start=DATE_START, date_end=DATE_END, layout="partner"):
    """The printed statement as nested rows: sections with totals, and each partner's lines as an array."""
    return nested_sections(load_ledger(spark, path), ReportSpec(date_start=date_start, date_end=date_end, layout=layout))


def bulk_statement_export(spark, path, out=None, date_start=DATE_START, date_end=DATE_END):
    """One statement per company and partner, each in its own folder; returns one row per statement."""
    target = _target(spark, out, "bulk_statements")
    led = load_ledger(spark, path)
    rows = saved(statement(led, ReportSpec(date_start=date_start, date_end=date_end)), "bulk_statements")
    write_per_partner(rows, target)

    is_open = F.col("row_kind") == "opening"
    zero = F.lit(0).cast(TOTAL)
    return rows.groupBy(
        F.col("partner_id").cast("long").alias("partner_id"), F.col("company_id").cast("long").alias("company_id")
    ).agg(
        F.count(F.when(~is_open, F.lit(1))).alias("line_count"),
        F.coalesce(total(F.when(is_open, F.col("balance"))), zero).alias("opening_balance"),
        total("balance").alias("final_balance"),
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL.

_MOVEMENTS = ", ".join(
    f"coalesce(sum({column}) FILTER ({'old' if part == 'o' else 'NOT old'}), 0) AS {part}{column[0]}"
    for part in "om"
    for column in ("debit", "credit", "balance")
)

STATEMENT_REPORT_EXPORT_SQL = (
    counted()
    + f""",
o AS (SELECT partner_id, company_id, sum(balance) AS b, sum(amount_currency) AS f FROM counted
      WHERE date < {d(DATE_START)} GROUP BY ALL),
rows AS (
  SELECT company_id, 1 AS is_open, CASE WHEN b > 0 THEN b ELSE 0 END AS debit, CASE WHEN b < 0 THEN -b ELSE 0 END AS credit,
         b AS balance, CASE WHEN f > 0 THEN f ELSE 0 END AS fc_debit, CASE WHEN f < 0 THEN -f ELSE 0 END AS fc_credit FROM o
  UNION ALL
  SELECT company_id, 0, debit, credit, balance, CASE WHEN amount_currency > 0 THEN amount_currency ELSE 0 END,
         CASE WHEN amount_currency < 0 THEN -amount_currency ELSE 0 END FROM counted
  WHERE date BETWEEN {d(DATE_START)} AND {d(DATE_END)})
SELECT r.company_id, c.name AS section_name, {dec('sum(debit)', 'debit')}, {dec('sum(credit)', 'credit')},
       {dec('sum(balance)', 'balance')}, {dec('sum(fc_debit)', 'fc_debit')}, {dec('sum(fc_credit)', 'fc_credit')},
       {dec('sum(CASE WHEN is_open = 1 THEN debit ELSE 0 END)', 'opening_debit')},
       {dec('sum(CASE WHEN is_open = 1 THEN credit ELSE 0 END)', 'opening_credit')}, count(*) AS row_count
FROM rows r LEFT JOIN companies c ON c.id = r.company_id GROUP BY r.company_id, c.name"""
)

SUMMARY_REPORT_EXPORT_SQL = (
    counted()
    + f""",
g AS (SELECT partner_id, company_id, code, sum(balance) AS b FROM counted WHERE date <= {d(DATE_END)} GROUP BY ALL),
s AS (SELECT code, {split('b')}, b FROM g),
n AS (SELECT code, arg_min(name, id) AS name FROM accounts GROUP BY code),
cl AS (SELECT code, string_agg(DISTINCT co.name, ' , ' ORDER BY co.name) AS names FROM accounts a
       JOIN companies co ON co.id = a.company_id GROUP BY code)
SELECT s.code, '[ ' || s.code || ' ] ' || n.name || ' ( ' || cl.names || ' )' AS heading,
       {dec('sum(debit)', 'debit')}, {dec('sum(credit)', 'credit')}, {dec('sum(b)', 'balance')}, count(*) AS row_count
FROM s LEFT JOIN n USING (code) LEFT JOIN cl USING (code) GROUP BY s.code, n.name, cl.names"""
)

MOVEMENT_REPORT_EXPORT_SQL = (
    counted()
    + f""",
c AS (SELECT *, date < {d(DATE_START)} AS old FROM counted WHERE date <= {d(DATE_END)}),
r AS (SELECT 'partner' AS layout, CAST(company_id AS VARCHAR) AS section, {_MOVEMENTS} FROM c GROUP BY partner_id, company_id
      UNION ALL
      SELECT 'account', code, {_MOVEMENTS} FROM c GROUP BY partner_id, company_id, code, account_name)
SELECT layout, section, {dec('sum(od)', 'op_debit')}, {dec('sum(oc)', 'op_credit')}, {dec('sum(ob)', 'op_balance')},
       {dec('sum(md)', 'move_debit')}, {dec('sum(mc)', 'move_credit')}, {dec('sum(mb)', 'move_balance')}, count(*) AS row_count
FROM r WHERE ob + mb <> 0 GROUP BY layout, section"""
)

STATEMENT_ACCOUNT_REPORT_EXPORT_SQL = (
    counted()
    + f""",
o AS (SELECT code, sum(balance) AS b FROM counted WHERE date < {d(DATE_START)}
      GROUP BY partner_id, company_id, code, account_name HAVING sum(balance) <> 0),
r AS (SELECT code, greatest(b, 0) AS od, greatest(-b, 0) AS oc, 0 AS pd, 0 AS pc, b FROM o
      UNION ALL SELECT code, 0, 0, debit, credit, balance FROM counted WHERE date BETWEEN {d(DATE_START)} AND {d(DATE_END)}),
n AS (SELECT code, arg_min(name, id) AS name FROM accounts GROUP BY code),
cl AS (SELECT code, string_agg(DISTINCT co.name, ' , ' ORDER BY co.name) AS names FROM accounts a
       JOIN companies co ON co.id = a.company_id GROUP BY code)
SELECT k.code, '[ ' || k.code || ' ] ' || n.name || ' ( ' || cl.names || ' )' AS heading,
       {dec('coalesce(sum(od), 0)', 'op_debit')}, {dec('coalesce(sum(oc), 0)', 'op_credit')},
       {dec('coalesce(sum(pd), 0)', 'debit')}, {dec('coalesce(sum(pc), 0)', 'credit')},
       {dec('coalesce(sum(b), 0)', 'balance')}, count(r.code) AS row_count
FROM ctrl_codes k LEFT JOIN r USING (code) LEFT JOIN n USING (code) LEFT JOIN cl USING (code)
GROUP BY k.code, n.name, cl.names"""
)

BULK_STATEMENT_EXPORT_SQL = (
    counted()
    + f"""
SELECT partner_id, company_id,
       count(*) FILTER (WHERE date >= {d(DATE_START)}) AS line_count,
       {dec(f"COALESCE(sum(balance) FILTER (WHERE date < {d(DATE_START)}), 0)", 'opening_balance')},
       {dec('sum(balance)', 'final_balance')}
FROM counted WHERE date <= {d(DATE_END)} GROUP BY partner_id, company_id"""
)

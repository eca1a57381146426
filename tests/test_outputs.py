"""Jobs that write files: reruns replace their output with the same result."""

from compare import diff, rows_of_spark
from pyspark.sql import functions as F

from tallybook import folders
from tallybook.jobs.dimensions import report_header
from tallybook.jobs.exports import bulk_statement_export, statement_report_export
from tallybook.session import saved


def test_bulk_statements_one_folder_per_company_and_partner(spark, data_dir, tmp_path):
    out = str(tmp_path / "bulk")
    first = rows_of_spark(bulk_statement_export(spark, f"{data_dir}/sf0.001", out=out))
    second = rows_of_spark(bulk_statement_export(spark, f"{data_dir}/sf0.001", out=out))
    assert diff(first, second) == ""
    companies = [p for p in (tmp_path / "bulk").iterdir() if p.name.startswith("company_id=")]
    partners = [q for p in companies for q in p.iterdir() if q.name.startswith("partner_id=")]
    assert len(partners) == len(first)


def test_statement_report_writes_rows_sections_and_header(spark, data_dir, tmp_path):
    out = str(tmp_path / "report")
    sections = statement_report_export(spark, f"{data_dir}/sf0.001", out=out).collect()
    rows = spark.read.parquet(f"{out}/rows")
    assert sum(s.row_count for s in sections) == rows.count()
    header = {r.dimension for r in spark.read.parquet(f"{out}/header").collect()}
    assert header == {"company", "period_start", "period_end"}


def test_report_header_empty_branches_means_all(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    rows = report_header(spark, path, branches=(), currency=4, analytic=(3,)).collect()
    branches = [r for r in rows if r.dimension == "branch"]
    assert len(branches) == spark.read.parquet(f"{path}/branches.parquet").count()
    assert [r.name for r in rows if r.dimension in ("currency", "analytic")] == [None, None]


def test_partner_folders_hold_one_file_unless_large(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "LARGE_PARTNER", 100)
    owned = F.when(F.col("id") < 12, F.col("id") % 2).otherwise(2).alias("partner_id")
    day = F.expr("date_add(DATE '2024-01-01', CAST(30 * (id % 12) AS INT))").alias("doc_date")
    rows = saved(spark.range(600).select("id", owned, F.lit(1).alias("company_id"), day), "rows")
    out = str(tmp_path / "partners")
    folders.write_per_partner(rows.withColumn("partner_id", F.col("partner_id") + 10), out)
    folders.write_per_partner(rows, out)
    files = {i: len(list((tmp_path / "partners" / "company_id=1" / f"partner_id={i}").glob("*.parquet"))) for i in range(3)}
    assert files[0] == files[1] == 1 and files[2] > 1
    assert diff(rows_of_spark(spark.read.parquet(out).select(rows.columns)), rows_of_spark(rows)) == ""

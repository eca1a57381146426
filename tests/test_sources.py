"""Loading: declared types, optional columns, catalog tables and current versions."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tallybook.sources.current import current_rows
from tallybook.sources.ledger import Ledger, conform, load_catalog_ledger, load_ledger
from tallybook.sources.schemas import SCHEMAS


def test_tables_read_with_declared_types(spark, data_dir):
    led = load_ledger(spark, f"{data_dir}/sf0.001")
    for name, schema in SCHEMAS.items():
        assert led.table(name).schema == schema, name


def test_missing_notice_numbers_read_as_null(spark):
    schema = SCHEMAS["payments"]
    fields = [f for f in schema.fields if f.name != "notice_no"]
    from pyspark.sql import types as T

    base = spark.createDataFrame(
        [(1, "P1", "draft", "inbound", "customer", 5, D("10.00"), dt.date(2024, 1, 1), None, None, 1, None,
          dt.datetime(2024, 1, 1))],
        T.StructType(fields),
    )
    out = conform(base, schema, frozenset({"notice_no"}))
    assert out.schema == schema
    assert out.first()["notice_no"] is None
    with pytest.raises(ValueError):
        conform(base.drop("amount"), schema)


def test_current_rows_keep_latest_version_once(spark):
    # Made-up versions: id 1 twice at the same stamp (copies) and once earlier.
    df = spark.createDataFrame(
        [(1, "old", dt.datetime(2024, 1, 1)), (1, "new", dt.datetime(2024, 2, 1)), (1, "new", dt.datetime(2024, 2, 1)),
         (2, "only", dt.datetime(2024, 1, 5))],
        "id long, v string, write_date timestamp",
    )
    assert sorted((r.id, r.v) for r in current_rows(df).collect()) == [(1, "new"), (2, "only")]


def test_catalog_tables(spark, data_dir):
    src = load_ledger(spark, f"{data_dir}/sf0.001")
    spark.read.parquet(f"{data_dir}/sf0.001/companies.parquet").createOrReplaceGlobalTempView("companies")
    led = load_catalog_ledger(spark, "global_temp")
    assert led.table("companies").count() == src.table("companies").count()
    assert isinstance(led, Ledger)

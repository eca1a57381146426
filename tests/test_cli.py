"""The command line runs a named job with parameters and writes its result."""

import datetime as dt

from tallybook import cli


def test_parse_params():
    got = cli.parse_params(["date_end=2024-06-30", "branches=1,2", "partner=900001", "roles=customer,"])
    assert got == {"date_end": dt.date(2024, 6, 30), "branches": (1, 2), "partner": 900001, "roles": ("customer",)}


def test_runs_a_job(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["closing_balances_partner", f"{data_dir}/sf0.001", out, "--param", "date_end=2023-12-31"])
    assert spark.read.parquet(out).count() > 0

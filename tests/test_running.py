"""Running totals in slices agree with a brute-force cumulative sum."""

import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from tallybook.operators.running import running_totals, totals_before
from tallybook.plans.balances import ranked


def _rows(n_hot=3000, n_small=200, seed=7):
    rnd = random.Random(seed)
    rows = []
    rid = 0
    # One key holding most rows, so its slice spans every range partition.
    for _ in range(n_hot):
        rid += 1
        rows.append((1, 1, rnd.choice([None, "A", "B", "C"]), rnd.randint(1, 40), Decimal(rnd.randint(-10**6, 10**6)) / 100, rid))
    for _ in range(n_small):
        rid += 1
        k = rnd.randint(2, 60)
        amt = Decimal(0) if rid % 17 == 0 else Decimal(rnd.randint(-5000, 5000)) / 100
        rows.append((k, k % 3, rnd.choice([None, "A", "B"]), rnd.randint(1, 40), amt, rid))
    return rows


def _ran(df, keys, slices, order, totals):
    return running_totals(df, totals_before(df, keys, slices, totals), keys, slices, order, totals)


def test_running_totals_match_brute_force(spark):
    schema = "k long, c long, s string, day int, amount decimal(18,2), id long"
    rows = _rows()
    df = spark.createDataFrame(rows, schema)
    order = [F.col("s").asc_nulls_last(), F.col("id").asc()]
    out = _ran(df, ["k", "c"], ["day"], order, {"run": "amount", "pos": None})
    got = {r["id"]: (r["run"], r["pos"]) for r in out.collect()}

    pdf = pd.DataFrame(rows, columns=["k", "c", "s", "day", "amount", "id"])
    pdf["s_null"] = pdf["s"].isna()
    pdf = pdf.sort_values(["k", "c", "day", "s_null", "s", "id"], na_position="last")
    want = {}
    for _, g in pdf.groupby(["k", "c"], sort=False):
        total = Decimal(0)
        for pos, (_, r) in enumerate(g.iterrows(), start=1):
            total += r["amount"]
            want[r["id"]] = (total, pos)
    assert len(got) == len(rows)
    assert got == want


def test_balances_beyond_64_bits_are_exact(spark):
    big = Decimal("9" * 16 + ".99")
    # A NULL day is the first slice; a NULL amount adds nothing.
    rows = [(None if i == 0 else i // 3, i, None if i == 5 else big) for i in range(40)]
    df = spark.createDataFrame(rows, "day int, id long, amount decimal(18,2)").withColumn("k", F.lit(1))
    got = {r.id: r.run for r in _ran(df, ["k"], ["day"], [F.col("id").asc()], {"run": "amount"}).collect()}
    assert got == {i: big * (i + 1 - (i >= 5)) for i in range(40)}
    assert got[39] > 10**17


def test_days_of_a_hot_key_go_to_several_tasks(spark):
    df = spark.createDataFrame(_rows(n_small=0), "k long, c long, s string, day int, amount decimal(18,2), id long")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = _ran(df, ["k"], ["day"], [F.col("id").asc()], {"run": "amount"})
        assert out.select(F.spark_partition_id().alias("p")).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_ranks_over_a_whole_result(spark):
    rnd = random.Random(3)
    names = [None, "", "a", "ab", "abc", "b", "Zoë", "زيد"]
    rows = [(i, 1, "", "", rnd.choice(names), Decimal(rnd.choice([0, 0, 1, -1, 101, 102, 10**15, -(10**15), rnd.randint(-500, 500)])) / 100) for i in range(400)]
    df = spark.createDataFrame(rows, "partner_id long, company_id long, code string, account_name string, partner_name string, balance decimal(28,2)")

    def place(key):
        return {r[0]: n for n, r in enumerate(sorted(rows, key=key), 1)}

    def name_last(r):
        return r[4] is None, (r[4] or "").encode()

    assert {r.partner_id: r.position for r in ranked(df).collect()} == place(lambda r: (name_last(r), r[0]))
    got = {r.partner_id: r.position for r in ranked(df, F.col("balance")).collect()}
    assert got == place(lambda r: (-r[5], name_last(r), r[0]))

"""Balance reports: closing balances, opening balances and movement summaries.

Each is one aggregation over the postings: Spark aggregates partially on the
map side, so a partner with a large share of the lines costs no more than a
small one. Opening and period parts of the movement summary come from one
scan with conditional sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.amounts import credit_part, debit_part, total
from tallybook.functions.labels import ENGLISH, LabelSet
from tallybook.operators.running import running_totals, totals_before
from tallybook.plans.postings import summed_postings
from tallybook.session import saved
from tallybook.sources.ledger import Ledger
from tallybook.sources.schemas import TOTAL
from tallybook.spec import ReportSpec

BALANCE_COLUMNS = [
    "partner_id",
    "partner_name",
    "company_id",
    "code",
    "account_name",
    "debit",
    "credit",
    "balance",
    "fc_debit",
    "fc_credit",
    "fc_balance",
]


TIE_COLUMNS = ["partner_id", "company_id", "code", "account_name"]


def layout_keys(spec: ReportSpec) -> list[str]:
    if spec.layout == "account":
        return ["partner_id", "company_id", "code", "account_name"]
    return ["partner_id", "company_id"]


def with_layout_columns(df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Partner layout rows carry empty code and account name."""
    if spec.layout == "account":
        return df
    return df.withColumn("code", F.lit("")).withColumn("account_name", F.lit(""))


def with_partner_names(ledger: Ledger, df: DataFrame) -> DataFrame:
    """Add ``partner_name`` as stored (NULL for unknown partners)."""
    names = ledger.dimension("partners").select(
        F.col("id").alias("_name_pid"), F.col("name").alias("partner_name")
    )
    return df.join(names, df["partner_id"] == F.col("_name_pid"), "left").drop("_name_pid")


def _net_balances(rows: DataFrame, spec: ReportSpec) -> DataFrame:
    keys = layout_keys(spec)
    agg = rows.groupBy(*keys).agg(
        total("balance").alias("balance"),
        total(F.when(F.col("row_kind") == "line", F.col("amount_currency"))).alias("fc_balance"),
    )
    return agg.select(
        *keys,
        debit_part("balance").alias("debit"),
        credit_part("balance").alias("credit"),
        "balance",
        debit_part("fc_balance").alias("fc_debit"),
        credit_part("fc_balance").alias("fc_credit"),
        "fc_balance",
    )


def closing_balances(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Netted balance per layout key of everything up to ``date_end``.

    Debit and credit split the net balance by sign; the foreign amounts are
    summed from lines only (NULL when all are NULL) and split alike.
    """
    rows = summed_postings(ledger, spec)
    if spec.date_end is not None:
        rows = rows.where(F.col("date") <= F.lit(spec.date_end))
    net = _net_balances(rows, spec)
    if spec.hide_zero:
        net = net.where(F.col("balance") != 0)
    out = with_partner_names(ledger, with_layout_columns(net, spec))
    return out.select(*BALANCE_COLUMNS)


def opening_balances(ledger: Ledger, spec: ReportSpec, labels: LabelSet = ENGLISH) -> DataFrame:
    """Brought-forward row per layout key: the net of everything before ``date_start``."""
    if spec.date_start is None:
        raise ValueError("opening balances need date_start")
    rows = summed_postings(ledger, spec).where(F.col("date") < F.lit(spec.date_start))
    net = _net_balances(rows, spec)
    out = with_partner_names(ledger, with_layout_columns(net, spec))
    return out.select(
        *BALANCE_COLUMNS,
        F.lit(None).cast("date").alias("doc_date"),
        F.lit(labels.brought_forward).alias("ref"),
    )


MOVEMENT_MEASURES = ["debit", "credit", "balance", "fc_debit", "fc_credit", "fc_balance"]


def movement_summary(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Opening (before ``date_start``) and period measures per layout key.

    Debit and credit are gross sums of the rows; the foreign balance is netted
    within each part (NULL counting 0) and split by sign. Keys need a row up
    to ``date_end``; an absent part gives 0. With ``hide_zero``, keys that
    owe and are owed nothing at ``date_end`` are left out.
    """
    spec.require_period()
    rows = summed_postings(ledger, spec).where(F.col("date") <= F.lit(spec.date_end))
    keys = layout_keys(spec)
    opening = F.col("date") < F.lit(spec.date_start)
    fc = F.when(F.col("row_kind") == "line", F.coalesce(F.col("amount_currency"), F.lit(0)))

    def part(cond, prefix):
        return [
            F.sum(F.when(cond, F.col("debit")).otherwise(0)).cast(TOTAL).alias(f"{prefix}debit"),
            F.sum(F.when(cond, F.col("credit")).otherwise(0)).cast(TOTAL).alias(f"{prefix}credit"),
            F.sum(F.when(cond, F.col("balance")).otherwise(0)).cast(TOTAL).alias(f"{prefix}balance"),
            F.coalesce(F.sum(F.when(cond, fc)), F.lit(0)).cast(TOTAL).alias(f"{prefix}fc_balance"),
        ]

    agg = rows.groupBy(*keys).agg(*part(opening, "op_"), *part(~opening, "move_"))
    if spec.hide_zero:
        agg = agg.where(F.col("op_balance") + F.col("move_balance") != 0)
    cols = []
    for prefix in ("op_", "move_"):
        cols += [
            f"{prefix}debit",
            f"{prefix}credit",
            f"{prefix}balance",
            debit_part(f"{prefix}fc_balance").alias(f"{prefix}fc_debit"),
            credit_part(f"{prefix}fc_balance").alias(f"{prefix}fc_credit"),
            f"{prefix}fc_balance",
        ]
    out = with_partner_names(ledger, with_layout_columns(agg.select(*keys, *cols), spec))
    return out.select(
        "partner_id",
        "partner_name",
        "company_id",
        "code",
        "account_name",
        *[f"{p}{m}" for p in ("op_", "move_") for m in MOVEMENT_MEASURES],
    )


def _magnitude(amount: Column) -> Column:
    """A whole number that rises with ``amount`` in steps of two percent; 0 for nothing but 0."""
    return (F.signum(amount) * F.ceil(F.log1p(F.abs(amount).cast("double")) * 50)).cast("long")


def ranked(df: DataFrame, by: Column | None = None) -> DataFrame:
    """Add ``position``: the 1-based rank over the whole result.

    Rows come by partner name (NULL last), or with ``by`` from the largest such
    amount down, then by name. Ranks are counted in slices of similar amounts,
    or of names with the same two initials, so no task sorts all rows.
    """
    slices = {"_nameless": F.col("partner_name").isNull(), "_initials": F.left("partner_name", F.lit(2))}
    order = [F.col("partner_name").asc_nulls_last(), *[F.col(c).asc() for c in TIE_COLUMNS]]
    if by is not None:
        slices = {"_magnitude": -_magnitude(by), **{name: F.when(by == 0, c) for name, c in slices.items()}}
        order = [by.desc(), *order]
    rows = saved(df.withColumns(slices), "ranked")
    place = {"position": None}
    out = running_totals(rows, totals_before(rows, [], list(slices), place), [], list(slices), order, place)
    return out.select(*df.columns, "position")


__all__ = [
    "closing_balances",
    "opening_balances",
    "movement_summary",
    "ranked",
    "with_partner_names",
]

"""Report sections: totals per company or per account code, and code headings.

Section totals add up the report rows as printed (already netted per
partner), not the raw lines: summing raw lines would give gross debits and
credits instead of the netted ones on the page. Sections are few, so these
are small aggregations with map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.amounts import total
from tallybook.operators.scope import role_codes
from tallybook.plans.statements import statement
from tallybook.session import saved
from tallybook.sources.ledger import Ledger
from tallybook.sources.schemas import TOTAL
from tallybook.spec import ReportSpec


def section_totals(rows: DataFrame, section: str, measures: list[str]) -> DataFrame:
    """Per ``section`` value: the sum of each measure and ``row_count``."""
    return rows.groupBy(section).agg(
        *[total(m).alias(m) for m in measures], F.count(F.lit(1)).alias("row_count")
    )


def opening_separated_totals(statement_rows: DataFrame, section: str = "company_id") -> DataFrame:
    """Statement totals with brought-forward rows apart from period rows; balance covers both."""
    is_open = F.col("row_kind") == "opening"
    zero = F.lit(0).cast(TOTAL)
    return statement_rows.groupBy(section).agg(
        F.coalesce(total(F.when(is_open, F.col("debit"))), zero).alias("op_debit"),
        F.coalesce(total(F.when(is_open, F.col("credit"))), zero).alias("op_credit"),
        F.coalesce(total(F.when(~is_open, F.col("debit"))), zero).alias("debit"),
        F.coalesce(total(F.when(~is_open, F.col("credit"))), zero).alias("credit"),
        total("balance").alias("balance"),
    )


def account_headings(ledger: Ledger, companies=None) -> DataFrame:
    """One heading per account code: ``[ code ] name ( company , company )``.

    The name is that of the code's lowest-id account; company names are the
    distinct names of the companies using the code, in binary order. One
    code with two names still gives one heading.
    """
    acc = ledger.dimension("accounts")
    if companies:
        acc = acc.where(F.col("company_id").isin(list(companies)))
    comp = ledger.dimension("companies").select(F.col("id").alias("company_id"), F.col("name").alias("_cname"))
    g = acc.join(comp, "company_id", "left").groupBy("code").agg(
        F.min_by("name", "id").alias("_name"),
        F.array_join(F.array_sort(F.collect_set("_cname")), " , ").alias("_companies"),
    )
    return g.select(
        "code",
        F.concat(F.lit("[ "), "code", F.lit(" ] "), "_name", F.lit(" ( "), "_companies", F.lit(" )")).alias(
            "heading"
        ),
    )


# Statement lines in one nested row; a longer statement continues on further pages.
PAGE_ROWS = 5000
LINE_COLUMNS = [
    "position",
    "row_kind",
    "source_id",
    "doc_date",
    "automatic_seq",
    "ref",
    "type",
    "debit",
    "credit",
    "balance",
    "running_balance",
]


def nested_sections(ledger: Ledger, spec: ReportSpec, page_rows: int = PAGE_ROWS) -> DataFrame:
    """The statement as printed: sections with their totals and each partner's lines in order.

    A section is a company, or an account code in the account layout. It has a
    row per partner, company and page, whose ``lines`` is an array of up to
    ``page_rows`` lines, brought-forward row first. Pages bound what a row
    holds, however long a statement is. Sections without lines have one row
    with an empty array and totals of 0.
    """
    by_code = spec.layout == "account"
    section = F.col("code") if by_code else F.col("company_id").cast("string")
    owner = ["partner_id", "partner_name", "company_id", "account_name"]
    rows = statement(ledger, spec, with_position=True).withColumn("section", section)
    rows = rows.withColumn("account_name", F.col("account_name") if by_code else F.lit(""))
    rows = saved(rows.select("section", *owner, *LINE_COLUMNS), "sections")

    page = F.ceil(F.col("position") / page_rows).cast("int")
    pages = rows.groupBy("section", *owner, page.alias("page")).agg(
        F.array_sort(F.collect_list(F.struct(*LINE_COLUMNS))).alias("lines")
    )
    if by_code:
        known = role_codes(ledger, spec.roles).join(account_headings(ledger), "code", "left")
        known = known.select(F.col("code").alias("section"), "heading")
        if spec.codes is not None:
            known = known.where(F.col("section").isin(list(spec.codes)))
    else:
        known = ledger.table("companies").select(F.col("id").cast("string").alias("section"), F.col("name").alias("heading"))
        if spec.companies:
            known = known.where(F.col("section").isin([str(c) for c in spec.companies]))
    zero, no_lines = F.lit(0).cast(TOTAL), F.array().cast(pages.schema["lines"].dataType)
    measures = ["op_debit", "op_credit", "debit", "credit", "balance"]
    return (
        known.join(opening_separated_totals(rows, "section"), "section", "full")
        .join(pages, "section", "left")
        .select(
            "section",
            "heading",
            *[F.coalesce(m, zero).alias(m) for m in measures],
            *owner,
            "page",
            F.coalesce("lines", no_lines).alias("lines"),
        )
    )

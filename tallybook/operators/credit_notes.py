"""Flagged customer credit notes: audit, selection for hiding, and exclusion.

A customer credit note flagged ``hide_credit_note_report`` is meant to fully
reverse the invoice it points to (``reversed_entry_id``); a statement may then
hide both documents. A note whose total differs from its invoice's is a
mismatch: the audit lists every one, and a statement that hides notes refuses
to run while any hidden note mismatches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.session import saved, work_path
from tallybook.sources.ledger import Ledger
from tallybook.spec import ReportSpec

# How many offending notes an error message names; all of them are written to a table.
ERROR_SAMPLE = 20


class CreditNoteMismatch(ValueError):
    """Raised when hidden credit notes do not fully reverse their invoices.

    ``path`` is a table of all of them.
    """

    def __init__(self, message: str, path: str | None = None):
        super().__init__(message)
        self.path = path


NOTE_COLUMNS = ["id", "name", "partner_id", "reversed_entry_id", "date", "state", "amount_total"]


def flagged_notes(ledger: Ledger) -> DataFrame:
    """Current customer credit notes flagged to be hidden (NULL flag is false), with what they reverse.

    ``invoice`` holds the reversed document's total, date and partner; it is
    NULL without such a document. ``flagged_on_invoice`` counts the flagged
    notes on the same invoice: two full notes on one both match its amount, so
    the count is how that case is spotted.

    One pass over ``moves``: every document goes to the group of its own id,
    flagged notes also to that of their invoice. A note without one is a group
    of its own.
    """
    flagged = (F.col("type") == "out_refund") & F.coalesce(F.col("hide_credit_note_report"), F.lit(False))
    uses = F.when(flagged, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    moves = ledger.current("moves").withColumn("is_note", F.explode(uses))
    is_note, group = F.col("is_note"), F.when(F.col("is_note"), F.col("reversed_entry_id")).otherwise(F.col("id"))
    rows = moves.select(
        *["is_note", "id", "amount_total", "date", "partner_id"],
        *[F.when(is_note, F.col(c)).alias(c) for c in ("name", "reversed_entry_id", "state")],
        group.alias("_group"),
        F.when(group.isNull(), F.col("id")).alias("_alone"),
    )
    same = Window.partitionBy("_group", "_alone")
    invoice = F.struct("amount_total", "date", "partner_id")
    return rows.select(
        "is_note",
        *NOTE_COLUMNS,
        F.max(F.when(~is_note, invoice)).over(same).alias("invoice"),
        F.count(F.when(is_note, 1)).over(same).alias("flagged_on_invoice"),
    ).where("is_note").drop("is_note")


def _reverses_fully() -> Column:
    """Equal totals at two places; a missing invoice or total of it counts as 0. NULL for a note without a total."""
    return F.round(F.col("amount_total"), 2) == F.coalesce(F.col("invoice.amount_total"), F.lit(0))


def credit_note_mismatches(ledger: Ledger, notes: DataFrame | None = None) -> DataFrame:
    """Flagged notes, or those in ``notes``, whose total differs from the reversed document's."""
    notes = flagged_notes(ledger) if notes is None else notes
    return notes.where(~_reverses_fully()).select(
        F.col("id").alias("note_id"),
        F.col("name").alias("note_name"),
        "reversed_entry_id",
        F.col("amount_total").alias("note_amount"),
        F.col("invoice.amount_total").alias("invoice_amount"),
        "flagged_on_invoice",
    )


def hidden_notes(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Flagged notes a statement hides: dated in the period, by document state.

    Posted only when the request asks for posted documents; otherwise draft
    or posted. Notes of every partner in scope are hidden.
    """
    states = ["posted"] if spec.doc_state == "posted" else ["draft", "posted"]
    cond = F.col("state").isin(states)
    if spec.date_start is not None:
        cond &= F.col("date") >= F.lit(spec.date_start)
    if spec.date_end is not None:
        cond &= F.col("date") <= F.lit(spec.date_end)
    return flagged_notes(ledger).where(cond)


def require_full_reversal(ledger: Ledger, notes: DataFrame) -> None:
    """Fail if any of ``notes``, which come from :func:`flagged_notes`, mismatches its invoice.

    Every offender is written to a table in the shared work folder. The error
    gives their number, that table's path and the first few names.
    """
    spark = notes.sparkSession
    path = work_path(spark, "credit_note_mismatches", unique=True)
    credit_note_mismatches(ledger, notes).write.parquet(path)
    bad = spark.read.parquet(path)
    count = bad.count()
    if count:
        sample = bad.select("note_id", "note_name").orderBy("note_id").limit(ERROR_SAMPLE).collect()
        names = ", ".join(f"{r.note_name or ''}#{r.note_id}" for r in sample)
        raise CreditNoteMismatch(
            f"{count} credit notes do not fully reverse their invoices; all are listed in {path}: {names}"
            + (" ..." if count > len(sample) else ""),
            path,
        )


def hidden_pair_ids(ledger: Ledger, spec: ReportSpec) -> DataFrame:
    """Ids of hidden notes and of the invoices they reverse (``_hidden_id``).

    Hiding a note that does not fully reverse its invoice would misstate
    balances. Such notes make the report fail, or stay in it when the request
    says ``keep_mismatched``.
    """
    notes = saved(hidden_notes(ledger, spec), "hidden_notes")
    if spec.keep_mismatched:
        notes = notes.where(_reverses_fully())
    else:
        require_full_reversal(ledger, notes)
    return (
        notes.select(F.explode(F.array("id", "reversed_entry_id")).alias("_hidden_id"))
        .where(F.col("_hidden_id").isNotNull())
        .distinct()
    )


def reversal_eligibility(ledger: Ledger) -> DataFrame:
    """Per document: may it be hidden from statements, may it be reversed."""
    m = ledger.current("moves")
    return m.select(
        F.col("id").alias("move_id"),
        ((F.col("type") == "out_refund") & F.col("reversed_entry_id").isNotNull()).alias("can_hide"),
        (~F.col("type").isin("out_refund", "in_refund")).alias("can_reverse"),
    )

"""Statement labels: line descriptions, document-type labels and type ranks.

A statement line is described by its own name and reference when it has
them; otherwise by a phrase naming its document or payment. Labels are data:
``ENGLISH`` is the default and ``ARABIC`` is the Arabic wording printed on
statements, kept exactly, spaces included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LabelSet:
    # Description prefixes, followed by the document name.
    sales_invoice_no: str
    sales_return_no: str
    purchase_invoice_no: str
    purchase_return_no: str
    journal_entry_no: str
    # Description of payment-linked lines: prefix + payment name + suffix.
    receipt_no: tuple[str, str]
    payment_no: tuple[str, str]
    # Document-type labels.
    sales_invoice: str
    sales_return: str
    purchase_invoice: str
    purchase_return: str
    journal_entry: str
    # Type label of payment-linked lines: prefix + line name + suffix.
    payment_line: tuple[str, str]
    # Type labels of draft payments by direction.
    receipt_voucher: str
    payment_voucher: str
    # Aggregated brought-forward rows and section totals.
    brought_forward: str
    total: str


# English wording.
ENGLISH = LabelSet(
    sales_invoice_no="Sales invoice no. ",
    sales_return_no="Sales return no. ",
    purchase_invoice_no="Purchase invoice no. ",
    purchase_return_no="Purchase return no. ",
    journal_entry_no="Journal entry no. ",
    receipt_no=("Receipt voucher no. (", ")"),
    payment_no=("Payment voucher no. (", ")"),
    sales_invoice="Sales invoice",
    sales_return="Sales return",
    purchase_invoice="Purchase invoice",
    purchase_return="Purchase return",
    journal_entry="Journal entry",
    payment_line=("Journal entry (", ")"),
    receipt_voucher="Receipt voucher",
    payment_voucher="Payment voucher",
    brought_forward="Brought forward",
    total="Total",
)

# Arabic wording, kept exactly (note the two trailing spaces after the
# sales-invoice prefix and the spaces inside the brackets).
ARABIC = LabelSet(
    sales_invoice_no="فاتورة مبيعات رقم  ",
    sales_return_no="مردود مبيعات رقم ",
    purchase_invoice_no="فاتورة مشتريات رقم ",
    purchase_return_no="مردود مشتريات رقم ",
    journal_entry_no="قيد يومية رقم ",
    receipt_no=(" رقم سند القبض ( ", ")"),
    payment_no=("رقم سند الصرف (", ")"),
    sales_invoice="فاتورة مبيعات",
    sales_return="مردود مبيعات",
    purchase_invoice="فاتورة مشتريات",
    purchase_return="مردود مشتريات",
    journal_entry="قيد يومية",
    payment_line=("قيد يومية( ", ")"),
    receipt_voucher="سند قبض",
    payment_voucher="سند صرف",
    brought_forward="رصيد ماقبله",
    total="الاجمالي",
)

LANGUAGES = {"en": ENGLISH, "ar": ARABIC}


def _lit(s: str) -> Column:
    return F.lit(s)


def line_description(
    labels: LabelSet,
    name: Column,
    ref: Column,
    doc_type: Column,
    doc_name: Column,
    payment_id: Column,
    payment_type: Column,
    payment_name: Column,
) -> Column:
    """``name - ref``, else name, else ref, else a phrase naming the document.

    Empty strings are values, not NULLs; a NULL document or payment name makes
    the phrase NULL (plain ``concat`` semantics).
    """
    return (
        F.when(name.isNotNull() & ref.isNotNull(), F.concat(name, _lit(" - "), ref))
        .when(name.isNotNull(), name)
        .when(ref.isNotNull(), ref)
        .when(doc_type == "out_invoice", F.concat(_lit(labels.sales_invoice_no), doc_name))
        .when(doc_type == "out_refund", F.concat(_lit(labels.sales_return_no), doc_name))
        .when(doc_type == "in_invoice", F.concat(_lit(labels.purchase_invoice_no), doc_name))
        .when(doc_type == "in_refund", F.concat(_lit(labels.purchase_return_no), doc_name))
        .when(
            (doc_type == "entry") & payment_id.isNull(),
            F.concat(_lit(labels.journal_entry_no), doc_name),
        )
        .when(
            payment_id.isNotNull() & (payment_type == "inbound"),
            F.concat(_lit(labels.receipt_no[0]), payment_name, _lit(labels.receipt_no[1])),
        )
        .when(
            payment_id.isNotNull() & (payment_type == "outbound"),
            F.concat(_lit(labels.payment_no[0]), payment_name, _lit(labels.payment_no[1])),
        )
    )


def document_label(
    labels: LabelSet,
    name: Column,
    doc_type: Column,
    payment_id: Column,
    payment_type: Column,
) -> Column:
    """Display label of the line's document type, or of its payment."""
    payment_line = F.concat(_lit(labels.payment_line[0]), name, _lit(labels.payment_line[1]))
    return (
        F.when(doc_type == "out_invoice", _lit(labels.sales_invoice))
        .when(doc_type == "out_refund", _lit(labels.sales_return))
        .when(doc_type == "in_invoice", _lit(labels.purchase_invoice))
        .when(doc_type == "in_refund", _lit(labels.purchase_return))
        .when((doc_type == "entry") & payment_id.isNull(), _lit(labels.journal_entry))
        .when(payment_id.isNotNull() & payment_type.isin("inbound", "outbound"), payment_line)
    )


def type_rank(doc_type: Column, payment_id: Column) -> Column:
    """Ordering rank within a day: vendor documents 1, payments 2, entries 3."""
    return (
        F.when(doc_type.isin("in_invoice", "in_refund"), F.lit(1))
        .when((doc_type == "entry") & payment_id.isNull(), F.lit(3))
        .when(payment_id.isNotNull(), F.lit(2))
        .cast("int")
    )


def draft_payment_label(labels: LabelSet, payment_type: Column) -> Column:
    return F.when(payment_type == "inbound", _lit(labels.receipt_voucher)).otherwise(
        _lit(labels.payment_voucher)
    )


def notice_number(doc_type: Column, notice_no: Column) -> Column:
    """The document's notice number, except on customer invoices and refunds."""
    return F.when(~doc_type.isin("out_invoice", "out_refund"), notice_no)

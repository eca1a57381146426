"""Control jobs on small made-up ledgers, with results worked out by hand."""

from datetime import date, datetime
from decimal import Decimal as D

from tallybook.jobs import controls, exports
from tallybook.sources.schemas import SCHEMAS

DAY = [datetime(2024, 3, n) for n in range(1, 5)]


def written(spark, folder, **tables):
    """A folder with the given rows, and empty tables for the rest."""
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(f.name) for f in schema.fields) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def line(i, day, amount, code_account=1, **more):
    amount = D(amount)
    return {
        "id": i, "move_id": i, "account_id": code_account, "partner_id": 7, "company_id": 1, "date": day,
        "debit": max(amount, D(0)), "credit": max(-amount, D(0)), "balance": amount, "write_date": DAY[0],
    } | more


def document(i, **more):
    return {"id": i, "type": "entry", "state": "posted", "branch_id": 1, "amount_total": D(1), "write_date": DAY[0]} | more


ACCOUNTS = [
    {"id": 1, "code": "1100", "name": "Debtors", "internal_type": "receivable", "company_id": 1},
    {"id": 2, "code": "01100", "name": "Old debtors", "internal_type": "receivable", "company_id": 1},
]


def test_reconciled_amounts_leave_their_age_bucket(spark, tmp_path):
    lines = [line(1, date(2024, 1, 1), 100), line(2, date(2024, 12, 30), -70), line(3, date(2024, 11, 20), 5)]
    lines.append(line(4, date(2024, 12, 1), -9, partner_id=8))
    settled = [
        {"id": 1, "debit_line_id": 1, "credit_line_id": 2, "amount": D(60)},
        {"id": 2, "debit_line_id": 1, "credit_line_id": 4, "amount": D(9)},  # other partners don't settle each other
    ]
    path = written(spark, tmp_path / "t", accounts=ACCOUNTS, moves=[document(i) for i in range(1, 5)], move_lines=lines, reconciliations=settled)
    got = {r.partner_id: [int(x) for x in r[3:]] for r in controls.aged_balances(spark, path).collect()}
    assert got == {7: [35, -10, 5, 0, 0, 40], 8: [-9, -9, 0, 0, 0, 0]}


def test_versions_name_the_columns_that_changed(spark, tmp_path):
    first, second = document(1, name="A"), document(1, name=None, state="cancel", write_date=DAY[1])
    third = second | {"write_date": DAY[3]}
    path = written(spark, tmp_path / "t", moves=[third, first, second, first, document(2)])
    rows = controls.document_version_history(spark, path).orderBy("id", "version").collect()
    assert [(r.id, r.version, r.valid_from, r.valid_to, r.changed) for r in rows] == [
        (1, 1, DAY[0], DAY[1], []),
        (1, 2, DAY[1], DAY[3], ["name", "state"]),
        (1, 3, DAY[3], None, []),
        (2, 1, DAY[0], None, []),
    ]


def test_payments_are_held_against_their_lines(spark, tmp_path):
    def payment(i, state="posted", kind="inbound"):
        return {"id": i, "state": state, "payment_type": kind, "partner_id": 7, "amount": D(10), "write_date": DAY[0]}

    day = date(2024, 5, 1)
    lines = [line(i, day, amount, payment_id=i) for i, amount in ((1, -10), (2, 10), (4, -10), (9, 3))]
    payments = [payment(1), payment(2), payment(3, kind="outbound"), payment(4, "cancelled"), payment(5, "draft")]
    path = written(spark, tmp_path / "t", accounts=ACCOUNTS, moves=[document(i) for i in (1, 2, 4, 9)], move_lines=lines, payments=payments)
    rows = controls.payment_ledger_audit(spark, path).collect()
    assert {(r.payment_id, int(r.expected), int(r.posted), r.problem) for r in rows} == {
        (2, -10, 10, "amount"), (3, 10, 0, "missing"), (4, 0, -10, "unexpected"), (9, 0, 3, "unknown"),
    }


def test_codes_with_leading_zeros_have_their_own_sections(spark, tmp_path):
    lines = [line(1, date(2023, 5, 1), 10), line(2, date(2024, 5, 1), 4), line(3, date(2024, 5, 1), 7, 2)]
    lines += [line(4, date(2023, 5, 1), 6, partner_id=8), line(5, date(2024, 5, 1), -6, partner_id=8)]
    path = written(spark, tmp_path / "t", accounts=ACCOUNTS, moves=[document(i) for i in range(1, 6)], move_lines=lines)
    moved = exports.movement_report_export(spark, path, out=str(tmp_path / "m")).collect()
    assert {(r.layout, r.section, int(r.op_balance), int(r.move_balance), r.row_count) for r in moved} == {
        ("partner", "1", 10, 11, 1), ("account", "1100", 10, 4, 1), ("account", "01100", 0, 7, 1),
    }
    stated = exports.statement_account_report_export(spark, path, out=str(tmp_path / "s")).collect()
    assert {(r.code, int(r.op_debit), int(r.debit), int(r.credit), int(r.balance), r.row_count) for r in stated} == {
        ("1100", 16, 4, 6, 14, 4), ("01100", 0, 7, 0, 7, 1),
    }

"""The streaming maintenance survives replays and restarts and follows new versions.

The change rows below are made up for the test: invoices that are posted,
then changed or cancelled in later batches; a line that arrives before its
document; a credit note corrected after the fact; and batches delivered twice.
"""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallybook.sources.schemas import SCHEMAS
from tallybook.streaming.ledger_stream import credit_note_audit_output, current_table, run_ledger_stream


def _rows(table, rows):
    return [tuple(r.get(f.name) for f in SCHEMAS[table].fields) for r in rows]


def _drop(spark, table, rows, folder):
    spark.createDataFrame(_rows(table, rows), SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def _move(i, state, stamp, partner=7, total=D("100.00")):
    return dict(id=i, name=f"INV/{i}", type="out_invoice", state=state, date=dt.date(2024, 3, i),
                partner_id=partner, company_id=1, branch_id=1, amount_total=total,
                create_date=dt.datetime(2024, 3, i), write_date=stamp)


def _line(i, move, stamp, amount=D("100.00"), partner=7):
    return dict(id=i, move_id=move, account_id=101, partner_id=partner, company_id=1, date=dt.date(2024, 3, move),
                debit=amount, credit=D("0.00"), balance=amount, write_date=stamp)


def _dims(spark, folder):
    spark.createDataFrame(
        _rows("accounts", [dict(id=101, code="1100", name="Receivables", internal_type="receivable", company_id=1)]),
        SCHEMAS["accounts"],
    ).write.parquet(f"{folder}/accounts.parquet")
    spark.createDataFrame(_rows("partners", [dict(id=7, name="Seven")]), SCHEMAS["partners"]).write.parquet(
        f"{folder}/partners.parquet"
    )
    spark.createDataFrame(_rows("companies", [dict(id=1, name="One", currency_id=1)]), SCHEMAS["companies"]).write.parquet(
        f"{folder}/companies.parquet"
    )


def test_current_tables_and_audit_across_restart(spark, tmp_path):
    root = str(tmp_path)
    dims = os.path.join(root, "dims")
    _dims(spark, dims)
    t1, t2, t3 = (dt.datetime(2024, 3, 10, h) for h in (1, 2, 3))
    src = {"moves": f"{root}/in/moves"}
    state = f"{root}/state"
    outputs = {"credit_note_audit": credit_note_audit_output}

    def audit():
        return sorted(r.note_id for r in current_table(spark, state, "credit_note_audit").collect())

    # A credit note (id 3) flagged to hide invoice 1, first for too little.
    note = dict(_move(3, "posted", t1, total=D("60.00")), type="out_refund", reversed_entry_id=1,
                hide_credit_note_report=True)
    _drop(spark, "moves", [_move(1, "posted", t1), note], src["moves"])
    run_ledger_stream(spark, src, dims, state, outputs)
    assert audit() == [3]

    # After a restart the note is corrected (and the first batch replayed): the finding is retracted.
    _drop(spark, "moves", [dict(note, amount_total=D("100.00"), write_date=t2)], src["moves"])
    _drop(spark, "moves", [_move(1, "posted", t1), note], src["moves"])
    run_ledger_stream(spark, src, dims, state, outputs)
    assert audit() == []

    # The invoice's amount drifts: the note mismatches again.
    _drop(spark, "moves", [_move(1, "posted", t3, total=D("120.00"))], src["moves"])
    run_ledger_stream(spark, src, dims, state, outputs)
    assert audit() == [3]
    moves = current_table(spark, state, "moves")
    assert sorted((r["id"], r["amount_total"]) for r in moves.collect()) == [(1, D("120.00")), (3, D("100.00"))]
    assert moves.where(F.col("id") == 1).count() == 1


def test_tables_of_a_batch_are_written_side_by_side(spark, tmp_path):
    from threading import Barrier

    from tallybook.streaming.snapshots import SnapshotStore

    root, stamp = str(tmp_path), dt.datetime(2024, 3, 10)
    src = {"moves": f"{root}/in/moves", "move_lines": f"{root}/in/move_lines"}
    _drop(spark, "moves", [_move(1, "posted", stamp)], src["moves"])
    _drop(spark, "move_lines", [_line(11, 1, stamp)], src["move_lines"])
    # Both tables' writes must have begun before either may go on.
    both, append, merge = Barrier(2, timeout=60), SnapshotStore.append, SnapshotStore.merge

    def together(write):
        return lambda *args: (both.wait(), write(*args))[1]

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(SnapshotStore, "append", together(append))
        patched.setattr(SnapshotStore, "merge", together(merge))
        run_ledger_stream(spark, src, root, f"{root}/state")
    assert [r.id for r in current_table(spark, f"{root}/state", "move_lines").collect()] == [11]
    written = [f for _, _, files in os.walk(f"{root}/state/tables") for f in files if f.endswith(".parquet")]
    assert written and all(f.endswith(".zstd.parquet") for f in written)


def test_several_tasks_can_read_a_large_file_of_a_table(spark, tmp_path):
    import pyarrow.parquet as pq

    from tallybook.streaming.snapshots import SnapshotStore

    store = SnapshotStore(spark, str(tmp_path))
    rows = spark.range(0, 3_000_000, 1, 1).select("id", F.xxhash64("id").alias("amount"))
    store.append("lines", rows, 0)
    store.write("lines", rows, 0)
    files = list(tmp_path.rglob("part-*.parquet"))
    assert len(files) == 2 and all(pq.ParquetFile(f).num_row_groups > 1 for f in files)


def test_a_merge_sorts_rows_only_after_their_shuffle(spark, tmp_path):
    from tallybook.streaming.snapshots import SnapshotStore

    plans, write = [], SnapshotStore.write

    def planned(store, name, df, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(store, name, df, batch_id)

    store, t1, t2 = SnapshotStore(spark, str(tmp_path)), dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 11)
    rows = _rows("moves", [_move(1, "posted", t1), _move(1, "cancel", t2), _move(2, "posted", t1), _move(2, "posted", t1)])
    store.append("moves", spark.createDataFrame(rows, SCHEMAS["moves"]), 0)
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(SnapshotStore, "write", planned)
        merged = store.merge("moves", SCHEMAS["moves"], 0)
    assert sorted((r.id, r.state) for r in merged.collect()) == [(1, "cancel"), (2, "posted")]
    # Of a plan, what is printed below the shuffle runs before it.
    before_shuffle = plans[0].split("Exchange hashpartitioning(id")[1]
    assert "Sort" not in before_shuffle and "Window" not in before_shuffle

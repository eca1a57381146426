"""Keeping current tables and derived results up to date from change extracts.

Change rows (new versions, copies, replays, late back-dated documents) arrive
as files in folders and are read with Structured Streaming.

* :func:`run_document_stream` keeps partner balances and statement lines.
* :func:`run_ledger_stream` keeps whole current tables (latest ``write_date``
  wins) and outputs worked out from them, such as the credit-note audit.

Rows are logged as they arrive and merged into versioned snapshots. Every write
is keyed by the micro-batch id, so a batch replayed after a failure rewrites the
same version: restarts never double count.
"""

from tallybook.streaming.ledger_stream import credit_note_audit_output, current_table, run_ledger_stream
from tallybook.streaming.snapshots import SnapshotStore

__all__ = [
    "SnapshotStore",
    "run_ledger_stream",
    "current_table",
    "credit_note_audit_output",
]

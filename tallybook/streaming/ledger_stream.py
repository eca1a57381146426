"""A streaming query that keeps current ledger tables and results derived from them.

Used for the current-table merge and for audits that relate documents to
other documents (a credit note to its invoice). :func:`follow_changes` also
serves the stream of partner balances and statement lines.

Inputs are folders of Parquet files holding rows of ``moves``,
``move_lines`` and/or ``payments`` (any order, repeats, replays, several
versions per id). Dimension tables (accounts, partners, companies) are read
from a folder as in the batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators.credit_notes import credit_note_mismatches
from tallybook.sources.current import current_rows
from tallybook.sources.ledger import Ledger, conform
from tallybook.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS
from tallybook.streaming.snapshots import SnapshotStore

Derivation = Callable[[Ledger, "DataFrame | None"], DataFrame]


def credit_note_audit_output(ledger: Ledger, previous: DataFrame | None) -> DataFrame:
    """Flagged credit notes that currently do not match their invoice."""
    return credit_note_mismatches(ledger).select("note_id", "reversed_entry_id", "note_amount", "invoice_amount")


def arriving(spark: SparkSession, table: str, folder: str, max_files: int | None) -> DataFrame:
    """Change rows of ``table`` as a stream over the files in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return conform(reader.parquet(folder), SCHEMAS[table], OPTIONAL_COLUMNS.get(table, frozenset()))


def follow_changes(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    state_root: str,
    refresh: Callable[[SnapshotStore, int], None],
    available_now: bool = True,
) -> SnapshotStore:
    """Log the rows of ``streams`` as they arrive; ``refresh`` brings the tables kept from them up to a batch.

    A continuous stream refreshes in every micro-batch. One that stops when
    everything has been read does so once, at its end: a large backlog takes
    many micro-batches, and rewriting whole tables in each would cost more the
    more there are. A run stopped before its refresh is made good by the next.
    """
    store = SnapshotStore(spark, f"{state_root}/tables")
    envelope = None
    for table, rows in streams.items():
        rows = rows.select(F.lit(table).alias("_table"), F.struct(*rows.columns).alias(table))
        envelope = rows if envelope is None else envelope.unionByName(rows, allowMissingColumns=True)

    def keep(batch: DataFrame, batch_id: int) -> None:
        def log(table: str) -> None:
            store.append(table, batch.where(F.col("_table") == table).select(f"{table}.*"), batch_id)

        store.for_each(streams, log)
        if not available_now:
            refresh(store, batch_id)

    writer = envelope.writeStream.foreachBatch(keep).option("checkpointLocation", f"{state_root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        last = store.last_arrived(list(streams))
        if last is not None:
            refresh(store, last)
    return store


def run_ledger_stream(
    spark: SparkSession,
    sources: dict[str, str],
    dims_path: str,
    state_root: str,
    outputs: dict[str, Derivation] | None = None,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
):
    """Run (or resume) the stream over ``sources`` and keep ``outputs`` current.

    ``sources`` maps a change-extract table to the folder its batches arrive
    in. State lives under ``state_root`` (a shared folder): the streaming
    checkpoint, the current-table snapshots and each output's snapshots.
    With ``available_now`` the query processes everything that has arrived
    and stops; run it again later to pick up new files.
    """
    outputs = outputs or {}

    def refresh(store: SnapshotStore, batch_id: int) -> None:
        frames = store.for_each(sources, lambda table: store.merge(table, SCHEMAS[table], batch_id))
        ledger = Ledger(spark, path=dims_path, frames=frames, deduplicated=True)
        for name, derive in outputs.items():
            if batch_id not in store.versions(name):
                store.write(name, derive(ledger, store.read(name, before=batch_id)), batch_id)

    streams = {table: arriving(spark, table, folder, max_files_per_trigger) for table, folder in sources.items()}
    return follow_changes(spark, streams, state_root, refresh, available_now)


def current_table(spark: SparkSession, state_root: str, name: str) -> DataFrame:
    """The latest committed snapshot of a table or output kept by :func:`run_ledger_stream`."""
    schema = SCHEMAS.get(name)
    df = SnapshotStore(spark, f"{state_root}/tables").read(name, schema)
    if df is None:
        raise ValueError(f"nothing has been written for {name!r} under {state_root}")
    return df

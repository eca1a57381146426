"""Reading the ledger tables with fixed schemas and resolving current versions."""

from tallybook.sources.current import current_rows
from tallybook.sources.ledger import Ledger, load_catalog_ledger, load_ingested_ledger, load_ledger

__all__ = ["Ledger", "load_ledger", "load_catalog_ledger", "load_ingested_ledger", "current_rows"]

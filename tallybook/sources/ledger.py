"""The ledger: a set of typed tables read from one folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.sources.current import current_rows
from tallybook.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS, VERSIONED_TABLES

# Dimension tables at or below this many rows are broadcast to joins.
DIMENSION_ROW_LIMIT = 100_000
# Tables whose size is checked together, the first time any one is needed.
DIMENSION_TABLES = ("accounts", "companies", "branches", "partners")
# Size checks per (application, source, table), so one session checks a source once.
_SIZE_CHECKS: dict[tuple[str, str, str], bool] = {}


def conform(df: DataFrame, schema: T.StructType, optional: frozenset[str] = frozenset()) -> DataFrame:
    """Cast ``df`` to ``schema``: declared columns only, in declared order.

    A declared column that is missing is an error unless it is ``optional``,
    in which case it reads as typed NULLs (the extended schema's notice
    numbers, for example).
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in optional:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"column {field.name!r} is missing")
    return df.select(*cols)


class Ledger:
    """Typed ledger tables, loaded lazily from a folder or given as DataFrames.

    ``ledger.table(name)`` is the raw typed table (all versions and copies);
    ``ledger.current(name)`` keeps the current version of each id for the
    change-extract tables (or, for a ``deduplicated`` ledger whose tables
    already hold one row per id, uses them as they are). Dimension tables that are proven small (checked
    once by counting at most ``DIMENSION_ROW_LIMIT + 1`` rows) are handed out
    as broadcast candidates by :meth:`dimension`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        suffix: str = ".parquet",
        database: str | None = None,
        deduplicated: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.suffix = suffix
        self.database = database
        self.deduplicated = deduplicated
        self._frames: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}
        self._given = set(frames or {})
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, SCHEMAS[name], OPTIONAL_COLUMNS.get(name, frozenset()))

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.database is not None:
                raw = self.spark.table(f"{self.database}.{name}")
            elif self.path is not None:
                # Read with the declared schema: no footer sampling on the
                # driver, and a column an extract lacks reads as NULL.
                raw = self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.path.rstrip('/')}/{name}{self.suffix}")
            else:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = conform(raw, SCHEMAS[name], OPTIONAL_COLUMNS.get(name, frozenset()))
        return self._frames[name]

    def current(self, name: str) -> DataFrame:
        """Current rows of a table: one per id, the latest version.

        Tables already holding one row per id (``deduplicated``, e.g. the
        clean tables written by the ingest job) are used as they are, which
        saves a shuffle of the whole table per report.
        """
        df = self.table(name)
        if name in VERSIONED_TABLES and not self.deduplicated:
            return current_rows(df)
        return df

    def _has(self, name: str) -> bool:
        if name in self._frames:
            return True
        if self.path is None and self.database is None:
            return False
        try:
            self.table(name)
            return True
        except Exception:
            return False

    def _source_key(self, name: str) -> tuple[str, str, str] | None:
        if name in self._given:
            return None
        source = f"db:{self.database}" if self.database is not None else f"path:{self.path}{self.suffix}"
        return (self.spark.sparkContext.applicationId, source, name)

    def is_small(self, name: str) -> bool:
        """Whether a table holds at most ``DIMENSION_ROW_LIMIT`` rows.

        The dimension tables are counted together in one small job the first
        time any of them is needed; the answer is kept for the session, per
        source. Broadcasting is decided only on such a count.
        """
        if name in self._small:
            return self._small[name]
        key = self._source_key(name)
        if key is not None and key in _SIZE_CHECKS:
            self._small[name] = _SIZE_CHECKS[key]
            return self._small[name]
        names = [n for n in DIMENSION_TABLES if n not in self._small and n != name and self._has(n)]
        names.append(name)
        probe = None
        for n in names:
            part = self.table(n).select(F.lit(n).alias("t"))
            probe = part if probe is None else probe.unionByName(part)
        counts = {r["t"]: r["n"] for r in probe.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
        for n in names:
            small = counts.get(n, 0) <= DIMENSION_ROW_LIMIT
            self._small[n] = small
            k = self._source_key(n)
            if k is not None:
                _SIZE_CHECKS[k] = small
        return self._small[name]

    def dimension(self, name: str) -> DataFrame:
        """A dimension table, marked for broadcast when its size check passed."""
        df = self.table(name)
        return F.broadcast(df) if self.is_small(name) else df

    def small_or_plain(self, name: str, df: DataFrame) -> DataFrame:
        """Broadcast ``df``, a subset of table ``name``, when that table is small."""
        return F.broadcast(df) if self.is_small(name) else df


def load_ledger(
    spark: SparkSession, path: str, suffix: str = ".parquet", deduplicated: bool = False
) -> Ledger:
    """Ledger whose tables are the Parquet files ``{path}/{table}{suffix}``."""
    return Ledger(spark, path=path, suffix=suffix, deduplicated=deduplicated)


def load_catalog_ledger(spark: SparkSession, database: str, deduplicated: bool = False) -> Ledger:
    """Ledger whose tables are catalog tables ``{database}.{table}`` (any format the catalog reads)."""
    return Ledger(spark, database=database, deduplicated=deduplicated)


def load_ingested_ledger(spark: SparkSession, ingest_folder: str) -> Ledger:
    """Ledger over the clean tables the ingest job wrote (one row per id, validated)."""
    return Ledger(spark, path=f"{ingest_folder.rstrip('/')}/clean", suffix="", deduplicated=True)

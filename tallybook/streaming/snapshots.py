"""Versioned Parquet snapshots: one folder per table and committed micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallybook.sources.current import current_rows
from tallybook.sources.schemas import COMPRESSION, ROW_GROUP

_PREFIX = "batch="
_LOG = "_arrived"
_FILES = {"compression": COMPRESSION, "parquet.block.size": ROW_GROUP}


class SnapshotStore:
    """Current tables kept as ``{root}/{name}/batch={id}`` snapshots.

    A snapshot is complete once Spark has written its ``_SUCCESS`` marker; the
    current version of a table is its complete snapshot with the highest
    batch id. Writing batch ``n`` reads the latest snapshot *before* ``n``, so
    re-running batch ``n`` reproduces the same snapshot. Snapshots this
    object wrote earlier in the same run are removed once two newer ones
    exist.

    Rows that arrive are first appended to a table's log, ``{name}_arrived``.
    :meth:`merge` makes them a snapshot, so a table is rewritten when it is
    needed and not in every micro-batch.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._written: dict[str, list[int]] = {}

    def for_each(self, tables: Iterable[str], action: Callable[[str], object]) -> dict[str, object]:
        """``action`` of every table, all at once: a micro-batch has few files, so one table alone leaves most cores idle."""
        with ThreadPoolExecutor() as pool:
            running = {table: pool.submit(inheritable_thread_target(self.spark)(action), table) for table in tables}
        return {table: job.result() for table, job in running.items()}

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self, name: str) -> list[int]:
        p, fs = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if n.startswith(_PREFIX) and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(n[len(_PREFIX):]))
        return sorted(out)

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/{_PREFIX}{batch_id:012d}"

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Keep a micro-batch's rows in the table's log, as they arrived; a replayed one replaces itself."""
        df.write.mode("overwrite").options(**_FILES).parquet(self.path(f"{name}{_LOG}", batch_id))

    def last_arrived(self, names: list[str]) -> int | None:
        """The last micro-batch whose rows are in the logs of all ``names``."""
        return max(set.intersection(*[set(self.versions(f"{name}{_LOG}")) for name in names]), default=None)

    def arrived(self, name: str, schema: T.StructType, upto: int, since: str | None = None) -> DataFrame:
        """Logged rows up to batch ``upto`` that arrived after the last snapshot before it, of the table or of ``since``."""
        held = max([v for v in self.versions(since or name) if v < upto], default=-1)
        paths = [self.path(f"{name}{_LOG}", v) for v in self.versions(f"{name}{_LOG}") if held < v <= upto]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, name: str, schema: T.StructType, upto: int) -> DataFrame:
        """The table's current rows as of batch ``upto``: the snapshot before it and what arrived since."""
        if upto not in self.versions(name):
            rows = self.read(name, schema, before=upto).unionByName(self.arrived(name, schema, upto))
            # Dealt by id first: few copies meet in one file, and sorting whole files before the shuffle would spill large ones.
            self.write(name, current_rows(rows.repartition("id")), upto)
        return self.spark.read.schema(schema).parquet(self.path(name, upto))

    def read(self, name: str, schema: T.StructType | None = None, before: int | None = None) -> DataFrame | None:
        vs = [v for v in self.versions(name) if before is None or v < before]
        if not vs:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        return self.spark.read.parquet(self.path(name, vs[-1]))

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").options(**_FILES).parquet(self.path(name, batch_id))
        mine = self._written.setdefault(name, [])
        if batch_id not in mine:
            mine.append(batch_id)
        newer = sorted(v for v in mine)
        for old in newer[: -self.keep]:
            p, fs = self._fs_path(self.path(name, old))
            if fs.exists(p):
                fs.delete(p, True)
            mine.remove(old)

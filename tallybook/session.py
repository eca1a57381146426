"""Spark session settings suited to the ledger jobs, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (runtime join strategy,
# skew-join splitting, partition coalescing) and UTC for timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "tallybook", **conf: str) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep state write there; it must be shared
    storage that survives the loss of an executor. When the setting is unset
    and Spark runs in local mode (tests, a laptop), a scratch folder is
    created and set; on a cluster an unset setting is an error.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for state")
        d = tempfile.mkdtemp(prefix="tallybook-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared checkpoint folder, optionally unique to this run."""
    segs = [checkpoint_dir(spark), "tallybook", *parts]
    if unique:
        segs.append(uuid.uuid4().hex)
    return "/".join(segs)


# Folders that :func:`saved` wrote in this process.
_SAVED: list[str] = []


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    What follows can read it several times, and only the columns it needs;
    files outlive a lost executor.
    """
    path = work_path(df.sparkSession, "between", name, unique=True)
    df.write.parquet(path)
    _SAVED.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard_saved(spark: SparkSession) -> None:
    """Delete the tables that :func:`saved` wrote in this process. Results that still read them can't be used after it."""
    files, conf = spark._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    while _SAVED:
        path = files.Path(_SAVED.pop())
        path.getFileSystem(conf).delete(path, True)

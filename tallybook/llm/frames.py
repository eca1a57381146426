"""Tables that the corpus operators read and write between their steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallybook.session import work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then start from files that outlive any executor, and a step
    with several readers runs once.
    """
    spark = df.sparkSession
    path = work_path(spark, "corpus", name, unique=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, a table's shuffle files go as soon as :func:`saved` has written the table.

    Otherwise they stay until Spark's driver happens to collect its garbage, and
    those of several steps fill the disks together.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def discard(df: DataFrame) -> None:
    """Delete the files of a table that :func:`saved` wrote and nothing reads any more."""
    spark = df.sparkSession
    own = work_path(spark, "corpus") + "/"
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(own).toUri().getPath()
    for folder in {f.rpartition("/")[0] for f in df.inputFiles()}:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        if not path.toUri().getPath().startswith(root):
            raise ValueError(f"{folder} is not a table saved between steps")
        path.getFileSystem(conf).delete(path, True)

"""Writing a folder per company and partner.

There are as many folders as partners, so the cost lies in files, not bytes.
Nearly every folder gets a single file.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OWNER = ["company_id", "partner_id"]
# A partner with more rows than this in a company has them written by a task per month.
LARGE_PARTNER = 100_000


def write_per_partner(rows: DataFrame, target: str) -> None:
    """Write ``rows``, a written table, to ``target/company_id=../partner_id=..``; replaces earlier output.

    On a mounted file system Hadoop may start a process for every file and
    folder that it makes, to set permissions. There the tasks write their files
    with Arrow, elsewhere with Spark's own writer.
    """
    spark = rows.sparkSession
    large = rows.groupBy(*OWNER).count().where(F.col("count") > LARGE_PARTNER).select(*OWNER, F.lit(True).alias("_large"))
    month = F.when(F.col("_large"), F.trunc("doc_date", "month"))
    # A given number of tasks, lest Spark leaves all the files to the few tasks that their bytes call for.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.join(F.broadcast(large), OWNER, "left").repartition(tasks, *OWNER, month).select(*rows.columns)

    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getUri().getScheme() != "file":
        dealt.write.mode("overwrite").partitionBy(*OWNER).parquet(target)
        return
    rows.limit(0).write.mode("overwrite").partitionBy(*OWNER).parquet(target)
    folder = files.makeQualified(path).toUri().getPath()
    written = dealt.sortWithinPartitions(*OWNER).mapInArrow(lambda batches: _write_files(batches, folder), "files long")
    written.agg(F.sum("files")).collect()


def _write_files(batches, folder: str):
    """Write a task's rows, sorted by owner, to one file per owner.

    A file gets its name when it is whole, so a task that runs again replaces it.
    """
    task = TaskContext.get()
    name, draft = f"part-{task.partitionId():05d}.parquet", f".part-{task.taskAttemptId()}"
    current, place, writer, files = None, None, None, 0

    def finish():
        writer.close()
        os.replace(f"{place}/{draft}", f"{place}/{name}")

    for batch in batches:
        owners = list(zip(*[batch.column(c).to_pylist() for c in OWNER]))
        rows = batch.select([c for c in batch.schema.names if c not in OWNER])
        starts = [i for i in range(len(owners)) if i == 0 or owners[i] != owners[i - 1]]
        for start, stop in zip(starts, [*starts[1:], len(owners)]):
            if writer is None or owners[start] != current:
                if writer is not None:
                    finish()
                current, files = owners[start], files + 1
                place = "/".join([folder, *[f"{c}={v}" for c, v in zip(OWNER, current)]])
                os.makedirs(place, exist_ok=True)
                writer = pq.ParquetWriter(f"{place}/{draft}", rows.schema)
            writer.write_batch(rows.slice(start, stop - start))
    if writer is not None:
        finish()
    yield pa.RecordBatch.from_pydict({"files": [files]}, pa.schema([("files", pa.int64())]))

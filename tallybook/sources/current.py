"""Resolving a change extract to its current rows.

Documents, lines and payments arrive as change extracts: an id can appear in
several versions (different ``write_date``) and rows can be repeated exactly.
The current row of an id is its version with the latest ``write_date``; rows
equal in id and ``write_date`` are copies, so any one of them will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_rows(df: DataFrame, key: str = "id", version: str = "write_date") -> DataFrame:
    """Keep one row per ``key``: the one with the greatest ``version``.

    Written as ``row_number() = 1`` so that Spark plans a partial group limit
    before the shuffle on ``key``: repeated copies and superseded versions are
    dropped map-side, so even an id with a huge number of copies sends at most
    one row per input partition across the network. Only the columns the
    caller goes on to use are read (the window passes other columns through,
    so Catalyst prunes them at the scan).
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")

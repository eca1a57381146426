"""Removal of lines that many documents share, against levelled sorted runs.

A run is a table of line keys, sorted by key, with how many documents of one
delivery hold each line and the largest id among them. A new delivery is joined
with the runs: lines that they lack make a small run of their own, so every line
is in one run only, and what the delivery adds to known lines is noted apart.
When a level has ``fanout`` runs they are merged into one run of the next level,
so a key is rewritten only a logarithmic number of times.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.frames import discard, saved, table

SPACE = b" \t\n\x0b\x0c\r"
MIN_LENGTH = 40
MIN_DOCUMENTS = 5
DELIVERIES = 4


def line_key(line: bytes, min_length: int) -> bytes | None:
    """A 128-bit key of a line without outer white space and with A-Z lower-cased.

    None for lines shorter than ``min_length`` code points.
    """
    line = line.strip(SPACE).lower()
    if len(line) < min_length or len(line.decode("utf-8", "replace")) < min_length:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def line_keys(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(doc_id, line)``: the keys of each document's long lines, once per document."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary())):
                found = {line_key(x, min_length) for x in (text.as_py() or b"").split(b"\n")} - {None}
                ids += [doc_id] * len(found)
                lines += found
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())], ["doc_id", "line"])

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return known.mapInArrow(keys, "doc_id long, line binary")


class LineRuns:
    """The line keys of all documents seen so far."""

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: dict[int, list[DataFrame]] = defaultdict(list)
        self.again: list[DataFrame] = []

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels.values() for run in level]

    def add(self, keys: DataFrame) -> None:
        """Add the ``(doc_id, line)`` keys of documents that were not added before."""
        new = keys.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if self._runs():
            new = saved(new, "delivered_lines")
            known = reduce(DataFrame.union, self._runs()).select("line")
            self.again.append(saved(new.join(known, "line", "left_semi"), "lines_again"))
            self._put(0, new.join(known, "line", "left_anti"))
            discard(new)
        else:
            self._put(0, new)

    def _put(self, level: int, run: DataFrame) -> None:
        self.levels[level].append(saved(run.sortWithinPartitions("line"), "line_run"))
        if len(self.levels[level]) == self.fanout:
            merged = self.levels.pop(level)
            self._put(level + 1, reduce(DataFrame.union, merged).repartition("line"))
            for old in merged:
                discard(old)

    def shared(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """``(line, last_doc)`` of the lines that at least ``min_documents`` documents hold."""
        every = reduce(DataFrame.union, [*self._runs(), *self.again])
        every = every.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        return every.where(F.col("n_docs") >= min_documents).select("line", "last_doc")


def without_shared_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS, deliveries: int = DELIVERIES
) -> DataFrame:
    """``docs`` without the lines that many documents share, with ``n_lines`` and ``n_dropped`` added.

    Lines are compared without outer white space and without case of A-Z. A
    line of at least ``min_length`` code points that ``min_documents`` or more
    documents hold stays only in the largest ``doc_id`` holding it. The
    documents enter the runs in ``deliveries`` ranges of their ids.

    A null text has one empty line and comes back empty. Rows without a
    ``doc_id`` come back unchanged and count for nothing; rows repeating a
    ``doc_id`` count as one document and are all judged alike. Other columns
    are passed on.
    """
    keys = saved(line_keys(docs, min_length), "line_keys")
    runs = LineRuns()
    cuts = keys.approxQuantile("doc_id", [i / deliveries for i in range(1, deliveries)], 0.01)
    for low, high in zip([None, *cuts], [*cuts, None]) if cuts else [(None, None)]:
        some = keys if low is None else keys.where(F.col("doc_id") > low)
        runs.add((some if high is None else some.where(F.col("doc_id") <= high)).distinct())
    drops = (
        keys.join(runs.shared(min_documents), "line")
        .where("doc_id < last_doc")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set("line").alias("_drop"))
    )
    marked = docs.join(drops, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    names = [c for c in marked.columns if c not in ("text", "_drop", "n_lines", "n_dropped")]
    marked = marked.select(*names, "text", "_drop")
    schema = marked.select(*names, "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.fill_null(batch["text"], "")
            n_lines = pc.add(pc.count_substring(text, "\n"), 1).cast(pa.int64()).to_pylist()
            dropped, kept = [0] * len(text), {}
            for i in pc.indices_nonzero(pc.fill_null(batch["_drop"].is_valid(), False)).to_pylist():
                gone = set(batch["_drop"][i].as_py())
                lines = text[i].as_py().encode().split(b"\n")
                stay = [x for x in lines if line_key(x, min_length) not in gone]
                dropped[i], kept[i] = len(lines) - len(stay), b"\n".join(stay).decode()
            if kept:
                text = pa.array([kept.get(i, x) for i, x in enumerate(text.to_pylist())], text.type)
            yield pa.record_batch([*(batch[c] for c in names), text, pa.array(n_lines, pa.int64()), pa.array(dropped, pa.int64())], [*names, "text", "n_lines", "n_dropped"])

    return marked.mapInArrow(cut, schema)


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line count, dropped lines and a digest of the text that stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

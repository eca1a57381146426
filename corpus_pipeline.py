"""From raw documents to packed training sequences, one stage at a time.

Each stage takes the documents its predecessor kept, as a table in the shared
folder, and returns the documents it keeps; the last one returns the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.llm import line_runs, mixing, near_copies, packing, passages
from tallybook.llm.frames import saved, table


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier learned from ``labels`` doesn't reject."""
    return passages.good_documents(docs, table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that many of them share; ``n_chars`` keeps the source's count."""
    return line_runs.without_shared_lines(docs).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that one epoch of the weighted mix reads."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every token piece lies in the training sequences."""
    return packing.pack(packing.token_pieces(docs, packing.vocabulary_path()))


STAGES = [
    ("quality_classifier", drop_bad_documents),
    ("line_dedup", drop_shared_lines),
    ("near_copies", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs

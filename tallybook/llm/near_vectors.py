"""Near-duplicate vectors, by sorted passes.

In a pass every vector gets a hash, one bit for each of many random hyperplanes,
and vectors are put in order of their hashes. Near vectors agree in most bits, so
they often stand close together, and each is compared with at least ``WINDOW``
neighbours on both sides. The links of all passes are united. How many passes
that takes is measured: a first pass shows how many leading bits two vectors must
share to stand within a window, at the densest place of the table. So the chance
to miss a pair at the wanted cosine is the same small one at every size, and a
table that fits in two windows needs one pass and misses nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.llm.components import components
from tallybook.llm.frames import saved, table
from tallybook.llm.groups import groups
from tallybook.operators.running import running_totals, totals_before

COSINE = 0.9
WINDOW = 2000
BITS = 62
MISSED = 1e-3
BLOCK = 4000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, unit)``: vectors scaled to length one, as bytes of doubles.

    Vectors that are null, zero, or hold a null or non-finite component are left out.
    """

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, units = [], []
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                if vector.is_valid and not vector.values.null_count and vec_id is not None:
                    x = vector.values.to_numpy(zero_copy_only=False).astype(float)
                    largest = np.abs(x).max(initial=0)
                    if 0 < largest < np.inf:
                        x = x / largest
                        ids.append(vec_id)
                        units.append((x / np.linalg.norm(x)).tobytes())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], ["vec_id", "unit"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(scale, "vec_id long, unit binary")


def passes_needed(shared_bits: int) -> int:
    """How many passes keep the chance to miss a pair at the wanted cosine below ``MISSED``, if it has to share so many leading bits."""
    together = (1 - math.acos(COSINE) / math.pi) ** shared_bits
    return 1 if together == 1 else math.ceil(math.log(MISSED) / math.log1p(-together))


def in_block_pairs(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` sorted into groups of equal ``by``, ``low`` and ``high``, with the ``block`` of each row.

    Rows of equal ``by`` are dealt into blocks that meet two at a time, so no
    task needs more than two blocks at once and every pair meets.
    """
    sizes = rows.groupBy(by).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = rows.join(sizes, by).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
    return rows.repartition(by, "low", "high").sortWithinPartitions(by, "low", "high")


def _connections(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few pairs of ids that connect all that the true cells of ``linked`` connect; ``left`` and ``right`` name its rows and columns."""
    new_rows, new_columns = linked.any(1), linked.any(0)
    a, b = [left[:0]], [left[:0]]
    for first in np.flatnonzero(new_rows):
        rows = np.array([first]) if new_rows[first] else np.array([], int)
        while len(rows):
            new_rows[rows] = False
            columns = np.flatnonzero(linked[rows].any(0) & new_columns)
            new_columns[columns] = False
            rows = np.flatnonzero(linked[:, columns].any(1) & new_rows)
            b += [right[columns], left[rows]]
            a.append(np.full(len(columns) + len(rows), left[first]))
    return np.concatenate(a), np.concatenate(b)


def ranks(units: DataFrame, passes: int) -> DataFrame:
    """``(vec_id, turn, hash, rank)``: the place of every vector in each pass. Vectors of different lengths have turns of their own."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch["unit"].to_pylist()])
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                x = _matrix(some["unit"])
                for k in range(passes):
                    sides = x @ np.random.default_rng([k, size]).normal(size=(x.shape[1], BITS)) > 0
                    order = sides @ (1 << np.arange(BITS)[::-1])
                    turn = np.full(len(x), (int(size) // 8 << 20) + k)
                    yield pa.record_batch([some["vec_id"], pa.array(turn), pa.array(order)], ["vec_id", "turn", "hash"])

    # Ranks are counted within groups of equal first bits, so no task sorts a whole pass.
    hashed = saved(units.select("vec_id", "unit").mapInArrow(hashes, "vec_id long, turn long, hash long"), "vector_hashes")
    hashed = hashed.withColumn("first_bits", F.shiftright("hash", BITS - 12))
    rank, by = {"rank": None}, (["turn"], ["first_bits"])
    ranked = running_totals(hashed, totals_before(hashed, *by, rank), *by, [F.col("hash").asc(), F.col("vec_id").asc()], rank)
    return ranked.select("vec_id", "turn", "hash", (F.col("rank") - 1).alias("rank"))


def shared_bits(units: DataFrame) -> int:
    """How many leading bits make sure that two vectors stand in the same or neighbouring blocks of ``WINDOW`` vectors.

    Vectors with equal leading bits stand together. If they reach over three
    blocks, two starts of blocks are among them; so one bit more than any two
    successive starts share is enough. Starts that are near each other don't
    count: around them, neighbours are links themselves and connect the rest.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [
                BITS - (one ^ other).bit_length() + 1
                for one, other, x, y in zip(*(batch[c].to_pylist() for c in ("hash", "next_hash", "unit", "next_unit")))
                if np.frombuffer(x) @ np.frombuffer(y) < COSINE
            ]
            yield pa.record_batch([pa.array(bits, pa.int64())], ["bits"])

    starts = ranks(units, 1).where((F.col("rank") % WINDOW == 0) & (F.col("rank") > 0)).join(units.select("vec_id", "unit"), "vec_id")
    order = Window.partitionBy("turn").orderBy("rank")
    pairs = starts.select("hash", "unit", F.lead("hash").over(order).alias("next_hash"), F.lead("unit").over(order).alias("next_unit"))
    return pairs.where("next_hash IS NOT NULL").mapInArrow(shared, "bits long").agg(F.max("bits")).first()[0] or 0


def connections(units: DataFrame) -> DataFrame:
    """``(a, b)``: pairs that connect the vectors of the wanted cosine that stand in a common window, directly or through others."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["turn", "block"]):
            ids, own = group["vec_id"].to_numpy(), group["own"].to_numpy().astype(bool)
            x = _matrix(group["unit"])
            order = np.argsort(~own, kind="stable")
            ids, x, n = ids[order], x[order], int(own.sum())
            linked = x[:n] @ x.T >= COSINE
            np.fill_diagonal(linked, False)
            a, b = _connections(linked, ids[:n], ids)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    block = F.struct("turn", F.floor(F.col("rank") / WINDOW).alias("block"))
    blocks = ranks(units, passes_needed(shared_bits(units))).groupBy("vec_id").agg(F.collect_list(block).alias("blocks"))
    placed = units.select("vec_id", "unit").join(blocks, "vec_id")
    placed = placed.select("vec_id", "unit", F.explode("blocks").alias("at")).select("vec_id", "unit", "at.*")
    # A block is compared with itself and with the next one.
    placed = placed.withColumn("own", F.explode(F.array(F.lit(1), F.lit(0)))).withColumn("block", F.col("block") - 1 + F.col("own"))
    placed = placed.repartition("turn", "block").sortWithinPartitions("turn", "block")
    return placed.mapInArrow(compare, "a long, b long").distinct()


def link_counts(members: DataFrame) -> DataFrame:
    """``(vec_id, n_links)`` for ``members(vec_id, n_copies, component, unit)``, counting all links inside a component.

    The work of a component grows with the square of its distinct vectors.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["component", "low", "high"]):
            ids, own, n = (group[c].to_numpy() for c in ("vec_id", "block", "n_copies"))
            x = _matrix(group["unit"])
            left, right = (np.flatnonzero(own == group[c][0].as_py()) for c in ("low", "high"))
            linked = x[left] @ x[right].T >= COSINE
            found = [(ids[left], linked @ n[right])]
            if group["low"][0] != group["high"][0]:
                found.append((ids[right], n[left] @ linked))
            for vec_id, links in found:
                yield pa.record_batch([pa.array(vec_id), pa.array(links.astype(np.int64))], ["vec_id", "n_links"])

    counted = in_block_pairs(members, "component").mapInArrow(count, "vec_id long, n_links long")
    return counted.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def near_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: how many others each vector links to, and its group.

    Vectors link at a cosine of ``COSINE`` or more. Equal vectors are one until
    the end and link with each other. Vectors without a direction link with
    nothing; rows without a ``vec_id`` are kept and have no group; vectors of
    different lengths never link.
    """
    units = saved(unit_vectors(vectors), "unit_vectors")
    same = units.groupBy("unit").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n_copies"))
    distinct = saved(same.select(F.col("first_id").alias("vec_id"), "n_copies", "unit"), "distinct_vectors")
    groups_ = saved(components(connections(distinct)).withColumnsRenamed({"id": "vec_id"}), "vector_groups")
    counts = link_counts(distinct.join(groups_, "vec_id"))
    found = distinct.join(groups_, "vec_id", "left").join(counts, "vec_id", "left")
    found = found.select("unit", F.coalesce("component", "vec_id").alias("component_id"), (F.coalesce("n_links", "n_copies") - 1).alias("n_links"))
    found = units.join(found, "unit").select(F.col("vec_id").alias("_id"), "component_id", "n_links").dropDuplicates(["_id"])
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(found, F.col("vec_id") == F.col("_id"), "left")
    every = every.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return every.withColumn("kept", F.coalesce(F.expr("vec_id = component_id"), F.lit(True)))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links and group of near-duplicates."""
    return near_vectors(table(spark, folder, "embeddings"))

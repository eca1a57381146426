"""Near-duplicate documents: a Hamming join of MinHash signatures over several indexes.

Every document gets a signature of ``SYMBOLS`` 16-bit MinHash values of its
word shingles. Two signatures that differ in at most ``MAX_DISTANCE`` symbols
must, by the pigeonhole principle, have a chunk of ``CHUNK`` symbols with few
differences; every chunk is therefore indexed under each way of leaving out
that many symbols, and documents that share an index key meet. At a shingle
similarity of 0.75 a quarter of the symbols differ on average; more than
``MAX_DISTANCE`` do so about once in 100,000 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.components import components
from tallybook.llm.frames import saved, table
from tallybook.llm.groups import groups
from tallybook.llm.words import mixed, shingle_sets, texts

SIMILARITY = 75
SYMBOLS = 64
CHUNK = 4
MAX_DISTANCE = 31
BLOCK = 500
MOST_BLOCKS = 1 << 40
BAND = 1.0001 * 100 / SIMILARITY

_RANDOM = np.random.default_rng(11)
_MASKS = _RANDOM.integers(0, 2**32, SYMBOLS, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 2**32, SYMBOLS, dtype=np.uint32) | np.uint32(1)


def signatures(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, signature)``; the two set columns identify the whole set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in texts(batch["text"]):
                sets = shingle_sets(data, offsets)
                sizes = np.array([len(x) for x in sets])
                full = np.flatnonzero(sizes)
                every = np.concatenate(sets)
                signs = np.zeros((len(sets), SYMBOLS), np.uint16)
                prints = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    low = (every >> np.uint64(32)).astype(np.uint32)
                    for k in range(SYMBOLS):
                        signs[full, k] = np.minimum.reduceat((low ^ _MASKS[k]) * _FACTORS[k], starts) & 0xFFFF
                    prints[0, full] = np.add.reduceat(mixed(every), starts)
                    prints[1, full] = np.add.reduceat(mixed(every ^ np.uint64(0x5555555555555555)), starts)
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(first, end - first),
                        pa.array(sizes, pa.int64()),
                        *(pa.array(x.view(np.int64)) for x in prints),
                        pa.array([x.tobytes() for x in signs], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
                )

    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return known.mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def index_keys(signed: DataFrame) -> DataFrame:
    """``(key, doc_id)``: every chunk of a signature, under each way of leaving out the errors it may have."""
    errors = MAX_DISTANCE // (SYMBOLS // CHUNK)
    kept = list(combinations(range(CHUNK), CHUNK - errors))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, SYMBOLS // CHUNK, CHUNK)
            ids = batch["doc_id"].to_numpy()
            for chunk in range(SYMBOLS // CHUNK):
                for variant, columns in enumerate(kept):
                    key = np.full(len(ids), chunk * len(kept) + variant, np.uint64)
                    for c in columns:
                        key = mixed(key * np.uint64(65536) + signs[:, chunk, c])
                    yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(ids)], ["key", "doc_id"])

    return signed.select("doc_id", "signature").mapInArrow(keys, "key long, doc_id long")


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def close_signatures(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose signatures differ in at most ``MAX_DISTANCE`` symbols."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = (_rows(batch["sign_a"]) != _rows(batch["sign_b"])).sum(1) <= MAX_DISTANCE
            yield batch.select(["a", "b"]).filter(pa.array(near))

    one, two = (signed.select(F.col("doc_id").alias(x), F.col("signature").alias(f"sign_{x}")) for x in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "sign_a", "sign_b").mapInArrow(close, "a long, b long")


def similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets have the wanted similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = [_agree(x, y) for x, y in zip(_sets(batch["text_a"]), _sets(batch["text_b"]))]
            yield batch.select(["a", "b"]).filter(pa.array(right, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    own = saved(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"), "compared_texts")
    one, two = (own.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(check, "a long, b long")


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    return (found for _, _, data, offsets in texts(column) for found in shingle_sets(data, offsets))


def _agree(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted, non-empty shingle sets have the wanted similarity."""
    shared = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
    return 100 * shared >= SIMILARITY * (len(x) + len(y) - shared)


def across_components(stars: DataFrame, links: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Further links ``(a, b)`` between documents that ``links`` leave in different components.

    Documents that index keys connect, through any others, form a cluster; a
    cluster of one component is done. The others are dealt into blocks of about
    ``BLOCK`` documents with set sizes of one band. A band is as wide as the
    sizes of two similar sets can differ, so a block meets only blocks of its
    own and the next bands. Each two blocks meet on their own: close signatures
    of different components are compared on whole shingle sets, and only links
    that join two components leave the task.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["cluster", "low", "high"]):
            ids, own = group["doc_id"].to_numpy(), group["block"].to_numpy()
            part = {x: x for x in group["component"].to_pylist()}
            parts = group["component"].to_pylist()
            signs, sizes = _rows(group["signature"]), group["n_shingles"].to_numpy()
            left, right = (np.flatnonzero(own == group[x][0].as_py()) for x in ("low", "high"))
            written = group["text"].combine_chunks()
            sets: dict[int, np.ndarray] = {}
            found = []
            for i in left.tolist():
                low, high = np.minimum(sizes[right], sizes[i]), np.maximum(sizes[right], sizes[i])
                near = right[100 * low >= SIMILARITY * high]
                for j in near[(signs[near] != signs[i]).sum(1) <= MAX_DISTANCE].tolist():
                    x, y = _root(part, parts[i]), _root(part, parts[j])
                    if x == y:
                        continue
                    for k in {i, j} - sets.keys():
                        sets[k] = next(_sets(written.slice(k, 1)))
                    if _agree(sets[i], sets[j]):
                        part[x] = y
                        found.append((ids[i], ids[j]))
            yield pa.record_batch([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    cluster = components(stars).select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"))
    member = components(links).select(F.col("id").alias("doc_id"), "component")
    parts = cluster.join(member, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    still_open = parts.groupBy("cluster").agg(
        F.min("component").alias("first"), F.max("component").alias("last"), F.count("*").alias("documents")
    )
    rows = parts.join(still_open.where("first < last"), "cluster").drop("first", "last")
    rows = saved(rows.join(signed.select("doc_id", "n_shingles", "signature"), "doc_id"), "open_clusters")
    band = F.floor(F.log("n_shingles") / F.log(F.lit(BAND)))
    rows = rows.withColumn("band", F.when(F.col("documents") > BLOCK, band).otherwise(0)).drop("documents")
    blocks = rows.groupBy("cluster", "band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    number = F.pmod(F.xxhash64("doc_id"), "blocks")
    rows = rows.join(blocks, ["cluster", "band"]).withColumn("block", F.col("band") * MOST_BLOCKS + number).drop("blocks")
    rows = rows.withColumn("band", F.explode(F.array(*(F.col("band") + step for step in (-1, 0, 1)))))
    rows = rows.join(blocks, ["cluster", "band"]).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    rows = rows.withColumn("other", F.col("band") * MOST_BLOCKS + F.col("other")).drop("band", "blocks")
    rows = rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    rows = rows.join(docs.select("doc_id", "text"), "doc_id")
    dealt = rows.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
    return dealt.mapInArrow(compare, "a long, b long")


def _root(part: dict[int, int], x: int) -> int:
    while part[x] != x:
        part[x] = x = part[part[x]]
    return x


def near_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: groups of near copies and the document kept of each.

    Two documents are linked when ``SIMILARITY`` percent or more of their
    five-word shingles agree; a group is all that links reach, and its smallest
    ``doc_id`` is kept. Documents with equal shingle sets count as one until the
    end. Within an index key all documents are first compared with the smallest
    one; only documents that are then still in different groups meet each other.

    Null and empty texts have no shingles and link with nothing. Rows without a
    ``doc_id`` are kept and have no group; rows repeating one are one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = saved(signatures(docs), "signatures")
    sets = every.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    sets = saved(sets, "shingle_sets")
    signed = every.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    signed = saved(signed.dropDuplicates(["doc_id"]), "distinct_signatures")

    keys = index_keys(signed)
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    stars = keys.join(shared.drop("last"), "key").where("doc_id > leader")
    stars = saved(stars.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct(), "index_stars")
    links = saved(similar(saved(close_signatures(stars, signed), "star_pairs"), docs), "star_links")
    links = links.union(across_components(stars, links, signed, docs))

    found = sets.join(components(links), F.col("first_id") == F.col("id"), "left")
    found = found.select("set_a", "set_b", F.coalesce("component", "first_id").alias("component_id"))
    found = every.join(found, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    found = found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies; all columns are passed on."""
    gone = near_copies(docs).where("NOT kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one kept."""
    return near_copies(table(spark, folder, "documents"))

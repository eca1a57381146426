"""Removal of long byte strings that occur more than once in a corpus.

The positions of a difference cover are sampled from every text: for any two
strings there is a distance below ``PERIOD`` at which both have a sampled
position. Sampled positions get names by triples: bytes are named in threes,
then those names in threes, and so on, so equal names mean equal texts. Sorting
by name brings the sampled positions of equal texts together, and the strings
that start up to ``PERIOD`` bytes before them are merged in as blocks. Blocks
whose name occurs once cannot repeat, and blocks that occur again as a whole
repeat throughout; only the blocks in between, at the edges of repeats, have
their strings sorted and compared with their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.llm.frames import brief_shuffles, saved, table
from tallybook.llm.groups import groups
from tallybook.llm.words import mixed, texts

LENGTH = 400
COVER = 81
PERIOD = 307
# A perfect difference set: every distance modulo PERIOD lies between two of its members.
SAMPLED = [0, 1, 3, 44, 56, 61, 67, 75, 82, 91, 95, 124, 160, 178, 200, 210, 237, 262]
BLOCKS_PER_TASK = 2000
PARTS = 200

_U = np.uint64
_VALUE = np.random.default_rng(13).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.random.default_rng(14).integers(1, 2**63, 5, dtype=np.uint64) | _U(1)


def _of_triples(level: np.ndarray, width: int) -> np.ndarray:
    """Names of three times ``width`` bytes from the names of ``width`` bytes."""
    size = max(0, len(level) - 2 * width)
    out = level[:size] * _PLACE[0]
    out += level[width:][:size] * _PLACE[1]
    out += level[2 * width :][:size] * _PLACE[2]
    out ^= out >> _U(32)
    return out


def names(data: np.ndarray) -> np.ndarray:
    """The names of the ``COVER`` bytes from every position that has as many after it."""
    level, width = _VALUE[data], 1
    while width < COVER:
        level, width = _of_triples(level, width), 3 * width
    return level


def string_names(covers: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The names of the ``LENGTH`` bytes from the positions ``at``, from the names of the texts that cover them."""
    starts = [*range(0, LENGTH - COVER, COVER), LENGTH - COVER]
    out = np.zeros(len(at), np.uint64)
    for start, place in zip(starts, _PLACE):
        out += covers[at + start] * place
    return mixed(out)


def blocks(docs: DataFrame) -> DataFrame:
    """``(doc_id, place, cover, content)``: the strings that start up to ``PERIOD`` bytes before a sampled position.

    ``cover`` names the text from the sampled position on, which all of these
    strings contain; ``content`` names the whole block. ``place`` is the sampled
    position times ``PERIOD`` plus the last string's distance from it: one number
    makes the rows, of which there are many, smaller.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in texts(batch["text"]):
                if len(data) < LENGTH:
                    continue
                covers, last = names(data), np.diff(offsets) - LENGTH
                periods = np.where(last < 0, 0, last // PERIOD + 2)
                owner = np.repeat(np.arange(len(last)), periods)
                period = np.arange(len(owner)) - (np.cumsum(periods) - periods)[owner]
                at, owner = np.add.outer(period * PERIOD, SAMPLED).ravel(), np.repeat(owner, len(SAMPLED))
                kept = at < last[owner] + PERIOD
                at, owner, last = at[kept], owner[kept], last[owner[kept]]
                own = offsets[owner]
                low, high = np.maximum(0, at - PERIOD + 1), np.minimum(at, last)
                shape = ((high - low) * PERIOD + at - low).astype(np.uint64)
                content = mixed(string_names(covers, own + low) * _PLACE[0] + string_names(covers, own + high) * _PLACE[1] + shape * _PLACE[2])
                ids = batch["doc_id"].take(pa.array(first + owner))
                columns = [at * PERIOD + at - high, mixed(covers[own + at]).view(np.int64), content.view(np.int64)]
                yield pa.record_batch([ids, *map(pa.array, columns)], ["doc_id", "place", "cover", "content"])

    return docs.mapInArrow(cut, "doc_id long, place long, cover long, content long")


def repeated_covers(docs: DataFrame) -> DataFrame:
    """``(doc_id, low, high, cover, content, varied)``: the blocks whose cover text others have, too, where these must be compared.

    Two equal strings whose distance is a multiple of ``PERIOD``, as in copies of
    a text, have all their sampled positions in common. The first of each period
    is enough for them, so the others count only where a cover text is found at
    different places of the period. ``varied`` tells whether the blocks differ.
    """
    # A passage in many texts has its sampled positions at different places, so a
    # cover holds a small part of the rows; Spark spills long ones.
    own = Window.partitionBy("cover")
    at = F.floor(F.col("place") / PERIOD)
    phase = F.pmod(at, F.lit(PERIOD))
    counted = blocks(docs).select(
        "*",
        F.count("*").over(own).alias("n"),
        F.min(phase).over(own).alias("first"),
        F.max(phase).over(own).alias("last"),
        (F.min("content").over(own) < F.max("content").over(own)).alias("varied"),
    )
    low, high = F.greatest(at - PERIOD + 1, F.lit(0)), at - F.pmod("place", F.lit(PERIOD))
    needed = counted.where("first < last OR last = 0 AND n > 1")
    return needed.select("doc_id", low.cast("int").alias("low"), high.cast("int").alias("high"), "cover", "content", "varied")


def gathered(parts: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Small groups put together to tables of ``BLOCKS_PER_TASK`` rows or a little more."""
    waiting, size = [], 0
    for part in parts:
        waiting.append(part)
        size += len(part)
        if size >= BLOCKS_PER_TASK:
            yield pa.concat_tables(waiting).combine_chunks()
            waiting, size = [], 0
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def edge_repeats(edges: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc_id, runs)``: the runs of repeated strings in ``edges(doc_id, low, high, cover, parts)``.

    Blocks of one cover text meet in one task. Those of a common one, with several
    ``parts``, send the names of their strings instead, dealt by name to that many
    groups, so no task needs them all.
    """

    def quote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, own in zip(batch["doc_id"].to_pylist(), batch["text"], batch["edges"].to_pylist()):
                data, rows = text.as_py().encode(), []
                for e in own:
                    block = data[e["low"] : e["high"] + LENGTH]
                    if e["parts"] == 1:
                        rows.append((e["cover"], 0, doc_id, e["low"], block, None))
                        continue
                    step = np.arange(e["high"] - e["low"] + 1)
                    strings = string_names(names(np.frombuffer(block, np.uint8)), step)
                    part = (strings % _U(e["parts"])).astype(np.int64)
                    for k in np.unique(part).tolist():
                        rows.append((e["cover"], k, doc_id, e["low"], strings[part == k].tobytes(), step[part == k].astype(np.int32).tobytes()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], fields)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in gathered(groups(batches, ["cover", "part"])):
            contents, steps = group["bytes"].to_pylist(), group["steps"].to_pylist()
            whole, dealt = ([k for k, s in enumerate(steps) if (s is None) == plain] for plain in (True, False))
            lengths = np.array([len(contents[k]) for k in whole], np.int64)
            counts = lengths - LENGTH + 1
            block = np.repeat(np.arange(len(whole)), counts)
            step = np.arange(len(block)) - (np.cumsum(counts) - counts)[block]
            covers = names(np.frombuffer(b"".join(contents[k] for k in whole), np.uint8))
            hashes = string_names(covers, (np.cumsum(lengths) - lengths)[block] + step)
            block = np.r_[np.array(whole, np.int64)[block], np.repeat(np.array(dealt, np.int64), [len(steps[k]) // 4 for k in dealt])]
            step = np.r_[step, np.frombuffer(b"".join(steps[k] for k in dealt), np.int32)]
            hashes = np.r_[hashes, np.frombuffer(b"".join(contents[k] for k in dealt), np.uint64)]
            doc_ids, lows = group["doc_id"].to_numpy(), group["low"].to_numpy()
            again = _elsewhere(hashes, doc_ids[block], lows[block] + step)
            order = np.flatnonzero(again)[np.argsort(block[again], kind="stable")]
            block, start = block[order], (lows[block] + step)[order]
            if len(block):
                cut = (np.diff(block) != 0) | (np.diff(start) != 1)
                first, last = np.flatnonzero(np.r_[True, cut]), np.flatnonzero(np.r_[cut, True])
                runs = pa.StructArray.from_arrays([pa.array(start[k].astype(np.int32)) for k in (first, last)], ["low", "high"])
                rows = np.flatnonzero(np.diff(block[first], prepend=-1))
                offsets = pa.array(np.r_[rows, len(first)].astype(np.int32))
                yield pa.record_batch([pa.array(doc_ids[block[first[rows]]]), pa.ListArray.from_arrays(offsets, runs)], ["doc_id", "runs"])

    fields = ["cover", "part", "doc_id", "low", "bytes", "steps"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    wanted = edges.groupBy("doc_id").agg(F.collect_list(F.struct("cover", "parts", "low", "high")).alias("edges"))
    quoted = docs.join(wanted, "doc_id").select("doc_id", "text", "edges").mapInArrow(quote, "cover long, part long, doc_id long, low int, bytes binary, steps binary")
    # Written first, so that the texts' shuffle can go before the next one comes.
    quoted = saved(quoted, "edge_blocks")
    return quoted.repartition("cover", "part").sortWithinPartitions("cover", "part").mapInArrow(compare, "doc_id long, runs array<struct<low: int, high: int>>")


def _elsewhere(strings: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether each string also starts at another place; several blocks may hold one string of one place."""
    order = np.argsort(strings)
    same = np.diff(strings[order]) == 0
    order = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    group = np.cumsum(np.diff(strings[order], prepend=~strings[order[:1]]) != 0) - 1
    first = order[np.flatnonzero(np.diff(group, prepend=-1))][group]
    other = (doc_id[order] != doc_id[first]) | (start[order] != start[first])
    again = np.zeros(len(strings), bool)
    again[order] = (np.bincount(group, other) > 0)[group]
    return again


def with_parts(contents: DataFrame) -> DataFrame:
    """``contents`` with ``parts``: one for every ``BLOCKS_PER_TASK`` rows of their cover text, at least one.

    The rows of one cover text are dealt to ``PARTS`` keys. Only common ones have
    to be copied to all of these, which adds at most ``PARTS / BLOCKS_PER_TASK`` rows a row.
    """
    common = contents.groupBy("cover").agg(F.count("*").alias("n")).where(F.col("n") > BLOCKS_PER_TASK)
    common = common.select("cover", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("key"), F.ceil(F.col("n") / BLOCKS_PER_TASK).alias("parts"))
    dealt = contents.withColumn("key", F.pmod(F.hash("content"), F.lit(PARTS)))
    return dealt.join(common, ["cover", "key"], "left").drop("key").fillna(1, ["parts"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs)``, once a document: strings of ``LENGTH`` bytes starting from ``low`` to ``high`` of a run also start elsewhere."""
    # The sampled positions take more disk than the texts, so their shuffle goes before the texts are shuffled.
    with brief_shuffles(docs.sparkSession):
        again = saved(repeated_covers(docs), "repeated_covers")
        varied = again.where("varied").groupBy("cover", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "low", "high")).alias("first"))
        varied = saved(varied, "block_contents")
        whole = again.where("NOT varied").select("doc_id", "low", "high").union(
            again.where("varied").join(varied.where("n > 1").select("cover", "content"), ["cover", "content"], "left_semi").select("doc_id", "low", "high")
        )
        edges = with_parts(varied).select("first.*", "cover", "parts")
        runs = whole.select("doc_id", F.array(F.struct("low", "high")).alias("runs")).union(edge_repeats(edges, docs))
        return saved(runs.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs")), "repeated_runs")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: each text's bytes outside repeated strings.

    A byte goes when any string of ``LENGTH`` bytes that covers it also starts
    elsewhere, in this or another document. ``kept`` is binary, as a cut may
    fall inside a character. Null texts are empty. Rows without a ``doc_id`` have
    no runs and stay whole; ids are expected to be distinct.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        for batch in batches:
            rows = []
            for text, runs in zip(batch["text"], batch["runs"].to_pylist()):
                data = (text.as_py() or "").encode()
                kept, end, spans = [], 0, 0
                for run in sorted((r["low"], r["high"] + LENGTH) for r in runs or ()):
                    if run[0] > end or not spans:
                        kept.append(data[end : run[0]])
                        spans += 1
                    end = max(end, run[1])
                kept = b"".join([*kept, data[end:]])
                rows.append((len(data), len(data) - len(kept), spans, kept))
            numbers = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]
            if rows:
                yield pa.record_batch([batch["doc_id"], *numbers], names)

    return docs.join(repeated_runs(docs), "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's removed bytes and spans, and a digest of what stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Stretches of words that repeat with a fixed period, such as a looping generator or a pasted refrain leaves.

The periods are worked through in octaves, ``[2^k, 2^(k+1))``. For an octave a
document is laid out in overlapping tiles, longer for longer periods, and tiles
are solved one by one: an interval where every word equals the one a period
later holds a whole aligned block of 2^k words, so equal blocks show where to
look, and comparing words from there gives its ends. What reaches an edge of a
tile is found by comparing the words at the edge with all those within the
octave's distance. The pieces are then shuffled by document and period and
stitched where they touch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A run is at least so many words and so many periods long.
MIN_WORDS = 6
MIN_PERIODS = 4
# Least number of words in a tile, a power of two.
TILE = 1 << 16

_U = np.uint64
PIECES = "pieces array<struct<period: long, start: long, stop: long>>"
RUNS = "array<struct<start: long, length: long, period: long>>"


def _extent(words: np.ndarray, at: int, period: int, low: int, high: int) -> tuple[int, int]:
    """The interval around ``at``, within ``low`` and ``high``, where words equal those a period later."""
    ends = []
    for way in (-1, 1):
        room, done, step = (at - low if way < 0 else high - at), 0, 64
        while done < room:
            step = min(step, room - done)
            a = at + done if way > 0 else at - done - step
            other = (words[a : a + step] != words[a + period : a + period + step])[::way]
            if other.any():
                done += int(other.argmax())
                break
            done, step = done + step, 2 * step
        ends.append(at + way * done)
    return ends[0], ends[1]


def _starts(words: np.ndarray, blocks: np.ndarray, size: int, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in a tile, and periods in ``[size, 2 size)``, at which to look for repeats."""
    own = blocks[first : end + 2 * size]
    grid = np.zeros(-(-len(own) // size) * size, _U)
    grid[: len(own)] = own
    grid = grid.reshape(-1, size)
    row, column = np.nonzero(grid[1:] == grid[:-1, :1])
    at, period = [first + row * size], [column + size]
    edges = [first] * (first > 0) + [end - 1] * (end < len(words))
    for edge in edges:
        later = words[edge + size : edge + 2 * size]
        same = np.flatnonzero(later == words[edge])
        at.append(np.full(len(same), edge))
        period.append(same + size)
    at, period = np.concatenate(at), np.concatenate(period)
    inside = at < end
    order = np.lexsort((at[inside], period[inside]))
    return at[inside][order], period[inside][order]


def pieces(words: np.ndarray, tile: int = TILE) -> list[tuple[int, int, int]]:
    """``(period, start, stop)``: intervals of a document where words equal those a period later.

    They are whole or end at the edge of a tile. Those too short for a run are
    left out unless they touch an edge.
    """
    n, found = len(words), []
    blocks, size = words | _U(1), 1
    reach = np.zeros(n, np.int64)
    while MIN_PERIODS * size <= n:
        step, new = max(tile, 8 * size), []
        for first in range(0, n, step):
            end = min(n, first + step)
            last_period, done = 0, 0
            for at, period in zip(*(x.tolist() for x in _starts(words, blocks, size, first, end))):
                high = min(end, n - period)
                if at >= high or (period == last_period and at < done) or reach[at] >= at + period + size:
                    continue  # outside, seen already, or part of a run with a shorter period
                start, stop = _extent(words, at, period, first, high)
                last_period, done = period, stop
                touches = (start == first > 0) or (stop == end < n)
                if stop > start and (touches or _long_enough(stop - start + period, period)):
                    new.append((period, start, stop))
        for period, start, stop in new:
            reach[start] = max(reach[start], stop + period)
        if new:
            reach = np.maximum.accumulate(reach)
            found += new
        if 2 * MIN_PERIODS * size <= n:
            mixed = (blocks[:-size] ^ (blocks[:-size] >> _U(31))) * _U(0x9E3779B97F4A7C15)
            blocks = (mixed + (blocks[size:] ^ (blocks[size:] >> _U(29))) * _U(0xC2B2AE3D27D4EB4F)) | _U(1)
        size *= 2
    return found


def _long_enough(length, period):
    return length >= MIN_WORDS and length >= MIN_PERIODS * period


def _find(tile: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, mark, text in zip(batch["doc_id"], batch["mark"], batch["text"]):
                words = (text.as_py() or "").encode().split()
                found = pieces(np.fromiter(map(hash, words), np.int64, len(words)).view(_U), tile)
                for a in range(0, len(found), 100_000):
                    rows = [dict(zip(("period", "start", "stop"), p)) for p in found[a : a + 100_000]]
                    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("period", "start", "stop")]))
                    columns = [pa.array([doc.as_py()], pa.int64()), pa.array([mark.as_py()], pa.int64()), pa.array([rows], kind)]
                    yield pa.record_batch(columns, ["doc_id", "mark", "pieces"])

    return find


def periodic_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """``(doc_id, mark, start, length, period)``: the runs of every text in ``docs(doc_id, mark, text)``.

    Words are what white space separates, numbered from 0. A run is a longest
    stretch with a smallest period, at least ``MIN_WORDS`` words and
    ``MIN_PERIODS`` periods long. A multiple of the period may give the same
    stretch, or a part of it, once more: see :func:`_true_runs`.
    """
    found = docs.select("doc_id", "mark", "text").mapInArrow(_find(tile), f"doc_id long, mark long, {PIECES}")
    found = found.select("doc_id", "mark", F.explode("pieces").alias("piece")).select("doc_id", "mark", "piece.*").distinct()
    by = Window.partitionBy("doc_id", "mark", "period").orderBy("start")
    apart = F.col("start") > F.coalesce(F.max("stop").over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    found = found.withColumn("apart", apart.cast("long")).withColumn("run", F.sum("apart").over(by))
    runs = found.groupBy("doc_id", "mark", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    runs = runs.select("doc_id", "mark", "start", (F.col("stop") - F.col("start") + F.col("period")).alias("length"), "period")
    return runs.where((F.col("length") >= MIN_WORDS) & (F.col("length") >= MIN_PERIODS * F.col("period")))


def _true_runs(runs: list[dict]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` in order, without those that lie in a run of a shorter period."""
    kept: list[tuple[int, int, int]] = []
    starts, ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for period in sorted({r["period"] for r in runs}):
        new = [(r["start"], r["length"]) for r in runs if r["period"] == period]
        new = [(s, n) for s, n in new if not ((starts <= s) & (ends >= s + n)).any()]
        kept += [(s, n, period) for s, n in new]
        starts = np.append(starts, [s for s, _ in new]).astype(np.int64)
        ends = np.append(ends, [s + n for s, n in new]).astype(np.int64)
    return sorted(kept, key=lambda r: (r[0], r[2]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
    for batch in batches:
        listed, texts = [], []
        for text, found in zip(batch["text"], batch["found"].to_pylist()):
            words = (text.as_py() or "").encode().split()
            runs = _true_runs(found or [])
            gone = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                gone[start + period] += 1
                gone[start + length] -= 1
            if runs:
                words = [w for w, covered in zip(words, np.cumsum(gone).tolist()) if not covered]
            listed.append([dict(zip(("start", "length", "period"), r)) for r in runs])
            texts.append(b" ".join(words))
        columns = [batch["doc_id"], pa.array(listed, kind), pa.array(texts, pa.binary()).cast(pa.string())]
        yield pa.record_batch(columns, ["doc_id", "runs", "collapsed"])


def without_repeats(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """``(doc_id, runs, collapsed)``: every document's runs, and its words with each run cut to one period.

    ``runs`` is an array of ``(start, length, period)`` by start and period. In
    ``collapsed`` one space separates the words. NULL texts have no words. Rows
    that are equal, or share a ``doc_id``, are worked on apart.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), "text")
    runs = periodic_runs(docs, tile).groupBy(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark"))
    runs = runs.agg(F.collect_list(F.struct("start", "length", "period")).alias("found"))
    both = docs.join(runs, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("mark") == F.col("_mark")), "left")
    return both.select("doc_id", "text", "found").mapInArrow(_collapse, f"doc_id long, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """For the result of :func:`without_repeats`: per document the number of runs, the strongest one, and digests.

    The strongest run has the most periods, then the smallest start and period;
    its columns are NULL if there is none.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = {c: [] for c in ("start", "length", "period", "exponent_milli")}
            counts, listed, texts = [], [], []
            for runs, text in zip(batch["runs"].to_pylist(), batch["collapsed"]):
                strongest = min(runs, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]), default={})
                for c in ("start", "length", "period"):
                    best[c].append(strongest.get(c))
                best["exponent_milli"].append(1000 * strongest["length"] // strongest["period"] if runs else None)
                counts.append(len(runs))
                lines = "".join(f"{r['start']},{r['length']},{r['period']}\n" for r in runs)
                listed.append(hashlib.sha256(lines.encode()).hexdigest())
                texts.append(hashlib.sha256(text.as_py().encode()).hexdigest())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), *[pa.array(v, pa.int64()) for v in best.values()]]
            names = ["doc_id", "n_runs", *best, "runs_sha256", "collapsed_sha256"]
            yield pa.record_batch([*columns, pa.array(listed, pa.string()), pa.array(texts, pa.string())], names)

    longs = ", ".join(f"{c} long" for c in ("doc_id", "n_runs", "start", "length", "period", "exponent_milli"))
    return found.mapInArrow(digest, f"{longs}, runs_sha256 string, collapsed_sha256 string")

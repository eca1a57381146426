"""Packing tokenised documents into training sequences of a fixed length.

Each task packs its own items best-fit; nearly full sequences are done, and
the underfull ones become items of the next round, in fewer and fewer tasks.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.frames import saved, table

LENGTH = 2048
NEARLY_FULL = 0.98
ITEMS_PER_TASK = 100_000
END_ID = 0
CACHED_WORDS = 500_000
VOCABULARY = "word_bpe_49k.json"

_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")  # letters whose lower case is a single letter
_PIECE = "struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long>"


class WordTokenizer:
    """Token ids of whole texts, for a lower-casing BPE vocabulary that never joins across spaces.

    Each distinct chunk between spaces is tokenised once and remembered, up to
    ``CACHED_WORDS`` chunks. Plain Latin words go straight to the BPE model;
    everything else takes the tokenizer's full path.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.known: dict[str, bytes] = {}

    def _chunk(self, chunk: str) -> bytes:
        word = chunk.rstrip(".,")
        if word and len(word) < len(chunk):
            if _LATIN.fullmatch(word):
                return self._remember(word.lower()) + self._remember(chunk[len(word) :])
        elif _LATIN.fullmatch(word):
            letters = "".join(map(self.letters.__getitem__, word.lower().encode()))
            return np.array([t.id for t in self.full.model.tokenize(letters)], "<u4").tobytes()
        return np.array(self.full.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def _remember(self, chunk: str) -> bytes:
        ids = self.known.get(chunk)
        if ids is None:
            ids = self.known[chunk] = self._chunk(chunk)
        return ids

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        chunks = text.replace("\n", " ").split(" ")
        known = self.known
        return b"".join([known[c] if c in known else self._remember(c) for c in chunks])


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer, with its remembered words, per Python worker."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """``docs`` as token pieces of at most ``length`` tokens; only longer documents are cut.

    Every document ends with the token ``END_ID``, so a null or empty text has
    one piece with that token alone. ``with_ids`` adds the token ids themselves.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokenizer.ids(text.as_py() or "") + END_ID.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[start : start + 4 * length]
                    rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own), own if with_ids else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.record_batch(columns[: len(names)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    schema = _PIECE[7:-1].replace(":", " ") + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: the largest items first, each into the fullest bin that has room.

    ``rooms`` has a bit for every amount of room that some open bin has.
    """
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and an ``offset`` in it, in about as few sequences as possible.

    A task holds about ``ITEMS_PER_TASK`` items. Rounds go on until one task
    has seen all that is left, or a round no longer saves sequences.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = pa.Table.from_batches([b for b in batches if len(b)] or [empty]).combine_chunks()
        if not len(items):
            return
        sizes = items["size"].to_numpy()
        bins = best_fit(sizes, length)
        order = np.concatenate(bins)
        members = items["members"].combine_chunks().take(pa.array(order))
        ends = np.cumsum([len(b) for b in bins])
        offsets = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())[ends - 1]])
        merged = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), members.flatten())
        filled = np.add.reduceat(sizes[order], np.concatenate([[0], ends[:-1]]))
        for first in range(0, len(bins), 10_000):
            yield pa.record_batch([pa.array(filled[first : first + 10_000]), merged.slice(first, 10_000)], ["size", "members"])

    empty = pa.record_batch([pa.array([], pa.int64())], ["size"])
    items = saved(pieces.select(F.col("length").alias("size"), F.array(F.struct("doc_id", "piece", "start", "length", "ids_crc32")).alias("members")), "pieces")
    done, left = [], items.count()
    while True:
        tasks = -(-left // ITEMS_PER_TASK) or 1
        dealt = items.repartition(tasks, F.xxhash64(F.element_at("members", 1)))
        packed = saved(dealt.mapInArrow(fit, f"size long, members array<{_PIECE}>"), "packed")
        items = packed.where(F.col("size") < NEARLY_FULL * length)
        before, left = left, items.count()
        if tasks == 1 or left > 0.95 * before:
            done.append(packed)
            break
        done.append(packed.where(F.col("size") >= NEARLY_FULL * length))
    every = reduce(DataFrame.union, done).select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    ends = F.expr("transform(members, (m, i) -> aggregate(slice(members, 1, i), 0L, (n, x) -> n + x.length))")
    placed = every.select("sequence_id", F.explode(F.arrays_zip(F.col("members").alias("m"), ends.alias("offset"))).alias("x"))
    return placed.select("x.m.*", "sequence_id", "x.offset")


def packed_sequences(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """``(sequence_id, ids)``: the packed sequences themselves, ids as little-endian 32-bit numbers.

    Needs distinct ``doc_id`` values.
    """
    places = pack(token_pieces(docs, vocabulary, length), length).select("doc_id", "piece", "sequence_id", "offset")
    pieces = token_pieces(docs, vocabulary, length, with_ids=True).select("doc_id", "piece", "ids").join(places, ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token piece of every document lies in the packed training sequences."""
    return pack(token_pieces(table(spark, folder, "documents"), vocabulary_path()))

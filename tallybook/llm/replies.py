"""Conversations rebuilt from messages that quote each other.

Mail and forum messages repeat what they answer behind ``>`` marks. Each quoted
passage is matched by a hash of its words, and of what it answered in turn, with
the latest earlier message that wrote it. That gives every message its parent,
and the quotes themselves are dropped.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.frames import discard, saved

_MARKS = re.compile(r"[ \t]*(?:>[ \t]?)*")


def split_quotes(text: str) -> list[tuple[int, str]]:
    """A message as passages ``(level, text)``: runs of lines behind the same number of ``>`` marks.

    A line with nothing but marks and spaces ends a passage.
    """
    passages: list[tuple[int, list[str]]] = []
    open_passage = False
    for line in text.split("\n"):
        marks = _MARKS.match(line)[0]
        level, rest = marks.count(">"), line[len(marks) :] if ">" in marks else line
        if not rest.strip():
            open_passage = False
            continue
        if not open_passage or passages[-1][0] != level:
            passages.append((level, []))
        passages[-1][1].append(rest)
        open_passage = True
    return [(level, "\n".join(lines)) for level, lines in passages]


def passage_hash(passage: str) -> bytes:
    """A 128-bit hash of a passage's words, whatever their case and the white space between them."""
    return hashlib.blake2b(" ".join(passage.lower().split()).encode("utf-8", "replace"), digest_size=16).digest()


def passage_keys(passages: list[tuple[int, str]], level: int) -> dict[bytes, int]:
    """Keys of a level's passages, with how much each tells about their message.

    3: all passages of the level, with what the first answers; 2: a passage with
    what it answers; 1: a passage alone. A passage answers the last passage one
    level deeper before it, or else the first one after it. A level without
    words that still answers something counts as an empty passage.
    """
    found: list[tuple[str, str]] = []
    deeper = ""
    for k, text in passages:
        if k == level + 1:
            if not deeper:
                found = [(own, text) for own, _ in found]
            deeper = text
        elif k == level:
            found.append((text, deeper))
    if not found and deeper:
        found = [("", deeper)]
    keys = {passage_hash(own): 1 for own, _ in found if own}
    keys |= {passage_hash(own) + passage_hash(answered): 2 for own, answered in found}
    if found:
        keys[passage_hash("\n".join(own for own, _ in found)) + passage_hash(found[0][1])] = 3
    return keys


def _parsed(messages: DataFrame) -> DataFrame:
    """``(message_id, own_text, own, quoted)``: the text without quotes, and keys of own and directly quoted passages."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                passages = split_quotes(text.as_py() or "")
                own, quoted = (list(passage_keys(passages, k).items()) for k in (0, 1))
                rows.append(("\n\n".join(p for level, p in passages if level == 0), own, quoted))
            texts, own, quoted = zip(*rows) if rows else ((), (), ())
            keys = pa.map_(pa.binary(), pa.int32())
            columns = [batch["message_id"], pa.array(texts, pa.string()), pa.array(own, keys), pa.array(quoted, keys)]
            yield pa.record_batch(columns, ["message_id", "own_text", "own", "quoted"])

    known = messages.where("message_id IS NOT NULL").groupBy(F.col("message_id").cast("long").alias("message_id")).agg(F.max("text").alias("text"))
    return known.mapInArrow(parse, "message_id long, own_text string, own map<binary,int>, quoted map<binary,int>")


def _parents(parsed: DataFrame) -> DataFrame:
    """``(message_id, parent_id)``: the latest earlier writer of the most telling key that a message quotes.

    Writers and quotes of a key are cut into slices in the order of their
    messages, so a key that very many messages share is spread over tasks.
    """
    writers = parsed.select(F.explode(F.map_keys("own")).alias("key"), "message_id", F.lit(0).alias("tells"))
    quotes = parsed.select(F.explode("quoted").alias("key", "tells"), "message_id").select("key", "message_id", "tells")
    uses = writers.union(quotes).repartitionByRange("key", "message_id").withColumn("slice", F.spark_partition_id())
    uses = saved(uses.withColumn("writer", F.expr("IF(tells = 0, message_id, NULL)")), "passage_uses")

    slices = uses.groupBy("key", "slice").agg(F.max("writer").alias("writer"))
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("key", "slice", F.max("writer").over(before).alias("in_slices_before")).where("in_slices_before IS NOT NULL")
    earlier = Window.partitionBy("key", "slice").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    found = uses.withColumn("in_slice", F.max("writer").over(earlier)).where("tells > 0")
    found = found.join(F.broadcast(slices), ["key", "slice"], "left").withColumn("parent_id", F.coalesce("in_slice", "in_slices_before"))
    best = F.max(F.struct("tells", "parent_id"))["parent_id"]
    return found.where("parent_id IS NOT NULL").groupBy("message_id").agg(best.alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """``(thread_id, depth, message_id, parent_id, text)``: messages without quotes, in threads.

    ``message_id`` grows with time, so ordering a thread by it gives replies
    after what they answer. A message answers the latest earlier message that
    wrote what it quotes directly; of several that wrote the same words, those
    that answered the same passage come first. ``thread_id`` is the message a
    thread starts from and ``depth`` the replies in between.

    Null and empty texts start threads of their own. Rows without a
    ``message_id`` are left out; of rows repeating one, the last text counts.
    """
    parsed = saved(_parsed(messages), "parsed_messages")
    tree = saved(parsed.select("message_id", "own_text").join(_parents(parsed), "message_id", "left"), "reply_tree")

    # Each pass doubles how far up a message looks, until it has seen where its thread starts.
    start = F.col("parent_id").isNull()
    paths = saved(tree.select("message_id", F.coalesce("parent_id", "message_id").alias("top"), (~start).cast("int").alias("depth"), start.alias("ended")), "reply_paths")
    while not paths.where("NOT ended").isEmpty():
        above = paths.select(F.col("message_id").alias("top"), F.col("top").alias("_top"), F.col("depth").alias("_depth"), F.col("ended").alias("_ended"))
        longer = paths.where("NOT ended").join(above, "top").select("message_id", F.col("_top").alias("top"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_ended").alias("ended"))
        paths, last = saved(paths.where("ended").union(longer), "reply_paths"), paths
        discard(last)
    threads = tree.join(paths, "message_id")
    return threads.select(F.col("top").alias("thread_id"), "depth", "message_id", "parent_id", F.col("own_text").alias("text"))

"""Spelling variants: words that differ by one inserted, deleted or replaced character.

All words form a trie. Its edges are a table, ``(node, letter)``, where a node is
the hash of the characters that lead to it and an empty letter ends a word. A
search state is a word, a node, a position and whether an edit was made. States
join the edges at the place of the edit, then go on along the trie level by
level, and each level covers half of what is left of the word. So most states
end at once, and a word of any length needs few levels. A state that ends at a
word's last node has found a neighbour.

Near the root a node has many edges. Edits in the first half of a word are
therefore looked for from its end, in a second trie of reversed words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.frames import saved

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
# A word is a variant of a near word that is at least so many times as frequent.
TIMES = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every run of letters in the whole texts, with A-Z in lower case. NULL texts have none."""
    text = F.translate("text", _UPPER, _LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("word"))


def _node(spelt: Column, length: Column) -> Column:
    return F.xxhash64("backwards", F.left(spelt, length))


def near_words(counted: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: both ways round, all pairs of ``counted(word, n)`` that are one edit apart."""
    spelt, at, size = F.col("spelt"), F.col("at"), F.length("spelt")
    both = counted.select("word", "n", F.lit(False).alias("backwards"), F.col("word").alias("spelt"))
    both = both.union(counted.select("word", "n", F.lit(True), F.reverse("word")))

    places = both.select("backwards", "spelt", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    edges = saved(places.select(_node(spelt, at).alias("node"), F.substr(spelt, at + 1, F.lit(1)).alias("letter")).distinct(), "trie_edges")

    half = F.floor(size / 2).cast("int")
    first = F.when(F.col("backwards"), size - half).otherwise(half)
    starts = both.where(first < size).select("*", F.explode(F.sequence(first, size - 1)).alias("at"))
    starts = starts.select("*", _node(spelt, at).alias("node"))
    own, following, rest = F.substr(spelt, at + 1, F.lit(1)), F.substr(spelt, at + 2, F.lit(1)), F.substr(spelt, at + 2)
    letter = F.col("letter")
    # Each pair is found from one of its words: the longer one, or the one with the smaller letter.
    replaced = F.when(letter > own, F.struct(F.concat(F.left(spelt, at), letter, rest).alias("changed"), (at + 1).alias("at")))
    removed = F.when((letter == following) & (own != following), F.struct(F.concat(F.left(spelt, at), rest).alias("changed"), at.alias("at")))
    edited = starts.join(edges, "node").where((letter > own) | ((letter == following) & (own != following)))
    states = edited.select("word", "n", "backwards", F.explode(F.array_compact(F.array(replaced, removed))).alias("state"))
    states = states.select("word", "n", "backwards", "state.*")

    changed, left = F.col("changed"), F.length("changed") - F.col("at")
    nodes, longest = edges.select("node").distinct(), counted.agg(F.max(F.length("word"))).first()[0] or 0
    for _ in range((longest // 2).bit_length()):
        states = states.withColumn("at", F.col("at") + F.ceil(left / 2).cast("int"))
        states = states.withColumn("node", _node(changed, F.col("at"))).join(nodes, "node", "left_semi").drop("node")
    found = states.select("word", "n", F.when(F.col("backwards"), F.reverse(changed)).otherwise(changed).alias("near"))
    found = found.join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    ways = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.explode(ways).alias("pair")).select("pair.*").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form, n)``: the last word that following the forms leads to.

    Forms are at least ``TIMES`` as frequent at each step, which bounds the
    steps; every round doubles how many of them are done.
    """
    steps = int(forms.agg(F.max("form_n")).first()[0] or 1).bit_length()
    now = saved(forms.select("word", F.col("form").alias("root")), "roots")
    for _ in range(steps.bit_length()):
        further = now.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        now = saved(now.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root")), "roots")
    return now


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the frequent distinct words of ``words(word)``.

    A word's form is its most frequent near word (the smallest of equally
    frequent ones) if that is ``TIMES`` as frequent as the word, else NULL. Its
    root is where following the forms ends, the word itself if it has none.
    NULL words are left out.
    """
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = saved(counted.where(F.col("n") >= min_count), "counted_words")
    near = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    every = counted.join(near, "word", "left")
    has_form = -F.col("best.n") >= TIMES * F.col("n")
    every = every.select(
        "word",
        F.when(has_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(has_form, -F.col("best.n")).alias("form_n"),
    )
    every = saved(every, "word_forms")
    every = every.join(roots(every.where(F.col("form").isNotNull())), "word", "left")
    return every.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Mixing document sources to target weights under a token budget.

Sources form a tree of domain, language and source. A node passes its budget to
its children by weight; what a child cannot use goes to its siblings, and only
what the whole family cannot use goes back to the parent's siblings. Each leaf
then reads whole epochs of its documents and the first part of one more, every
epoch in its own seeded order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.llm.frames import saved, table

LEVELS = ("domain", "lang", "source")
LONG_FORM_TOKENS = 1000
TARGETS = {"domain": {"long": 0.5, "short": 0.5}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}
BUDGET_SHARE = 0.9
MAX_EPOCHS = 2
ROWS_PER_SLICE = 10_000


def leaf_budgets(leaves: DataFrame, targets: dict[str, dict[str, float]], budget_share: float, max_epochs: int) -> DataFrame:
    """``leaves(domain, lang, source, tokens, rows)`` with the ``budget`` of each in tokens.

    ``targets`` has the weights of a level's values; values of a level without
    weights count alike, and values that a weighted level doesn't name get the
    level's smallest weight. No leaf gets more than ``max_epochs`` times its
    tokens, and what a node cannot use is shared by the weights of the others:
    in order of capacity per weight, a child is full when an even share of what
    is left would exceed its capacity.
    """
    capacity = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    budgets = capacity.agg((F.sum("tokens") * budget_share).alias("budget"))
    for depth, level in enumerate(LEVELS, 1):
        above, path = LEVELS[: depth - 1], LEVELS[:depth]
        weights = targets.get(level, {})
        named = [F.when(F.col(level) == value, weight) for value, weight in weights.items()]
        weight = F.coalesce(*named, F.lit(float(min(weights.values(), default=1.0))))
        nodes = capacity.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
        nodes = nodes.join(budgets, list(above)) if above else nodes.join(F.broadcast(budgets))
        family = Window.partitionBy(*above)
        filling = family.orderBy(F.col("capacity") / F.col("weight"), *path).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("budget") - F.coalesce(F.sum("capacity").over(filling), F.lit(0.0))
        waiting = F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
        nodes = nodes.withColumn("full", F.col("capacity") * waiting <= left * F.col("weight") * (1 + 1e-12))
        used = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(family), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
        share = (F.col("budget") - used) * F.col("weight") / open_weight
        budgets = nodes.select(*path, F.when(F.col("full"), F.col("capacity")).otherwise(share).alias("budget"))
    return leaves.join(budgets, list(LEVELS))


def copies(sizes: DataFrame, targets: dict, budget_share: float, max_epochs: int, seed: int) -> DataFrame:
    """``sizes(doc_id, domain, lang, source, tokens)`` with ``copies``: how often the mix reads each document.

    A leaf's last epoch is the part of its documents, in an order drawn from
    ``seed``, that whole epochs leave budget for, to the nearest document. Running
    totals are formed over slices of about ``ROWS_PER_SLICE`` documents first;
    only the slice in which the budget ends is then totalled by document.
    """
    leaves = sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    leaves = leaf_budgets(leaves, targets, budget_share, max_epochs).where("tokens > 0")
    leaves = leaves.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
    leaves = leaves.withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)))
    leaves = leaves.withColumn("slices", F.ceil(F.col("rows") / ROWS_PER_SLICE))
    leaves = saved(leaves.select(*LEVELS, "epochs", "rest", "slices"), "leaf_budgets")

    drawn = sizes.join(leaves, list(LEVELS), "left").withColumn("_order", F.xxhash64(F.lit(seed), "epochs", "doc_id"))
    drawn = drawn.withColumn("_slice", F.floor((F.col("_order") / 2.0**64 + 0.5) * F.col("slices")))
    slices = drawn.groupBy(*LEVELS, "_slice").agg(F.sum("tokens").alias("_in_slice"))
    before = Window.partitionBy(*LEVELS).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_in_slice").over(before), F.lit(0)))
    drawn = drawn.join(slices, [*LEVELS, "_slice"], "left")

    below = F.col("_before") + F.col("_in_slice") <= F.col("rest")
    last = drawn.where(~below & (F.col("_before") < F.col("rest")))
    so_far = Window.partitionBy(*LEVELS, "_slice").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = last.withColumn("_taken", F.col("_before") + F.sum("tokens").over(so_far) - F.col("tokens") / 2 <= F.col("rest"))
    sure = drawn.where(F.coalesce(below | (F.col("_before") >= F.col("rest")), F.lit(True))).withColumn("_taken", F.coalesce(below, F.lit(False)))
    every = sure.unionByName(last)
    return every.select("doc_id", *LEVELS, "tokens", (F.coalesce("epochs", F.lit(0)) + F.col("_taken").cast("int")).cast("int").alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Each document's place in the tree and its words as tokens.

    The domain is the form of the text: long from ``LONG_FORM_TOKENS`` words on.
    A null language or source reads as an empty name; a null text has no tokens.
    """
    words = F.split(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+")
    tokens = F.when(F.array_contains(F.slice(words, 1, 1), ""), 0).otherwise(F.size(words)).cast("long")
    sizes = docs.select("doc_id", tokens.alias("tokens"), *(F.coalesce(c, F.lit("")).alias(c) for c in LEVELS[1:]))
    return sizes.withColumn("domain", F.when(F.col("tokens") >= LONG_FORM_TOKENS, "long").otherwise("short"))


def mixture(
    docs: DataFrame,
    targets: dict[str, dict[str, float]] = TARGETS,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 1,
) -> DataFrame:
    """How often the mix reads each document: ``(doc_id, domain, lang, source, tokens, copies)``.

    The budget is ``budget_share`` of all tokens. Documents without words have
    no copies; rows repeating a ``doc_id`` are documents of their own.
    """
    return copies(saved(document_sizes(docs), "document_sizes"), targets, budget_share, max_epochs, seed)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that one epoch of the mix reads, with all their columns."""
    chosen = mixture(docs, **{"max_epochs": 1} | options).where("copies > 0").select(F.col("doc_id").alias("_chosen")).distinct()
    return docs.join(chosen, F.col("doc_id") == F.col("_chosen"), "left_semi")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the source tree and how often the weighted mix reads it."""
    return mixture(table(spark, folder, "documents"))

"""A text quality classifier that weighs a document's passages by learned attention.

A document is a bag of passages. A small network encodes each passage, a gated
attention gives each a weight within its document, and the weighted mean is
scored. Only document labels are needed to learn all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.frames import table
from tallybook.llm.words import texts, word_hashes

PASSAGE_BYTES = 1024
PAIRS = 512
FEATURES = PAIRS + 3
ENCODED, GATES = 32, 16
MAX_LABELLED = 6000
EPOCHS = 25
THRESHOLD = 0.5

_FIRST, _SECOND = np.random.default_rng(5).integers(0, PAIRS, (2, 256))


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and how many passages each text has; an empty text has one.

    The features are square roots of byte-pair shares, hashed to ``PAIRS``
    values, then the mean word length, the share of words that the passage has
    already had, and the passage's length.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(lengths)), lengths)
    passage = first[owner] + (np.arange(len(data)) - offsets[owner]) // PASSAGE_BYTES
    total = int(first[-1])
    size = np.maximum(1, np.bincount(passage, minlength=total))
    pair = (_FIRST[data[:-1]] + _SECOND[data[1:]]) % PAIRS
    pairs = np.bincount((passage[:-1] * PAIRS + pair)[passage[:-1] == passage[1:]], minlength=total * PAIRS)
    out = np.zeros((total, FEATURES), np.float32)
    out[:, :PAIRS] = np.sqrt(pairs.reshape(total, PAIRS) / size[:, None])
    if len(data):
        space = (data == 32) | ((data >= 9) & (data <= 13))
        starts = ~space
        starts[1:] &= space[:-1]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        starts[edges] = ~space[edges]
        at = passage[np.flatnonzero(starts)]
        words = np.maximum(1, np.bincount(at, minlength=total))
        hashes, _ = word_hashes(data, offsets)
        distinct = np.unique((at.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        different = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=total)
        out[:, PAIRS] = np.log1p(np.bincount(passage[~space], minlength=total) / words)
        out[:, PAIRS + 1] = 1 - different / words
    out[:, PAIRS + 2] = size / PASSAGE_BYTES
    return out, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model: dict[str, np.ndarray], x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, dict]:
    """Scores of the documents, and what learning needs of the way there."""
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    x = (x - model["mean"]) / model["scale"]
    encoded = np.tanh(x @ model["encode"] + model["shift"])
    content, gate = np.tanh(encoded @ model["content"]), _sigmoid(encoded @ model["gate"])
    weight = np.exp(np.clip((content * gate) @ model["attend"], -30, 30))
    weight /= np.repeat(np.add.reduceat(weight, starts), counts)
    whole = np.add.reduceat(encoded * weight[:, None], starts)
    score = _sigmoid(whole @ model["score"] + model["bias"])
    return score, {"x": x, "encoded": encoded, "content": content, "gate": gate, "weight": weight, "whole": whole}


def gradients(model: dict, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    score, s = forward(model, x, counts)
    error = (score - labels) / len(labels)
    to_whole = np.repeat(error[:, None] * model["score"], counts, axis=0)
    pull = ((s["encoded"] - np.repeat(s["whole"], counts, axis=0)) * to_whole).sum(1) * s["weight"]
    product = pull[:, None] * model["attend"]
    to_content = product * s["gate"] * (1 - s["content"] ** 2)
    to_gate = product * s["content"] * s["gate"] * (1 - s["gate"])
    to_encoded = to_whole * s["weight"][:, None] + to_content @ model["content"].T + to_gate @ model["gate"].T
    to_encoded *= 1 - s["encoded"] ** 2
    return {
        "encode": s["x"].T @ to_encoded,
        "shift": to_encoded.sum(0),
        "content": s["encoded"].T @ to_content,
        "gate": s["encoded"].T @ to_gate,
        "attend": (s["content"] * s["gate"]).T @ pull,
        "score": s["whole"].T @ error,
        "bias": error.sum(),
    }


def learn(bags: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 3) -> dict[str, np.ndarray]:
    """Fit the network to labelled documents with Adam, in batches of 64; without documents it scores 0.5."""
    random = np.random.default_rng(seed)
    every = np.concatenate(bags) if bags else np.zeros((1, FEATURES), np.float32)
    model = {
        "encode": random.normal(0, FEATURES**-0.5, (FEATURES, ENCODED)),
        "shift": np.zeros(ENCODED),
        "content": random.normal(0, ENCODED**-0.5, (ENCODED, GATES)),
        "gate": random.normal(0, ENCODED**-0.5, (ENCODED, GATES)),
        "attend": random.normal(0, GATES**-0.5, GATES),
        "score": np.zeros(ENCODED),
        "bias": np.zeros(()),
    }
    learned = list(model)
    model |= {"mean": every.mean(0), "scale": every.std(0) + 0.01}
    moments = {k: [np.zeros_like(model[k]), np.zeros_like(model[k])] for k in learned}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for chosen in np.split(order, range(64, len(order), 64)) if len(order) else []:
            batch = [bags[i] for i in chosen]
            slopes = gradients(model, np.concatenate(batch), np.array([len(b) for b in batch]), labels[chosen])
            step += 1
            for k, slope in slopes.items():
                slope = slope + 1e-4 * model[k]
                mean, square = moments[k]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                model[k] = model[k] - 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return {k: np.asarray(v, np.float32) for k, v in model.items()}


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning, a third of all by checksum of their ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> dict[str, np.ndarray]:
    """Learn from at most ``max_labelled`` labelled documents that aren't held out, drawn by a hash of their ids."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out())
    some = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in texts(batch["text"]):
                x, counts = passages(data, offsets)
                bags = [b.astype(np.float16).tobytes() for b in np.split(x, np.cumsum(counts)[:-1])]
                yield pa.record_batch([batch[c].slice(first, end - first) for c in ("doc_id", "quality")] + [pa.array(bags, pa.binary())], ["doc_id", "quality", "bag"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
    rows = chosen.mapInArrow(encode, "doc_id long, quality int, bag binary").toArrow().sort_by("doc_id")
    bags = [np.frombuffer(b.as_py(), np.float16).reshape(-1, FEATURES).astype(np.float32) for b in rows["bag"]]
    return learn(bags, rows["quality"].to_numpy().astype(float))


def scores(docs: DataFrame, model: dict[str, np.ndarray], column: str = "score") -> DataFrame:
    """``docs`` with the score of each text in ``column``: near 1 for good texts, near 0 for bad ones.

    Null texts are scored like empty ones. All other columns are passed on.
    """
    names = [c for c in docs.columns if c != column]

    def score(batches: Iterator[pa.RecordBatch], model: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [forward(model, *passages(data, offsets))[0] for _, _, data, offsets in texts(batch["text"])]
            column_ = pa.array(np.concatenate(found or [np.zeros(0)]).astype(float))
            yield pa.record_batch([*(batch[c] for c in names), column_], [*names, column])

    schema = docs.select(*names).withColumn(column, F.lit(0.0)).schema
    return docs.select(*names).mapInArrow(partial(score, model=model), schema)


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that a classifier learned from ``labels`` doesn't reject, with all their columns."""
    score = "_quality_score"
    return scores(docs, fit(docs, labels), score).where(F.col(score) >= threshold).drop(score)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and predicted label, and whether it was held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, table(spark, folder, "labels"))
    scored = scores(docs, model).drop("text")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

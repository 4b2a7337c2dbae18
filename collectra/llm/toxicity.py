"""Toxicity scores from subword-bag embeddings and a linear softmax.

A text is a bag of the character n-grams of its words, word borders
included. Their embeddings are averaged and a linear softmax over two classes
scores the average. Embeddings and softmax are trained together. A misspelt
or inflected word that never occurred in training shares most n-grams, and so
most of its vector, with the words that did.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectra.llm.arrow import bound_batches
from collectra.llm.letters import code_points, gram_buckets, tables

BITS = 17
GRAM_SIZES = (3, 4, 5, 6)

# Bounds of the sample that the classifier is fitted on: texts of each class, and characters of a text that may
# take part. Longer texts are scored like all others.
SAMPLE_PER_CLASS = 2000
SAMPLE_MAX_CHARS = 20_000

DIMENSIONS = 8
EPOCHS = 30
BATCH = 200
LEARNING_RATE = 0.05
L2 = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """The trained model, folded for scoring: averaging embeddings and then taking the difference of the two
    classes' outputs equals averaging one number per n-gram."""

    gram_logit: np.ndarray
    bias: float


def gram_bag(text: str | None) -> np.ndarray:
    """Buckets of all n-grams of the words of a text, with repeats; empty if it has no letters."""
    if not text:
        return np.zeros(0, dtype=np.uint32)
    lower, _ = tables()
    codes = lower[code_points(text)]
    # Room for a border on either side, and for the longest n-gram after the last letter.
    letters = np.zeros(len(codes) + 1 + max(GRAM_SIZES), dtype=np.uint32)
    letters[1:len(codes) + 1] = codes
    inside = letters > 0
    found, whole = [], np.ones(len(letters), dtype=bool)
    for size in range(2, max(GRAM_SIZES) + 1):
        # All characters between the first and the last must be letters; those two may be borders.
        if size > 2:
            whole = whole[:len(letters) - size + 1] & inside[size - 2:len(letters) - 1]
        if size in GRAM_SIZES:
            found.append(gram_buckets(letters, size, BITS)[whole[:len(letters) - size + 1]])
    return np.concatenate(found)


def sample(texts: DataFrame, labels: DataFrame, per_class: int, max_chars: int, id_col: str, text_col: str,
           label_col: str) -> pd.DataFrame:
    """At most ``per_class`` labelled texts of each class, chosen by a hash of the id."""
    fits = texts.where(F.length(text_col).between(1, max_chars)).select(F.col(id_col).alias("id"))
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    known = known.join(fits, "id", "left_semi").select("label", F.xxhash64("id").alias("order"), "id").distinct()
    zero, one = [known.where(F.col("label") == value).orderBy("order", "id").limit(per_class) for value in (0, 1)]
    chosen = zero.unionByName(one)
    # At most two classes of per_class short rows.
    return texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen.select("id", "label")), "id").where(F.length("text").between(1, max_chars)).orderBy(
        F.xxhash64("id"), "id").limit(2 * per_class).toPandas()


def fit(texts: list[str], labels: np.ndarray, positive_share: float, seed: int = 0) -> ToxicityModel:
    """Train embeddings and softmax together by Adam on the mean cross-entropy of balanced classes.

    ``positive_share`` is the share of label 1 where the model will be used;
    it moves the bias, so scores are probabilities there.
    """
    random = np.random.default_rng(seed)
    bags = []
    for text in texts:
        bucket, times = np.unique(gram_bag(text), return_counts=True)
        bags.append((bucket.astype(np.int64), (times / max(1, times.sum())).astype(np.float32)))
    weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
    params = [random.normal(scale=0.001, size=(1 << BITS, DIMENSIONS)).astype(np.float32),
              random.normal(scale=0.1, size=(DIMENSIONS, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        order = random.permutation(len(bags))
        for batch in np.array_split(order, max(1, len(bags) // BATCH)):
            lengths = [len(bags[i][0]) for i in batch]
            row = np.repeat(np.arange(len(batch)), lengths)
            bucket = np.concatenate([bags[i][0] for i in batch])
            share = np.concatenate([bags[i][1] for i in batch])
            embedding, output, bias = params
            per_gram = embedding @ output
            logits = np.stack([np.bincount(row, share * per_gram[bucket, k], len(batch)) for k in (0, 1)], axis=1) + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error *= weight[batch][:, None] / len(batch)
            reached = np.stack([np.bincount(bucket, share * error[row, k], 1 << BITS) for k in (0, 1)], axis=1).astype(np.float32)
            gradients = [reached @ output.T + L2 * embedding, embedding.T @ reached, error.sum(axis=0).astype(np.float32)]
            step += 1
            for param, gradient, (mean, square) in zip(params, gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                param -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    embedding, output, bias = params
    prior = float(np.clip(positive_share, 1e-6, 1 - 1e-6))
    return ToxicityModel((embedding @ (output[:, 1] - output[:, 0])).astype(np.float32),
                         float(bias[1] - bias[0]) + float(np.log(prior / (1 - prior))))


def train(texts: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, max_chars: int = SAMPLE_MAX_CHARS,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on a sample bounded by ``per_class`` and ``max_chars``; class shares are counted over all labels.

    Rows of ``labels`` without a text, or with a label other than 0 and 1,
    are left out. With no row of a class, all scores are the other's prior.
    """
    counts = labels.where(F.col(label_col).isin(0, 1)).agg(F.count("*"), F.sum(label_col)).first()
    share = (counts[1] or 0) / counts[0] if counts[0] else 0.0
    rows = sample(texts, labels, per_class, max_chars, id_col, text_col, label_col)
    if rows["label"].nunique() < 2:
        prior = float(np.clip(share, 1e-6, 1 - 1e-6))
        return ToxicityModel(np.zeros(1 << BITS, dtype=np.float32), float(np.log(prior / (1 - prior))))
    return fit(rows["text"].tolist(), rows["label"].to_numpy(dtype=np.int64), share)


def score_text(text: str | None, model: ToxicityModel) -> float:
    bag = gram_bag(text)
    logit = model.bias + (float(model.gram_logit[bag].mean()) if len(bag) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(logit, -700, 700))))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``score``, 0 to 1, higher where label 1 is likelier.

    Null, empty and letterless texts get the bias alone. Repeated rows score
    alike.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score_text(text, shared.value) for text in texts], dtype="float64")

    return docs.select(F.col(id_col), toxicity(F.col(text_col)).alias("score"))

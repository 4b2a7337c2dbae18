"""Text quality by a sparse ensemble of rules.

Small trees are grown one after another on statistics of labelled texts, each
on what the trees before it left unexplained. Every path from a root to a node
is a rule, a conjunction of bounds on statistics. Logistic regression with an
L1 penalty leaves most rules without weight. The others are compiled into one
Spark column expression, so scoring runs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collectra.llm.stored import hashed_share

# Bound of the labelled sample that the rules are fitted on; all texts are scored.
SAMPLE_ROWS = 20_000

TREES = 30
DEPTH = 3
CUTS = 32  # bounds tried for each statistic
LEAST_ROWS = 10  # on either side of a bound
STEP = 0.3
PENALTY = 0.001
ITERATIONS = 1000


def statistics(docs: DataFrame, text_col: str, *keep: Column) -> DataFrame:
    """The columns to ``keep`` and the statistics of each text that rules can refer to.

    One pass takes away the lower-case letters; the shares of other characters
    are counted in what is left, which is short in prose. A text without
    characters, or null, has 0 everywhere.
    """
    text, rest, length = F.col("__text"), F.col("__rest"), F.greatest(F.length("__text"), F.lit(1))

    def share(characters: str) -> Column:
        return (F.length("__rest") - F.length(F.regexp_replace(rest, f"[{characters}]+", ""))) / length

    with_text = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    kept = with_text.columns[:-1]
    lines = F.split(text, "\n")
    return with_text.withColumn("__rest", F.regexp_replace(text, r"\p{Ll}+", "")).select(
        *kept,
        F.length(text).cast("double").alias("characters"),
        share(r"\p{Lu}").alias("capitals"),
        share(r"\p{N}").alias("digits"),
        share(r"\s").alias("spaces"),
        share(".!?").alias("stops"),
        share(r"^\p{L}\p{M}\p{N}\s.!?,;:'\"()-").alias("symbols"),
        # Words that the next word repeats.
        (F.regexp_count(text, F.lit(r"(?<!\S)(\S++)(?=\s++\1(?!\S))")) / length).alias("repeats"),
        F.when(text != "", 1 - F.size(F.array_distinct(lines)) / F.size(lines)).otherwise(0.0).alias("repeated_lines"))


@dataclass(frozen=True)
class Bound:
    """A text fits if its ``statistic`` is over ``value`` or, with ``over`` false, at most ``value``."""

    statistic: str
    over: bool
    value: float

    def fits(self, column):
        return column > self.value if self.over else column <= self.value


@dataclass(frozen=True)
class RuleModel:
    bias: float
    rules: tuple[tuple[float, tuple[Bound, ...]], ...] = ()

    def score(self) -> Column:
        """Probability of label 1 as an expression over the statistics."""
        weighed = [F.when(reduce(and_, [bound.fits(F.col(bound.statistic)) for bound in bounds]), weight).otherwise(0.0)
                   for weight, bounds in self.rules]
        return 1 / (1 + F.exp(-reduce(add, weighed, F.lit(self.bias))))


def tree_rules(values: dict[str, np.ndarray], labels: np.ndarray, seed: int = 0) -> list[tuple[Bound, ...]]:
    """Paths of all boosted trees, without repeats. Each tree sees half of the statistics."""
    random, names = np.random.default_rng(seed), list(values)
    cuts = {name: np.unique(np.quantile(values[name], np.linspace(0, 1, CUTS + 1)[:-1], method="lower")) for name in names}
    # The number of cuts below a value: it is at most the k-th cut if this is at most k.
    bins = {name: np.searchsorted(cuts[name], values[name]) for name in names}
    found: dict[frozenset, tuple[Bound, ...]] = {}
    logit = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))

    def grow(rows: np.ndarray, path: tuple[Bound, ...], seen: list[str]) -> None:
        if path:
            found.setdefault(frozenset(path), path)
        best = (1e-9, "", 0)
        for name in seen if len(path) < DEPTH else []:
            n = np.bincount(bins[name][rows], minlength=len(cuts[name]) + 1).cumsum()[:-1]
            left = np.bincount(bins[name][rows], rest[rows], len(cuts[name]) + 1).cumsum()[:-1]
            total, right_n = rest[rows].sum(), len(rows) - n
            gain = left**2 / np.maximum(n, 1) + (total - left)**2 / np.maximum(right_n, 1) - total**2 / len(rows)
            gain[(n < LEAST_ROWS) | (right_n < LEAST_ROWS)] = 0
            best = max(best, (float(gain.max(initial=0)), name, int(gain.argmax()) if len(gain) else 0))
        _, name, cut = best
        if not name:
            logit[rows] += STEP * rest[rows].sum() / max((spread[rows]).sum(), 1e-3)
            return
        over = bins[name][rows] > cut
        for side, inside in ((False, ~over), (True, over)):
            grow(rows[inside], (*path, Bound(name, side, float(cuts[name][cut]))), seen)

    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-logit))
        rest, spread = labels - chance, chance * (1 - chance)
        grow(np.arange(len(labels)), (), sorted(random.choice(names, -(-len(names) // 2), replace=False).tolist()))
    return list(found.values())


def lasso(fits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic weights with an L1 penalty on all but the first, by accelerated proximal gradient steps."""
    n = len(labels)
    direction = np.ones(fits.shape[1])
    for _ in range(30):
        direction = fits.T @ (fits @ direction)
        norm = np.linalg.norm(direction)
        direction /= norm
    step = 4 * n / norm / 1.05
    weights = ahead = np.zeros(fits.shape[1])
    pace = 1.0
    penalty = np.full(fits.shape[1], PENALTY * step)
    penalty[0] = 0
    for _ in range(ITERATIONS):
        slope = fits.T @ (1 / (1 + np.exp(-(fits @ ahead))) - labels) / n
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        weights, ahead, pace = moved, moved + (pace - 1) / faster * (moved - weights), faster
    return weights


def fit(values: dict[str, np.ndarray], labels: np.ndarray) -> RuleModel:
    """Rules for ``labels`` (0 or 1) by the statistics of the same rows; with one class only, its share alone."""
    if len(np.unique(labels)) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
        return RuleModel(float(np.log(share / (1 - share))))
    rules = tree_rules(values, labels)
    fits = np.stack([np.ones(len(labels)), *(
        np.logical_and.reduce([bound.fits(values[bound.statistic]) for bound in path]) for path in rules)], axis=1).astype(float)
    bias, *weights = lasso(fits, labels).tolist()
    return RuleModel(bias, tuple((weight, path) for weight, path in zip(weights, rules) if weight))


def train(texts: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> RuleModel:
    """Fit on about ``sample_rows`` labelled texts, chosen by a hash of the id; only their statistics are collected.

    Labels other than 0 and 1, and those without a text, are left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    known = known.distinct()
    chosen = hashed_share(known, F.col("id"), sample_rows / max(known.count(), 1))
    both = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    rows = statistics(both, "text", F.col("label"))
    sample = rows.toPandas().sort_values(rows.columns)
    return fit({name: sample[name].to_numpy(float) for name in rows.columns[1:]}, sample["label"].to_numpy(float))


def score(docs: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``score``, 0 to 1, higher where label 1 is likelier.

    Null and empty texts are scored by the rules that fit statistics of 0.
    Repeated rows score alike.
    """
    return statistics(docs, text_col, F.col(id_col).alias("__id")).select(F.col("__id").alias(id_col), model.score().alias("score"))

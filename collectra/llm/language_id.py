"""Language identification of whole texts, with spans for texts that mix languages.

Each word gets a score per language from its letter trigrams. The script of
a word first narrows the languages to those that write in it. A Viterbi pass
over the word scores, in which every change of language costs a penalty,
then labels spans; the language that holds the most words is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectra.llm.arrow import bound_batches
from collectra.llm.letters import SCRIPTS, code_points, gram_buckets, tables

BITS = 16
ENTRIES = (1 << BITS) + SCRIPTS
COUNT_AT_ONCE = 1 << 20
UNDETERMINED = "und"

# A language counts as written in a script that holds at least this share of its words.
SCRIPT_SHARE = 0.01
# Cost of a change of language, in log-likelihood: several clear words outweigh it, one odd word does not.
SWITCH_PENALTY = 20.0
# Score of a word in a language that does not write in its script, relative to the others.
WRONG_SCRIPT = -50.0

RESULT = "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities and allowed scripts; its size depends on the number of languages only."""

    languages: tuple[str, ...]
    log_prob: np.ndarray  # [language, bucket]
    writes: np.ndarray  # [language, script]


@dataclass(frozen=True)
class Words:
    """The words (runs of letters) of a text: trigram buckets of all letters and where each word begins."""

    buckets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray


def words_of(text: str) -> Words | None:
    lower, script = tables()
    codes = code_points(text)
    letters = np.zeros(len(codes) + 2, dtype=np.uint32)
    letters[1:-1] = lower[codes]
    inside = letters > 0
    at = np.flatnonzero(inside[1:-1])
    if not len(at):
        return None
    start = np.flatnonzero(inside[1:] & ~inside[:-1])
    end = np.flatnonzero(inside[:-1] & ~inside[1:])
    first = np.concatenate([[0], np.cumsum(end - start)[:-1]])
    return Words(gram_buckets(letters, 3, BITS)[at], first, start, end, script[codes[start]])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row with a language; rows without one, or without letters, add nothing.

    Each task counts trigrams in fixed-size tables, so what is shuffled and
    what reaches the model is bounded by languages times buckets.
    """
    bound_batches(labelled.sparkSession)
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        waiting: dict[str, list[np.ndarray]] = {}

        def add(lang: str) -> None:
            counts = seen.setdefault(lang, np.zeros(ENTRIES, dtype=np.int64))
            counts += np.bincount(np.concatenate(waiting.pop(lang)), minlength=ENTRIES)

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = words_of(text)
                if words is not None:
                    # Entries after the trigrams count the words of each script.
                    waiting.setdefault(lang, []).extend([words.buckets, (1 << BITS) + words.script.astype(np.uint32)])
                    if sum(map(len, waiting[lang])) > COUNT_AT_ONCE or len(waiting[lang]) > 200:
                        add(lang)
        for lang in list(waiting):
            add(lang)
        for lang, counts in seen.items():
            entry = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "entry": entry, "n": counts[entry]})

    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counted = rows.mapInPandas(count, "lang string, entry long, n long").groupBy("lang", "entry").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    counts = np.zeros((ENTRIES, len(languages)))
    counts[found["entry"].to_numpy(dtype=np.int64), found["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=np.int64)] = found["n"]
    grams, scripts = counts[:1 << BITS], counts[1 << BITS:]
    used = max(1, int((grams.sum(axis=1) > 0).sum()))
    log_prob = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * used))
    writes = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    return LanguageModel(languages, np.ascontiguousarray(log_prob.T, dtype=np.float32), np.ascontiguousarray(writes.T))


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """[language, word] log-likelihoods; 0 for all languages where none writes in the word's script."""
    scores = np.array([np.add.reduceat(known[words.buckets], words.first) for known in model.log_prob], dtype=np.float64)
    allowed = model.writes[:, words.script]
    if not allowed.all():
        scores[~allowed] += WRONG_SCRIPT
        scores[:, ~allowed.any(axis=0)] = 0.0
    return scores


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path, when each change of language costs ``penalty``."""
    words = scores.shape[1]
    best = int(scores.sum(axis=1).argmax())
    ahead = np.cumsum(scores - scores[best], axis=1)
    lowest = np.minimum(np.minimum.accumulate(ahead, axis=1), 0.0)
    # No stretch of words gains as much as half a penalty elsewhere: no change of language can pay.
    if (ahead - lowest).max() <= penalty / 2:
        return np.full(words, best)
    total = scores[:, 0].tolist()
    totals = [total]
    for gains in zip(*scores[:, 1:].tolist()):
        floor = max(total) - penalty
        total = [(value if value > floor else floor) + gain for value, gain in zip(total, gains)]
        totals.append(total)
    reached = np.array(totals).T
    entered = reached < reached.max(axis=0) - penalty  # the next word's language comes from another
    path = np.empty(words, dtype=np.int64)
    state, end = int(reached[:, -1].argmax()), words
    while end:
        turns = np.flatnonzero(entered[state, :end - 1])
        start = int(turns[-1]) + 1 if len(turns) else 0
        path[start:end] = state
        if start:
            state = int(reached[:, start - 1].argmax())
        end = start
    return path


def label(text: str | None, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> tuple[str, float, list]:
    """Language, confidence and spans of one text.

    The confidence is the share of words in the text's language times that
    language's posterior over those words.
    """
    words = words_of(text) if text and model.languages else None
    if words is None:
        return UNDETERMINED, 0.0, []
    scores = word_scores(words, model)
    path = viterbi(scores, penalty)
    held = np.bincount(path, minlength=len(model.languages))
    main = int(held.argmax())
    own = scores[:, path == main].sum(axis=1)
    posterior = 1.0 / float(np.exp(np.minimum(own - own[main], 700.0)).sum())
    turns = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]])
    spans = [(int(words.start[a]), int(words.end[b - 1]), model.languages[path[a]]) for a, b in zip(turns, turns[1:])]
    return model.languages[main], min(1.0, held[main] / len(path) * posterior), spans


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
             penalty: float = SWITCH_PENALTY) -> DataFrame:
    """One row per document: ``id_col``, ``lang_pred``, ``score`` (0 to 1) and ``spans`` in code points.

    A text that is null or has no letter, or any text when nothing was
    learned, is ``und`` with score 0 and no spans. Equal likelihoods go to
    the language that sorts first. Repeated rows are labelled alike.
    """
    labelled = language_of(docs, model, text_col, penalty)
    return docs.select(F.col(id_col), labelled.alias("found")).select(id_col, "found.*")


def language_of(docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = SWITCH_PENALTY):
    """The column of (lang_pred, score, spans) for the texts in ``text_col``."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([label(text, shared.value, penalty) for text in texts],
                               columns=["lang_pred", "score", "spans"])

    return found(F.col(text_col))

"""Spelling variants: words one letter apart, found by range searches in k-d trees over letter counts.

One inserted or deleted letter changes the letter counts of a word by one, a
replaced letter by two: one letter more and another one less. Words are dealt
to cells by a k-d tree over their letter counts for each length, fitted to a
sample. A word visits only the cells that its range reaches: those of its own
length within one letter more and one less, and those of the next length
within one letter more. In a cell, a k-d tree over the words there discards
boxes out of range, and the order of the letters is verified at its leaves.
The tree only decides where words meet, so no pair depends on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectra.llm.stored import hashed_share
from collectra.session import checkpointed

LETTERS = r"A-Za-zÀ-ÿ"
# Letters are counted in so many slots, by code point, up to so many times.
SLOTS = 64
LEVELS = 3

# Words that share a cell, and the sample that the cells are fitted to. With more than about 100 million words
# cells grow in proportion.
CELL_WORDS = 10_000
SAMPLE_WORDS = 50_000
LEAF_WORDS = 24
# Letters compared at once.
BLOCK = 1 << 22


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` for each word of the texts; A to Z are lower-cased. Null texts have no words."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.explode(runs).alias("run")).groupBy(word.alias("word")).agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count)


def codes_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    joined = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, dtype=np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word, in unary: bit ``64 * k + s`` is set if slot ``s`` occurs over ``k`` times.

    So L1 distances are numbers of differing bits, and the bounds of a box are its common and its joint bits. Counts
    above ``LEVELS`` are held there and some letters share a slot, which can only bring words closer.
    """
    slots = (codes % SLOTS).astype(np.int64) + np.arange(len(codes))[:, None] * SLOTS
    counts = np.bincount(slots.ravel(), minlength=len(codes) * SLOTS).reshape(-1, 1, SLOTS)
    return np.packbits(counts > np.arange(LEVELS)[:, None], axis=2).reshape(len(codes), -1).view(np.uint64)


def in_reach(counts: np.ndarray, low: np.ndarray, high: np.ndarray, longer: int) -> np.ndarray:
    """Whether a word within the box of counts ``low``..``high`` can be one edit away from each row of ``counts``.

    ``longer`` is 1 for words of the next length, which have one letter more, and 0 for those of the same length,
    which may have another letter instead.
    """
    more = sum(np.bitwise_count(low & ~counts).T)
    fewer = sum(np.bitwise_count(counts & ~high).T)
    return (more <= 1) & (fewer <= 1 - longer)


def halves(counts: np.ndarray) -> tuple[int, np.ndarray]:
    """The bit that comes nearest to halving the words, and which of them have it."""
    bits = np.unpackbits(counts.view(np.uint8), axis=1)
    bit = int(np.abs(bits.mean(axis=0) - 0.5).argmin())
    return bit, bits[:, bit] == 1


@dataclass(frozen=True)
class Cell:
    """All words of one length whose letter counts lie in a box. The cells of a length cover all counts once."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Cell, Cell] | None = None
    number: int = 0


def cells_of(sample: np.ndarray, words_each: float) -> Cell:
    """The k-d tree that cuts the letter counts of one length into cells of about ``words_each`` sampled words."""
    numbers = iter(range(len(sample) + 1))

    def cut(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Cell:
        if len(rows) <= max(words_each, LEAF_WORDS) or (rows == rows[0]).all():
            return Cell(low, high, number=next(numbers))
        bit, has = halves(rows)
        level, slot = divmod(bit, SLOTS)
        # A letter that occurs over k times also does so over 0 to k - 1 times, and one that doesn't, not over k + 1.
        same_letter = np.zeros((2, LEVELS, SLOTS), dtype=bool)
        same_letter[0, :level + 1, slot] = same_letter[1, level:, slot] = True
        upto, beyond = np.packbits(same_letter, axis=2).reshape(2, -1).view(np.uint64)
        return Cell(low, high, (cut(rows[~has], low, high & ~beyond), cut(rows[has], low | upto, high)))

    return cut(sample, np.zeros(LEVELS, dtype=np.uint64), np.full(LEVELS, ~np.uint64(0)))


def visits(cell: Cell | None, counts: np.ndarray, longer: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of each cell in reach, the rows that reach it, and which of them lie in it."""
    if cell is None:
        yield 0, np.arange(len(counts)), np.ones(len(counts), dtype=bool)
        return
    waiting = [(cell, np.arange(len(counts)))]
    while waiting:
        here, rows = waiting.pop()
        rows = rows[in_reach(counts[rows], here.low, here.high, longer)]
        if not len(rows):
            continue
        if here.halves:
            waiting.extend((half, rows) for half in here.halves)
        else:
            outside = (here.low & ~counts[rows]) | (counts[rows] & ~here.high)
            yield here.number, rows, ~outside.any(axis=1)


def one_edit(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` differ in one letter from each of ``words``; they have the same length or one letter more."""
    a, b = words[:, None, :], others[None, :, :]
    if words.shape[1] == others.shape[1]:
        return (a != b).sum(axis=2) == 1
    # The letters before the added one are equal in place, those after it are one place further on.
    same, moved = a == b[:, :, :-1], a == b[:, :, 1:]
    first = np.where(same.all(axis=2), same.shape[2], same.argmin(axis=2))
    after = np.where(moved.all(axis=2), moved.shape[2], moved[:, :, ::-1].argmin(axis=2))
    return first + after >= words.shape[1]


def near_pairs(words: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row of ``words`` and a row of ``others`` that are one edit apart."""
    longer = others.shape[1] - words.shape[1]
    counts, other_counts = letter_counts(words), letter_counts(others)
    waiting = [(np.arange(len(words)), np.arange(len(others)))]
    while waiting:
        rows, box = waiting.pop()
        inside = other_counts[box]
        low, high = np.bitwise_and.reduce(inside), np.bitwise_or.reduce(inside)
        rows = rows[in_reach(counts[rows], low, high, longer)]
        if not len(rows):
            continue
        if len(box) > LEAF_WORDS and (low != high).any():
            _, has = halves(inside)
            waiting += [(rows, box[has]), (rows, box[~has])]
            continue
        across = max(1, min(len(box), BLOCK // others.shape[1]))
        down = max(1, BLOCK // (across * others.shape[1]))
        for i in range(0, len(box), across):
            for j in range(0, len(rows), down):
                found = np.nonzero(one_edit(words[rows[j:j + down]], others[box[i:i + across]]))
                yield rows[j:j + down][found[0]], box[i:i + across][found[1]]


def _deal(trees: dict[int, Cell]):
    """Each word once for every cell that it visits; it lies in the one where it is ``inside``."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["word"].str.len().to_numpy()
            found = []
            for length in np.unique(lengths).tolist():
                of_length = np.flatnonzero(lengths == length)
                counts = letter_counts(codes_of(batch["word"].iloc[of_length].tolist()))
                for longer in (0, 1):
                    for cell, rows, inside in visits(trees.get(length + longer), counts, longer):
                        place = np.tile([length + longer, cell, longer], (len(rows), 1))
                        found.append(np.column_stack([of_length[rows], place, inside & (longer == 0)]))
            visit = np.concatenate(found)
            yield batch.iloc[visit[:, 0]].assign(length=visit[:, 1], cell=visit[:, 2], longer=visit[:, 3],
                                                 inside=visit[:, 4] == 1)

    return deal


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """Near words of the words that visit one cell, among those that lie in it."""
    found = [np.zeros((0, 3), dtype=object)]
    others = group[group["inside"]][["word", "n"]].to_numpy(dtype=object)
    if len(others):
        other_codes = codes_of(others[:, 0].tolist())
        for longer, visitors in group.groupby("longer"):
            words = visitors[["word", "n"]].to_numpy(dtype=object)
            for a, b in near_pairs(codes_of(words[:, 0].tolist()), other_codes):
                found.append(np.column_stack([words[a, 0], others[b]]))
                if longer:
                    found.append(np.column_stack([others[b, 0], words[a]]))
    return pd.DataFrame(np.concatenate(found), columns=["word", "near", "near_n"], dtype=object)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every ordered pair of ``words`` (``word``, ``n``) that are one edit apart."""
    total = words.count()
    sample = hashed_share(words.select("word"), F.col("word"), SAMPLE_WORDS / max(total, 1)).toPandas()["word"].sort_values()
    each = CELL_WORDS * len(sample) / max(total, 1)
    trees = {int(length): cells_of(letter_counts(codes_of(group.tolist())), each)
             for length, group in sample.groupby(sample.str.len())}
    dealt = words.mapInPandas(_deal(trees), "word string, n long, length int, cell int, longer int, inside boolean")
    # Few bytes cost much work here, so the partitions follow the number of cells.
    dealt = dealt.repartition(1 + 2 * total // CELL_WORDS, "length", "cell")
    return dealt.groupBy("length", "cell").applyInPandas(_search, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that is reached from each row of ``forms`` (``word``, ``form``).

    Each round doubles the steps taken, so the rounds grow with the logarithm of the longest chain.
    """
    links = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = checkpointed(links.join(onward, "root", "left"))
        links = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where("next is not null").isEmpty():
            return links


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of each word of ``words`` (``word``, ``n``), each given once.

    Returns ``word``, ``n``, ``n_near`` (words one inserted, deleted or
    replaced letter away), ``form`` and ``form_n``: the most frequent of
    them, the first in code-point order among equals, if it is at least
    ``ratio`` times as frequent as the word, else null; and ``root``, where
    forms of forms end. Words of any letters and length are compared; an
    empty table gives no rows.
    """
    words = checkpointed(words.where("word is not null").select("word", "n"))
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.when(F.col("best.near_n") >= ratio * F.col("n"), F.col("best"))
    found = checkpointed(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        usual["near"].alias("form"), usual["near_n"].alias("form_n")))
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))

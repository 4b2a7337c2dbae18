"""Compression of whole-number vectors to short codes, exactly in integers.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in a codebook of that part position. The nearest entry is found
in the Walsh-Hadamard domain: the transform of a part padded with zeros to
``size`` numbers keeps squared distances, times ``size``, and puts most of
them into the first coefficients in order of sequency. Squared differences are
summed in that order, and an entry is given up once its sum exceeds the whole
distance of another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectra.session import checkpointed

# Rows compared with all entries at once.
BLOCK = 4096


@lru_cache
def walsh(length: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for ``length`` numbers, padded to a power of two, by number of sign changes."""
    matrix = np.ones((1, 1), dtype=np.int64)
    while len(matrix) < length:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    changes = (matrix[:, 1:] != matrix[:, :-1]).sum(axis=1)
    # What the columns beyond ``length`` multiply is zero.
    return matrix[np.argsort(changes)][:, :length]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest of ``entries`` to each of ``parts``, ties to the lower, and the squared distance."""
    order = walsh(parts.shape[1])
    size = len(order)
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Python's integers take over where sums could leave 64 bits.
    kind = np.int64 if largest < 2**30 // size else object
    parts, entries = parts.astype(kind) @ order.T, entries.astype(kind) @ order.T
    numbers, distances = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for at in range(0, len(parts), BLOCK):
        here = parts[at:at + BLOCK]
        first = (here[:, None, 0] - entries[None, :, 0]) ** 2
        limit = ((here - entries[first.argmin(axis=1)]) ** 2).sum(axis=1)
        row, entry = np.nonzero(first <= limit[:, None])
        total = first[row, entry]
        for k in range(1, size):
            total = total + (here[row, k] - entries[entry, k]) ** 2
            left = total <= limit[row]
            row, entry, total = row[left], entry[left], total[left]
        # Every row keeps an entry at least, so the n-th group of rows is row n.
        least = np.minimum.reduceat(total, np.flatnonzero(np.diff(row, prepend=-1)))
        best = total == least[row]
        _, lowest = np.unique(row[best], return_index=True)
        numbers.append(entry[best][lowest])
        distances.append(least // size)
    return np.concatenate(numbers), np.concatenate(distances)


def _cut(vectors: pd.Series, books: np.ndarray) -> np.ndarray:
    """Vectors as an array of rows, part positions and positions within the part."""
    return np.array(vectors.tolist(), dtype=np.int64).reshape(len(vectors), len(books), -1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a vector without nulls."""
    vector = F.col(vector_col)
    return vectors.where(F.col(id_col).isNotNull() & vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull()))


def train(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id",
          vector_col: str = "embedding") -> np.ndarray:
    """Codebooks as an array of part positions, entries and positions within the part.

    They start as the parts of the ``entries`` vectors with the smallest ids.
    Each round assigns all vectors and replaces every entry by the mean of its
    parts, rounded down; entries without parts stay. Rounds exchange only sums:
    a task sends one number for each number in the codebooks at most, whatever
    its rows. Vectors of another length than the first take no part. Fewer
    vectors give fewer entries, and none gives none.
    """
    rows = usable(vectors, id_col, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    start = [r["vector"] for r in rows.orderBy("id", "vector").limit(entries).collect()]
    length = len(start[0]) if start else 0
    if length % parts:
        raise ValueError(f"vectors of {length} numbers can't be cut into {parts} equal parts")
    rows, start = rows.where(F.size("vector") == length).select("vector"), [v for v in start if len(v) == length]
    books = np.array(start, dtype=np.int64).reshape(len(start), parts, -1 if start else 0).transpose(1, 0, 2).copy()
    for _ in range(rounds if start else 0):
        sums = rows.mapInPandas(_sums(books), "place int, total long, n long").groupBy("place").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        # No more rows than numbers in the codebooks.
        for place, total, n in sums.collect():
            books.reshape(-1)[place] = int(total) // n
    return books


def _sums(books: np.ndarray):
    """Sum and number of the parts that are nearest to each entry, by place in the codebooks."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros_like(books), np.zeros_like(books)
        for batch in batches:
            cut = _cut(batch["vector"], books)
            for part, book in enumerate(books):
                entry, _ = nearest_entries(cut[:, part], book)
                np.add.at(total[part], entry, cut[:, part])
                n[part] += np.bincount(entry, minlength=len(book))[:, None]
        used = np.flatnonzero(n)
        yield pd.DataFrame({"place": used, "total": total.reshape(-1)[used], "n": n.reshape(-1)[used]})

    return sums


def encode(vectors: DataFrame, books: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding",
           keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, the columns to ``keep``, ``code`` and ``error``, the squared distance that the code leaves.

    ``code`` has the entry of each part in order, two hexadecimal digits each.
    Rows without an id and vectors that are null, hold nulls or are of
    another length than the codebooks take no part. Rows that repeat an id
    are coded each.
    """
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("two digits can't name more than 256 entries")

    @F.pandas_udf("code string, error long")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = _cut(batch, books)
            found = [nearest_entries(cut[:, part], book) for part, book in enumerate(books)]
            digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pd.DataFrame({"code": [row.tobytes().hex() for row in digits], "error": sum(error for _, error in found)})

    rows = usable(vectors, id_col, vector_col).where(F.size(vector_col) == parts * width if entries else F.lit(False))
    return checkpointed(rows.select(id_col, *keep, code(vector_col).alias("__coded")).select(id_col, *keep, "__coded.*"))

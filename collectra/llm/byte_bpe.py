"""Byte-level BPE: texts to packed token ids and back, with tiktoken and a local rank file.

Ids are packed as little-endian unsigned 32-bit integers, the layout of
training shards. A null text encodes like an empty one, to no ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectra.llm.arrow import bound_batches

# Splits a text into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters encoded in one call; longer texts are cut at the next safe boundary.
BLOCK_CHARS = 1 << 17

# Between a word character and a space or newline no piece continues, and what follows is split as it would be
# inside the whole text. The same holds between a letter and a digit.
SAFE_BOUNDARY = re.compile(r"(?<=\w)(?=[ \n])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")

# A run of white space this long exhausts the stack of the pattern's look-ahead, so it is merged directly.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{20000,}")


@lru_cache(maxsize=4)
def _encoding(rank_lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut ``text`` into blocks of about ``size`` characters whose encodings join to that of the whole."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str | None, size: int = BLOCK_CHARS) -> bytes:
    """The packed ids of a whole text, as encoding it in one call would give them."""
    text, start, parts = text or "", 0, []
    ordinary = partial(encoding.encode_to_numpy, disallowed_special=())
    for run in LONG_SPACE.finditer(text):
        # The last white space before a word belongs to that word's piece.
        end = run.end() - (run.end() < len(text))
        parts += map(ordinary, blocks(text[start:run.start()], size))
        parts.append(encoding._encode_single_piece(text[run.start():end]))
        start = end
    parts += map(ordinary, blocks(text[start:], size))
    return np.concatenate([np.asarray(ids, dtype="<u4") for ids in parts]).tobytes()


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``token_ids`` (packed) and ``n_tokens``.

    Repeated rows are encoded each for themselves; an empty table gives an
    empty one. The rank file is read once where the job starts and sent to
    the workers, which need no copy of it.
    """
    bound_batches(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    @F.pandas_udf("binary")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks.value)
        for texts in batches:
            yield pd.Series([encode_text(encoding, text) for text in texts], dtype=object)

    packed = docs.select(F.col(id_col), token_ids(F.col(text_col)).alias("token_ids"))
    return packed.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """All columns of ``encoded`` with ``decoded``: the bytes its packed ids stand for.

    Bytes, not text: the ids of part of a text may end inside a character.
    Null ids decode to no bytes.
    """
    bound_batches(encoded.sparkSession)
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    @F.pandas_udf("binary")
    def raw_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks.value)
        for packed in batches:
            yield pd.Series([encoding.decode_bytes(np.frombuffer(ids or b"", dtype="<u4").tolist()) for ids in packed],
                            dtype=object)

    return encoded.withColumn("decoded", raw_bytes(F.col(ids_col)))

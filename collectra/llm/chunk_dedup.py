"""Exact duplicates by content-defined chunk recipes.

A text is cut where a rolling hash of its bytes meets a condition, so equal
texts are cut alike. The recipe of a text is the ordered list of its chunks'
digests. Each different chunk moves once, to verify that its digest stands for
no other bytes; where one does, the byte strings are numbered and the number
becomes part of the identifier, so a collision never joins different texts.
From then on only identifier lists are compared, never long documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collectra.llm.arrow import bound_batches
from collectra.llm.stored import stored
from collectra.session import checkpointed

# White space that is not already a single space.
SPACE_RUN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

MIN_CHUNK = 512
MAX_CHUNK = 16384
CUT_BITS = 11  # a cut about every 2 KB beyond the minimum
WINDOW_STEPS = 5  # the rolling hash sees the last 2 ** 5 bytes
DIGEST_BYTES = 16

# A fixed random number for each byte value.
BYTE_HASH = np.random.default_rng(20240229).integers(0, 1 << 32, size=256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end; no chunk for no bytes."""
    if len(data) <= MIN_CHUNK:
        return [len(data)] if data else []
    rolling = BYTE_HASH[np.frombuffer(data, dtype=np.uint8)]
    for step in range(WINDOW_STEPS):
        width = 1 << step
        longer = rolling.copy()
        longer[width:] += rolling[:-width] << np.uint32(width)
        rolling = longer
    ends, start = [], 0
    for cut in (np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist() + [len(data)]:
        while cut - start > MAX_CHUNK:
            start += MAX_CHUNK
            ends.append(start)
        if cut - start >= MIN_CHUNK or cut == len(data) > start:
            ends.append(cut)
            start = cut
    return ends


def chunks_of(data: bytes, digest_bytes: int) -> list[tuple[bytes, bytes]]:
    """Digest and bytes of each chunk, in order."""
    ends = chunk_ends(data)
    return [(xxhash.xxh3_128_digest(data[a:b])[:digest_bytes], data[a:b]) for a, b in zip([0, *ends], ends)]


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def _chunk_rows(texts: DataFrame, digest_bytes: int) -> DataFrame:
    """``id``, ``position``, ``digest``, ``content`` for every chunk of ``texts`` (``id``, ``data``)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, position, digest, content) for key, data in zip(batch["id"], batch["data"])
                    for position, (digest, content) in enumerate(chunks_of(data, digest_bytes))]
            yield pd.DataFrame(rows, columns=["id", "position", "digest", "content"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(cut, f"id {kind}, position int, digest binary, content binary")


def _collisions(chunks: DataFrame) -> DataFrame:
    """``id`` and ``variants`` for documents that hold a digest standing for several byte strings.

    ``variants`` lists position and number of the byte string for each such
    chunk. With full digests there are practically none, and the second pass
    over the chunks is left out.
    """
    contents = chunks.select("digest", "content").distinct()
    shared = checkpointed(contents.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"))
    if shared.isEmpty():
        return chunks.sparkSession.createDataFrame([], chunks.select("id").schema.add("variants", "string"))
    numbered = contents.join(shared, "digest", "left_semi").withColumn(
        "variant", F.row_number().over(Window.partitionBy("digest").orderBy("content")))
    return chunks.join(numbered, ["digest", "content"]).groupBy("id").agg(
        F.to_json(F.array_sort(F.collect_set(F.struct("position", "variant")))).alias("variants"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after each run of white space
    has become one space; a null text counts as empty. The row with the
    smallest id of a group stays. Rows that repeat an id are counted each,
    and share one result when their texts are equal. Rows without an id stay
    only if none of their group has one; their ``keep_id`` is then null.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    as_bytes = texts.select("id", F.col("text").cast("binary").alias("data"))

    @F.pandas_udf("binary")
    def recipe(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([b"".join(digest for digest, _ in chunks_of(data, digest_bytes)) for data in batch], dtype=object)

    recipes = checkpointed(as_bytes.select("id", recipe("data").alias("recipe"), F.sha2("data", 256).alias("text_sha256")))
    collisions = _collisions(_chunk_rows(as_bytes, digest_bytes))
    identified = recipes.join(collisions, "id", "left").withColumn("variants", F.coalesce("variants", F.lit("")))
    # A text can have a large share of all rows, such as the empty one.
    groups = stored(identified.groupBy("recipe", "variants").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")), "exact-duplicates")
    return identified.join(groups, ["recipe", "variants"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

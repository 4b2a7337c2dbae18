"""Near-duplicate documents by SimHash fingerprints, linked with the pigeonring filter.

A fingerprint has 64 bits; each is set where more than half of the text's
word shingles have it set in their hash. Two fingerprints link when at most
``max_distance`` bits differ.

Put ``m = max_distance + 1`` segments of a fingerprint on a ring. If two
fingerprints differ in at most ``max_distance`` bits, then from some segment
on every chain of 1, 2, ... m consecutive segments differs in no more than
its proportional share of that distance. The first segment of such a chain
is equal and the second differs in at most one bit, so two of its three
parts are equal too: these bits are the join key. The budgets of the longer
chains then discard candidates before the whole distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collectra.llm.arrow import bound_batches
from collectra.llm.components import connected_components
from collectra.llm.stored import stored
from collectra.session import checkpointed

BITS = 64
HASH_SEED = 42


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a text; 0 for one without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        start = np.concatenate([[0], end[:-1] + 1])
        hash_of = xxhash.xxh64_intdigest
        hashes = [hash_of(joined[a:b], HASH_SEED)
                  for a, b in zip(start[:len(words) - shingle_words + 1].tolist(), end[shingle_words - 1:].tolist())]
    packed = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    set_in = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(packed), 1 << 16):
        set_in += np.unpackbits(packed[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (signed long) per row."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(text, shingle_words) for text in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint"))


def _masks(max_distance: int) -> tuple[list[int], list[list[int]]]:
    """Bit masks of the ring's segments, and of the three parts of each."""
    cuts = np.linspace(0, BITS, max_distance + 2).astype(int).tolist()

    def mask(first: int, last: int) -> int:
        bits = ((1 << (last - first)) - 1) << first
        return bits - (1 << BITS) if bits >= 1 << (BITS - 1) else bits

    segments = [mask(a, b) for a, b in zip(cuts, cuts[1:])]
    parts = [[mask(x, y) for x, y in zip(inner, inner[1:])]
             for a, b in zip(cuts, cuts[1:]) for inner in [np.linspace(a, b, 4).astype(int).tolist()]]
    return segments, parts


def near_pairs(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the fingerprints in ``distinct`` that differ in at most ``max_distance`` bits."""
    segments, parts = _masks(max_distance)
    m = len(segments)
    keys = [(slot, segments[slot] | parts[(slot + 1) % m][x] | parts[(slot + 1) % m][y])
            for slot in range(m) for x, y in ((0, 1), (0, 2), (1, 2))] if m > 1 else [(0, -1)]
    keyed = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(n).alias("way"), F.lit(slot).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for n, (slot, mask) in enumerate(keys)])).alias("key")).select("fingerprint", "key.*")
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))

    def chain_fits(slot: int) -> Column:
        fits, chain = F.lit(True), 0
        for length in range(1, m + 1):
            chain |= segments[(slot + length - 1) % m]
            fits = fits & (F.bit_count(differing.bitwiseAND(F.lit(chain))) <= length * max_distance // m)
        return fits & (F.bit_count(differing) <= max_distance)

    from_slot = F.lit(False)
    for slot in range(m):
        from_slot = from_slot | ((F.col("l.slot") == slot) & chain_fits(slot))
    met = (F.col("l.way") == F.col("r.way")) & (F.col("l.bits") == F.col("r.bits")) & (
        F.col("l.fingerprint") < F.col("r.fingerprint"))
    return keyed.alias("l").join(keyed.alias("r"), met & from_slot).select(
        F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    max_distance: int = 3) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (signed long) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included; it is null only if no reachable row has an id. A text of fewer
    words than a shingle is one shingle. Null, empty and blank texts have
    fingerprint 0 and link like any others. Rows are linked by their texts
    alone: those that repeat an id with another text have their own group.

    Equal fingerprints are reduced to one node first, so thousands of copies
    cost one candidate each and no group is compared pair by pair.
    """
    bound_batches(docs.sparkSession)
    marked = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = checkpointed(marked.groupBy("fingerprint").agg(F.min("id").alias("id")))
    groups = connected_components(near_pairs(nodes, max_distance))
    grouped = nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component"))
    first = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    # A fingerprint can have a large share of all rows, such as that of empty texts.
    homes = stored(grouped.join(first, "component").select("fingerprint", "component_id"), "near-duplicates")
    return marked.join(homes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")

"""Mixing sources to target weights by capped water-filling.

The corpus total is shared by weight. A source that would be repeated more
than ``max_epochs`` times is held at that, and what it cannot take is shared
by weight among the others, until no source is above its cap. A source is
then taken in whole repetitions plus a seeded sample for the remainder, in
which a few documents are added or left out to come closer to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collectra.operators.planning import number_within
from collectra.llm.stored import stored
from collectra.session import checkpointed

# A word, by which texts are measured.
WORD = r"[^\x20\x09-\x0D]+"
# Parts of the seeded order of a source's documents in which sizes are summed.
SLICES = 4096
# Documents of a source that are added or left out one by one to come closer to its target.
SWAPS = 3


def water_filling(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (``source``, ``weight``, ``source_size``) with ``target``, the size each contributes.

    Each round holds the sources whose share exceeds their cap; only sums
    reach the driver, whatever the number of sources. Ends after as many
    rounds as there are sources at most, usually two or three.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    state = checkpointed(sources.withColumn("held", F.lit(False)))
    while True:
        free = F.when(~F.col("held"), F.col("weight"))
        total, held, weight = state.agg(
            F.sum("source_size"), F.sum(F.when(F.col("held"), cap)), F.sum(free)).first()
        level = ((total or 0) - (held or 0.0)) / weight if weight else 0.0
        share = F.col("weight") * F.lit(float(level))
        above = ~F.col("held") & (share > cap)
        if not state.where(above).limit(1).count():
            return state.withColumn("target", F.when(F.col("held"), cap).otherwise(share)).drop("held")
        state = checkpointed(state.withColumn("held", F.col("held") | above))


def _place(id_col: str, text_col: str, seed: int) -> Column:
    """Where a document stands in the seeded order, from 0 to ``SLICES``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 40)) / F.lit(float((1 << 40) // SLICES))


def plan_sources(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often to take each source's documents.

    ``weights`` has one ``weight`` above 0 per ``source`` (null is a source);
    sources without one take no part. Returns ``source``, ``source_size``,
    ``target``, ``whole`` (repetitions of every document), ``upto`` (how far
    in the seeded order documents are taken once more) and ``swapped`` (the
    places of documents that are treated the other way).

    The documents of a source are never gathered: sizes are summed per slice
    of the seeded order, and the slice in which the target is reached is
    taken in part. The document whose size is nearest to what is then still
    missing, or too much, is swapped if that helps, up to ``SWAPS`` times.
    The plan is stored, so that Spark knows its size when it joins it.
    """
    sized = checkpointed(docs.select(
        F.col(source_col).alias("source"), _place(id_col, text_col, seed).alias("place"), size_of(text_col).alias("size")))
    slices = checkpointed(sized.withColumn("slice", F.col("place").cast("int")).groupBy("source", "slice").agg(F.sum("size").alias("size"), F.count(F.when(F.col("size") > 0, 1)).alias("texts")))
    sizes = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.join(weights.select(F.col("source").alias("of"), "weight"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = water_filling(weighted, max_epochs).withColumn(
        "whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
    reached = F.sum("size").over(Window.partitionBy("source").orderBy("slice"))
    before = slices.withColumn("before", reached - F.col("size")).withColumnRenamed("source", "of")
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    part = F.least(F.lit(1.0), (wanted - F.col("before")) / F.col("size"))
    part = F.when(F.col("texts") == 1, F.round(part)).otherwise(part)
    upto = F.max(F.when((F.col("size") > 0) & (part > 0), F.col("slice") + part))
    plan = stored(targets.join(before, F.col("source").eqNullSafe(F.col("of"))).groupBy(
        "source", "source_size", "target", "whole").agg(F.coalesce(upto, F.lit(0.0)).alias("upto")), "source-mix")
    plan = plan.withColumn("swapped", F.array().cast("array<double>"))
    for _ in range(SWAPS):
        plan = _swap_one(plan, sized)
    return plan


def _taken(place: Column) -> Column:
    """Whether a document is taken once more than its whole source, by the plan in the same row."""
    return (place < F.col("__upto")) != F.array_contains("__swapped", place)


def _swap_one(plan: DataFrame, sized: DataFrame) -> DataFrame:
    """``plan`` with one more document swapped in each source that comes closer to its target so."""
    each = plan.select(F.col("source").alias("of"), F.col("upto").alias("__upto"), F.col("swapped").alias("__swapped"),
                       (F.col("target") - F.col("whole") * F.col("source_size")).alias("wanted"))
    placed = sized.where("size > 0").join(each, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "place", "wanted", "size", _taken(F.col("place")).alias("taken"))
    missing = stored(placed.groupBy(F.col("of").alias("short")).agg(
        (F.first("wanted") - F.coalesce(F.sum(F.when(F.col("taken"), F.col("size"))), F.lit(0))).alias("missing")), "source-mix")
    # What the target would still lack if the document were swapped.
    left = F.abs(F.col("missing") - F.when(F.col("taken"), -F.col("size")).otherwise(F.col("size")))
    swaps = placed.join(missing, F.col("of").eqNullSafe(F.col("short"))).where(left < F.abs("missing")).groupBy("of").agg(
        F.min_by("place", F.struct(left, "place")).alias("swap"))
    return stored(plan.join(swaps, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "swapped", F.when(F.col("swap").isNull(), F.col("swapped"))
        .when(F.array_contains("swapped", F.col("swap")), F.array_remove("swapped", F.col("swap")))
        .otherwise(F.array_append("swapped", F.col("swap")))
    ).drop("of", "swap"), "source-mix")


def size_of(text_col: str) -> Column:
    """Words in a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def repetitions(docs: DataFrame, plan: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", prefix: str = "mix_") -> DataFrame:
    """``docs`` with ``mix_target``, ``mix_source_size`` and ``mix_repetitions`` (0: the document is left out).

    Give the seed of the plan. The same seed and rows always give the same
    mix, in any order; rows that repeat both id and text are taken alike.
    Where ``docs`` has columns of the added names, give another ``prefix``.
    """
    each = plan.select(F.col("source").alias("__source"), F.col("source_size").alias(prefix + "source_size"),
                       F.col("target").alias(prefix + "target"), F.col("whole").alias("__whole"),
                       F.col("upto").alias("__upto"), F.col("swapped").alias("__swapped"))
    place = _place(id_col, text_col, seed)
    return docs.join(each, docs[source_col].eqNullSafe(each["__source"]), "left").withColumn(
        prefix + "repetitions", F.coalesce(F.col("__whole") + _taken(place).cast("int"), F.lit(0))).drop("__source", "__whole", "__upto", "__swapped")


def cyclic_weights(docs: DataFrame, cycle: int = 3, source_col: str = "source") -> DataFrame:
    """``source`` and ``weight`` 1, 2, ... ``cycle``, 1, ... in code-point order of the sources, null last."""
    sources = docs.select(F.col(source_col).alias("source"), F.lit(0).alias("all")).distinct()
    order = [F.col("source").isNull(), F.col("source")]
    return number_within(sources, "all", order, "place").select(
        "source", (F.pmod(F.col("place") - 1, F.lit(cycle)) + 1).alias("weight"))

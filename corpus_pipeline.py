"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps
with all their columns; the last returns their token ids. Every stage works
on all that its predecessor kept. The stages that drop copies decide for each
row: documents that share an id, or have none, are told apart by their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collectra.llm import byte_bpe, chunk_dedup, language_id, simhash_dedup, source_mix
from collectra.llm.jobs import rank_file
from collectra.session import run_folder

# Texts stay when one language holds at least this share of them, weighed by how sure it is.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language stands out."""
    model = language_id.train(docs)
    found = docs.withColumn("__language", language_id.language_of(docs, model))
    known = (F.col("__language.lang_pred") != language_id.UNDETERMINED) & (F.col("__language.score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


# What identifies a row among its copies: the smallest id stays, rows without one come last.
ROW = "struct(doc_id is null as unnamed, doc_id, xxhash64(text) as text)"


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``__row`` is in ``kept``, and one of those that repeat both id and text."""
    repeated = not kept.groupBy("__row").count().where("count > 1").isEmpty()
    left = docs.withColumn("__row", F.expr(ROW)).join(kept, "__row", "left_semi")
    return (left.dropDuplicates(["__row"]) if repeated else left).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    groups = chunk_dedup.exact_duplicates(docs.select(F.expr(ROW).alias("__row"), "text"), id_col="__row")
    return _only(docs, groups.where("kept").select("__row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = simhash_dedup.near_duplicates(docs.select(F.expr(ROW).alias("__row"), "text"), id_col="__row", shingle_words=3, max_distance=3)
    return _only(docs, groups.where("__row = component_id").select("__row"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight; a document taken several times is as many rows."""
    plan = source_mix.plan_sources(docs, source_mix.cyclic_weights(docs))
    mixed = source_mix.repetitions(docs, plan, prefix="__mix_").where("__mix_repetitions > 0")
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__mix_repetitions")))).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode(docs, rank_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

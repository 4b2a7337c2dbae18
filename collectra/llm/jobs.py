"""Jobs over the text tables of a folder: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collectra.llm import (
    byte_bpe,
    chunk_dedup,
    language_id,
    license_scan,
    quality_rules,
    secret_scan,
    simhash_dedup,
    source_mix,
    toxicity,
    url_trust,
    vector_codes,
    vector_topk,
)
from collectra.llm.stored import stored
from collectra.llm.url_trust import UrlRule


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(id_col: str, folds: int):
    """A fixed fold of each row, by checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def rank_file(folder: str | None = None) -> str:
    """The vocabulary's rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return chunk_dedup.exact_duplicates(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a known one."""
    docs = _table(spark, root, "documents")
    held_out = _fold("doc_id", 3) == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix takes of each document when sources weigh 1, 2, 3, 1, ... in order of name."""
    docs = _table(spark, root, "documents")
    plan = source_mix.plan_sources(docs, source_mix.cyclic_weights(docs))
    sized = docs.select("doc_id", "source", "text", source_mix.size_of("text").alias("size"))
    return source_mix.repetitions(sized, plan).select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("size") * F.col("mix_repetitions")).alias("taken"), F.col("mix_repetitions").alias("repetitions"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode its ids again, and return digests of both."""
    ranks = rank_file()
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, root, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles are linked by at most three bits."""
    groups = simhash_dedup.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


# The curated rules for crawled pages.
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page is allowed, by the curated rules and by its host's standing in the link graph."""
    return url_trust.judge(_table(spark, root, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    spans = secret_scan.scan(_table(spark, root, "documents"))

    def listed(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.PATTERN_KINDS))
    counts = [F.size(F.expr(f"filter(secrets, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}")
              for kind in secret_scan.PATTERN_KINDS]
    return spans.withColumn("by_pattern", by_pattern).select(
        "doc_id", *counts, F.sha2(listed("by_pattern"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = _fold("doc_id", 4) == 2
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents."""
    return license_scan.find_notices(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by the inner product of quantised components."""
    vectors = _table(spark, root, "embeddings").select("vec_id", vector_topk.quantised(F.col("embedding")).alias("embedding"))
    return vector_topk.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = _fold("doc_id", 3) == 1
    model = quality_rules.train(docs, labels.where(~held_out))
    return quality_rules.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """A 16-byte code for every vector, with its error and that of all vectors of the same label."""
    vectors = _table(spark, root, "embeddings").select(
        "vec_id", "label", vector_topk.quantised(F.col("embedding")).alias("embedding"))
    books = vector_codes.train(vectors, parts=16, entries=64, rounds=2)
    coded = vector_codes.encode(vectors, books, keep=("label",))
    of_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

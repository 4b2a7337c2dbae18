import os
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from collectra.llm import byte_bpe, source_mix
from texts import ODD, documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = ["a", "Zb", " ", "  ", "\n", "'s", "'re", "é", "²", "7", "\x1c", "\x85", "漢", "_", "!", "\t", "😀"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=40).map("".join))
def test_blocks_encode_like_the_whole(text):
    encoding = byte_bpe._encoding(Path(RANKS).read_bytes())
    assert byte_bpe.encode_text(encoding, text, size=3) == np.array(encoding.encode_ordinary(text), dtype="<u4").tobytes()


def test_round_trip_of_odd_texts(spark):
    texts = ODD + [" " * 1_000_000 + "x", "ab" * 300_000]
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), RANKS), RANKS).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {n: t or "" for n, t in enumerate(texts)}
    assert all(r.n_tokens * 4 == len(r.token_ids) for r in rows)


def test_mix_meets_capped_targets(spark):
    texts = ["one two three"] * 40 + ["four five"] * 300 + ["six"] * 500 + [None, ""]
    sources = ["a"] * 40 + ["b"] * 300 + [None] * 500 + ["empty", "empty"]
    docs = documents(spark, texts, sources=sources)
    plan = source_mix.plan_sources(docs, source_mix.cyclic_weights(docs))
    # Sizes 120, 600, 0 and 500 with weights 1, 2, 3 and 1: the empty source is held at 0, the others share by weight.
    targets = {r.source: r.target for r in plan.collect()}
    rest = 1220 - 305
    assert abs(targets["a"] - 305) < 1e-6 and abs(targets["b"] - rest * 2 / 3) < 1e-6 and targets["empty"] == 0
    mixed = source_mix.repetitions(docs, plan)
    again = source_mix.repetitions(docs.repartition(5), plan)
    assert sorted(mixed.select("doc_id", "mix_repetitions").collect()) == sorted(again.select("doc_id", "mix_repetitions").collect())
    taken = mixed.withColumn("n", source_mix.size_of("text") * mixed.mix_repetitions).groupBy("source").sum("n").collect()
    assert all(abs(r[1] - targets[r.source]) <= 3 for r in taken)
    assert mixed.where("mix_repetitions > 3").count() == 0


def test_water_filling_holds_small_sources(spark):
    sources = spark.createDataFrame([("a", 1, 10), ("b", 1, 100), ("c", 2, 200), ("d", 1, 0)], "source string, weight int, source_size long")
    found = {r.source: r.target for r in source_mix.water_filling(sources, 3.0).collect()}
    assert found["a"] == 30 and found["d"] == 0 and abs(found["b"] - 280 / 3) < 1e-9 and abs(found["c"] - 560 / 3) < 1e-9


def test_empty_tables(spark):
    none = documents(spark, [])
    assert byte_bpe.encode(none, RANKS).count() == 0
    plan = source_mix.plan_sources(none, source_mix.cyclic_weights(none))
    assert source_mix.repetitions(none, plan).count() == 0


def test_small_sources_come_near_their_target(spark):
    """Eighty documents of very different sizes for each source, some without an id."""
    random = np.random.default_rng(8)
    sizes = (10 ** random.uniform(0, 3.5, 320)).astype(int)
    texts = [("w " * size)[:-1] + f" {n}" for n, size in enumerate(sizes)]
    docs = documents(spark, texts, sources=["abcd"[n % 4] for n in range(320)]).selectExpr(
        "if(doc_id % 8 < 4, doc_id, null) doc_id", "text", "source", "1 mix_target")
    plan = source_mix.plan_sources(docs, source_mix.cyclic_weights(docs))
    mixed = source_mix.repetitions(docs, plan, prefix="of_").selectExpr("source", "of_target", "of_repetitions * size(split(text, ' ')) n")
    for row in mixed.groupBy("source", "of_target").sum("n").collect():
        assert abs(row[2] - row[1]) <= 0.02 * row[1]

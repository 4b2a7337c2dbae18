import re
from collections import defaultdict

import corpus_pipeline
import pytest
import xxhash

from collectra.llm import chunk_dedup, simhash_dedup
from collectra.llm.components import connected_components
from pyspark.sql import functions as F
from texts import ODD, PROSE, documents

LONG = " ".join(f"{word}{n}" for n in range(400) for word in PROSE["en"].split())


@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_exact_duplicates_equal_brute_force(spark, digest_bytes):
    """One-byte digests collide, and must still not join different texts."""
    texts = ODD + [LONG, LONG.replace(" ", "\n \t"), LONG[:-1], LONG + " ", "A b", "A\t b", "a b", None, *(f"{LONG} {n}" for n in range(20))]
    groups = defaultdict(list)
    for n, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(n)
    expected = {n: (ids[0], len(ids), n == ids[0]) for ids in groups.values() for n in ids}
    found = chunk_dedup.exact_duplicates(documents(spark, texts), digest_bytes=digest_bytes).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected


def test_chunks_join_to_the_text_and_move_with_it():
    data = LONG.encode()
    ends = chunk_dedup.chunk_ends(data)
    assert ends[-1] == len(data) and len(ends) > 5 and ends == sorted(set(ends))
    moved = chunk_dedup.chunks_of(b"a new beginning " * 100 + data, 16)
    assert len({d for d, _ in moved} & {d for d, _ in chunk_dedup.chunks_of(data, 16)}) >= len(ends) - 3


def plain_fingerprint(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_equal_brute_force(spark):
    texts = ODD + [LONG + f" tail{n}" for n in range(40)] + [PROSE["en"] + f" {n}" for n in range(60)] + [LONG] * 3
    prints = [plain_fingerprint(t, 3) for t in texts]
    home = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            least = min(home[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed, home[a] = changed or least < home[a], min(home[a], least)
    found = simhash_dedup.near_duplicates(documents(spark, texts), shingle_words=3).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {
        n: (prints[n], home[n]) for n in range(len(texts))}


def test_components_of_a_long_chain_and_no_edges(spark):
    chain = spark.createDataFrame([(n, n + 1) for n in range(100)] + [(200, 201), (201, 201)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {n: 0 for n in range(101)} | {200: 200, 201: 200}
    assert connected_components(chain.where("a < 0")).count() == 0


def test_empty_tables(spark):
    none = documents(spark, [])
    assert chunk_dedup.exact_duplicates(none).count() == 0
    assert simhash_dedup.near_duplicates(none).count() == 0


def test_documents_without_id_are_kept(spark):
    docs = documents(spark, [PROSE["en"], PROSE["en"], PROSE["de"], PROSE["fr"]]).withColumn("doc_id", F.expr("if(doc_id < 2, doc_id, null)"))
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = [(r.doc_id, r.text) for r in stage(spark, docs, "").collect()]
        assert sorted(kept, key=str) == sorted([(0, PROSE["en"]), (None, PROSE["de"]), (None, PROSE["fr"])], key=str)


def test_rows_that_repeat_an_id_are_told_apart(spark):
    """Two rows have id 5: a near copy of row 3 and another text."""
    other = " ".join([PROSE["de"]] * 9)
    rows = [(3, LONG), (5, LONG + " end"), (5, other), (8, other), (8, other), (None, "alone"), (None, LONG)]
    docs = spark.createDataFrame([(n, t, "x") for n, t in rows], "doc_id long, text string, component_id string")
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash_dedup.near_duplicates(docs, shingle_words=3).collect()}
    assert set(found.values()) == {3, 5, None}
    exact = [(r.doc_id, r.text) for r in corpus_pipeline.drop_exact_copies(spark, docs, "").collect()]
    assert sorted(exact, key=str) == sorted([(3, LONG), (5, LONG + " end"), (5, other), (None, "alone")], key=str)
    near = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(near, key=str) == sorted([(3, LONG), (5, other), (None, "alone")], key=str)

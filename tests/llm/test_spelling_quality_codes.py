import re
from collections import Counter

import numpy as np
import pytest

from collectra.llm import quality_rules, spelling, vector_codes
from texts import ODD, PROSE, documents


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected_forms(counts, ratio):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


@pytest.mark.parametrize("small_cells", [False, True])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, small_cells):
    """Made-up words of few letters, so that many are near and many have equal letter counts."""
    if small_cells:
        monkeypatch.setattr(spelling, "CELL_WORDS", 40)
        monkeypatch.setattr(spelling, "SAMPLE_WORDS", 300)
        monkeypatch.setattr(spelling, "LEAF_WORDS", 3)
        monkeypatch.setattr(spelling, "BLOCK", 50)
    random = np.random.default_rng(4)
    counts = {"".join(random.choice(list("abcé漢"), size)): int(10 ** random.uniform(0, 4)) for size in random.integers(1, 8, 500)}
    counts |= {"x" * 3000: 5, "x" * 2999 + "y": 70, "x" * 3001: 900, "ab" * 200: 3}
    rows = spark.createDataFrame([*counts.items(), (None, 4)], "word string, n long")
    found = spelling.spelling_variants(rows, ratio=3).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(found) == len(counts) and {tuple(r) for r in found} == expected_forms(counts, 3)


def test_word_counts(spark):
    texts = [*ODD, "Müller-Straße STRASSEN strassen", "strassen, nachbarÄ nachbarä"]
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = {r.word: r.n for r in spelling.word_counts(documents(spark, texts), min_letters=4, min_count=1).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 4}
    assert spelling.spelling_variants(spelling.word_counts(documents(spark, []))).count() == 0


def plain_codes(vectors, parts, entries, rounds):
    cut = np.array(vectors).reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def assign():
        distance = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        entry, _ = assign()
        for part, k in np.ndindex(parts, books.shape[1]):
            members = cut[entry[:, part] == k, part]
            if len(members):
                books[part, k] = members.sum(axis=0) // len(members)
    return books, *assign()


@pytest.mark.parametrize("length,size", [(12, 300), (4, 20), (20, 2**18)])
def test_vector_codes_equal_brute_force(spark, length, size):
    random = np.random.default_rng(length)
    vectors = random.integers(-size, size, (200, length))
    vectors[50:60] = vectors[:10]
    rows = [(n, v.tolist(), "x", 1) for n, v in enumerate(vectors)]
    odd = [(500, None, "x", 1), (501, [None] * length, "x", 1), (502, [1], "x", 1), (None, vectors[0].tolist(), "x", 1), rows[3]]
    table = spark.createDataFrame(rows + odd[:4], "vec_id long, embedding array<long>, code string, error int").repartition(5)
    books, entry, error = plain_codes(vectors, 4, 16, 2)
    learned = vector_codes.train(table, parts=4, entries=16, rounds=2)
    assert (learned == books).all()
    found = {r.vec_id: (r.code, r.error) for r in vector_codes.encode(table, learned).collect()}
    assert found == {n: (bytes(entry[n].tolist()).hex(), int(error[n])) for n in range(200)}
    twice = vector_codes.encode(spark.createDataFrame([rows[3], odd[4]], table.schema), learned, keep=("embedding",))
    assert [r.code for r in twice.collect()] == [found[3][0]] * 2
    none = table.where("vec_id < 0")
    assert vector_codes.encode(none, vector_codes.train(none)).count() == 0


def test_nearest_entry_beyond_64_bits():
    random = np.random.default_rng(1)
    parts, entries = random.integers(-2**40, 2**40, (30, 3)), random.integers(-2**40, 2**40, (9, 3))
    entries[5] = entries[2]
    number, distance = vector_codes.nearest_entries(parts, entries)
    whole = ((parts[:, None].astype(object) - entries[None].astype(object)) ** 2).sum(axis=2).tolist()
    assert number.tolist() == [d.index(min(d)) for d in whole] and list(distance) == [min(d) for d in whole]


def test_quality_rules_find_junk(spark):
    """Made-up texts: every third is shouted, or made of menu items."""
    random = np.random.default_rng(6)
    words = " ".join(PROSE.values()).split()
    texts, labels = [], []
    for n in range(900):
        text = " ".join(random.choice(words, 30)) + "."
        texts.append((text.upper() if n % 2 else text.replace(" ", " | ")) if n % 3 == 0 else text)
        labels.append((n, int(n % 3 > 0), "x"))
    docs = documents(spark, texts)
    known = spark.createDataFrame(labels, "doc_id long, quality int, text string")
    model = quality_rules.train(docs, known.where("doc_id < 600"))
    assert 0 < len(model.rules) < 60
    found = {r.doc_id: r.score for r in quality_rules.score(docs, model).collect()}
    assert all((found[n] >= 0.5) == bool(label) for n, label, _ in labels[600:])
    odd = quality_rules.score(documents(spark, ODD + ODD), model).collect()
    assert len(odd) == 2 * len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_rules_compile_to_what_they_say(spark):
    docs = documents(spark, ["ABC def", "abc", None])
    bounds = (quality_rules.Bound("capitals", True, 0.1), quality_rules.Bound("characters", False, 7.0))
    scores = {r.doc_id: r.score for r in quality_rules.score(docs, quality_rules.RuleModel(-1.0, ((3.0, bounds),))).collect()}
    assert abs(scores[0] - 1 / (1 + np.exp(-2))) < 1e-12 and abs(scores[1] - 1 / (1 + np.exp(1))) < 1e-12 and scores[1] == scores[2]


def test_nothing_to_learn_quality_from(spark):
    labels = spark.createDataFrame([(0, 1), (1, None), (7, 0)], "doc_id long, quality int")
    docs = documents(spark, ["abc", "def"])
    assert all(r.score > 0.9 for r in quality_rules.score(docs, quality_rules.train(docs, labels)).collect())
    none = quality_rules.train(docs, labels.where("doc_id > 9"))
    assert [r.score for r in quality_rules.score(docs, none).collect()] == [0.5, 0.5]
    assert quality_rules.score(documents(spark, []), none).count() == 0

import itertools

import numpy as np

from collectra.llm import language_id, toxicity
from texts import ODD, PROSE, documents


def test_language_of_odd_and_mixed_texts(spark):
    langs = [lang for lang in PROSE for _ in range(5)] + [None]
    model = language_id.train(documents(spark, [PROSE[x] if x else "?" for x in langs], langs=langs))
    mixed = " ".join([PROSE["en"]] * 3) + " " + " ".join([PROSE["de"]] * 2)
    found = {r.doc_id: r for r in language_id.identify(documents(spark, ODD + [mixed, PROSE["fr"]]), model).collect()}
    assert [found[n].lang_pred for n in (0, 1, 2, 3, 8)] == ["und"] * 5 and found[0].score == 0
    assert found[len(ODD)].lang_pred == "en"
    assert [s.lang for s in found[len(ODD)].spans] == ["en", "de"]
    assert found[len(ODD) + 1].lang_pred == "fr" and all(0 <= r.score <= 1 for r in found.values())
    assert all(r.lang_pred in PROSE for n, r in found.items() if n in (4, 5, 6, 7))


def test_viterbi_equals_the_best_of_all_paths():
    random = np.random.default_rng(1)
    for _ in range(200):
        scores, penalty = random.normal(size=(3, random.integers(1, 7))) * 2, random.uniform(0.2, 4)
        def value(path):
            return scores[path, range(len(path))].sum() - penalty * (np.diff(path) != 0).sum()
        best = max(value(np.array(p)) for p in itertools.product(range(3), repeat=scores.shape[1]))
        assert abs(value(language_id.viterbi(scores, penalty)) - best) < 1e-9


def test_nothing_to_learn_from(spark):
    none = documents(spark, [])
    model = language_id.train(none)
    assert [r.lang_pred for r in language_id.identify(documents(spark, ["some text"]), model).collect()] == ["und"]
    assert language_id.identify(none, model).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = toxicity.score(documents(spark, ODD), toxicity.train(none, labels)).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)


def test_misspelt_insults_score_higher():
    """Made-up texts: the insults of the second half never occur in training as they are spelt there."""
    random = np.random.default_rng(3)
    words = [w for text in PROSE.values() for w in text.split()]
    clean = [" ".join(random.choice(words, 40)) for _ in range(1200)]
    rude = [" ".join([*random.choice(words, 38), str(random.choice(["worthless", "disgusting"]))]) for _ in range(1000)]
    model = toxicity.fit(clean[:1000] + rude, np.array([0] * 1000 + [1] * 1000), 0.5)
    unseen = [toxicity.score_text(text + " worthlesss disgustingg", model) for text in clean[1000:]]
    plain = [toxicity.score_text(text, model) for text in clean[1000:]]
    assert np.mean(np.array(unseen) > 0.5) > 0.95 and np.mean(np.array(plain) < 0.5) > 0.95

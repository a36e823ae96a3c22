"""The byte network's derivatives, and its languages on unseen made-up texts."""

from __future__ import annotations

import random

import numpy as np

from starsight.llm import language_id
from starsight.llm.tables import stored


def test_backpropagation_gives_the_slopes_of_the_loss():
    network = language_id.Network.new(["a", "b", "c"], width=5)
    for name in ("read", "keep", "tell", "bias"):
        setattr(network, name, getattr(network, name).astype(float))
    pick = np.random.default_rng(1)
    rows, wanted = pick.integers(60, 70, (7, 11)).astype(np.uint8), pick.integers(0, 3, 7)
    rows[3, 8:] = 0
    _, slopes = network.slopes(rows, wanted)
    for weights, slope in zip(network.weights(), slopes, strict=True):
        for _ in range(8):
            at = tuple(int(pick.integers(0, n)) for n in weights.shape)
            at = (*at[:2], int(pick.integers(60, 70))) if weights is network.read else at
            old, losses = weights[at], []
            for step in (1e-2, -1e-2):
                weights[at] = old + step
                losses.append(network.slopes(rows, wanted)[0])
            weights[at] = old
            assert np.isclose((losses[0] - losses[1]) / 2e-2, slope[at], atol=1e-4)


def made_up_text(pick: random.Random, language: str) -> str:
    """Words of invented syllables that differ by language."""
    syllables = {"xa": ["ka", "lo", "mi", "pé"], "xb": ["str", "ung", "cho", "ver"], "xc": ["ka", "ung", "ñez", "la"]}[language]
    return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(pick.randint(3, 90)))


def test_languages_of_unseen_texts(spark):
    pick = random.Random(6)
    rows = [(i, made_up_text(pick, lang), lang, "x") for i, lang in enumerate(pick.choices(["xa", "xb", "xc"], [6, 2, 1], k=500))]
    odd = [(500, None, "xa"), (501, "", "xa"), (502, "12 345 ½ --- \0", "xb"), (503, made_up_text(pick, "xb"), None), (504, made_up_text(pick, "xa") * 900, None), (504, "kalomi", None)]
    docs = stored(spark.createDataFrame([*rows, *((*r, "y") for r in odd)], "doc_id long, text string, lang string, score string").repartition(3), "docs")
    network = language_id.fit(docs.where("doc_id < 400 or doc_id >= 500"), steps=150)
    assert network.languages == ["xa", "xb", "xc"]
    found = language_id.identify(docs, network).collect()
    assert len(found) == 506 and all(0 <= r["score"] <= 1 for r in found)
    got = {r["doc_id"]: r["lang_pred"] for r in found}
    assert np.mean([got[i] == lang for i, _, lang, _ in rows[400:]]) > 0.95
    assert [got[i] for i in (500, 501, 502, 503, 504)] == ["und", "und", "und", "xb", "xa"]


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.fit(docs) is None
    assert [tuple(r) for r in language_id.identify(docs, None).collect()] == [(1, "und", 0.0)]
    assert language_id.identify(docs.limit(0), None).count() == 0
    one = language_id.train([(b"only one language", "xa")])
    assert one.pooled([b"anything"]).tolist() == [[1.0]]

"""Tokenising, packing and the learnt models, on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsight.llm import bpe, packing, site_quality, toxicity
from starsight.llm.tables import stored
from starsight.llm.url_model import UrlRule, judge_urls


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, "word_bpe_49k.json")


def test_automaton_encodes_like_the_library(tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    own = bpe.WordEncoder(open(tokenizer_file, encoding="utf-8").read())
    signs = [*map(chr, range(0x180)), *"  'sttheingander"*4, "<|endoftext|>", "Σ", "ς", "İ", "漢", "😀", "́", " "]
    pick = random.Random(5)
    texts = ["", "a" * 3000, "the" * 500, "!" * 700, *("".join(pick.choices(signs, k=pick.randint(1, 30))) for _ in range(4000))]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)
    assert own.encode(None) == b""


def test_plans_use_every_piece_once():
    pick = random.Random(3)
    for _ in range(400):
        capacity = pick.choice([5, 10, 30, 100])
        lengths = {pick.randint(1, capacity): pick.randint(1, 20) for _ in range(pick.randint(0, 12))}
        used: dict[int, int] = {}
        for bins in packing.plan(lengths, capacity):
            assert bins.count > 0 and bins.used() <= capacity
            for length, pieces in bins.content:
                used[length] = used.get(length, 0) + pieces * bins.count
        assert used == lengths


def fewest(lengths: dict[int, int], capacity: int) -> int:
    """The fewest sequences that hold all pieces, by trying every way to fill each."""

    @lru_cache(None)
    def needed(rest: tuple[int, ...]) -> int:
        if not rest:
            return 0

        def filled(at: int, room: int, left: tuple[int, ...]) -> int:
            best = 1 + needed(left + rest[at:])
            for i in range(at, len(rest)):
                if rest[i] <= room:
                    best = min(best, filled(i + 1, room - rest[i], left + rest[at:i]))
            return best

        return filled(1, capacity - rest[0], ())

    return needed(tuple(sorted((w for w, n in lengths.items() for _ in range(n)), reverse=True)))


def test_fixed_sets_keep_the_fewest_sequences_possible():
    pick = random.Random(1)
    for _ in range(300):
        capacity = pick.choice([5, 10, 20, 30])
        lengths = dict(Counter(pick.randint(1, capacity) for _ in range(pick.randint(1, 8))))
        left = dict(lengths)
        fixed = sum(b.count for b in packing._dominant(left, capacity))
        assert fixed + fewest(left, capacity) == fewest(lengths, capacity)
        used = sum(b.count for b in packing.plan(lengths, capacity))
        assert used <= sum(b.count for b in packing._best_fit(dict(lengths), capacity))
    assert len(packing.plan({5: 1, 3: 1, 2: 1}, 10)) == 1


def test_packed_documents(spark, tokenizer_file):
    rows = [(1, "the " * 25), (2, None), (3, ""), (4, "cat " * 9), (4, "cat " * 9), (5, "dog " * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = packing.pack_documents(docs, bpe.shared_definition(spark, tokenizer_file), capacity=10).collect()
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"]) for r in packed) == [
        (1, 0, 0, 10), (1, 1, 10, 10), (1, 2, 20, 6), (2, 0, 0, 1), (3, 0, 0, 1), (4, 0, 0, 10), (4, 0, 0, 10), (5, 0, 0, 5)
    ]
    for _, pieces in itertools.groupby(sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        at = 0
        for r in pieces:
            assert r["offset"] == at
            at += r["length"]
        assert at <= 10
    assert len({r["sequence_id"] for r in packed}) == 6


def test_marginals_equal_enumeration():
    pick = np.random.default_rng(0)
    weights = pick.normal(size=9)
    for _ in range(15):
        grades = pick.integers(0, 3, int(pick.integers(1, 8)))
        events = [(i, int(g)) for i, g in enumerate(grades) if g]
        total, toxic = 0.0, np.zeros(len(grades))
        for tags in itertools.product((0, 1), repeat=len(grades)):
            moves = {(0, 0): 0.0, (0, 1): weights[-3], (1, 0): weights[-2], (1, 1): weights[-1]}
            path = np.exp(sum(moves[m] for m in itertools.pairwise((0, *tags))) + sum(weights[g] for g, t in zip(grades, tags) if t))
            total, toxic = total + path, toxic + path * np.array(tags)
        found, log_total = toxicity.marginals(weights, len(grades), events)
        assert np.allclose(found, [toxic[i] / total for i, _ in events]) and np.isclose(log_total, np.log(total))


def test_loss_equals_enumeration():
    pick = np.random.default_rng(3)
    for _ in range(10):
        weights, documents, want = pick.normal(size=9), [], []
        for _ in range(4):
            grades, least = pick.integers(0, 3, int(pick.integers(1, 8))), int(pick.integers(0, 3))
            documents.append((len(grades), [(i, int(g)) for i, g in enumerate(grades) if g], least))
            moves = {(0, 0): 0.0, (0, 1): weights[-3], (1, 0): weights[-2], (1, 1): weights[-1]}
            score = lambda tags: sum(moves[m] for m in itertools.pairwise((0, *tags))) + sum(weights[g] for g, t in zip(grades, tags) if t)
            total = np.log(sum(np.exp(score(tags)) for tags in itertools.product((0, 1), repeat=len(grades))))
            want.append(total - score([int(0 < least <= g) for g in grades]))
        assert np.isclose(toxicity._loss(weights, toxicity.Sample(documents), ridge=0.0), np.mean(want))


def test_toxicity_of_unseen_documents(spark):
    # Made-up words; "gruk" and "zlob" stand for insults.
    pick = random.Random(1)
    plain = ["".join(pick.choices("aeioulmnrst", k=6)) for _ in range(300)]
    rows = []
    for i in range(400):
        text = pick.choices(plain, k=40)
        if i % 4 == 0:
            text[pick.randrange(40)] = pick.choice(["gruk", "zlob"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (400, None, 0), (401, "", 0)], "doc_id long, text string, toxic int")
    field = toxicity.fit(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, field).collect()}
    assert all((got[i]["score"] >= 0.5) == bool(toxic) for i, _, toxic in rows) and got[400]["score"] == got[401]["score"] == 0
    start, end = map(int, got[300]["spans"].split(":"))
    assert rows[300][1][start:end] in ("gruk", "zlob")
    nothing = toxicity.fit(docs, docs.where("doc_id < 0").select("doc_id", "toxic"))
    assert toxicity.score_toxicity(docs, nothing).where("score > 0").count() == 0


def test_urls(spark):
    urls = [f"https://good{i}.a.com/p/{i}" for i in range(20)] + [f"http://spam{i}.b.net/x/{i}" for i in range(20)]
    urls += ["http://WWW.B.net/x?y", "ftp://xb.net/x/", "http://b.net", "http://good77.org/p/77", "http://spam77.org/x/77", "nothing", None, "http://zq.org/"]
    pages = stored(spark.createDataFrame([(u, "r") for u in urls], "url string, rule string"), "pages")
    got = {r["url"]: r for r in judge_urls(pages, [UrlRule(True, "a.com"), UrlRule(False, "b.net", "/x/"), UrlRule(True, "www.b.net", "/x")]).collect()}
    assert len(got) == len(urls)
    assert got["http://WWW.B.net/x?y"][1:] and got["http://WWW.B.net/x?y"]["rule"] == "www.b.net/x"
    assert got["ftp://xb.net/x/"]["rule"] is None and got["http://b.net"]["rule"] is None
    assert got["http://good77.org/p/77"]["verdict"] == "allow" and got["http://spam77.org/x/77"]["verdict"] == "block"
    # More like allowed URLs than blocked ones, but less so than any URL that a rule allows.
    assert 0 < got["http://zq.org/"]["score"] < got["http://WWW.B.net/x?y"]["score"] and got["http://zq.org/"]["verdict"] == "block"
    assert (got[None]["host"], got["nothing"]["path"], got[None]["verdict"]) == ("", "", "allow")


def test_site_record_shifts_a_score(spark):
    # Made-up texts: prose, and lists of symbols, of which site "b" has nearly all.
    prose = " ".join(f"word{i} and more" for i in range(40))
    rows = [(i, prose if i % 2 else "### $$$ " * 30, "a" if i % 2 or i < 4 else "b", None) for i in range(200)]
    rows += [(200, prose, "b", None), (201, None, None, None)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), "docs")
    labels = docs.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    got = {r["doc_id"]: r for r in site_quality.score_quality(docs, labels).collect()}
    assert len(got) == 202 and got[1]["score"] > 0.5 > got[10]["score"] and got[200]["score"] < got[1]["score"]
    kept = site_quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id % 2 = 1 and doc_id < 200").count() == 100


def test_classifier_sees_both_labels_of_a_sorted_table(spark):
    # Made-up texts: all prose comes first, and there are more of it than the sample takes.
    prose = " ".join(f"word{i} and more" for i in range(40))
    rows = [(i, prose if i < 900 else "### $$$ " * 30, "a", None) for i in range(1000)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").coalesce(1), "docs")
    labels = docs.select("doc_id", (F.col("doc_id") < 900).cast("int").alias("quality"))
    kept = site_quality.keep_good(docs, labels, sample_rows=200)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(900))

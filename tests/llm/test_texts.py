"""The text operators against plain Python over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starsight.llm import exact_duplicates, near_duplicates, personal_data, quality_rules, repeats, site_quality
from starsight.llm.tables import likely, stored, without
from starsight.llm.url_model import UrlRule, judge_urls

# Made-up texts, with invented personal data.
TEXTS = [
    "The cat sat on the mat. " * 12,
    "The cat sat on the mat.\n" * 12,
    "one two three four five six seven eight nine ten " * 7 + "end",
    " ".join(f"word{i}" for i in range(120)),
    " ".join(f"word{i}" for i in range(118)) + " other ends",
    "mail bob.x@mail.example.com, bob.x@mail.example.com or a@b@c.de.f. from 10.0.0.256 to 10.0.0.25 and 1.2.3.4.5",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +44 (0)20 7946-0000 or +1 2",
    "pay GB82 WEST 1234 5698 7654 32 not GB82 WEST 1234 5698 7654 33, ssn 123-45-6789; the order lists this article as part 123-45-6789",
    "é😀 x@y.zz ünï 4111111111111111",
    "1" * 4000 + " " + "a" * 5000 + "@",
    "###  $$$ %%% |||",
    "",
    None,
    "short",
    "short",
    "sh\tort",
    "sh ort",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(TEXTS)] + [(16, "sh ort", "x", "y", "z")]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, row string, spans string, n_words string"), "docs")


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_measures(docs):
    def expected(text):
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = Counter(zip(w, w[1:], w[2:]))
        twice = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(twice)

    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r["doc_id"]: tuple(r[c] for c in columns) for r in quality_rules.measure(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_cascade_order_never_changes_the_verdict(docs):
    measured = quality_rules.measure(docs)
    rules = [*quality_rules.base_rules(), *quality_rules.prose_rules()]
    verdicts = [
        sorted((r["doc_id"], r["kept"]) for r in quality_rules.judge(measured, order).collect()) for order in (rules, rules[::-1])
    ]
    assert verdicts[0] == verdicts[1] and dict(verdicts[0])[3] and not dict(verdicts[0])[0]
    assert quality_rules.judge(measured.limit(0), rules).count() == 0


def test_personal_data_against_plain_patterns(docs):
    digits = lambda m: re.sub("[^0-9]", "", m)

    def luhn(s):
        doubled = [int(d) * 2 - 9 * (int(d) > 4) if i % 2 else int(d) for i, d in enumerate(reversed(s))]
        return sum(doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }

    def expected(text):
        return sorted(
            (m.start(), k, m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text or "") if ok(m[0])
        )

    found = personal_data.find_personal_data(docs, spans_col="found").select("doc_id", "found").distinct().collect()
    got = {r["doc_id"]: r["found"] for r in found}
    assert {i: sorted((s["start"], s["kind"], s["end"]) for s in spans if s["kind"] in kinds) for i, spans in got.items()} == {
        i: expected(t) for i, t in enumerate(TEXTS)
    }
    # The number that no context word precedes is left alone.
    assert [s["kind"] for s in got[7]] == ["iban", "national_id"]


def test_masking_keeps_everything_else(docs):
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert got[8] == "é😀 <email> ünï <card>" and got[12] is None and got[3] == TEXTS[3]


def test_many_matches_in_one_text(spark):
    text = " ".join(f"u{i}@h.example" for i in range(700))
    found = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).first()["spans"]
    assert [text[s["start"] : s["end"]] for s in found] == text.split()


def test_exact_duplicates(docs):
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = Counter(normal(t) for t in [*TEXTS, "sh ort"])
    rows = exact_duplicates.exact_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 1 and sum(r["kept"] for r in rows) == len(groups)
    for r in rows:
        text = normal(TEXTS[r["doc_id"]])
        assert r["keep_id"] == next(i for i, t in enumerate(TEXTS) if normal(t) == text)
        assert (r["group_size"], r["text_sha256"]) == (groups[text], sha256(text.encode()).hexdigest())
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_duplicates(docs, spark):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got[1] == got[0] and got[0][1] == 0
    assert got[3] == (116, 3) and got[4] == (116, 3)
    assert got[11] == (0, 11) and got[12] == (0, 12)
    assert got[13] == (1, 13) and got[14] == (1, 13) and got[16] == got[15] == (1, 15)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({c for _, c in got.values()})
    assert near_duplicates.near_duplicates(stored(docs.limit(0), "none")).count() == 0


def test_rows_without_a_partner_are_left_in_place(spark):
    rows = spark.range(20000).select("id", F.when(F.col("id") % 1000 > 0, F.col("id")).alias("key"))
    keys = stored(spark.createDataFrame([(5,), (5,), (7777,), (30000,)], "key long"), "keys")
    found = {r["id"] for r in likely(rows, keys, "key").collect()}
    assert {5, 7777} <= found and len(found) < 100
    rest = without(rows.union(rows), keys, "key")
    assert rest.columns == rows.columns
    assert Counter(r["id"] for r in rest.collect()) == {i: 2 for i in range(20000) if i not in (5, 7777)}


def test_near_duplicates_around_the_threshold(spark):
    # Made-up families of copies with words changed at random, so that many pairs share
    # shingles and lie just above or below 0.8.
    pick = random.Random(11)
    texts = []
    for family in range(12):
        base = [f"w{family}x{i}" for i in range(pick.choice([30, 90, 300]))]
        for _ in range(12):
            copy = [*base]
            for _ in range(pick.randint(0, len(base) // 25)):
                copy[pick.randrange(len(copy))] = f"n{pick.random()}"
            texts.append(" ".join(copy[: len(copy) - pick.randint(0, len(base) // 8)]))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "docs")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == dict(enumerate(part)) and 12 < len(set(part)) < len(part)


def test_repeated_passages(docs):
    size = 40
    seen = Counter()
    data = [(i, (t or "").encode()) for i, t in [*enumerate(TEXTS), (16, "sh ort")]]
    for _, b in data:
        seen.update(b[k : k + size] for k in range(len(b) - size + 1))

    def expected(b):
        gone = bytearray(len(b))
        for k in range(len(b) - size + 1):
            if seen[b[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        return bytes(c for c, g in zip(b, gone) if not g), len(re.findall(b"\1+", gone))

    rows = repeats.remove_repeats(docs, length=size).collect()
    assert len(rows) == len(data)
    for r in rows:
        assert (bytes(r["kept"]), r["n_spans"]) == expected((TEXTS[r["doc_id"]] or "").encode())


@pytest.mark.parametrize("operator", ["exact", "near", "quality", "repeats", "urls"])
def test_results_do_not_depend_on_file_splits(spark, operator):
    # Made-up texts in several files: every second one is a copy, or symbols instead of prose.
    prose = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(40)]
    rows = [(i, prose[i // 2 * 2], f"https://{'good' if i % 2 else 'spam'}{i}.org/", "a", None) for i in range(40)]
    if operator == "quality":
        rows = [(i, prose[i] if i % 2 else "### $$$ " * 30, *rest) for i, _, *rest in rows]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, url string, source string, lang string").repartition(6), "docs")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    rules = [UrlRule(True, f"good{i}.org") for i in range(1, 20, 2)] + [UrlRule(False, f"spam{i}.org") for i in range(0, 20, 2)]
    run = {
        "exact": lambda: exact_duplicates.drop_exact_duplicates(docs),
        "near": lambda: near_duplicates.drop_near_duplicates(docs),
        "quality": lambda: site_quality.keep_good(docs, labels),
        "repeats": lambda: repeats.remove_repeats(docs.where("doc_id < 20 or doc_id % 2 = 0")),
        "urls": lambda: judge_urls(docs, rules).select("doc_id", "score", "verdict"),
    }[operator]
    want = sorted(run().collect(), key=lambda r: r["doc_id"])
    later = run()
    settings = {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = sorted(later.collect(), key=lambda r: r["doc_id"])
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in want]
    assert got == want if operator != "urls" else [r["score"] is None for r in got] == [False] * 40


def test_a_line_in_many_texts_is_not_gathered_in_one_task(spark):
    # Made-up texts that share a line shorter than the strings compared; two share more.
    line = "this line stands in all of the texts"
    texts = [f"{i:04d}" * 12 + line + f"{i:04d}" * 12 for i in range(300)]
    texts += ["x" + texts[7][30:], "y" + texts[7][30:] + "z"]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "docs")
    rest = repeats.remove_repeats(docs, length=50)
    assert "REPARTITION_BY" not in rest._jdf.queryExecution().toString()
    removed = {r["doc_id"]: r["n_removed"] for r in rest.collect() if r["n_removed"]}
    assert removed == {7: len(texts[7]) - 30, 300: len(texts[7]) - 30, 301: len(texts[7]) - 30}

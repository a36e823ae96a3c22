"""The whole-table queries over a small folder of made-up tables, column by column against
plain Python."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from starsight.llm import queries

# Made-up texts, with invented personal data.
TEXTS = [
    "write to a.b@c.example or to x@y.z, from 10.0.0.1 and 10.0.0.999",
    "card 4111 1111 1111 1111 and phone +44 (0)20 7946-0000",
    "card 4111-1111-1111-1111, again 4111 1111 1111 1111",
    " ".join(f"word{i}" for i in range(80)),
    " ".join(f"word{i}" for i in range(78)) + " other end",
    "one two three " * 40,
    "line one is here\nline one is here\n### ***\n" * 3,
    "The  same\ttext",
    "The same text",
    "shared passage " * 20 + "a",
    "b" + "shared passage " * 20,
    "é😀 <|endoftext|> ünï",
    "",
    None,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, ["en", "de"][i % 2], f"s{i % 3}", len(t or "")) for i, t in enumerate(TEXTS)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([(i, i % 2, int(i % 5 == 0)) for i in range(10)], "doc_id long, quality int, toxic int"),
        "pages": (
            [(0, "https://A.com/x?y"), (1, "http://example.com/en/a"), (2, "http://www.example.com/en/#b"), (3, "http://b.org/q"), (4, None)],
            "page_id long, url string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows_of(df, key="doc_id"):
    rows = {r[key]: r.asDict() for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_personal_data_counts_and_digest(spark, folder):
    def luhn(s):
        return sum(int(d) * 2 - 9 * (int(d) > 4) if i % 2 else int(d) for i, d in enumerate(reversed(s))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    got = rows_of(queries.personal_data_spans(spark, folder))
    for i, text in enumerate(TEXTS):
        found = sorted(
            (m.start(), rank, kind, m.end())
            for rank, (kind, (pattern, ok)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "")
            if ok(m[0])
        )
        counts = Counter(kind for _, _, kind, _ in found)
        assert [got[i][f"n_{kind}"] for kind in kinds] == [counts[kind] for kind in kinds]
        line = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)
        assert got[i]["base_sha256"] == sha256(line.encode()).hexdigest()
    assert (got[0]["n_email"], got[1]["n_phone"], got[2]["n_card"]) == (2, 1, 2)


def test_quality_verdicts(spark, folder):
    for i, r in rows_of(queries.quality_verdicts(spark, folder)).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[i] or "")
        failed = len(words) < 50 or 100 * r["n_repeat_words"] > 50 * len(words)
        assert (r["n_words"], r["word_chars"], r["base_failed"]) == (len(words), sum(map(len, words)), failed)
        assert not (failed and r["kept"])


def test_repeated_passages_digest(spark, folder):
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(b[k : k + 200] for b in data for k in range(len(b) - 199))
    for i, r in rows_of(queries.repeated_passages(spark, folder)).items():
        gone = bytearray(len(data[i]))
        for k in range(len(data[i]) - 199):
            if seen[data[i][k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(data[i], gone) if not g)
        assert (r["n_bytes"], r["n_removed"], r["kept_sha256"]) == (len(gone), sum(gone), sha256(kept).hexdigest())


def test_duplicate_groups_and_near_copies(spark, folder):
    same = rows_of(queries.exact_duplicate_groups(spark, folder))
    assert (same[8]["keep_id"], same[8]["group_size"], same[8]["kept"], same[13]["keep_id"]) == (7, 2, False, 12)
    assert same[7]["text_sha256"] == sha256(b"The same text").hexdigest()
    near = rows_of(queries.near_duplicate_components(spark, folder))
    assert (near[3]["n_shingles"], near[4]["component_id"], near[13]["component_id"]) == (76, 3, 13)


def test_tokens_and_packing(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    library = Tokenizer.from_file(queries.word_tokenizer())
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    for i, r in rows_of(queries.token_round_trips(spark, folder)).items():
        packed, decoded = np.array(ids[i], "<u4").tobytes(), library.decode(ids[i], skip_special_tokens=False)
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids[i]), sha256(packed).hexdigest())
        assert r["decoded_sha256"] == sha256(decoded.encode()).hexdigest()
    pieces = rows_of(queries.packed_sequences(spark, folder))
    assert {r["sequence_id"] for r in pieces.values()} == {0} and sum(r["length"] for r in pieces.values()) == sum(map(len, ids)) + len(ids)
    assert all(r["ids_crc32"] == zlib.crc32(np.array([*ids[i], 1], "<u4").tobytes()) for i, r in pieces.items())


def test_url_verdicts(spark, folder):
    got = rows_of(queries.url_verdicts(spark, folder), "page_id")
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(5)] == [
        ("a.com", "/x", "com/"), ("example.com", "/en/a", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"),
        ("b.org", "/q", None), ("", "", None),
    ]
    assert [got[i]["verdict"] for i in range(3)] == ["allow", "block", "allow"]


def test_learnt_scores_cover_every_document(spark, folder):
    for query in (queries.toxicity_scores, queries.document_quality):
        got = rows_of(query(spark, folder))
        assert len(got) == len(TEXTS) and all(0 <= r["score"] <= 1 for r in got.values())
    held_out = {i: r["held_out"] for i, r in rows_of(queries.toxicity_scores(spark, folder)).items()}
    assert held_out == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(TEXTS))}


def test_empty_tables_give_no_rows(spark, folder, tmp_path):
    for name in ("documents", "labels", "pages"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    names = ["personal_data_spans", "quality_verdicts", "repeated_passages", "exact_duplicate_groups", "near_duplicate_components",
             "url_verdicts", "toxicity_scores", "document_quality"]
    if "TOKENIZER_DIR" in os.environ:
        names += ["token_round_trips", "packed_sequences"]
    for name in names:
        assert getattr(queries, name)(spark, str(tmp_path)).count() == 0, name

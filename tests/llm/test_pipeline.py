"""All stages of the corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest


def test_each_stage_works_on_what_the_last_one_kept(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    prose = [" ".join(f"word{i}x{k} and" for k in range(60)) for i in range(12)]
    texts = [t if i % 2 == 0 else "### $$$ " * 30 for i, t in enumerate(t for p in prose for t in (p, ""))]
    texts += [prose[0].replace(" ", "  "), prose[1] + " more", "mail a.b@c.example " + prose[2][::-1]]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int("###" not in t), 0) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        found.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    good = {i for i, t in enumerate(texts) if "###" not in t}
    assert kept["quality"].keys() == good
    assert kept["exact_duplicates"].keys() == good - {24}
    assert kept["near_duplicates"].keys() == good - {24, 25}
    assert kept["personal_data"][26].startswith("mail <email> ")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == good - {24, 25}

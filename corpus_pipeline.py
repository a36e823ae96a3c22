"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  Its result is written
as Parquet and read again as the next stage's ``docs``, so every stage works on all that the
stage before it kept.  All but the last return the columns of ``documents``.  ``docs`` must
come straight from Parquet files, which name its rows without a numbered copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsight.llm.bpe import shared_definition
from starsight.llm.exact_duplicates import drop_exact_duplicates
from starsight.llm.near_duplicates import drop_near_duplicates
from starsight.llm.packing import pack_documents
from starsight.llm.personal_data import mask_personal_data
from starsight.llm.queries import word_tokenizer
from starsight.llm.site_quality import keep_good
from starsight.llm.tables import file_place, read, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read(spark, sf_dir, "labels"), place=file_place())


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs, place=file_place())


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, place=file_place())


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return mask_personal_data(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences."""
    return pack_documents(docs, shared_definition(spark, word_tokenizer()))


STAGES = [
    ("quality", good_documents),
    ("exact_duplicates", distinct_documents),
    ("near_duplicates", dissimilar_documents),
    ("personal_data", masked_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

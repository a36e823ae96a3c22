"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm import bpe, language_id, packing, site_quality, toxicity
from starsight.llm import exact_duplicates as exact
from starsight.llm import near_duplicates as near
from starsight.llm import personal_data as personal
from starsight.llm import quality_rules as rules
from starsight.llm.ranked_search import search
from starsight.llm.repeats import remove_repeats
from starsight.llm.tables import file_place, read, record_batch
from starsight.llm.url_model import UrlRule, judge_urls


#: The longest rule that fits a URL decides.
URL_RULES = [
    UrlRule(True, "com"),
    UrlRule(False, "example.com", "/en/"),
    UrlRule(True, "www.example.com", "/en/"),
    UrlRule(False, "net", "/es/"),
    UrlRule(False, "net", "/fr/"),
]


def word_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    measured = rules.measure(read(spark, sf_dir, "documents").select("doc_id", "text"))
    base = rules.base_rules()
    failed = F.coalesce(base[0].fails | base[1].fails, F.lit(False))
    return rules.judge(measured, [*base, *rules.prose_rules()]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data found in every document, with counts and a digest of the four basic kinds."""
    found = personal.find_personal_data(read(spark, sf_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["rank"] < len(personal.BASE_KINDS))
    return found.select(
        "doc_id",
        *(personal.count_of(k.name, F.col("spans")).cast("long").alias(f"n_{k.name}") for k in personal.BASE_KINDS),
        F.sha2(personal.joined(base), 256).alias("base_sha256"),
        personal.joined(F.col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the document that stands for its text and the number of copies."""
    return exact.exact_duplicates(read(spark, sf_dir, "documents"))


def token_round_trips(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded: token count, digest of the ids and of the decoded text."""
    definition = bpe.shared_definition(spark, tokenizer or word_tokenizer())
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def digests(batches):
        encoder = bpe.encoder(definition)
        for batch in batches:
            rows = []
            for doc_id, text in bpe.texts([batch]):
                ids = encoder.encode(text)
                decoded = encoder.decode(ids).encode()
                rows.append((doc_id, len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded).hexdigest()))
            yield record_batch(rows, schema)

    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(digests, schema)


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document tokenised and packed into sequences of up to 4096 tokens."""
    definition = bpe.shared_definition(spark, tokenizer or word_tokenizer())
    return packing.pack_documents(read(spark, sf_dir, "documents"), definition)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the URL model."""
    return judge_urls(read(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document and whether it is good enough to keep."""
    scored = site_quality.score_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return scored.select("doc_id", "text_score", "site_score", "score", (F.col("score") >= 0.5).alias("kept"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document.  A fifth of the documents, chosen by a checksum of
    their id, is held out: their labels are never read."""
    docs = read(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    field = toxicity.fit(docs, read(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, field).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest document it is connected to by near-duplicate links."""
    return near.near_duplicates(read(spark, sf_dir, "documents"), place=file_place()).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    rest = remove_repeats(read(spark, sf_dir, "documents"), place=file_place())
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to spot leaked test items."""
    return search(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark").select("item_id", "text").distinct())


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from the others but a held-out fifth."""
    docs = read(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

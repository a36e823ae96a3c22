"""Exact duplicates of whole texts, however large a group of copies is.

Copies are combined in three steps, and each compares the full texts: within every input
task (the map side of the first aggregation), then within salted groups, then between the
winners of the salts.  A text that a third of all rows share therefore reaches the later
steps as a handful of rows.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsight.llm.tables import placed, spare, stored, without


def _blanks_as_spaces(text: Column) -> Column:
    """``text`` with every blank as a space; null becomes empty.  Plain replacement is much
    cheaper than a pattern, which only texts with two blanks in a row then need."""
    text = F.coalesce(text, F.lit(""))
    for blank in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return text


def _keyed(docs: DataFrame, id_col: str, text_col: str, salts: int, row: Column) -> DataFrame:
    text = F.when(F.contains("text", F.lit("  ")), F.regexp_replace("text", " {2,}", " ")).otherwise(F.col("text"))
    keyed = docs.select(
        F.col(id_col).alias("id"),
        row.alias("row"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
        _blanks_as_spaces(F.col(text_col)).alias("text"),
    )
    # Never null, so that joins on it add no filter that would compute it a second time.
    digest = F.coalesce(F.unhex(F.sha2("text", 256)), F.lit(b""))
    return keyed.withColumn("text", text).withColumn("digest", digest)


def _groups(keyed: DataFrame) -> DataFrame:
    """One row per distinct text: its digest, winning row and number of rows."""
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    salted = keyed.groupBy("digest", "salt", "text").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("n"))
    whole = salted.groupBy("digest", "text").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    return whole.select("digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), F.col("n").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 8) -> DataFrame:
    """For every row of ``docs``: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are equal when they are identical after each run of blanks became one space; a
    null text counts as empty.  The row with the smallest id stays; a null id loses to any
    other.  If a row is repeated with its id, one of the repeats stays.
    """
    # Only repeats need numbers, and those are told apart without their texts.
    rows = _keyed(docs, id_col, text_col, salts, F.monotonically_increasing_id())
    rows = stored(rows.select("id", "row", "digest"), "digests")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    kept = rows.groupBy("digest").agg(first["row"].alias("keep_row"))
    groups = _groups(_keyed(docs, id_col, text_col, salts, F.lit(0))).drop("keep_row")
    return (
        rows.join(groups.join(kept, "digest"), "digest")
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            (F.col("row") == F.col("keep_row")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 8, place: Column | None = None
) -> DataFrame:
    """``docs`` without the rows whose text another row already has, all columns intact.
    ``place`` names its rows, such as ``file_place()``; else a numbered copy is stored.

    Only the places of the dropped rows are joined back to the table, and few of the rows
    that stay are moved for it.
    """
    row = spare(docs, "row")
    rows = placed(docs, row, place)
    keyed = _keyed(rows, id_col, text_col, salts, F.col(row))
    dropped = (
        keyed.select("row", "digest")
        .join(_groups(keyed).where(F.col("group_size") > 1), "digest")
        .where(F.col("row") != F.col("keep_row"))
        .select(F.col("row").alias(row))
    )
    return without(rows, stored(dropped, "copies"), row).select(*docs.columns)

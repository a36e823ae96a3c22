"""Passages that occur more than once anywhere in a corpus, to the exact byte.

A byte is repeated when a string of ``length`` bytes that covers it also starts elsewhere.
Comparing all such strings would multiply the corpus by their number, so neighbouring ones
are compared together.  Each string is filed under the smallest hash of the shorter byte
sequences it contains, its anchor.  Equal strings have equal anchors, and neighbours mostly
share theirs: a text becomes a few runs of strings per hundred bytes.

A run whose anchor occurs nowhere else is unique, and runs with equal content are repeated.
Only runs that may partly agree are cut into pieces at fixed distances from the anchor, and
settled in the same way: all strings of a piece have a core of bytes in common, so a piece
with a core of its own is unique.  What is still open then is compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsight.llm.tables import numbered, record_batch, stored

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two adjoining stretches as hashes of their union."""
    h = (left ^ (left >> np.uint64(31))) * _ODD + right
    return h ^ (h >> np.uint64(29))


def _runs(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The runs of strings of ``length`` bytes with one anchor: first and last start, place
    and hash of the anchor.  Anchors are a quarter to half as long as strings; of equal ones
    in a string the first counts."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    gram = 1 << max(length // 2, 1).bit_length() - 1
    low, size = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * _ODD, 1
    while size < gram:
        low, size = _joined(low[:-size], low[size:]), 2 * size
    at = np.arange(len(low))
    # The smallest of 2, 4, ... neighbours, and at last of all that a string contains.
    span, reach = length - gram + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        left = low[:-step] <= low[step:]
        low, at = np.where(left, low[:-step], low[step:]), np.where(left, at[:-step], at[step:])
        reach += step
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return first, np.r_[first[1:], len(at)] - 1, at[first], low[first].view(np.int64)


def _hash(data: bytes) -> int:
    """A signed 64-bit hash."""
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def _pieces(data: bytes, first: int, last: int, anchor: int, size: int, length: int) -> Iterator[tuple]:
    """A run in pieces of up to ``size`` strings, each with the hashes of its core and content."""
    for piece in range((anchor - last) // size, (anchor - first) // size + 1):
        high = anchor - piece * size
        low = high - size + 1
        start, end = max(first, low), min(last, high)
        yield start, end, anchor, _hash(data[high : low + length]), _hash(data[start : end + length])


def _bytes(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode()


def _settled(pieces: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The repeated stretches (``row``, ``start``, ``end``) among pieces, and one piece of each
    content that shares its core with other contents, to be cut further."""

    def frequent(rows: DataFrame) -> DataFrame:
        # Stored, so that joins with it can be dealt anew when one core has many rows.
        return stored(rows.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core"), "cores")

    met = stored(pieces.join(frequent(pieces), "core"), "shared")
    one = F.min(F.struct("row", "first", "last", "anchor"))
    contents = stored(met.groupBy("core", "content").agg(F.count(F.lit(1)).alias("copies"), one.alias("one")), "contents")
    repeated = met.join(contents.where("copies > 1").select("core", "content"), ["core", "content"]).select(
        "row", F.col("first").alias("start"), (F.col("last") + length).alias("end")
    )
    return repeated, contents.join(frequent(contents), "core").select("one.*")


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, place: Column | None = None
) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that are
    left) for every row of ``docs``; no rows for an empty table.

    Texts are UTF-8 bytes; strings never cross documents.  A string is judged on the input,
    so all its occurrences go, the first included, and overlapping ones count.  Null and
    short texts lose nothing; repeated rows lose all they share.  Ids are 64-bit integers.
    Strings are compared by 64-bit hashes of their core and of their content.
    ``place`` names the rows, such as ``file_place()``; else a numbered copy is stored.
    """
    texts = docs.select(*([] if place is None else [place.alias("row")]), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    texts = numbered(texts, "row") if place is None else texts
    kinds = "first int, last int, anchor int, core long, content long"
    schema = f"row {texts.schema['row'].dataType.simpleString()}, {kinds}"

    def of_row(batch: pa.RecordBatch, i: int, found: list[tuple]) -> pa.RecordBatch:
        columns = record_batch(found, kinds)
        rows = batch.column(0).take(pa.array([i] * len(found), pa.int64()))
        return pa.RecordBatch.from_arrays([rows, *columns.columns], ["row", *columns.schema.names])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                data = _bytes(text)
                found = zip(*(column.tolist() for column in _runs(data, length)), strict=True)
                yield of_row(batch, i, [(a, b, at, key, _hash(data[a : b + length])) for a, b, at, key in found])

    def cut(size: int):
        def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, (text, wanted) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                    data = _bytes(text)
                    found = [p for r in wanted.as_py() for p in _pieces(data, r["first"], r["last"], r["anchor"], size, length)]
                    yield of_row(batch, i, found)

        return pieces

    repeated, unsettled = _settled(stored(texts.select("row", "text").mapInArrow(runs, schema), "runs"), length)
    for size in (min(8, length), 1):
        wanted = unsettled.groupBy("row").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("wanted"))
        pieces = texts.join(wanted, "row").select("row", "text", "wanted").mapInArrow(cut(size), schema)
        more, unsettled = _settled(stored(pieces, "pieces"), length)
        repeated = repeated.unionByName(more)
    spans = repeated.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    schema = f"{id_col} long, n_bytes long, n_removed long, n_spans long, kept binary"

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, starts, ends in zip(batch.column(0).to_pylist(), *(batch.column(i) for i in range(1, 4)), strict=True):
                data = np.frombuffer(_bytes(text), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if starts.is_valid:
                    depth += np.bincount(starts.values, minlength=len(depth)) - np.bincount(ends.values, minlength=len(depth))
                gone = np.cumsum(depth)[:-1] > 0
                n_spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
                rows.append((key, len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
            yield record_batch(rows, schema)

    return texts.join(spans, "row", "left").select("id", "text", "starts", "ends").mapInArrow(without, schema)

"""Ranked search: the highest-scoring documents of a table for each query text, exactly.

The documents become segments, each an inverted index of some thousand documents over the
words of the queries.  A segment answers a query in two steps.  Short posting lists are
summed list by list into accumulators.  These then act as a single list with a known
maximum beside the long lists, which are read document by document: a window of documents
is skipped when the maxima of all lists there cannot reach the best scores found so far.
The best documents of all segments are merged by Spark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.llm.tables import numbered, record_batch, stored

#: ASCII letters in lower case and digits, and every byte of other characters, stay; the
#: rest become blanks.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_WINDOW = 1024

SEGMENT = "n_docs long, n_terms long, ids array<long>, lengths binary, terms binary, ends binary, docs binary, counts binary"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: maximal runs of ASCII letters and digits and of
    characters beyond ASCII, with only A-Z put in lower case."""
    return (text or "").encode().lower().translate(_TERM_BYTES).split()


def _segments(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int], most_docs: int, most_postings: int) -> Iterator[pa.RecordBatch]:
    """The documents (id, text) of a task as segments of bounded size.  Texts without terms
    are left out."""
    known = vocabulary.keys()
    ids, lengths, sizes, terms, counts = [], [], [], [], []

    def segment() -> pa.RecordBatch:
        term, order = np.array(terms, np.int32), np.argsort(np.array(terms, np.int32), kind="stable")
        present, frequency = np.unique(term, return_counts=True)
        docs = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        row = (
            len(ids), sum(lengths), ids[:], np.array(lengths, np.int64).tobytes(), present.tobytes(),
            np.cumsum(frequency).tobytes(), docs[order].tobytes(), np.array(counts, np.int32)[order].tobytes(),
        )
        for part in (ids, lengths, sizes, terms, counts):
            part.clear()
        return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row, types, strict=True)], names)

    names = [column.split()[0] for column in SEGMENT.split(", ")]
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 5]
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            found = Counter(terms_of(text.as_py()))
            if not found:
                continue
            common = list(found.keys() & known)
            ids.append(key)
            lengths.append(found.total())
            sizes.append(len(common))
            terms.extend(map(vocabulary.__getitem__, common))
            counts.extend(map(found.__getitem__, common))
            if len(ids) >= most_docs or len(terms) >= most_postings:
                yield segment()
    if ids:
        yield segment()


@dataclass
class Postings:
    """One term's documents in a segment, ascending, with what the term adds to their scores."""

    docs: np.ndarray
    gains: np.ndarray
    #: For each window of documents: the largest gain there, and where its postings start.
    peaks: np.ndarray = field(init=False)
    starts: np.ndarray = field(init=False)

    def windowed(self, windows: int) -> "Postings":
        self.starts = np.searchsorted(self.docs, np.arange(windows + 1) * _WINDOW)
        filled = np.flatnonzero(np.diff(self.starts))
        self.peaks = np.zeros(windows, np.int64)
        self.peaks[filled] = np.maximum.reduceat(self.gains, self.starts[filled])
        return self


def _least_of_best(scores: np.ndarray, k: int) -> int:
    """The k-th highest score, or 1 if there are fewer than k over 0."""
    return max(int(np.partition(scores, len(scores) - k)[len(scores) - k]), 1) if len(scores) >= k else 1


def best_documents(lists: list[Postings], n_docs: int, k: int, short: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of a segment that include its ``k`` best, all ties with the last
    of them too.  Lists of up to ``short`` postings are summed first."""
    windows = -(-n_docs // _WINDOW)
    sums = np.zeros(windows * _WINDOW, np.int64)
    for postings in lists:
        if len(postings.docs) <= short:
            sums[postings.docs] += postings.gains
    long = [p for p in lists if len(p.docs) > short]
    bound = sums.reshape(windows, _WINDOW).max(1) + sum((p.peaks for p in long), np.zeros(windows, np.int64))
    # Scores only grow from here, so the k-th best sum is a score that must be reached.
    least = _least_of_best(sums, k)
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for window in np.flatnonzero(bound >= least).tolist():
        if bound[window] < least:
            continue
        first = window * _WINDOW
        total = sums[first : first + _WINDOW].copy()
        for p in long:
            start, stop = p.starts[window], p.starts[window + 1]
            total[p.docs[start:stop] - first] += p.gains[start:stop]
        good = np.flatnonzero(total >= least)
        docs, scores = np.concatenate([docs, good + first]), np.concatenate([scores, total[good]])
        least = max(least, _least_of_best(scores, k))
        docs, scores = docs[scores >= least], scores[scores >= least]
    return docs, scores


@dataclass(frozen=True)
class Queries:
    """The distinct terms of each query as numbers, the terms' weights, and the number of
    documents and of all their terms."""

    terms: list[tuple[int, list[int]]]
    weights: np.ndarray
    n_docs: int
    n_terms: int


HITS = "query long, doc_id long, score long"


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n, _, ids, *arrays in zip(*(batch.column(i) for i in range(8)), strict=True):
            n = n.as_py()
            kinds = (np.int64, np.int32, np.int64, np.int32, np.int32)
            lengths, terms, ends, docs, counts = (np.frombuffer(a.as_py(), kind) for a, kind in zip(arrays, kinds, strict=True))
            spread = 100 - 90 + 90 * lengths * queries.n_docs // queries.n_terms
            counts = counts.astype(np.int64)
            weight = np.repeat(queries.weights[terms], np.diff(np.r_[0, ends]))
            gains = weight * (1_000_000_000 * counts // (1000 * counts + 8 * spread[docs]))
            parts = zip(terms.tolist(), np.r_[0, ends][:-1].tolist(), ends.tolist(), strict=True)
            windows = -(-n // _WINDOW)
            lists = {t: Postings(docs[start:stop], gains[start:stop]).windowed(windows) for t, start, stop in parts}
            values, missing = ids.values.fill_null(0).to_numpy(), ids.values.is_null().to_numpy(zero_copy_only=False)
            hits = []
            for query, wanted in queries.terms:
                found, scores = best_documents([lists[t] for t in wanted if t in lists], n, k, short=n // 64)
                order = np.lexsort((values[found], missing[found], -scores))[:k]
                chosen = found[order]
                names = [None if gone else key for key, gone in zip(values[chosen].tolist(), missing[chosen].tolist(), strict=True)]
                hits.extend((query, key, score) for key, score in zip(names, scores[order].tolist(), strict=True))
            yield record_batch(hits, HITS)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    query_id_col: str = "item_id",
    text_col: str = "text",
    block_chars: int = 5_000_000,
    segment_docs: int = 32_768,
) -> DataFrame:
    """``query_id_col``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` documents
    with the highest scores over 0 for every row of ``queries``; equal scores by ascending id.

    A term's weight falls with the number of documents that hold it; what it adds grows with
    its occurrences and falls with the document's length against the mean, in whole numbers.
    Queries are answered in blocks of about ``block_chars`` characters of text, one pass over
    the documents each, so what is sent to the tasks stays bounded.  Null, empty and wordless
    texts match nothing.  Each repeated row is a document or query of its own.  Ids of
    documents are 64-bit integers; a null id comes after all others.
    """
    spark = docs.sparkSession
    asked = numbered(queries.select(F.col(query_id_col).alias("id"), F.col(text_col).alias("text")), "query")
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    hits = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").collect()
        wanted = {r["query"]: set(terms_of(r["text"])) for r in rows}
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
        shared = spark.sparkContext.broadcast(vocabulary)
        index = texts.mapInArrow(lambda b, v=shared: _segments(b, v.value, segment_docs, 128 * segment_docs), SEGMENT)
        index = stored(index, "segments")

        def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for terms, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    counts = np.diff(np.r_[0, np.frombuffer(ends, np.int64)])
                    yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms, np.int32)), pa.array(counts)], ["term", "df"])

        size = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = index.select("terms", "ends").mapInArrow(frequencies, "term int, df long").groupBy("term").agg(F.sum("df").alias("df"))
        weights = np.zeros(len(vocabulary), np.int64)
        for term, df in held.collect():
            weights[term] = math.floor(1000 * math.log((2 * size[0] + 2) / (2 * df + 1)))
        plan = Queries([(q, [vocabulary[t] for t in terms]) for q, terms in wanted.items()], weights, *size)
        sent = spark.sparkContext.broadcast(plan)
        found = index.mapInArrow(lambda b, s=sent: _search(b, s.value, k), HITS)
        hits = found if hits is None else hits.unionByName(found)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # Segments are merged in groups first, so that no task ranks the hits of all of them.
    ranked = hits.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(32)))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).where(F.col("rank") <= k)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "id"), "query").select(F.col("id").alias(query_id_col), "rank", "doc_id", "score")

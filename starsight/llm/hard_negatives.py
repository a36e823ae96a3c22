"""Hard negatives for contrastive training, found exactly by pruned inner-product search.

For each anchor vector the closest vectors of its own label are its positives.  A hard
negative has another label and scores nearly as high as a positive, within given shares of
its score.  Both are searches for the highest inner products from a least score on.

The vectors are stored by length and searched in buckets of similar length.  A bucket is
skipped for an anchor when even its longest vector is too short for the least score.  Else
that score limits the angle between anchor and vector, and with it the range of each
coordinate.  Sorted lists give the vectors in range for the anchor's largest coordinates;
only those in all of these ranges are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsight.llm.tables import stored

#: Coordinates of an anchor that have their range checked.
_FOCUS = 4
#: Stands for a null id, which comes after all others.
_NO_ID = 2**63 - 1

VECTORS = "row long, id long, label long, chosen boolean, size double, vector binary"


@dataclass
class Vectors:
    """Vectors with whole numbers as components, one per row."""

    row: np.ndarray
    id: np.ndarray
    label: np.ndarray
    values: np.ndarray

    def __post_init__(self) -> None:
        self.size = np.sqrt(np.einsum("ij,ij->i", self.values, self.values, dtype=np.float64))
        self.unit = self.values / np.maximum(self.size, 1.0)[:, None]

    def __len__(self) -> int:
        return len(self.row)

    def part(self, at: int, rows: int) -> "Vectors":
        return Vectors(*(v[at : at + rows] for v in (self.row, self.id, self.label, self.values)))

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table, dimensions: int) -> "Vectors":
        """From the columns row, id, label and vector; shorter vectors get zeros at the end."""
        row, key, label, vector = (rows.column(rows.schema.get_field_index(c)) for c in ("row", "id", "label", "vector"))
        data = b"".join(v.ljust(4 * dimensions, b"\0") for v in vector.to_pylist())
        return cls(row.to_numpy(), key.to_numpy(), label.to_numpy(), np.frombuffer(data, np.float32).reshape(len(row), dimensions))


class Search:
    """The ``k`` best vectors seen so far for each request: highest score first, then the
    smallest id.

    A request is made for an anchor (``owner``, ascending) and asks for scores from ``low`` to
    ``high`` among the other vectors of the anchor's label, or among those of other labels.
    """

    def __init__(self, anchors: Vectors, owner: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int):
        self.anchors, self.owner, self.low, self.high, self.same, self.k = anchors, owner, low.copy(), high, same, k
        self.first = np.searchsorted(owner, np.arange(len(anchors) + 1))
        self.focus = np.argsort(-np.abs(anchors.unit), axis=1)[:, :_FOCUS]
        self.request, self.score, self.id, self.row = (np.zeros(0, np.int64) for _ in range(4))

    def restarted(self) -> "Search":
        """The same search without results, but with the least scores they proved enough."""
        return Search(self.anchors, self.owner, self.low, self.high, self.same, self.k)

    def _least(self) -> np.ndarray:
        """The lowest score that still matters to any of an anchor's requests."""
        lowest = np.full(len(self.anchors), np.inf)
        np.minimum.at(lowest, self.owner, self.low)
        return lowest

    def _in_range(self, bucket: Vectors, least: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """The anchors for which most of a bucket is in range, and the others with the vectors
        that are within the range of every focus coordinate."""
        closest = np.clip(least[open_] / np.maximum(self.anchors.size[open_] * bucket.size.max(), 1e-9), -1, 1)
        angle, focus = np.arccos(closest)[:, None], self.focus[open_]
        own = np.arccos(np.clip(np.take_along_axis(self.anchors.unit[open_], focus, 1), -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)) - 1e-5, np.cos(np.maximum(own - angle, 0)) + 1e-5
        start, stop = np.zeros(focus.shape, int), np.zeros(focus.shape, int)
        order = {}
        for c in np.unique(focus):
            order[c] = np.argsort(bucket.unit[:, c])
            values, at = bucket.unit[order[c], c], focus == c
            start[at], stop[at] = np.searchsorted(values, low[at]), np.searchsorted(values, high[at], side="right")
        narrowest = (stop - start).argmin(1)
        few = (stop - start).min(1) < len(bucket) // 4
        chosen = []
        for i in np.flatnonzero(few):
            j = narrowest[i]
            some = order[focus[i, j]][start[i, j] : stop[i, j]]
            values = bucket.unit[some][:, focus[i]]
            chosen.append((open_[i], some[((values >= low[i]) & (values <= high[i])).all(1)]))
        return open_[~few], chosen

    def scan(self, bucket: Vectors) -> None:
        """Takes the vectors of one bucket into account."""
        least, longest = self._least(), bucket.size.max(initial=0.0)
        # A vector of length 0 scores 0 whatever the angle, so no least score up to 0 prunes.
        open_ = np.flatnonzero((least <= self.anchors.size * longest * (1 + 1e-6)) & np.isfinite(least) | (least == -np.inf))
        if not len(open_) or not len(bucket):
            return
        limited = least[open_] > 0
        most, chosen = self._in_range(bucket, least, open_[limited]) if limited.any() else (open_[:0], [])
        most = np.concatenate([open_[~limited], most])
        # Sums of single-precision products are exact up to 2**24.
        exact = np.float32 if longest * self.anchors.size.max() < 2**24 else np.float64
        values = bucket.values.astype(exact, copy=False)
        scores = self.anchors.values[most].astype(exact, copy=False) @ values.T
        which, vector = np.nonzero(scores >= least[most][:, None])
        parts = [(most[which], vector, scores[which, vector])]
        for anchor, some in chosen:
            parts.append((np.full(len(some), anchor), some, values[some] @ self.anchors.values[anchor].astype(exact)))
        anchor, vector, score = (np.concatenate(p) for p in zip(*parts, strict=True))
        fits = (self.anchors.label[anchor] == bucket.label[vector]) == self.same
        fits &= self.anchors.row[anchor] != bucket.row[vector]
        self._take(anchor[fits], score[fits].astype(np.int64), bucket.id[vector[fits]], bucket.row[vector[fits]])

    def _take(self, anchor: np.ndarray, score: np.ndarray, key: np.ndarray, row: np.ndarray) -> None:
        """Offers scored vectors to all requests of their anchors and keeps the best."""
        each = self.first[anchor + 1] - self.first[anchor]
        of = np.repeat(np.arange(len(anchor)), each)
        request = self.first[anchor][of] + np.arange(len(of)) - np.repeat(np.cumsum(each) - each, each)
        good = (score[of] >= self.low[request]) & (score[of] <= self.high[request])
        of = of[good]
        request, score, key, row = (
            np.concatenate(p)
            for p in ((self.request, request[good]), (self.score, score[of]), (self.id, key[of]), (self.row, row[of]))
        )
        order = np.lexsort((row, key, -score, request))
        request, score, key, row = request[order], score[order], key[order], row[order]
        rank = np.arange(len(request)) - np.searchsorted(request, request)
        last, kept = rank == self.k - 1, rank < self.k
        self.low[request[last]] = np.maximum(self.low[request[last]], score[last])
        self.request, self.score, self.id, self.row = request[kept], score[kept], key[kept], row[kept]


HITS = "anchor long, anchor_id long, positive long, positive_id long, positive_score long, row long, id long, score long"


def _found(
    table: DataFrame, anchors: Vectors, requests: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int, bucket_rows: int
) -> DataFrame:
    """The ``k`` best vectors of ``table`` for each request, as ``HITS`` with ``rank``.  The
    columns of ``requests`` are the anchor's place and the row, id and score of a positive."""
    searches = []
    for at in range(0, len(anchors), 512):
        some = slice(*np.searchsorted(requests[:, 0], [at, at + 512]))
        search = Search(anchors.part(at, 512), requests[some, 0] - at, low[some], high[some], same, k)
        # The anchors are vectors of the table too: their scores show what is surely reached.
        for other in range(0, len(anchors), bucket_rows):
            search.scan(anchors.part(other, bucket_rows))
        searches.append((search.restarted(), requests[some, 1:]))
    shared = table.sparkSession.sparkContext.broadcast(searches)
    dimensions = anchors.values.shape[1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [(search.restarted(), positives) for search, positives in shared.value]
        for batch in batches:
            for at in range(0, len(batch), bucket_rows):
                bucket = Vectors.read(batch.slice(at, bucket_rows), dimensions)
                for search, _ in own:
                    search.scan(bucket)
        for search, positives in own:
            anchor = search.owner[search.request]
            columns = (search.anchors.row[anchor], search.anchors.id[anchor], *positives[search.request].T, search.row, search.id, search.score)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in HITS.split(", ")])

    order = [F.col("score").desc(), "id", "row"]
    # Ranked in groups first, so that no task gets the hits of all others.
    hits = table.select("row", "id", "label", "vector").mapInArrow(scan, HITS).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(16)))
    for group in (["anchor", "positive", "part"], ["anchor", "positive"]):
        hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    return hits.drop("part")


def _by_length(vectors: DataFrame, scale: int) -> DataFrame:
    """The usable vectors with components rounded down after scaling, stored by length."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [np.floor(scale * v.values.to_numpy().astype(np.float64)) for v in batch.column(4)]
            size = pa.array([float(np.sqrt(v @ v)) for v in whole], pa.float64())
            vector = pa.array([v.astype(np.float32).tobytes() for v in whole], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], size, vector], [c.split()[0] for c in VECTORS.split(", ")])

    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))
    rows = usable.select(F.monotonically_increasing_id().alias("row"), "id", "label", "chosen", "vector").mapInArrow(scaled, VECTORS)
    return stored(rows.repartitionByRange(F.desc("size"), "row").sortWithinPartitions(F.desc("size"), "row"), "vectors")


def mine(
    vectors: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_anchors: int = 4096,
    bucket_rows: int = 2048,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score`` for every row of ``vectors`` where ``anchor`` holds.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of
    these whole numbers.  The ``positives`` other rows of an anchor's label with the highest
    scores each get the ``negatives`` best rows of other labels that score from ``percent[0]``
    to ``percent[1]`` per cent of the positive.  Equal scores go by ascending id.

    Rows with a null label, a null vector, or a null or non-finite component take no part.
    Repeated rows count as different ones, and a null id comes last.  Shorter vectors
    have zeros at the end.  Ids and labels are integers; scaled components stay below 2**24.
    Anchors are searched in blocks of ``block_anchors``, one pass over the vectors each.
    """
    table = _by_length(
        vectors.select(
            F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(label_col).cast("long").alias("label"),
            F.coalesce(anchor, F.lit(False)).alias("chosen"), F.col(vector_col).alias("vector"),
        ),
        scale,
    )
    figures = table.agg(F.max(F.length("vector")), F.count_if("chosen")).first()
    dimensions, blocks = (figures[0] or 0) // 4, figures[1] // block_anchors + 1
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    mined = vectors.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = table.where(F.col("chosen") & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == block))
        anchors = Vectors.read(rows.select("row", "id", "label", "vector").toArrow(), dimensions)
        own = np.zeros((len(anchors), 4), np.int64)
        own[:, 0] = np.arange(len(anchors))
        anywhere = np.full(len(anchors), np.inf)
        best = _found(table, anchors, own, -anywhere, anywhere, True, positives, bucket_rows).collect()
        place = {row: i for i, row in enumerate(anchors.row.tolist())}
        asked = np.array(sorted((place[r["anchor"]], r["row"], r["id"], r["score"]) for r in best), np.int64).reshape(-1, 4)
        low, high = -(-percent[0] * asked[:, 3] // 100), percent[1] * asked[:, 3] // 100
        found = _found(table, anchors, asked, low.astype(float), high, False, negatives, bucket_rows)
        ids = (F.nullif(F.col(c), F.lit(_NO_ID)).alias(name) for c, name in (("anchor_id", "anchor_id"), ("positive_id", "positive_id"), ("id", "negative_id")))
        mined = mined.unionByName(stored(found.select(*ids, "rank", "positive_score", F.col("score").alias("negative_score")), "negatives"))
    return mined

"""Packing tokenised documents into as few fixed-length training sequences as possible.

Which pieces share a sequence depends only on their lengths, and there are no more lengths
than tokens in a sequence.  So the packing is planned on the count of each length, which
stays small for any number of documents, and Spark then deals the pieces out by their rank
within their length.

The plan first shrinks the instance by dominance (Martello and Toth): a pair that is at
least as good as every other set with its larger piece is fixed for good.  The rest is
placed best-fit, longest first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starsight.llm import bpe
from starsight.llm.tables import record_batch, stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenised_pieces(docs: DataFrame, definition: Broadcast, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The token pieces of ``docs`` (doc_id, text): each document's ids and ``end_id``, cut
    every ``capacity`` ids.  A null or empty text has the single id ``end_id``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = bpe.encoder(definition), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in bpe.texts([batch]):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield record_batch(rows, PIECES)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


@dataclass
class Bins:
    """``count`` sequences with the same content: (length, pieces of it) in order."""

    count: int
    content: list[tuple[int, int]] = field(default_factory=list)

    def used(self) -> int:
        return sum(length * pieces for length, pieces in self.content)


def plan(lengths: dict[int, int], capacity: int) -> list[Bins]:
    """Sequences for ``lengths`` (pieces of each length), each filled up to ``capacity``."""
    left = {w: n for w, n in lengths.items() if n}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError("every piece must have between 1 and capacity tokens")
    return _dominant(left, capacity) + _best_fit(left, capacity)


def _dominant(left: dict[int, int], capacity: int) -> list[Bins]:
    """Take from ``left`` the sets that dominate every other set with one of their pieces:
    a piece that no other fits beside; a pair that fills the sequence; and, where only one
    more piece can fit, the longest that does."""
    fixed, sizes = [], sorted(left)

    def take(piece: int, other: int | None) -> None:
        pair = piece == other
        n = left[piece] // 2 if pair else min(left[piece], left.get(other, left[piece]))
        if n:
            fixed.append(Bins(n, [(piece, 2)] if pair else [(piece, 1)] + ([(other, 1)] if other else [])))
        for w in {piece, other} - {None}:
            left[w] -= n * (2 if pair else 1)
            if not left[w]:
                del left[w]
                sizes.remove(w)

    for w in sorted(left, reverse=True):
        if w in left and capacity - w in left:
            take(w, capacity - w)
        while w in left:
            room = capacity - w
            # The two shortest of all other pieces, longer ones than this included.
            others = [s for s in sizes[:3] for _ in range(min(left[s] - (s == w), 2))][:2]
            if not others or others[0] > room:
                take(w, None)
                continue
            if len(others) == 2 and sum(others) <= room:
                break
            at = bisect_left(sizes, room + 1) - 1
            take(w, sizes[at - 1] if sizes[at] == w and left[w] < 2 else sizes[at])
    return fixed


def _best_fit(left: dict[int, int], capacity: int) -> list[Bins]:
    """The remaining pieces, longest first, each in the fullest sequence with room for it."""
    rooms: list[int] = []
    open_bins: dict[int, list[Bins]] = {}

    def put(bins: Bins, room: int) -> None:
        if room not in open_bins:
            insort(rooms, room)
            open_bins[room] = []
        open_bins[room].append(bins)

    for w in sorted(left, reverse=True):
        n = left[w]
        while n:
            at = bisect_left(rooms, w)
            if at < len(rooms):
                room = rooms[at]
                bins = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room], rooms[at]
            else:
                room = capacity
                bins = Bins(-(-n // (capacity // w)))
            # The fullest sequence stays the fullest, so it takes pieces of this length
            # until none fits; all of the group do the same, as far as the pieces last.
            each = min(room // w, n)
            full = min(bins.count, n // each)
            if full < bins.count:
                put(Bins(bins.count - full, bins.content), room)
            put(Bins(full, [*bins.content, (w, each)]), room - each * w)
            n -= full * each
    return [b for group in open_bins.values() for b in group]


def pack(pieces: DataFrame, capacity: int = 4096, block_rows: int = 50_000) -> DataFrame:
    """``pieces`` (a stored table with ``doc_id``, ``piece`` and ``length``) with
    ``sequence_id`` and ``offset``, gapless from 0 in every sequence.

    Pieces are ranked within their length in blocks of about ``block_rows``, so a length
    that many documents share is never ranked in one task.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequences = [], 0  # (length, first rank, pieces of it in a sequence, sequence, offset)
    ranks = dict.fromkeys(counts, 0)
    for bins in plan(counts, capacity):
        offset = 0
        for length, each in bins.content:
            slots.append((length, ranks[length], each, sequences, offset))
            ranks[length] += bins.count * each
            offset += length * each
        sequences += bins.count
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5)

    blocks = 64 + sum(counts.values()) // block_rows
    placed = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("length", "_block")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    ranked = (
        placed.withColumn("_rank", F.row_number().over(within) - 1)
        .join(starts, ["length", "_block"])
        .select(*pieces.columns, (F.col("_before") + F.col("_rank")).alias("_rank"))
    )

    names = [*pieces.columns, "sequence_id", "offset"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0] << 40 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_rank"))
            _, first, each, sequence, offset = table[np.searchsorted(keys, length << 40 | rank, side="right") - 1].T
            kept = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "_rank"]
            dealt = (sequence + (rank - first) // each, offset + (rank - first) % each * length)
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, dealt)], names)

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(deal, schema)


def pack_documents(docs: DataFrame, definition: Broadcast, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's pieces with their place in the packed sequences.  An empty table
    packs into none."""
    return pack(stored(tokenised_pieces(docs, definition, capacity, end_id), "pieces"), capacity)

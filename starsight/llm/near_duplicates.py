"""Near-duplicate documents: an exact similarity join on the Jaccard index of word shingles.

Under any fixed order of all shingles, two sets with a Jaccard index of t share a shingle
among the first (1 - t) of each.  This holds for every order, so a pair must pass several:

1. All shingles of the corpus are counted in hash slots, and the orders put those in fuller
   slots last.  Documents that share a shingle of the first order's prefix are candidates.
2. Candidates must share one in a second order's prefix too, and their sketches must not
   differ by more than similar sets can.
3. Only then are the full sets compared.

Groups of copies are linked without forming their pairs: the candidates of one shingle are
first compared with a single one of them.  Afterwards only candidates that are still in
different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight.llm.tables import likely, numbered, placed, record_batch, spare, stored, without
from starsight.operators.components import connected_components

_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB],
    dtype=np.uint64,
)


def _mixed(h: np.ndarray, factor: np.uint64) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * factor
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct shingles of ``width`` words as sorted 64-bit hashes.  A-Z count as a-z,
    and ASCII blanks separate words.  A shorter text is one shingle; an empty one has none."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").encode().lower().split()), dtype=np.uint64)
    if not len(words):
        return words
    words = np.concatenate([words, np.zeros(max(0, width - len(words)), np.uint64)])
    n = len(words) - width + 1
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = _mixed(total + words[k : k + n], _FACTORS[k % len(_FACTORS)])
    return np.unique(total)


def _prefix(length: int, percent: int) -> int:
    """How many first shingles of a set must include one of any similar set's first ones."""
    return length - -(-percent * length // 100) + 1


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """For each of at least 1024 hash ranges, whether it holds an odd number of tokens.  Two
    sketches differ in no more bits than their sets have tokens of their own."""
    bits = 2 << max(9, int(len(tokens)).bit_length())
    odd = np.bincount((tokens >> np.uint64(8)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The same sketch over fewer hash ranges."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def _may_be_similar(a: bytes, b: bytes, size_a: int, size_b: int, percent: int) -> bool:
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    words = min(len(x), len(y))
    differing = int(np.bitwise_count(_folded(x, words) ^ _folded(y, words)).sum())
    return (100 + percent) * differing <= (100 - percent) * (size_a + size_b)


#: Hash slots in which shingles are counted; a level of one byte for each is sent to the tasks.
SLOTS = 1 << 22
_BLOCK = 1 << 14


def _slot(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(20)).astype(np.int64) & (SLOTS - 1)


def _levels(texts: DataFrame, width: int) -> np.ndarray:
    """How full each slot is after counting the distinct shingles of every text: four levels
    per doubling.  Slots can only overstate how frequent a shingle is, and they only shape
    the orders; any order finds all pairs."""

    def blocks(counts: np.ndarray, kind: type) -> pa.RecordBatch:
        parts = [(i, part.astype(kind).tobytes()) for i, part in enumerate(counts.reshape(-1, _BLOCK)) if part.any()]
        return record_batch(parts, "block int, counts binary")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, _slot(shingles(text.as_py(), width)), 1)
        yield blocks(np.minimum(counts, 65535), np.uint16)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.uint16).astype(np.int64)
        levels = ((i, np.ceil(4 * np.log2(np.maximum(part, 1))).astype(np.uint8).tobytes()) for i, part in sums.items())
        yield record_batch(list(levels), "block int, counts binary")

    schema = "block int, counts binary"
    summed = texts.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(total, schema)
    levels = np.zeros((SLOTS // _BLOCK, _BLOCK), np.uint8)
    for row in summed.collect():
        levels[row["block"]] = np.frombuffer(row["counts"], np.uint8)
    return levels.ravel()


def _compared(pairs: DataFrame, outlines: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, as (src, dst)."""
    # Only the outlines of rows in pairs are moved to where the pairs are.
    pairs = stored(pairs.select("a", "b"), "candidates")
    rows = stored(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "compared")
    known = likely(outlines.select("row", "place", "size", "second", "sketch"), rows, "row")
    known = stored(known.join(rows, "row", "left_semi"), "outlined")
    left, right = (known.select(*(F.col(c).alias(f"{side}_{c}") for c in ("row", "size", "second", "sketch"))) for side in "ab")
    both = pairs.join(left, F.col("a") == F.col("a_row")).join(right, F.col("b") == F.col("b_row"))
    columns = [f"{side}_{c}" for c in ("size", "second", "sketch") for side in "ab"]

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b, na, nb, pa_, pb, sa, sb in zip(*(batch.column(i).to_pylist() for i in range(8)), strict=True):
                if _may_be_similar(sa, sb, na, nb, percent) and len(np.intersect1d(np.frombuffer(pa_, np.uint16), np.frombuffer(pb, np.uint16))):
                    kept.append((a, b))
            yield record_batch(kept, "a long, b long")

    left_over = stored(both.select("a", "b", *columns).mapInArrow(promising, "a long, b long"), "pairs")

    places = (known.select(F.col("row").alias(side), F.col("place").alias(f"{side}_place")) for side in "ab")
    wanted = stored(left_over.join(next(places), "a").join(next(places), "b"), "wanted")

    # The texts come to the pairs: they take less room than their sets.
    x, y = (
        likely(texts.select(F.col("place").alias(f"{side}_place"), F.col("text").alias(name)), wanted, f"{side}_place")
        for side, name in ("ax", "by")
    )
    both = y.join(wanted, "b_place").join(x, "a_place")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, x = None, None
        for batch in batches:
            kept = []
            for a, b, text, other in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if a != last:
                    last, x = a, shingles(text.as_py(), width)
                y = shingles(other.as_py(), width)
                common = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    kept.append((a, b))
            yield record_batch(kept, "src long, dst long")

    return stored(both.select("a", "b", "x", "y").mapInArrow(similar, "src long, dst long"), "links")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, place: Column | None = None
) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id``, ``kept`` and ``place`` for every row of
    ``docs``.

    Two documents are linked when their shingle sets have a Jaccard index of at least
    ``percent`` / 100; a component holds all documents connected by links, is named by its
    smallest id and keeps one row with that id.  Null and empty texts have no shingles and
    stand alone.  Repeated rows are linked like any copies.  Ids are 64-bit integers.
    ``place`` names the rows, such as ``file_place()``; else a numbered copy is stored.
    """
    texts = docs.select(*([] if place is None else [place.alias("place")]), F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id"))
    texts = (numbered(texts, "place") if place is None else texts).select("place", "text", "id")
    shared = docs.sparkSession.sparkContext.broadcast(_levels(texts, width))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingles(text.as_py(), width)
                level, first = levels[_slot(found)], _prefix(len(found), percent) if len(found) else 0
                # One order takes the hashes within a level upwards, the other downwards.
                order = np.argsort(level, kind="stable")[:first]
                other = found[::-1][np.argsort(level[::-1], kind="stable")[:first]]
                # A shingle in a slot of its own occurs in no other document.
                places = np.flatnonzero(level[order])
                second = np.unique((other[levels[_slot(other)] > 0] >> np.uint64(48)).astype(np.uint16))
                sketch = _sketch(found)
                rows.append(
                    (len(found), xxhash.xxh3_128_digest(found.tobytes()), found[order[places]].view(np.int64), places.astype(np.int32),
                     second.tobytes(), _folded(sketch, 8), sketch.tobytes())
                )
            columns = zip(*rows, strict=True) if rows else [()] * len(types)
            made = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *made], schema.names)

    types = [pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.binary()]
    schema = T.StructType(
        [texts.schema["place"], texts.schema["id"]]
        + T._parse_datatype_string("size int, digest binary, first array<long>, at array<int>, second binary, brief array<long>, sketch binary").fields
    )
    outlines = stored(texts.mapInArrow(outline, schema).withColumn("row", F.monotonically_increasing_id()), "outlines")

    # Documents with equal sets are one vertex: the row of the smallest id among them.
    name = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    same = outlines.where("size > 0").groupBy("digest").agg(F.min(name).alias("name"), F.min("row").alias("vertex"))
    same = stored(same.select("digest", "name", "vertex"), "classes")
    copies = outlines.select("digest", "row").join(same.select("digest", "vertex"), "digest").where("row <> vertex")
    vertices = without(outlines.where("size > 0").select("row", "size", "first", "at"), stored(copies.select("row"), "copies"), "row")

    # ``behind`` counts the shingles of the set from this one on.
    tokens = vertices.select("row", "size", F.explode(F.arrays_zip("first", "at")).alias("t")).select(
        F.col("t.first").alias("token"), "row", (F.col("size") - F.col("t.at")).alias("behind")
    )
    alike = Window.partitionBy("token")
    groups = tokens.withColumns({"pivot": F.min("row").over(alike), "last": F.max("row").over(alike)}).where("pivot < last").drop("last")
    groups = stored(groups, "groups")
    stars = groups.where("row <> pivot").select(F.col("pivot").alias("a"), F.col("row").alias("b")).distinct()
    links = _compared(stars, outlines, texts, width, percent)

    # What the first comparison left apart, shingle by shingle.
    found = connected_components(links)
    labelled = groups.join(found, groups["row"] == found["vertex"], "left").select(
        "token", "row", "behind", F.coalesce("component", "row").alias("part")
    )
    parts = {"low": F.min("part").over(alike), "high": F.max("part").over(alike)}
    apart = stored(labelled.withColumns(parts).where("low < high").drop("low", "high"), "open")
    apart = apart.join(likely(outlines.select("row", "size", "brief"), apart, "row"), "row")
    apart = stored(apart, "apart")
    one, other = (
        apart.select("token", *(F.col(c).alias(f"{c}_{side}") for c in ("row", "size", "behind", "part", "brief"))) for side in "ab"
    )
    # The first shingle that two sets share in the common order has all others behind it.
    both_sizes = F.col("size_a") + F.col("size_b")
    behind = F.least("behind_a", "behind_b")
    differing = sum(F.bit_count(F.get("brief_a", F.lit(i)).bitwiseXOR(F.get("brief_b", F.lit(i)))) for i in range(8))
    rest = (
        one.join(other, "token")
        .where("row_a < row_b and part_a <> part_b")
        .where((100 + percent) * behind >= percent * both_sizes)
        .where((100 + percent) * differing <= (100 - percent) * both_sizes)
        .select(F.col("row_a").alias("a"), F.col("row_b").alias("b"))
        .distinct()
        .join(stars, ["a", "b"], "left_anti")
    )
    links = links.unionByName(_compared(rest, outlines, texts, width, percent))
    components = stored(connected_components(links), "components")

    merged = same.join(components, same["vertex"] == components["vertex"], "left").select(
        "digest", "name", F.coalesce("component", same["vertex"]).alias("part")
    )
    names_of = merged.groupBy("part").agg(F.min("name").alias("smallest"))
    classes = stored(merged.join(names_of, "part").select("digest", "smallest"), "named")
    return outlines.select("row", "place", "id", "size", "digest").join(classes, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("smallest.id", "id").alias("component_id"),
        (F.coalesce("smallest.row", "row") == F.col("row")).alias("kept"),
        "place",
    )


def drop_near_duplicates(docs: DataFrame, place: Column | None = None, **options) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id; all
    columns intact.  Documents without words stay."""
    row = spare(docs, "row")
    rows = placed(docs, row, place)
    dropped = near_duplicates(rows, place=F.col(row), **options).where(~F.col("kept")).select(F.col("place").alias(row))
    return without(rows, stored(dropped, "near-copies"), row).select(*docs.columns)

"""Reading document tables and cutting lineage between the phases of an operator."""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.session import checkpoint_root

#: A run of the white space that separates words, as a regular expression.
GAP = r"[\x20\x09-\x0D]+"

#: Whether Spark removes the shuffle files of a query as soon as it ends.
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written once to a new folder of the shared checkpoint directory and read back.

    Later steps then neither repeat the work nor depend on executors that held it, and
    the planner knows the table's true size, so it broadcasts the table only when small.
    The shuffle files behind it are of no more use and go at once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{what}-{uuid4().hex}"
    tidy = spark.conf.get(_TIDY, "false")
    spark.conf.set(_TIDY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_TIDY, tidy)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, row: str) -> DataFrame:
    """``df`` with a number for each of its rows as ``row``, stored.

    A number made while reading depends on how the files are split, which follows the cores
    at hand: another scan could give it to another row.  All uses of the number must
    therefore read this table.
    """
    return stored(df.withColumn(row, F.monotonically_increasing_id()), "numbered")


def file_place() -> Column:
    """Names each row of a DataFrame just read from Parquet files by its file and place in it:
    the same name in every scan, without storing anything."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))


def placed(df: DataFrame, row: str, place: Column | None) -> DataFrame:
    """``df`` with ``place``, which must name its rows, as ``row``; without one a numbered copy."""
    return numbered(df, row) if place is None else df.withColumn(row, place)


#: Keys are marked in this many words of 64 bits, few enough to send to every task.
_WORDS = 1 << 17


def _marked(df: DataFrame, keys: DataFrame, key: str, mark: str) -> DataFrame:
    """``df`` with a flag ``mark``: false only if its ``key`` is surely not in ``keys``."""
    word, bits = spare(df, "word"), spare(df, "bits")
    hashed = F.xxhash64(key)
    place, bit = F.pmod(hashed, F.lit(_WORDS)), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")
    marks = keys.groupBy(place.alias(word)).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(bits))
    found = df.withColumn(word, place).join(F.broadcast(marks), word, "left")
    return found.withColumn(mark, F.coalesce(F.getbit(bits, bit), F.lit(0)) == 1).drop(word, bits)


def likely(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``df`` without most of the rows whose ``key`` is not in ``keys``; a join with ``keys``
    then moves few rows in vain.  ``keys`` should be stored, as it is read once more."""
    mark = spare(df, "marked")
    return _marked(df, keys, key, mark).where(mark).drop(mark)


def without(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``df`` without the rows whose ``key`` is in ``keys``, which should be stored.  Most of
    the rows that stay are not moved.  ``df`` is read twice and must give the same rows."""
    mark = spare(df, "marked")
    marked = _marked(df, keys, key, mark)
    doubtful = marked.where(mark).drop(mark).join(keys.select(key), key, "left_anti")
    return marked.where(~F.col(mark)).select(*df.columns).unionByName(doubtful.select(*df.columns))


def words(text: Column) -> Column:
    """The words of a text: maximal runs of characters other than the six ASCII blanks.
    A null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def spare(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch with the names and types of a ``name type, ...`` schema."""
    types = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    names, kinds = zip(*(column.split() for column in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds, strict=True)], names)

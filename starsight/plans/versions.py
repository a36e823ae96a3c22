"""Stored tables whose rows are replaced in one step.

A table has two slots for its rows.  New rows go to the slot that is not in use; a version
file of a few bytes, written last, then makes that slot the current one.  A job that stops at
any point therefore leaves either all the old rows or all the new ones, and storage never
holds more than two versions.  The parts of a partitioned table switch one by one.

Only one job may write a table at a time.  A reader keeps its version until the next but one
is written.

    <path>/rows/[<column>=<value>/]slot=<0 or 1>/   the rows, as Parquet
    <path>/versions/[<column>=<value>/]<0 or 1>/    the number of the version in that slot
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = "part string, version long, slot int"


def path_is_missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def _newest(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Version and slot of each part's current rows; the only part of a table without
    partitions has an empty name."""
    try:
        rows = spark.read.schema(_VERSION).option("recursiveFileLookup", "true").json(f"{path}/versions").collect()
    except AnalysisException as error:
        if not path_is_missing(error):
            raise
        rows = []
    newest: dict[str, tuple[int, int]] = {}
    for r in rows:
        newest[r["part"]] = max(newest.get(r["part"], (-1, -1)), (r["version"], r["slot"]))
    return newest


def slot_folder(path: str, slot: int, part: str = "") -> str:
    return "/".join(filter(None, [path.rstrip("/"), "rows", part, f"slot={slot}"]))


def current_folder(spark: SparkSession, path: str, part: str = "") -> str | None:
    """The folder with the current rows, or None before the first version."""
    found = _newest(spark, path.rstrip("/")).get(part)
    return found and slot_folder(path, found[1], part)


def replace(spark: SparkSession, df: DataFrame, path: str, part: str = "") -> str:
    """Replace the rows of the table at ``path``, or of its part ``<column>=<value>``, with
    ``df`` and return their folder.  ``df`` may read the table itself."""
    path = path.rstrip("/")
    version, used = _newest(spark, path).get(part, (0, 0))
    slot = 1 - used
    df.write.mode("overwrite").parquet(slot_folder(path, slot, part))
    _switch(spark, path, part, version + 1, slot)
    return slot_folder(path, slot, part)


def _switch(spark: SparkSession, path: str, part: str, version: int, slot: int) -> None:
    stamp = spark.createDataFrame([(part, version, slot)], _VERSION).coalesce(1)
    stamp.write.mode("overwrite").json("/".join(filter(None, [path, "versions", part, str(slot)])))


def read(spark: SparkSession, path: str, struct: T.StructType | None = None) -> DataFrame:
    """The current rows of all parts, with the column that names the parts.  Without any
    version yet: an empty table if ``struct`` says of which columns, else an error."""
    path = path.rstrip("/")
    folders = [slot_folder(path, slot, part) for part, (_, slot) in sorted(_newest(spark, path).items())]
    if not folders:
        if struct is None:
            raise FileNotFoundError(f"no version of a table at {path}")
        return spark.createDataFrame([], struct)
    reader = spark.read.option("basePath", f"{path}/rows")
    return (reader.schema(struct) if struct else reader).parquet(*folders).drop("slot")

"""Tables derived from a folder of inputs, stored once and found again by later queries.

A stored table is filed under the state of the input files and of this library's code, so a
changed input or a changed rule leads to a new table, and a rerun finds the one that is there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import cache
from importlib.resources import files

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.session import run_path, work_path

#: One row for each time the tables were made.
ENTRY = "made timestamp, paths array<string>"


@cache
def code_digest() -> str:
    """Changes with the code that derives tables."""
    digest, folders = hashlib.sha256(), [files("wardcast") / name for name in ("functions", "operators", "plans")]
    for source in [files("wardcast") / "presets.py", *(f for folder in folders for f in sorted(folder.iterdir(), key=lambda f: f.name))]:
        if source.name.endswith(".py"):
            digest.update(source.read_bytes())
    return digest.hexdigest()[:16]


def input_state(spark: SparkSession, base: str, tables: Sequence[str]) -> str:
    """Changes with the path, size or time of any file of the tables; contents are not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{base.rstrip('/')}/{{{','.join(tables)}}}{{,.parquet}}")
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = found.agg(F.count("*"), F.sum(each)).first()
    return f"{count}_{total}".replace("-", "m")


def paths(spark: SparkSession, state: str, *names: str) -> list[str] | None:
    """The folders of the stored tables of these names, or None if they were not made from this state."""
    try:
        made = spark.read.schema(ENTRY).parquet(_entry(spark, state, names)).orderBy(F.desc("made")).first()
        return made["paths"] if made else None
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def find(spark: SparkSession, state: str, *names: str) -> list[DataFrame] | None:
    """The stored tables of these names, or None if they were not made from this state."""
    found = paths(spark, state, *names)
    return found and [spark.read.parquet(path) for path in found]


def find_or_make(spark: SparkSession, state: str, make: Callable[[], Sequence[DataFrame]], *names: str) -> list[DataFrame]:
    """The stored tables of these names; `make` returns them if they have to be made.

    The entry that names them is written last, so a job that fails halfway leaves nothing that
    a later one could take for whole.
    """
    found = find(spark, state, *names)
    if found is None:
        new = [run_path(spark, name) for name in names]
        for df, path in zip(make(), new, strict=True):
            df.write.parquet(path)
        found = [spark.read.parquet(path) for path in new]
        entry = spark.range(1).select(F.current_timestamp().alias("made"), F.array(*map(F.lit, new)).alias("paths"))
        entry.write.mode("append").parquet(_entry(spark, state, names))
    return found


def _entry(spark: SparkSession, state: str, names: Sequence[str]) -> str:
    return work_path(spark, "stored", code_digest(), state, "-".join(names))

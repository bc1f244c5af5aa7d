"""Named tables whose current version changes in one step.

A table is a set of parts, each a folder of Parquet files: one for each value of a column, or a
single one. Replacing a part writes a new folder and then an entry that names the parts of all
tables from now on. The entry is a single file, so readers see either the old tables or the new
ones, also when several tables change together, and a job that fails before it changes nothing.
Parts that did not change keep their files, however large the table is.

One job at a time may change a catalogue; of two at once, the later entry wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.session import run_path, table_path, work_path

#: The parts of every table: name -> part -> folder.
ENTRY = "version bigint, tables map<string, map<string, string>>"
#: The part of a table that has only one, and that of rows without a value.
WHOLE, NONE = "all", "none"


@dataclass(frozen=True)
class Catalogue:
    """The tables recorded in the folder `path`."""

    spark: SparkSession
    path: str

    def _entry(self) -> tuple[int, dict[str, dict[str, str]]]:
        try:
            entry = self.spark.read.schema(ENTRY).parquet(self.path).orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            entry = None
        return (entry["version"], entry["tables"]) if entry else (0, {})

    def parts(self, name: str) -> dict[str, str]:
        """The current parts of a table and their folders; none if there is no such table."""
        return dict(self._entry()[1].get(name, {}))

    def table(self, name: str) -> DataFrame:
        """The current version of a table."""
        parts = self.parts(name)
        if not parts:
            raise LookupError(f"there is no table {name}")
        return self.spark.read.parquet(*parts.values())

    def publish(self, tables: dict[str, dict[str, str]]) -> None:
        """Make these parts the current ones of their tables, all at once; other tables stay."""
        version, current = self._entry()
        row = [(version + 1, current | tables)]
        self.spark.createDataFrame(row, ENTRY).coalesce(1).write.mode("append").parquet(self.path)


def shared_catalogue(spark: SparkSession) -> Catalogue:
    """The catalogue in the session's shared folder."""
    return Catalogue(spark, work_path(spark, "catalogue"))


def write_part(df: DataFrame, name: str) -> str:
    """Write rows to a new folder, which no table names yet."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return path


def write_parts(df: DataFrame, name: str, by: str) -> dict[str, str]:
    """Write rows to one new folder for each value of the column `by`, which must be few; the column is left out."""
    if df.isEmpty():
        return {WHOLE: write_part(df.drop(by), name)}
    path = run_path(df.sparkSession, name)
    df.withColumn("_part", F.coalesce(F.col(by).cast("string"), F.lit(NONE))).drop(by).write.partitionBy("_part").parquet(path)
    values = df.sparkSession.read.parquet(path).select(F.col("_part").cast("string")).distinct().collect()
    return {value: table_path(path, f"_part={value}") for (value,) in values}

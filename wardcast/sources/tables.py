"""Reading stored tables by name and replacing them on write."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardcast.session import table_path


def scan_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table `<base>/<name>.parquet` (or a folder `<base>/<name>`)."""
    path = table_path(base, name)
    try:
        return spark.read.parquet(path + ".parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.parquet(path)


def scan_utf8_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Typed UTF-8 CSV files with a header line; a byte-order mark and blank lines are skipped."""
    return spark.read.option("header", True).option("encoding", "UTF-8").schema(schema).csv(path)


def write_table(df: DataFrame, base: str, name: str, partition_by: list[str] | None = None) -> str:
    """Replace the Parquet table `<base>/<name>`; a rerun replaces, never appends."""
    path = table_path(base, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def export_csv(df: DataFrame, path: str) -> str:
    """Write a report as one CSV file with a header line and no index column.

    Reports are small aggregates, so one output partition is cheap, and
    the stages before it keep their own tasks; the write itself
    replaces any earlier report at `path`.
    """
    df.repartition(1).write.mode("overwrite").option("header", True).csv(path)
    return path

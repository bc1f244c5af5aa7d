"""Yearly foreign-resident files whose headers drift from year to year.

A plain CSV scan maps columns by position, so a year without the total column would put
households into the total. Each file is therefore read whole (they are one table per
year, a few dozen lines), its first line taken as its header, and every value placed by
the header name, through aliases that cover the drifting names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import presets


def _field(fields: Column, header: Column, aliases: list[str]) -> Column:
    """The value under whichever alias the file's header uses; NULL when it has none."""
    pos = F.lit(0)
    for alias in aliases:
        pos = F.when(pos > 0, pos).otherwise(F.array_position(header, alias))
    value = F.when(pos > 0, F.element_at(fields, pos.cast("int")))
    return F.nullif(value, F.lit(""))


def read_resident_files(
    spark: SparkSession,
    folder: str,
    aliases: dict[str, str] = presets.RESIDENT_HEADER_ALIASES,
) -> DataFrame:
    """Rows `(source_file, header, ward_label, male, female, total, households)` of every CSV in `folder`."""
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_name").alias("source_file"), F.col("value"))
    )
    lines = files.select(
        "source_file",
        F.split(F.regexp_replace(F.col("value"), "^\ufeff", ""), "\r?\n").alias("_lines"),
    )
    header = F.element_at(F.col("_lines"), 1)
    rows = lines.select(
        "source_file",
        header.alias("header"),
        F.posexplode(F.slice(F.col("_lines"), 2, F.size("_lines"))).alias("_pos", "_line"),
    ).where(F.length(F.trim(F.col("_line"))) > 0)
    names = {}
    for text, name in aliases.items():
        names.setdefault(name, []).append(text)
    head = F.split(F.col("header"), ",")
    fields = F.split(F.col("_line"), ",")
    col_of = {
        "ward_label": "ward_label",
        "foreign_male_counts": "male",
        "foreign_female_counts": "female",
        "total_counts": "total",
        "include_foreign_household_counts": "households",
    }
    return rows.select(
        "source_file",
        (F.col("_pos") + 1).cast("int").alias("row_no"),
        "header",
        *[
            (_field(fields, head, names[name]) if out == "ward_label" else _field(fields, head, names[name]).cast("long")).alias(out)
            for name, out in col_of.items()
        ],
    )

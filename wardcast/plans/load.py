"""The load job: source files and cell tables into raw tables, then typed silver tables.

Tables live under a warehouse folder as `<warehouse>/raw/<name>` and
`<warehouse>/silver/<name>`; every write replaces the table, so a rerun leaves the same
tables. Raw deal ids are random, so they are written once and silver reads them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.operators.cleaning import clean_transactions
from wardcast.operators.side_tables import facility_count, guests_by_year, residents_from_rows
from wardcast.session import ensure_folder, table_path
from wardcast.sources.deal_files import ingest_deal_files
from wardcast.sources.named_csv import read_named_csv
from wardcast.sources.resident_files import read_resident_files
from wardcast.sources.tables import scan_table, write_table
from wardcast.sources.versions import WHOLE, Catalogue, write_part


def ingest_residents(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Read the drifting resident files, replace the raw and silver resident tables; returns silver."""
    raw_ns, silver_ns = table_path(warehouse, "raw"), table_path(warehouse, "silver")
    write_table(read_resident_files(spark, folder), raw_ns, "residents")
    write_table(residents_from_rows(scan_table(spark, raw_ns, "residents")), silver_ns, "residents")
    return scan_table(spark, silver_ns, "residents")


def ingest_lodging_files(catalogue: Catalogue, folder: str) -> DataFrame:
    """Read the published lodging list, replace the raw table `lodgings` and the facility counts made from it; returns raw."""
    rows = read_named_csv(catalogue.spark, folder, presets.LODGING_HEADERS).drop("source_file")
    raw = write_part(rows, "lodgings")
    counts = write_part(facility_count(catalogue.spark.read.parquet(raw)), "silver-facilities")
    catalogue.publish({"lodgings": {WHOLE: raw}, "silver_facilities": {WHOLE: counts}})
    return catalogue.table("lodgings")


def ingest_event_calendars(catalogue: Catalogue, folder: str) -> DataFrame:
    """Read every program's event calendar and replace the table `milestones`; the program is the start of the file's name."""
    rows = read_named_csv(catalogue.spark, folder, presets.CALENDAR_HEADERS, f"*{presets.CALENDAR_SUFFIX}")
    program = F.left("source_file", F.length("source_file") - len(presets.CALENDAR_SUFFIX)).alias("program")
    path = write_part(rows.select(program, *(name for name, _ in presets.CALENDAR_HEADERS.values())), "milestones")
    catalogue.publish({"milestones": {WHOLE: path}})
    return catalogue.table("milestones")


def raw_to_silver(
    spark: SparkSession,
    deal_folder: str,
    resident_folder: str,
    guest_cells: DataFrame,
    lodgings: DataFrame,
    warehouse: str,
) -> DataFrame:
    """Run the whole load and return `(table_name, n_rows)` of the written tables.

    Deal values that do not parse stop the job (ANSI casts) instead of reaching silver;
    `wardcast.operators.cleaning.validate_raw_deals` lists them beforehand.
    """
    raw_ns, silver_ns = table_path(warehouse, "raw"), table_path(warehouse, "silver")
    ensure_folder(raw_ns)
    ensure_folder(silver_ns)
    raw = ingest_deal_files(spark, deal_folder, raw_ns, "deals")
    write_table(guest_cells, raw_ns, "guest_cells")
    write_table(lodgings, raw_ns, "lodgings")
    write_table(clean_transactions(raw, strict=True), silver_ns, "deals")
    ingest_residents(spark, resident_folder, warehouse)
    write_table(guests_by_year(scan_table(spark, raw_ns, "guest_cells")), silver_ns, "guests")
    write_table(facility_count(scan_table(spark, raw_ns, "lodgings")), silver_ns, "facilities")
    counts = []
    for name, ns, table in [
        ("raw_deals", raw_ns, "deals"),
        ("silver_deals", silver_ns, "deals"),
        ("silver_residents", silver_ns, "residents"),
        ("silver_guests", silver_ns, "guests"),
        ("silver_facilities", silver_ns, "facilities"),
    ]:
        counts.append((name, scan_table(spark, ns, table).count()))
    return spark.createDataFrame(counts, "table_name string, n_rows long").select(
        "table_name", F.col("n_rows").cast("long")
    )

"""Side tables keyed by year, ward or station, built from their raw rows.

Each result is small by construction: one row per year, ward-year, ward or station name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.functions.parsing import haversine_km, ward_from_address
from wardcast.operators.stats import broadcast_checked


def year_from_filename(file_col: str = "source_file"):
    """Year given by the first four characters of a file name."""
    return F.substring(F.col(file_col), 1, 4).cast("long")


def guests_by_year(
    cells: DataFrame,
    label: str = presets.PREFECTURE_LABEL,
    total_column: int = presets.GUEST_TOTAL_COLUMN,
) -> DataFrame:
    """Yearly foreign-guest total of the prefecture from workbook cells `(source_file, row_no, col_no, cell_text)`.

    A label row is one whose column-0 text contains `label`; each gives one row with the
    integer of its total column (NULL when that cell is absent).
    """
    rows = cells.groupBy("source_file", "row_no").agg(
        F.max(F.when(F.col("col_no") == 0, F.col("cell_text"))).alias("_label"),
        F.max(F.when(F.col("col_no") == total_column, F.col("cell_text"))).alias("_total"),
    )
    return rows.where(F.col("_label").contains(label)).select(
        year_from_filename().alias("year"),
        F.col("_total").cast("long").alias("actual_foreign_guests"),
    )


def residents_from_rows(
    rows: DataFrame,
    total_marker: str = presets.TOTAL_MARKER,
    strip_prefix: str = presets.PREFECTURE_CITY_PREFIX,
) -> DataFrame:
    """Counts per ward and year from resident rows `(source_file, header, ward_label, male, female, total, households)`.

    Total rows are dropped, a long prefix is removed from ward names, and the total is
    male + female in a file whose header has no total column.
    """
    has_total = F.array_contains(F.split(F.col("header"), ","), "計")
    label = F.col("ward_label")
    ward = F.when(label.startswith(strip_prefix), F.substring(label, len(strip_prefix) + 1, 1 << 30)).otherwise(label)
    return rows.where(~label.contains(total_marker)).select(
        ward.alias("municipality"),
        year_from_filename().alias("year"),
        F.col("male").cast("long").alias("foreign_male_counts"),
        F.col("female").cast("long").alias("foreign_female_counts"),
        F.when(has_total, F.col("total")).otherwise(F.col("male") + F.col("female")).cast("long").alias("total_counts"),
        F.col("households").cast("long").alias("include_foreign_household_counts"),
    )


def facility_count(lodgings: DataFrame, address: str = "facility_location") -> DataFrame:
    """Lodging facilities per ward taken from the address; rows without a ward form the NULL group."""
    return (
        lodgings.select(ward_from_address(address).alias("municipality"))
        .groupBy("municipality")
        .agg(F.count(F.lit(1)).alias("facility_count"))
    )


def locate_places(
    names: DataFrame,
    gazetteer: DataFrame,
    anchor: tuple[float, float] = presets.VENUE_ANCHOR,
    name_col: str = "nearest_station",
) -> DataFrame:
    """Coordinates of each distinct name and its distance to `anchor`; unknown names stay with NULLs."""
    distinct = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    gaz = broadcast_checked(
        gazetteer.select(F.col("station_name").alias(name_col), "latitude", "longitude")
    )
    located = distinct.join(gaz, name_col, "left")
    return located.select(
        name_col,
        "latitude",
        "longitude",
        haversine_km("latitude", "longitude", anchor[0], anchor[1]).alias("distance_to_venue_km"),
    )


def station_distances(gazetteer: DataFrame, anchor: tuple[float, float] = presets.VENUE_ANCHOR) -> DataFrame:
    """`(nearest_station, distance_to_venue_km)` for every gazetteer entry."""
    return gazetteer.select(
        F.col("station_name").alias("nearest_station"),
        haversine_km("latitude", "longitude", anchor[0], anchor[1]).alias("distance_to_venue_km"),
    )


def unlocated_names(df: DataFrame, gazetteer: DataFrame, name_col: str = "nearest_station") -> DataFrame:
    """Names used by `df` that the gazetteer lacks, with the number of rows naming each."""
    gaz = broadcast_checked(gazetteer.select(F.col("station_name").alias(name_col)).distinct())
    return (
        df.where(F.col(name_col).isNotNull())
        .groupBy(name_col)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(gaz, name_col, "left_anti")
    )


def first_milestone_pivot(milestones: DataFrame, types=presets.EVENT_TYPES) -> DataFrame:
    """Earliest year of each event type per program and ward, one column per type."""
    return (
        milestones.groupBy("program", "municipality")
        .pivot("event_type", list(types))
        .agg(F.min("year"))
        .select("program", "municipality", *[F.col(t).cast("long").alias(t) for t in types])
    )


def milestone_years_by_ward(milestones: DataFrame, programs=presets.PROGRAMS, types=presets.EVENT_TYPES) -> DataFrame:
    """One row per ward with the earliest year of every program and type as `<program>_<type>` columns."""
    return milestones.groupBy("municipality").agg(
        *[
            F.min(F.when((F.col("program") == p) & (F.col("event_type") == e), F.col("year"))).cast("long").alias(f"{p}_{e}")
            for p in programs
            for e in types
        ]
    )


def event_step_flags(
    df: DataFrame,
    milestones: DataFrame,
    year_col: str = "transaction_year",
    programs=presets.PROGRAMS,
    types=presets.EVENT_TYPES,
) -> DataFrame:
    """Add `<program>_<type>_flag`: 1 when the row's year is at least the ward's first year of that milestone.

    Existing flag columns are replaced, so the operator can be applied again after the
    year changes.
    """
    names = [f"{p}_{e}" for p in programs for e in types]
    flags = [f"{n}_flag" for n in names]
    years = broadcast_checked(milestone_years_by_ward(milestones, programs, types).withColumnRenamed("municipality", "_ward"))
    base = df.drop(*[c for c in flags if c in df.columns])
    joined = base.join(years, base["municipality"] == years["_ward"], "left")
    return joined.select(
        *[base[c] for c in base.columns],
        *[
            F.coalesce((F.col(year_col) >= F.col(n)).cast("int"), F.lit(0)).alias(f)
            for n, f in zip(names, flags)
        ],
    )

"""Queries of the feature stage: silver rows, unit prices, lags, side-table joins and flags.

Each query takes a session and the folder of input tables and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.operators import cleaning, features, side_tables
from wardcast.operators.side_tables import guests_by_year
from wardcast.operators.stats import broadcast_checked
from wardcast.plans.inputs import Inputs, keep
from wardcast.sources.workbooks import cells_of_workbooks

log = logging.getLogger(__name__)


def clean_deals_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Typed silver rows of the city's transactions, written as the silver table.

    The casts are strict: a value that does not parse stops the write (see
    `validate_raw_deals` for the quarantine list).
    """
    return Inputs(spark, base).store_silver()


def validate_raw_deals(spark: SparkSession, base: str) -> DataFrame:
    """Raw deal values the silver casts cannot read, one row per (id, column); the raw rows
    holding them are kept in a quarantine table apart from silver."""
    inp = Inputs(spark, base)
    bad = keep(cleaning.validate_raw_deals(inp.deals), "deal_bad_values")
    keep(inp.deals.join(bad.select("id").distinct(), "id", "left_semi"), "deal_quarantine")
    return bad


def unit_price_table(spark: SparkSession, base: str) -> DataFrame:
    """Price per square metre of every city transaction."""
    return cleaning.unit_price_table(Inputs(spark, base).silver)


def ward_yearly_median_lags(spark: SparkSession, base: str) -> DataFrame:
    """Each ward's exact yearly median unit price with its 1 to 5 observed-year lags."""
    return features.ward_yearly_median_lags(Inputs(spark, base).silver)


def attach_lag_features(spark: SparkSession, base: str) -> DataFrame:
    """The ward's lagged yearly medians on every transaction."""
    silver = Inputs(spark, base).silver
    lags = features.ward_yearly_median_lags(silver)
    return features.attach_lag_features(silver.select("id", "municipality", "transaction_year"), lags).select(
        "id", "municipality", "transaction_year", *presets.LAG_COLUMNS
    )


def calendar_year_lags(spark: SparkSession, base: str) -> DataFrame:
    """Each ward's median in the five calendar years before each target year."""
    medians = features.ward_yearly_median_lags(Inputs(spark, base).silver).select(
        "municipality", "transaction_year", "median_price"
    )
    first, last = presets.CALENDAR_LAG_TARGETS
    return features.calendar_year_lags(medians, first, last)


def first_milestone_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Earliest year of each milestone type per program and ward."""
    return side_tables.first_milestone_pivot(Inputs(spark, base).milestones)


def event_step_flags(spark: SparkSession, base: str) -> DataFrame:
    """Eight 0/1 milestone flags on every transaction."""
    inp = Inputs(spark, base)
    rows = inp.silver.select("id", "municipality", "transaction_year")
    return side_tables.event_step_flags(rows, inp.milestones)


def locate_stations(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates and venue distance of every station named by city transactions, written
    as the station-distance table; the number of names not found is logged."""
    located = keep(Inputs(spark, base).located_stations, "station_distance")
    missing = located.where(F.col("latitude").isNull()).count()
    log.info("stations not found in the gazetteer: %d", missing)
    return located


def unlocated_stations(spark: SparkSession, base: str) -> DataFrame:
    """Station names of city transactions that the gazetteer lacks, with their row counts."""
    inp = Inputs(spark, base)
    return side_tables.unlocated_names(inp.silver, inp.stations)


def attach_station_distance(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction's nearest-station distance to the venue."""
    inp = Inputs(spark, base)
    dist = broadcast_checked(inp.located_stations.select("nearest_station", "distance_to_venue_km"))
    return inp.silver.select("id", "nearest_station").join(dist, "nearest_station", "left").select(
        "id", "nearest_station", "distance_to_venue_km"
    )


def enrich_with_guests(spark: SparkSession, base: str) -> DataFrame:
    """The year's foreign-guest total on every transaction."""
    inp = Inputs(spark, base)
    g = broadcast_checked(inp.guests.select(F.col("year").alias("transaction_year"), "actual_foreign_guests"))
    return inp.silver.select("id", "transaction_year").join(g, "transaction_year", "left").select(
        "id", "transaction_year", "actual_foreign_guests"
    )


def enrich_with_residents(spark: SparkSession, base: str) -> DataFrame:
    """The ward's foreign-resident counts for the transaction year on every transaction."""
    inp = Inputs(spark, base)
    r = broadcast_checked(
        inp.residents.select("municipality", F.col("year").alias("transaction_year"), *presets.RESIDENT_COUNTS)
    )
    return inp.silver.select("id", "municipality", "transaction_year").join(
        r, ["municipality", "transaction_year"], "left"
    ).select("id", "municipality", "transaction_year", *presets.RESIDENT_COUNTS)


def enrich_with_facility_count(spark: SparkSession, base: str) -> DataFrame:
    """The ward's lodging-facility count on every transaction."""
    inp = Inputs(spark, base)
    f = broadcast_checked(inp.facilities.where(F.col("municipality").isNotNull()))
    return inp.silver.select("id", "municipality").join(f, "municipality", "left").select(
        "id", "municipality", "facility_count"
    )


def ingest_guest_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Each year's prefecture foreign-guest total from workbook cells, written as the silver guest table."""
    return keep(Inputs(spark, base).guests, "silver_guests")


def ingest_guest_xlsx(spark: SparkSession, base: str) -> DataFrame:
    """Each year's prefecture foreign-guest total read from .xlsx workbooks, written as the raw cells and the silver table."""
    workbooks = Inputs(spark, base).table("guest_workbooks").withColumnRenamed("file_name", "source_file")
    cells = keep(cells_of_workbooks(workbooks), "raw_guest_cells")
    return keep(guests_by_year(cells), "silver_guests")


def ingest_lodging_list(spark: SparkSession, base: str) -> DataFrame:
    """Lodging facilities per ward, the ward taken from the address, written as the silver table."""
    return keep(Inputs(spark, base).facilities, "silver_facilities")


def build_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The 46-column feature table, stored for reports and the model."""
    return Inputs(spark, base).features


# Reference SQL (DuckDB), used by the tests to check the queries above on whole tables. The
# tables are registered under their names, and the cleaned deals as `silver`.

SILVER_CTE_SQL = """
WITH priced AS (
  SELECT s.* REPLACE (CASE WHEN area_no_max_limit_flag = 1 THEN 2000 ELSE area_sqm END AS area_sqm),
    CAST(transaction_price AS DOUBLE) / NULLIF(CASE WHEN area_no_max_limit_flag = 1 THEN 2000 ELSE area_sqm END, 0)
      AS price_per_sqm
  FROM silver s
),
ward_year AS (
  SELECT municipality, transaction_year, median(price_per_sqm) AS median_price
  FROM priced
  WHERE municipality IS NOT NULL AND transaction_year IS NOT NULL AND price_per_sqm IS NOT NULL
  GROUP BY 1, 2
),
lags AS (
  SELECT *,
    lag(median_price, 1) OVER w AS median_price_1year_ago, lag(median_price, 2) OVER w AS median_price_2year_ago,
    lag(median_price, 3) OVER w AS median_price_3year_ago, lag(median_price, 4) OVER w AS median_price_4year_ago,
    lag(median_price, 5) OVER w AS median_price_5year_ago
  FROM ward_year WINDOW w AS (PARTITION BY municipality ORDER BY transaction_year)
),
guests AS (
  SELECT CAST(substring(source_file, 1, 4) AS BIGINT) AS year, CAST(total AS BIGINT) AS actual_foreign_guests
  FROM (
    SELECT source_file, row_no,
      max(CASE WHEN col_no = 0 THEN cell_text END) AS label, max(CASE WHEN col_no = 13 THEN cell_text END) AS total
    FROM guest_cells GROUP BY 1, 2
  ) WHERE contains(label, '大阪府')
),
residents AS (
  SELECT CASE WHEN starts_with(ward_label, '大阪府大阪市') THEN substring(ward_label, 7) ELSE ward_label END AS municipality,
    CAST(substring(source_file, 1, 4) AS BIGINT) AS year,
    CAST(male AS BIGINT) AS foreign_male_counts, CAST(female AS BIGINT) AS foreign_female_counts,
    CAST(CASE WHEN list_contains(string_split(header, ','), '計') THEN total ELSE male + female END AS BIGINT) AS total_counts,
    CAST(households AS BIGINT) AS include_foreign_household_counts
  FROM resident_files WHERE NOT contains(ward_label, '合計')
),
facilities AS (
  SELECT ward AS municipality, count(*) AS facility_count FROM (
    SELECT CASE WHEN strpos(substring(facility_location, 7), '区') > 0
      THEN substring(substring(facility_location, 7), 1, strpos(substring(facility_location, 7), '区')) END AS ward
    FROM lodgings
  ) GROUP BY 1
),
firsts AS (
  SELECT municipality,
    min(CASE WHEN program = 'expo' AND event_type = 'announcement' THEN year END) AS ea,
    min(CASE WHEN program = 'expo' AND event_type = 'development_start' THEN year END) AS es,
    min(CASE WHEN program = 'expo' AND event_type = 'development_completion' THEN year END) AS ec,
    min(CASE WHEN program = 'expo' AND event_type = 'implementation' THEN year END) AS ei,
    min(CASE WHEN program = 'ir' AND event_type = 'announcement' THEN year END) AS ia,
    min(CASE WHEN program = 'ir' AND event_type = 'development_start' THEN year END) AS is_,
    min(CASE WHEN program = 'ir' AND event_type = 'development_completion' THEN year END) AS ic,
    min(CASE WHEN program = 'ir' AND event_type = 'implementation' THEN year END) AS ii
  FROM milestones GROUP BY 1
),
located AS (
  SELECT n.nearest_station, s.latitude, s.longitude,
    2 * 6371.0 * asin(sqrt(CASE WHEN s.latitude IS NULL OR s.longitude IS NULL THEN NULL ELSE least(
      pow(sin((radians(34.6517082) - radians(s.latitude)) / 2), 2)
      + cos(radians(s.latitude)) * cos(radians(34.6517082))
        * pow(sin((radians(135.3895961) - radians(s.longitude)) / 2), 2), 1) END)) AS distance_to_venue_km
  FROM (SELECT DISTINCT nearest_station FROM silver WHERE nearest_station IS NOT NULL) n
  LEFT JOIN stations s ON s.station_name = n.nearest_station
)
"""

FLAG_COLUMNS_SQL = """
  CAST(coalesce(p.transaction_year >= f.ea, false) AS INTEGER) AS expo_announcement_flag,
  CAST(coalesce(p.transaction_year >= f.es, false) AS INTEGER) AS expo_development_start_flag,
  CAST(coalesce(p.transaction_year >= f.ec, false) AS INTEGER) AS expo_development_completion_flag,
  CAST(coalesce(p.transaction_year >= f.ei, false) AS INTEGER) AS expo_implementation_flag,
  CAST(coalesce(p.transaction_year >= f.ia, false) AS INTEGER) AS ir_announcement_flag,
  CAST(coalesce(p.transaction_year >= f.is_, false) AS INTEGER) AS ir_development_start_flag,
  CAST(coalesce(p.transaction_year >= f.ic, false) AS INTEGER) AS ir_development_completion_flag,
  CAST(coalesce(p.transaction_year >= f.ii, false) AS INTEGER) AS ir_implementation_flag
"""

FEATURES_CTE_SQL = SILVER_CTE_SQL + """,
features AS (
  SELECT p.id, p.type, p.price_info_class, p.municipality_code, p.municipality, p.nearest_station, p.layout,
    p.structure, p."use", p.future_use, p.city_planning, p.renovation, p.transaction_notes, p.transaction_price,
    p.coverage_ratio, p.floor_area_ratio, p.area_sqm, p.area_no_max_limit_flag, p.building_year,
    p.building_before_war_flag, p.time_range_write_flag, p.time_no_max_limit_flag, p.time_to_station,
    p.transaction_year, p.transaction_quarter, g.actual_foreign_guests, r.foreign_male_counts,
    r.foreign_female_counts, r.total_counts, r.include_foreign_household_counts, fc.facility_count, p.price_per_sqm,
    l.median_price_1year_ago, l.median_price_2year_ago, l.median_price_3year_ago, l.median_price_4year_ago,
    l.median_price_5year_ago,
""" + FLAG_COLUMNS_SQL + """,
    loc.distance_to_venue_km
  FROM priced p
  LEFT JOIN guests g ON g.year = p.transaction_year
  LEFT JOIN residents r ON r.municipality = p.municipality AND r.year = p.transaction_year
  LEFT JOIN facilities fc ON fc.municipality = p.municipality
  LEFT JOIN lags l ON l.municipality = p.municipality AND l.transaction_year = p.transaction_year
  LEFT JOIN firsts f ON f.municipality = p.municipality
  LEFT JOIN located loc ON loc.nearest_station = p.nearest_station
)
"""

UNIT_PRICE_TABLE_SQL = SILVER_CTE_SQL + "SELECT id, area_sqm, price_per_sqm FROM priced"
WARD_YEARLY_MEDIAN_LAGS_SQL = SILVER_CTE_SQL + "SELECT * FROM lags"
ATTACH_LAG_FEATURES_SQL = SILVER_CTE_SQL + """
SELECT s.id, s.municipality, s.transaction_year, l.median_price_1year_ago, l.median_price_2year_ago,
  l.median_price_3year_ago, l.median_price_4year_ago, l.median_price_5year_ago
FROM silver s LEFT JOIN lags l ON l.municipality = s.municipality AND l.transaction_year = s.transaction_year
"""
CALENDAR_YEAR_LAGS_SQL = SILVER_CTE_SQL + """
SELECT w.municipality, t.target_year,
  max(CASE WHEN y.transaction_year = t.target_year - 1 THEN y.median_price END) AS median_price_1year_ago,
  max(CASE WHEN y.transaction_year = t.target_year - 2 THEN y.median_price END) AS median_price_2year_ago,
  max(CASE WHEN y.transaction_year = t.target_year - 3 THEN y.median_price END) AS median_price_3year_ago,
  max(CASE WHEN y.transaction_year = t.target_year - 4 THEN y.median_price END) AS median_price_4year_ago,
  max(CASE WHEN y.transaction_year = t.target_year - 5 THEN y.median_price END) AS median_price_5year_ago
FROM (SELECT DISTINCT municipality FROM ward_year) w
CROSS JOIN (SELECT CAST(range AS BIGINT) AS target_year FROM range(2015, 2027)) t
LEFT JOIN ward_year y ON y.municipality = w.municipality
GROUP BY 1, 2
"""
FIRST_MILESTONE_PIVOT_SQL = """
SELECT program, municipality,
  min(CASE WHEN event_type = 'announcement' THEN year END) AS announcement,
  min(CASE WHEN event_type = 'development_start' THEN year END) AS development_start,
  min(CASE WHEN event_type = 'development_completion' THEN year END) AS development_completion,
  min(CASE WHEN event_type = 'implementation' THEN year END) AS implementation
FROM milestones GROUP BY 1, 2
"""
EVENT_STEP_FLAGS_SQL = SILVER_CTE_SQL + "SELECT p.id, p.municipality, p.transaction_year, " + FLAG_COLUMNS_SQL + """
FROM silver p LEFT JOIN firsts f ON f.municipality = p.municipality
"""
LOCATE_STATIONS_SQL = SILVER_CTE_SQL + "SELECT * FROM located"
UNLOCATED_STATIONS_SQL = SILVER_CTE_SQL + """
SELECT nearest_station, count(*) AS n_rows FROM silver
WHERE nearest_station IS NOT NULL AND nearest_station NOT IN (SELECT station_name FROM stations)
GROUP BY 1
"""
ATTACH_STATION_DISTANCE_SQL = SILVER_CTE_SQL + """
SELECT s.id, s.nearest_station, l.distance_to_venue_km
FROM silver s LEFT JOIN located l ON l.nearest_station = s.nearest_station
"""
ENRICH_WITH_GUESTS_SQL = SILVER_CTE_SQL + """
SELECT s.id, s.transaction_year, g.actual_foreign_guests FROM silver s LEFT JOIN guests g ON g.year = s.transaction_year
"""
ENRICH_WITH_RESIDENTS_SQL = SILVER_CTE_SQL + """
SELECT s.id, s.municipality, s.transaction_year, r.foreign_male_counts, r.foreign_female_counts, r.total_counts,
  r.include_foreign_household_counts
FROM silver s LEFT JOIN residents r ON r.municipality = s.municipality AND r.year = s.transaction_year
"""
ENRICH_WITH_FACILITY_COUNT_SQL = SILVER_CTE_SQL + """
SELECT s.id, s.municipality, f.facility_count FROM silver s LEFT JOIN facilities f ON f.municipality = s.municipality
"""
INGEST_GUEST_WORKBOOKS_SQL = SILVER_CTE_SQL + "SELECT * FROM guests"
INGEST_LODGING_LIST_SQL = SILVER_CTE_SQL + "SELECT * FROM facilities"
BUILD_FEATURE_TABLE_SQL = FEATURES_CTE_SQL + "SELECT * FROM features"
VALIDATE_RAW_DEALS_SQL = """
SELECT id, column_name, value FROM (
  SELECT id, 'transaction_price' AS column_name, transaction_price AS value,
    NOT regexp_full_match(transaction_price, '[0-9]+') AS bad FROM deals
  UNION ALL SELECT id, 'coverage_ratio', coverage_ratio, NOT regexp_full_match(coverage_ratio, '[0-9]+') FROM deals
  UNION ALL SELECT id, 'floor_area_ratio', floor_area_ratio, NOT regexp_full_match(floor_area_ratio, '[0-9]+') FROM deals
  UNION ALL SELECT id, 'area_sqm', area_sqm, NOT (regexp_full_match(area_sqm, '[0-9]+') OR area_sqm = '2,000㎡以上') FROM deals
  UNION ALL SELECT id, 'building_year', building_year,
    NOT (building_year = '戦前' OR regexp_full_match(building_year, '[0-9]{4}年')) FROM deals
  UNION ALL SELECT id, 'time_to_station', time_to_station, NOT (regexp_full_match(time_to_station, '[0-9]+')
    OR time_to_station IN ('30分～60分', '1H～1H30', '1H30～2H', '2H～')) FROM deals
  UNION ALL SELECT id, 'transaction_period', transaction_period,
    NOT regexp_full_match(transaction_period, '[0-9]{4}年第[1-4]四半期') FROM deals
) WHERE value IS NOT NULL AND bad
"""

"""Queries of the descriptive stage: counts, profiles, segment medians and quarterly panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.operators import reports
from wardcast.operators.cleaning import with_unit_price
from wardcast.plans.features import FEATURES_CTE_SQL, SILVER_CTE_SQL
from wardcast.plans.inputs import Inputs
from wardcast.session import run_path
from wardcast.sources.tables import export_csv

SEGMENT_ATTRIBUTES = (
    ("layout", "layout"),
    ("structure", "structure"),
    ("station_group", "station_group"),
    ("build_year_group", "build_year_group"),
    ("renovation_group", "renovation_group"),
)


def cell_counts(spark: SparkSession, base: str) -> DataFrame:
    """Transactions per ward, year and quarter."""
    return reports.cell_counts(Inputs(spark, base).silver)


def missing_cells(spark: SparkSession, base: str) -> DataFrame:
    """Ward, year and quarter combinations of the observed grid without a transaction."""
    return reports.missing_cells(Inputs(spark, base).silver)


def value_counts_layout(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each layout, most frequent first."""
    return reports.value_counts(Inputs(spark, base).silver, "layout")


def mean_area_by_ward(spark: SparkSession, base: str) -> DataFrame:
    """Mean floor area per ward of the feature table, smallest first."""
    feats = with_unit_price(Inputs(spark, base).silver).select("municipality", "area_sqm")
    return reports.group_mean(feats, "municipality", "area_sqm", "mean_area_sqm")


def distance_price_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of station distance and unit price per quarter."""
    feats = Inputs(spark, base).features.select(
        "transaction_year", "transaction_quarter", "distance_to_venue_km", "price_per_sqm"
    )
    return reports.correlation_by_period(feats, "distance_to_venue_km", "price_per_sqm")


def profile_silver_columns(spark: SparkSession, base: str) -> DataFrame:
    """Type, non-NULL count and exact distinct count of every silver column."""
    return reports.profile_columns(Inputs(spark, base).silver)


def approx_profile_columns(spark: SparkSession, base: str) -> DataFrame:
    """The silver profile with approximate distinct counts, for very large tables."""
    return reports.profile_columns(Inputs(spark, base).silver, approximate=True)


def distinct_values_report(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values, NULL included, of the categorical silver columns with row counts."""
    return reports.distinct_values(Inputs(spark, base).silver, ["layout", "structure", "renovation", "nearest_station"])


def reconcile_resident_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each resident file's ward rows against its own total row."""
    return reports.reconcile_totals(Inputs(spark, base).table("resident_files"))


def quarterly_median_panel(spark: SparkSession, base: str) -> DataFrame:
    """Exact median unit price per ward and quarter, and for the whole city."""
    return reports.quarterly_median_panel(with_unit_price(Inputs(spark, base).silver))


def approx_quarterly_median(spark: SparkSession, base: str) -> DataFrame:
    """Approximate ward-quarter median unit price, rank error far below 1% of the group."""
    return reports.quarterly_median_panel(with_unit_price(Inputs(spark, base).silver), approximate=True)


def flag_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Ward-by-year median of each event flag of the feature table."""
    feats = Inputs(spark, base).features.where(F.col("transaction_year").isNotNull())
    return reports.flag_medians(feats, ["municipality", "transaction_year"])


def segment_yearly_medians(spark: SparkSession, base: str) -> DataFrame:
    """Host-ward yearly median unit price by layout, structure, walk, age and renovation."""
    priced = with_unit_price(Inputs(spark, base).silver)
    return reports.segment_medians(priced, SEGMENT_ATTRIBUTES).select(
        "attribute_type", "attribute_value", "year", "price_per_sqm", "n_rows"
    )


def segment_report(priced: DataFrame) -> DataFrame:
    """The dashboard's long segment report: four attributes, layouts restricted to the report's list."""
    out = reports.segment_medians(
        priced, presets.REPORT_ATTRIBUTES, value_filters={"layout": presets.REPORT_LAYOUTS}
    )
    return out.select("attribute_value", "year", "price_per_sqm", "attribute_type")


def segment_trend_report(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Host-ward segment report, also written as one CSV file."""
    spark_out = out_path or run_path(spark, "segment_trend_report")
    report = segment_report(with_unit_price(Inputs(spark, base).silver)).persist()
    export_csv(report, spark_out)
    return report


# Reference SQL (DuckDB, tables registered as views under their names), used by the tests.

CELL_COUNTS_SQL = SILVER_CTE_SQL + """
SELECT municipality, transaction_year, transaction_quarter, count(*) AS n_rows
FROM silver WHERE transaction_year IS NOT NULL GROUP BY 1, 2, 3
"""
MISSING_CELLS_SQL = SILVER_CTE_SQL + """,
present AS (SELECT DISTINCT municipality, transaction_year, transaction_quarter FROM silver WHERE transaction_year IS NOT NULL)
SELECT w.municipality, y.transaction_year, q.transaction_quarter
FROM (SELECT DISTINCT municipality FROM present) w, (SELECT DISTINCT transaction_year FROM present) y,
  (SELECT DISTINCT transaction_quarter FROM present) q
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.municipality IS NOT DISTINCT FROM w.municipality
  AND p.transaction_year = y.transaction_year AND p.transaction_quarter = q.transaction_quarter)
"""
VALUE_COUNTS_LAYOUT_SQL = SILVER_CTE_SQL + """
SELECT layout, n_rows, row_number() OVER (ORDER BY n_rows DESC, layout) AS position
FROM (SELECT layout, count(*) AS n_rows FROM silver WHERE layout IS NOT NULL GROUP BY 1)
"""
DISTINCT_VALUES_REPORT_SQL = SILVER_CTE_SQL + """
SELECT 'layout' AS column_name, layout AS value, count(*) AS n_rows FROM silver GROUP BY 1, 2
UNION ALL SELECT 'structure', structure, count(*) FROM silver GROUP BY 1, 2
UNION ALL SELECT 'renovation', renovation, count(*) FROM silver GROUP BY 1, 2
UNION ALL SELECT 'nearest_station', nearest_station, count(*) FROM silver GROUP BY 1, 2
"""
RECONCILE_RESIDENT_TOTALS_SQL = """
SELECT source_file,
  CAST(sum(CASE WHEN NOT contains(ward_label, '合計') THEN male END) AS BIGINT) AS sum_male,
  CAST(sum(CASE WHEN NOT contains(ward_label, '合計') THEN female END) AS BIGINT) AS sum_female,
  CAST(sum(CASE WHEN NOT contains(ward_label, '合計') THEN total END) AS BIGINT) AS sum_total,
  CAST(sum(CASE WHEN NOT contains(ward_label, '合計') THEN households END) AS BIGINT) AS sum_households,
  CAST(max(CASE WHEN contains(ward_label, '合計') THEN male END) AS BIGINT) AS file_male,
  CAST(max(CASE WHEN contains(ward_label, '合計') THEN female END) AS BIGINT) AS file_female,
  CAST(max(CASE WHEN contains(ward_label, '合計') THEN total END) AS BIGINT) AS file_total,
  CAST(max(CASE WHEN contains(ward_label, '合計') THEN households END) AS BIGINT) AS file_households,
  coalesce(sum_male = file_male, false) AND coalesce(sum_female = file_female, false)
    AND coalesce(sum_total = file_total, false) AND coalesce(sum_households = file_households, false) AS matches
FROM resident_files GROUP BY source_file HAVING bool_or(contains(ward_label, '合計'))
"""
QUARTERLY_MEDIAN_PANEL_SQL = SILVER_CTE_SQL + """
SELECT municipality, transaction_year, transaction_quarter, median(price_per_sqm) AS median_price_per_sqm,
  count(*) AS n_rows
FROM priced WHERE transaction_year IS NOT NULL AND price_per_sqm IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT '大阪市', transaction_year, transaction_quarter, median(price_per_sqm), count(*)
FROM priced WHERE transaction_year IS NOT NULL AND price_per_sqm IS NOT NULL GROUP BY 2, 3
"""
SEGMENT_YEARLY_MEDIANS_SQL = SILVER_CTE_SQL + """,
host AS (
  SELECT transaction_year AS year, price_per_sqm, layout, structure,
    CASE WHEN time_to_station <= 10 THEN '駅徒歩10分以内（駅チカ）' WHEN time_to_station > 10 THEN '駅徒歩11分以上（駅トオ）' END
      AS station_group,
    CASE WHEN building_year >= 2000 THEN '築浅' WHEN building_year < 2000 THEN '築古' END AS build_year_group,
    CASE WHEN renovation = '改装済み' THEN 'リノベ済み' ELSE '未リノベ・不明' END AS renovation_group
  FROM priced WHERE municipality = '潮見区' AND transaction_year IS NOT NULL AND price_per_sqm IS NOT NULL
),
long AS (
  SELECT 'layout' AS attribute_type, layout AS attribute_value, year, price_per_sqm FROM host
  UNION ALL SELECT 'structure', structure, year, price_per_sqm FROM host
  UNION ALL SELECT 'station_group', station_group, year, price_per_sqm FROM host
  UNION ALL SELECT 'build_year_group', build_year_group, year, price_per_sqm FROM host
  UNION ALL SELECT 'renovation_group', renovation_group, year, price_per_sqm FROM host
)
SELECT attribute_type, attribute_value, year, median(price_per_sqm) AS price_per_sqm, count(*) AS n_rows
FROM long WHERE attribute_value IS NOT NULL GROUP BY 1, 2, 3
"""
MEAN_AREA_BY_WARD_SQL = SILVER_CTE_SQL + """
SELECT municipality, mean_area_sqm, n_rows,
  row_number() OVER (ORDER BY mean_area_sqm, municipality) AS position
FROM (SELECT municipality, avg(area_sqm) AS mean_area_sqm, count(*) AS n_rows FROM priced
      WHERE area_sqm IS NOT NULL GROUP BY 1)
"""
DISTANCE_PRICE_CORRELATION_SQL = FEATURES_CTE_SQL + """
SELECT transaction_year, transaction_quarter, make_date(CAST(transaction_year AS INTEGER),
    CAST(transaction_quarter * 3 - 2 AS INTEGER), 1) AS date, count(*) AS n_pairs,
  CASE WHEN count(*) >= 2 AND stddev_samp(distance_to_venue_km) > 0 AND stddev_samp(price_per_sqm) > 0
    THEN covar_samp(distance_to_venue_km, price_per_sqm) / (stddev_samp(distance_to_venue_km) * stddev_samp(price_per_sqm))
  END AS correlation
FROM features
WHERE distance_to_venue_km IS NOT NULL AND price_per_sqm IS NOT NULL AND transaction_year IS NOT NULL
GROUP BY 1, 2
"""
FLAG_PIVOT_SQL = FEATURES_CTE_SQL + """
SELECT municipality, transaction_year,
  median(expo_announcement_flag) AS expo_announcement_flag,
  median(expo_development_start_flag) AS expo_development_start_flag,
  median(expo_development_completion_flag) AS expo_development_completion_flag,
  median(expo_implementation_flag) AS expo_implementation_flag,
  median(ir_announcement_flag) AS ir_announcement_flag,
  median(ir_development_start_flag) AS ir_development_start_flag,
  median(ir_development_completion_flag) AS ir_development_completion_flag,
  median(ir_implementation_flag) AS ir_implementation_flag
FROM features WHERE transaction_year IS NOT NULL GROUP BY 1, 2
"""
PROFILE_SILVER_COLUMNS_SQL = SILVER_CTE_SQL + ",\nprofile AS (\n" + "\n  UNION ALL ".join(
    f"SELECT {i} AS ord, '{c}' AS column_name, '{t}' AS data_type, count(*) AS row_count, "
    f"count(\"{c}\") AS non_null_count, count(DISTINCT \"{c}\") AS distinct_count FROM silver"
    for i, (c, t) in enumerate(
        [(c, "string") for c in presets.SILVER_TEXT_COLUMNS]
        + [(c, "int" if c.endswith("_flag") else "bigint") for c in presets.SILVER_COLUMNS[len(presets.SILVER_TEXT_COLUMNS):]]
    )
) + "\n)\nSELECT column_name, data_type, row_count, non_null_count, distinct_count FROM profile ORDER BY ord"

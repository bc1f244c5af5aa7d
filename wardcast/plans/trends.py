"""Queries of the trend stage: quarterly panel, decomposition and the analyses of its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.functions.parsing import quarter_start
from wardcast.operators import panel, reports, timeseries
from wardcast.operators.cleaning import with_unit_price
from wardcast.plans.inputs import Inputs
from wardcast.session import run_path
from wardcast.sources.tables import export_csv


def _medians(silver: DataFrame) -> DataFrame:
    return reports.quarterly_median_panel(with_unit_price(silver))


def quarterly_panel_from_medians(medians: DataFrame) -> DataFrame:
    return panel.build_quarterly_panel(medians.where(F.col("municipality") != presets.CITY_LABEL))


def decomposed_from_silver(silver: DataFrame) -> DataFrame:
    """Decomposition of every ward series and the city series, computed from silver rows."""
    medians = _medians(silver).persist()
    full = quarterly_panel_from_medians(medians)
    city = medians.where(F.col("municipality") == presets.CITY_LABEL).withColumn(
        "date", quarter_start("transaction_year", "transaction_quarter")
    )
    return timeseries.decompose(timeseries.trend_series(full, city))


def decomposed(inp: Inputs) -> DataFrame:
    """The stored decomposition of every ward series and the city series."""
    return inp.stored(lambda: [decomposed_from_silver(inp.silver)], "decomposed_trends")[0]


def build_quarterly_panel(spark: SparkSession, base: str) -> DataFrame:
    """Complete ward-by-quarter panel of median unit prices, gaps filled linearly."""
    return quarterly_panel_from_medians(_medians(Inputs(spark, base).silver))


def decompose_ward_trends(spark: SparkSession, base: str) -> DataFrame:
    """Trend, seasonal and residual of every ward series and the city series."""
    return decomposed(Inputs(spark, base))


def growth_from_base(spark: SparkSession, base: str) -> DataFrame:
    """Trend growth from 2023Q2 to each of the last three quarters of 2025."""
    return timeseries.growth_from_base(decomposed(Inputs(spark, base)))


def residual_bands(spark: SparkSession, base: str) -> DataFrame:
    """Residuals flagged against the city's 95% band."""
    return timeseries.residual_bands(decomposed(Inputs(spark, base)))


def match_surges_to_milestones(spark: SparkSession, base: str) -> DataFrame:
    """Every price surge of a ward with the event milestones the ward saw in the three years before."""
    inp = Inputs(spark, base)
    return timeseries.match_surges(timeseries.residual_bands(decomposed(inp)), inp.milestones)


def residual_extremes(spark: SparkSession, base: str) -> DataFrame:
    """The three highest and three lowest residual quarters of each series."""
    return timeseries.residual_extremes(decomposed(Inputs(spark, base)))


def residual_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Ten-bin residual histogram of each series."""
    return timeseries.residual_histogram(decomposed(Inputs(spark, base)))


def trend_comparison_report(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Host ward, comparison ward and city trends stacked for a dashboard, also written as one CSV."""
    report = timeseries.trend_comparison(decomposed(Inputs(spark, base))).persist()
    export_csv(report, out_path or run_path(spark, "trend_comparison_report"))
    return report

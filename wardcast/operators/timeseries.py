"""Trend decomposition of every series of a panel and the analyses of its parts.

Series are short (one value per quarter), so the decomposition runs one series per
group in `applyInPandas`; everything after it is built-in aggregates and windows over
the decomposed table, which has one row per series and quarter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.operators.stl import decompose_frame

DECOMPOSED_SCHEMA = "series string, date date, value double, trend double, seasonal double, resid double"


def trend_series(panel: DataFrame, city_medians: DataFrame, city_label: str = presets.CITY_LABEL) -> DataFrame:
    """`(series, date, value)`: each ward's filled series without leading NULLs, plus the city series as is."""
    wards = panel.where(F.col("filled_price_per_sqm").isNotNull()).select(
        F.col("municipality").alias("series"), "date", F.col("filled_price_per_sqm").alias("value")
    )
    city = city_medians.select(
        F.lit(city_label).alias("series"), "date", F.col("median_price_per_sqm").alias("value")
    )
    return wards.unionByName(city)


def decompose(series: DataFrame, period: int = 4, min_length: int = 8) -> DataFrame:
    """STL of every series: `(series, date, value, trend, seasonal, resid)`; short series give no rows."""

    def run(pdf):
        return decompose_frame(pdf, period=period, min_length=min_length)

    return series.groupBy("series").applyInPandas(run, DECOMPOSED_SCHEMA)


def growth_from_base(
    decomposed: DataFrame,
    base_date: str = presets.GROWTH_BASE_DATE,
    target_dates: Sequence[str] = presets.GROWTH_TARGET_DATES,
) -> DataFrame:
    """Trend growth in percent from the base date to each target date, per series."""
    targets = F.array(*[F.to_date(F.lit(d)) for d in target_dates])
    series = decomposed.select("series").distinct()
    base = decomposed.where(F.col("date") == F.to_date(F.lit(base_date))).select("series", F.col("trend").alias("base_trend"))
    tgt = decomposed.select("series", F.col("date").alias("target_date"), F.col("trend").alias("target_trend"))
    out = (
        series.select("series", F.explode(targets).alias("target_date"))
        .join(base, "series", "left")
        .join(tgt, ["series", "target_date"], "left")
    )
    growth = F.when(
        F.col("base_trend").isNotNull() & F.col("target_trend").isNotNull() & (F.col("base_trend") != 0),
        (F.col("target_trend") - F.col("base_trend")) / F.col("base_trend") * 100,
    )
    return out.select("series", "target_date", "base_trend", "target_trend", growth.alias("growth_pct"))


def residual_bands(decomposed: DataFrame, benchmark: str = presets.CITY_LABEL, z: float = 1.96) -> DataFrame:
    """Band of ±z sample standard deviations of the benchmark's residuals, applied to every series."""
    # One number: the benchmark's residual spread, applied to every row.
    sigma = decomposed.where(F.col("series") == benchmark).agg(F.stddev_samp("resid")).first()[0]
    out = decomposed.select("series", "date", "resid", (F.lit(z) * F.lit(sigma).cast("double")).alias("band"))
    return out.withColumn("outside", F.abs(F.col("resid")) > F.col("band"))


def match_surges(bands: DataFrame, milestones: DataFrame, years: int = 3, benchmark: str = presets.CITY_LABEL) -> DataFrame:
    """Every surge (residual above its band) with the milestones of its ward in its year or up to `years` before.

    One row per surge and different milestone (program, type and year), with `years_before`; a
    surge without one keeps a row with NULLs. The range of years becomes equal keys: each milestone
    is listed once for every year whose surges it may explain, so the join can shuffle and split.
    """
    surges = bands.where((F.col("resid") > F.col("band")) & (F.col("series") != benchmark)).select(
        F.col("series").alias("municipality"), "date", "resid", F.year("date").cast("long").alias("_year")
    )
    once = milestones.select("municipality", "program", "event_type", F.col("year").cast("long").alias("milestone_year")).distinct()
    after = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(years).cast("long"))).alias("years_before")
    reach = once.select("*", after).withColumn("_year", F.col("milestone_year") + F.col("years_before"))
    return surges.join(reach, ["municipality", "_year"], "left").select(
        "municipality", "date", "resid", "program", "event_type", "milestone_year", "years_before"
    )


def residual_extremes(decomposed: DataFrame, k: int = 3) -> DataFrame:
    """The k highest and k lowest residuals of each series; ties by earlier date."""
    hi = Window.partitionBy("series").orderBy(F.desc("resid"), "date")
    lo = Window.partitionBy("series").orderBy(F.asc("resid"), "date")
    ranked = decomposed.select(
        "series", "date", "resid", F.row_number().over(hi).alias("_hi"), F.row_number().over(lo).alias("_lo")
    )
    high = ranked.where(F.col("_hi") <= k).select("series", F.lit("high").alias("direction"), F.col("_hi").cast("int").alias("rank"), "date", "resid")
    low = ranked.where(F.col("_lo") <= k).select("series", F.lit("low").alias("direction"), F.col("_lo").cast("int").alias("rank"), "date", "resid")
    return high.unionByName(low)


def residual_histogram(decomposed: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of each series' residuals; the last bin holds the maximum; empty bins kept."""
    bounds = decomposed.groupBy("series").agg(F.min("resid").alias("_lo"), F.max("resid").alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / bins
    )
    idx = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("resid") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))
    )
    counts = decomposed.join(bounds, "series").groupBy("series", idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = bounds.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return all_bins.join(counts, ["series", "bin"], "left").select(
        "series",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def event_dates(milestones: DataFrame, ward: str = presets.HOST_WARD, program: str = "expo") -> DataFrame:
    """Companion table of the trend report: `(date, label)` of one ward's milestones of one
    program, dated to the first day of the milestone year, earliest year per type."""
    firsts = milestones.where((F.col("municipality") == ward) & (F.col("program") == program)).groupBy("event_type").agg(
        F.min("year").alias("year")
    )
    return firsts.select(F.make_date(F.col("year").cast("int"), F.lit(1), F.lit(1)).alias("date"), F.col("event_type").alias("label"))


def trend_comparison(
    decomposed: DataFrame,
    groups: Sequence[str] = (presets.HOST_WARD, presets.COMPARISON_WARD, presets.CITY_LABEL),
) -> DataFrame:
    """Trends of the chosen series stacked as `(date, price_per_sqm, group)`."""
    return decomposed.where(F.col("series").isin(*groups)).select(
        "date", F.col("trend").alias("price_per_sqm"), F.col("series").alias("group")
    )

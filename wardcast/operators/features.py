"""Yearly ward medians, their lags, and the enriched feature table.

The fact table is shuffled once, on its narrow (ward, year, unit price) projection, to
compute the ward-year medians; every side table is aggregated to a few thousand rows at
most and joined by a size-checked broadcast, so the wide fact rows never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.operators.cleaning import with_unit_price
from wardcast.operators.side_tables import event_step_flags, station_distances
from wardcast.operators.stats import broadcast_checked, grouped_median


def yearly_median(priced: DataFrame, keys=("municipality", "transaction_year"), value: str = "price_per_sqm") -> DataFrame:
    """Exact median of `value` per group; rows with a NULL key or value are ignored."""
    rows = priced.where(F.col(value).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return grouped_median(rows, list(keys), {"median_price": value})


def lag_panel(panel: DataFrame, keys=("municipality",), order: str = "transaction_year", value: str = "median_price", n: int = 5) -> DataFrame:
    """Add `median_price_{k}year_ago`: the value k rows earlier within the keys, in `order`."""
    w = Window.partitionBy(*keys).orderBy(order)
    return panel.select("*", *[F.lag(value, k).over(w).alias(f"median_price_{k}year_ago") for k in range(1, n + 1)])


def ward_yearly_median_lags(silver: DataFrame) -> DataFrame:
    """Each ward's median unit price per year with its values 1 to 5 observed years earlier."""
    medians = yearly_median(with_unit_price(silver))
    return lag_panel(medians).select("municipality", "transaction_year", "median_price", *presets.LAG_COLUMNS)


def attach_lag_features(df: DataFrame, lags: DataFrame) -> DataFrame:
    """Left-join the ward-year lags onto `df` by (municipality, transaction_year)."""
    dim = broadcast_checked(lags.select("municipality", "transaction_year", *presets.LAG_COLUMNS))
    return df.join(dim, ["municipality", "transaction_year"], "left")


def lags_from_history(
    rows: DataFrame,
    history: DataFrame,
    year_col: str = "transaction_year",
    n: int = 5,
    value: str = "median_price",
    history_year: str = "year",
) -> DataFrame:
    """Set lag k of each row to the ward's history value in calendar year `year - k` (NULL if absent)."""
    hist = broadcast_checked(history.select(F.col("municipality").alias("_hw"), F.col(history_year).alias("_hy"), F.col(value).alias("_hv")))
    years = rows.select(F.col("municipality").alias("_hw"), F.col(year_col).alias("_ty")).distinct()
    wide = (
        years.join(hist, "_hw", "left")
        .groupBy("_hw", "_ty")
        .agg(*[F.max(F.when(F.col("_hy") == F.col("_ty") - k, F.col("_hv"))).alias(f"median_price_{k}year_ago") for k in range(1, n + 1)])
    )
    wide = broadcast_checked(wide)
    base = rows.drop(*[f"median_price_{k}year_ago" for k in range(1, n + 1)])
    joined = base.join(wide, (base["municipality"] == wide["_hw"]) & (base[year_col] == wide["_ty"]), "left")
    return joined.drop("_hw", "_ty")


def calendar_year_lags(medians: DataFrame, first_target: int, last_target: int, n: int = 5) -> DataFrame:
    """For each ward and target year, its median in each of the n calendar years before."""
    wards = medians.select("municipality").distinct()
    targets = wards.select(
        "municipality", F.explode(F.sequence(F.lit(first_target).cast("long"), F.lit(last_target).cast("long"))).alias("target_year")
    )
    out = lags_from_history(targets, medians, year_col="target_year", n=n, history_year="transaction_year")
    return out.select("municipality", "target_year", *presets.LAG_COLUMNS)


def build_feature_table(
    silver: DataFrame,
    guests: DataFrame,
    residents: DataFrame,
    facilities: DataFrame,
    milestones: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """The 46-column feature table: one row per silver row, side tables joined by key.

    `stations` is the gazetteer `(station_name, latitude, longitude)`. Its distances are
    computed once per gazetteer row and joined by exact name, which gives every
    transaction the same distance as locating its distinct station first, without a
    separate pass over the transactions to find the distinct names.
    """
    priced = with_unit_price(silver)
    g = broadcast_checked(guests.select(F.col("year").alias("transaction_year"), "actual_foreign_guests"))
    r = broadcast_checked(residents.select("municipality", F.col("year").alias("transaction_year"), *presets.RESIDENT_COUNTS))
    f = broadcast_checked(facilities.where(F.col("municipality").isNotNull()).select("municipality", "facility_count"))
    s = broadcast_checked(station_distances(stations))
    lags = ward_yearly_median_lags(silver)
    out = (
        priced.join(g, "transaction_year", "left")
        .join(r, ["municipality", "transaction_year"], "left")
        .join(f, "municipality", "left")
    )
    out = attach_lag_features(out, lags)
    out = event_step_flags(out, milestones)
    out = out.join(s, "nearest_station", "left")
    return out.select(*presets.FEATURE_COLUMNS)

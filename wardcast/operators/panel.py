"""Complete ward-by-quarter panels and linear gap filling.

The panel is tiny next to the fact table (wards × quarters), so its windows, which hold
one ward's quarters in a task, stay small however many transactions there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.parsing import quarter_start
from wardcast.operators.reports import observed_grid


def complete_panel(panel: DataFrame, dims: Sequence[str], value: str) -> DataFrame:
    """Every combination of the observed values of `dims`; absent cells carry a NULL value."""
    dims = list(dims)
    panel = panel.persist()
    grid = observed_grid(panel, dims)
    return grid.join(panel.select(*dims, value), dims, "left")


def interpolate_linear(panel: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Fill gaps within each key in `order`: inner gaps linearly by position, trailing gaps with
    the last value, leading gaps left NULL."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(order)
    back = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pos = F.when(F.col(value).isNotNull(), F.col("_pos"))
    staged = panel.withColumn("_pos", F.row_number().over(w)).select(
        "*",
        F.last(F.col(value), ignorenulls=True).over(back).alias("_pv"),
        F.last(pos, ignorenulls=True).over(back).alias("_pp"),
        F.first(F.col(value), ignorenulls=True).over(ahead).alias("_nv"),
        F.first(pos, ignorenulls=True).over(ahead).alias("_np"),
    )
    slope = (F.col("_nv") - F.col("_pv")) / (F.col("_np") - F.col("_pp"))
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(), slope * (F.col("_pos") - F.col("_pp")) + F.col("_pv"))
        .when(F.col("_pv").isNotNull(), F.col("_pv"))
    )
    return staged.withColumn(out, filled).drop("_pos", "_pv", "_pp", "_nv", "_np")


def build_quarterly_panel(ward_medians: DataFrame) -> DataFrame:
    """Ward-by-quarter panel over the observed wards, years and quarters, gaps filled linearly."""
    dims = ["municipality", "transaction_year", "transaction_quarter"]
    full = complete_panel(ward_medians.select(*dims, "median_price_per_sqm"), dims, "median_price_per_sqm")
    full = full.withColumn("date", quarter_start("transaction_year", "transaction_quarter"))
    filled = interpolate_linear(full, ["municipality"], "date", "median_price_per_sqm", "filled_price_per_sqm")
    return filled.select(
        *dims,
        "date",
        "median_price_per_sqm",
        "filled_price_per_sqm",
        (F.col("median_price_per_sqm").isNull() & F.col("filled_price_per_sqm").isNotNull()).alias("is_filled"),
    )

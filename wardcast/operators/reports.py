"""Descriptive reports: counts, profiles, segment medians, correlations and panels of medians.

All are aggregations with map-side partial aggregation; wide reports are unpivoted
first so one shuffle serves every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.functions.parsing import quarter_start
from wardcast.operators.stats import global_position, grouped_median


def cell_counts(df: DataFrame, dims=("municipality", "transaction_year", "transaction_quarter")) -> DataFrame:
    """Rows per cell of `dims`; rows with a NULL year are left out."""
    return df.where(F.col("transaction_year").isNotNull()).groupBy(*dims).agg(F.count(F.lit(1)).alias("n_rows"))


def observed_grid(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Product of the distinct observed values of each dimension (not a calendar range)."""
    first, *rest = dims
    # The other dimensions are calendar-like (years, quarters): their distinct values are a
    # short list each, read once and exploded onto every value of the first dimension.
    row = df.agg(*[F.array_sort(F.collect_set(d)).alias(d) for d in rest]).first()
    grid = df.select(first).distinct()
    for d in rest:
        grid = grid.withColumn(d, F.explode(F.lit(list(row[d])).cast(f"array<{df.schema[d].dataType.simpleString()}>")))
    return grid


def missing_cells(df: DataFrame, dims=("municipality", "transaction_year", "transaction_quarter")) -> DataFrame:
    """Cells of the observed grid without any row."""
    present = df.where(F.col("transaction_year").isNotNull()).select(*dims).distinct().persist()
    grid = observed_grid(present, dims)
    return grid.join(present, list(dims), "left_anti")


def value_counts(df: DataFrame, column: str, count_alias: str = "n_rows") -> DataFrame:
    """Frequency of each non-NULL value, with a gap-free position: most frequent first, ties by code points."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_alias))
    return global_position(counts, [F.desc(count_alias), F.col(column).cast("binary").asc()]).select(
        column, count_alias, "position"
    )


def ordered_head(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first `n` rows in a total order given by `order` (a preview; the limit is the point)."""
    return df.orderBy(*order).limit(n)


def group_mean(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Mean of `value` per `key` over non-NULL values, smallest first, ties by code points."""
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.avg(F.col(value).cast("double")).alias(alias), F.count(F.lit(1)).alias("n_rows"))
    )
    return global_position(agg, [F.col(alias).asc(), F.col(key).cast("binary").asc()]).select(
        key, alias, "n_rows", "position"
    )


def _unpivot_as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def profile_columns(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Row count, type, non-NULL count and distinct count of every column.

    The table is unpivoted to (column, value) once, so a single aggregation serves every
    column. Exact distinct counts deduplicate (column, value) pairs with map-side partial
    aggregation; `approximate=True` keeps one HyperLogLog++ sketch per column (relative
    error `rsd`) instead, which shuffles only the sketches.
    """
    spark = df.sparkSession
    types = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(df.schema.fields)],
        "column_name string, data_type string, ord int",
    )
    rows = df.count()
    long = _unpivot_as_text(df, df.columns)
    if approximate:
        stats = long.groupBy("column_name").agg(
            F.count("value").alias("non_null_count"),
            F.approx_count_distinct("value", rsd).alias("approx_distinct_count"),
        )
        dist_col = "approx_distinct_count"
    else:
        per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        stats = per_value.groupBy("column_name").agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("_n")).otherwise(0)).alias("non_null_count"),
            F.count("value").alias("distinct_count"),
        )
        dist_col = "distinct_count"
    return (
        F.broadcast(types)
        .join(stats, "column_name", "left")
        .orderBy("ord")
        .select(
            "column_name",
            "data_type",
            F.lit(rows).cast("long").alias("row_count"),
            F.coalesce(F.col("non_null_count"), F.lit(0)).cast("long").alias("non_null_count"),
            F.coalesce(F.col(dist_col), F.lit(0)).cast("long").alias(dist_col),
        )
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct value of each column, NULL included, with its row count."""
    return _unpivot_as_text(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def reconcile_totals(rows: DataFrame, marker: str = presets.TOTAL_MARKER) -> DataFrame:
    """Per file with a total row: sums of the other rows against the total row's values."""
    is_total = F.col("ward_label").contains(marker)
    parts = ["male", "female", "total", "households"]
    agg = rows.groupBy("source_file").agg(
        F.max(is_total.cast("int")).alias("_has_total"),
        *[F.sum(F.when(~is_total, F.col(p))).cast("long").alias(f"sum_{p}") for p in parts],
        *[F.max(F.when(is_total, F.col(p))).cast("long").alias(f"file_{p}") for p in parts],
    ).where(F.col("_has_total") == 1)
    names = {"male": "male", "female": "female", "total": "total", "households": "households"}
    matches = None
    for p in parts:
        eq = F.coalesce(F.col(f"sum_{p}") == F.col(f"file_{p}"), F.lit(False))
        matches = eq if matches is None else matches & eq
    return agg.select(
        "source_file",
        *[F.col(f"sum_{names[p]}") for p in parts],
        *[F.col(f"file_{names[p]}") for p in parts],
        matches.alias("matches"),
    )


def correlation_by_period(df: DataFrame, x: str, y: str, period=("transaction_year", "transaction_quarter")) -> DataFrame:
    """Sample Pearson correlation of complete (x, y) pairs per period; NULL for n < 2 or a constant side."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(period[0]).isNotNull())
    agg = pairs.groupBy(*period).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    corr = F.when(ok, F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    return agg.select(
        *period,
        quarter_start(period[0], period[1]).alias("date"),
        F.col("n_pairs").cast("long"),
        F.when(corr > 1.0, 1.0).when(corr < -1.0, -1.0).otherwise(corr).alias("correlation"),
    )


def quarterly_median_panel(
    priced: DataFrame,
    city_label: str = presets.CITY_LABEL,
    approximate: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Median unit price per ward and quarter plus a whole-city row per quarter from the rows themselves.

    The city group is the largest group of all, which is why the exact median switches to
    its distributed band selection when groups outgrow a task.
    """
    rows = priced.where(F.col("transaction_year").isNotNull() & F.col("price_per_sqm").isNotNull()).select(
        "municipality", "transaction_year", "transaction_quarter", "price_per_sqm"
    )
    keys = ["municipality", "transaction_year", "transaction_quarter"]
    if approximate:
        return rows.groupBy(*keys).agg(
            F.percentile_approx("price_per_sqm", 0.5, accuracy).alias("approx_median_price_per_sqm"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    both = rows.unionByName(rows.withColumn("municipality", F.lit(city_label)))
    return grouped_median(both, keys, {"median_price_per_sqm": "price_per_sqm"}, count_alias="n_rows")


def segment_labels(df: DataFrame) -> DataFrame:
    """Two-way labels for walking time, building age and renovation; unknown time or age gets none."""
    return df.select(
        "*",
        F.when(F.col("time_to_station") <= presets.NEAR_MINUTES, F.lit(presets.STATION_NEAR))
        .when(F.col("time_to_station") > presets.NEAR_MINUTES, F.lit(presets.STATION_FAR))
        .alias("station_group"),
        F.when(F.col("building_year") >= presets.NEW_BUILD_YEAR, F.lit(presets.BUILT_NEW))
        .when(F.col("building_year") < presets.NEW_BUILD_YEAR, F.lit(presets.BUILT_OLD))
        .alias("build_year_group"),
        F.when(F.col("renovation") == F.lit(presets.RENOVATED_VALUE), F.lit(presets.RENOVATED))
        .otherwise(F.lit(presets.NOT_RENOVATED))
        .alias("renovation_group"),
    )


def segment_medians(
    priced: DataFrame,
    attributes: Sequence[tuple[str, str]],
    ward: str = presets.HOST_WARD,
    value_filters: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Yearly median unit price of one ward per (attribute_type, attribute_value, year).

    `attributes` pairs a labelled column with the attribute_type it reports as. A row
    with a NULL value drops out of that attribute only; `value_filters` keeps listed
    values of one attribute only.
    """
    rows = segment_labels(
        priced.where(
            (F.col("municipality") == ward) & F.col("transaction_year").isNotNull() & F.col("price_per_sqm").isNotNull()
        )
    )
    value_filters = value_filters or {}
    pairs = F.array(
        *[F.struct(F.lit(name).alias("attribute_type"), F.col(col).alias("attribute_value")) for col, name in attributes]
    )
    long = rows.select(F.col("transaction_year").alias("year"), "price_per_sqm", F.inline(pairs)).where(
        F.col("attribute_value").isNotNull()
    )
    for col, name in attributes:
        if col in value_filters:
            long = long.where((F.col("attribute_type") != name) | F.col("attribute_value").isin(*value_filters[col]))
    return grouped_median(long, ["attribute_type", "attribute_value", "year"], {"price_per_sqm": "price_per_sqm"}, count_alias="n_rows")


def flag_medians(df: DataFrame, keys: Sequence[str], flags=presets.EVENT_FLAG_COLUMNS) -> DataFrame:
    """Median of each flag per group."""
    return grouped_median(df, list(keys), {f: f for f in flags})

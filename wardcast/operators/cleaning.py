"""Raw transactions to the typed silver table, its quarantine check and unit prices.

Everything here is a narrow projection or filter of the fact table: no shuffle, and the
city filter and the column list reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.functions.parsing import (
    parse_building_year,
    parse_period_quarter,
    parse_period_year,
    parse_range_minutes,
    safe_divide,
    to_long,
    top_coded_to_null,
)


def filter_strip_prefix(df: DataFrame, column: str = "municipality", prefix: str = presets.CITY_PREFIX) -> DataFrame:
    """Keep rows whose `column` starts with `prefix` and remove the prefix."""
    return df.where(F.col(column).startswith(prefix)).withColumn(
        column, F.substring(F.col(column), len(prefix) + 1, 1 << 30)
    )


def clean_transactions(raw: DataFrame, city_prefix: str = presets.CITY_PREFIX, strict: bool = True) -> DataFrame:
    """Typed 25-column silver rows of the city's raw transactions.

    With `strict=True` a value that does not parse fails the query (ANSI cast); run
    `validate_raw_deals` first to quarantine such rows. With `strict=False` it becomes NULL.
    """
    city = filter_strip_prefix(raw, "municipality", city_prefix)
    area, area_flag = top_coded_to_null("area_sqm", strict=strict)
    built, pre_war_flag = parse_building_year("building_year", strict=strict)
    minutes, range_flag, open_flag = parse_range_minutes("time_to_station", strict=strict)
    return city.select(
        *[F.col(c) for c in presets.SILVER_TEXT_COLUMNS],
        to_long("transaction_price", strict).alias("transaction_price"),
        to_long("coverage_ratio", strict).alias("coverage_ratio"),
        to_long("floor_area_ratio", strict).alias("floor_area_ratio"),
        area.alias("area_sqm"),
        area_flag.alias("area_no_max_limit_flag"),
        built.alias("building_year"),
        pre_war_flag.alias("building_before_war_flag"),
        range_flag.alias("time_range_write_flag"),
        open_flag.alias("time_no_max_limit_flag"),
        minutes.alias("time_to_station"),
        parse_period_year("transaction_period", strict).alias("transaction_year"),
        parse_period_quarter("transaction_period").alias("transaction_quarter"),
    )


def _one_of(c: Column, texts) -> Column:
    return c.isin(*texts)


# The accepted form of each raw column that silver casts; anything else is a bad value.
def _column_rules() -> dict[str, Column]:
    def digits(name: str) -> Column:
        return F.col(name).rlike(r"^[0-9]+\z")

    ranges = list(presets.TIME_RANGES)
    return {
        "transaction_price": digits("transaction_price"),
        "coverage_ratio": digits("coverage_ratio"),
        "floor_area_ratio": digits("floor_area_ratio"),
        "area_sqm": digits("area_sqm") | (F.col("area_sqm") == F.lit(presets.AREA_TOP_CODE)),
        "building_year": (F.col("building_year") == F.lit(presets.PRE_WAR))
        | F.col("building_year").rlike(r"^[0-9]{4}年\z"),
        "time_to_station": digits("time_to_station") | _one_of(F.col("time_to_station"), ranges),
        "transaction_period": F.col("transaction_period").rlike(r"^[0-9]{4}年第[1-4]四半期\z"),
    }


def validate_raw_deals(raw: DataFrame) -> DataFrame:
    """One row per (id, column_name) whose non-NULL raw value breaks its column's form.

    Matching is exact: full-width digits, spaces or a look-alike range mark are bad.
    """
    rules = _column_rules()
    checks = F.array(
        *[
            F.when(F.col(name).isNotNull() & ~ok, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")))
            for name, ok in rules.items()
        ]
    )
    return (
        raw.select("id", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("bad"))
        .select("id", "bad.column_name", "bad.value")
    )


def quarantine_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their bad values) of a raw table."""
    bad = validate_raw_deals(raw)
    bad_ids = bad.select("id").distinct()
    return raw.join(bad_ids, "id", "left_anti"), raw.join(bad, "id")


def capped_area(silver: DataFrame, cap: int = presets.AREA_CAP) -> Column:
    return F.when(F.col("area_no_max_limit_flag") == 1, F.lit(cap).cast("long")).otherwise(F.col("area_sqm"))


def with_unit_price(silver: DataFrame, cap: int = presets.AREA_CAP) -> DataFrame:
    """Silver rows with top-coded areas set to `cap` and `price_per_sqm`; NULL on a NULL or zero area."""
    out = silver.withColumn("area_sqm", capped_area(silver, cap))
    return out.withColumn("price_per_sqm", safe_divide(F.col("transaction_price"), F.col("area_sqm")))


def unit_price_table(silver: DataFrame) -> DataFrame:
    return with_unit_price(silver).select("id", "area_sqm", "price_per_sqm")

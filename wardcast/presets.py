"""Literals of the study: Japanese labels, column lists, the venue anchor and calendars.

Operators take these as default arguments, so a different city or study only needs
another preset, not another operator.
"""

from __future__ import annotations

# Prefix of the city's rows in `municipality`, and the label of the whole-city series.
CITY_PREFIX = "大阪市"
CITY_LABEL = "大阪市"
# Prefix that one yearly resident file puts before each ward name.
PREFECTURE_CITY_PREFIX = "大阪府大阪市"
# Label of the prefecture row in the guest workbooks; label marking total rows.
PREFECTURE_LABEL = "大阪府"
TOTAL_MARKER = "合計"

# Host ward of the event and the unsuccessful candidate used for comparison.
HOST_WARD = "潮見区"
COMPARISON_WARD = "朝霧区"

# Top-code of the area column, and the area assumed for top-coded rows.
AREA_TOP_CODE = "2,000㎡以上"
AREA_CAP = 2000
# Building year published for buildings from before the war.
PRE_WAR = "戦前"
# Walking-time ranges (U+FF5E wave dash) and the minutes each stands for, in order.
TIME_RANGES = {
    "30分～60分": 45,
    "1H～1H30": 75,
    "1H30～2H": 105,
    "2H～": 135,
}
# The open range, which sets the "no maximum" flag.
TIME_OPEN_RANGE = "2H～"
RANGE_MARK = "～"

# Venue of the event, in degrees (latitude, longitude), and the earth radius in km.
VENUE_ANCHOR = (34.6517082, 135.3895961)
EARTH_RADIUS_KM = 6371.0

# Event programs and milestone types of the calendar, in column order.
PROGRAMS = ("expo", "ir")
EVENT_TYPES = ("announcement", "development_start", "development_completion", "implementation")
EVENT_FLAG_COLUMNS = tuple(f"{p}_{e}_flag" for p in PROGRAMS for e in EVENT_TYPES)

# Headers of the yearly transaction files, in file order, with our column names.
DEAL_HEADERS = (
    ("種類", "type"),
    ("価格情報区分", "price_info_class"),
    ("市区町村コード", "municipality_code"),
    ("都道府県名", "prefecture"),
    ("市区町村名", "municipality"),
    ("地区名", "district"),
    ("最寄駅：名称", "nearest_station"),
    ("最寄駅：距離（分）", "time_to_station"),
    ("取引価格（総額）", "transaction_price"),
    ("間取り", "layout"),
    ("面積（㎡）", "area_sqm"),
    ("建築年", "building_year"),
    ("建物の構造", "structure"),
    ("用途", "use"),
    ("今後の利用目的", "future_use"),
    ("都市計画", "city_planning"),
    ("建ぺい率（％）", "coverage_ratio"),
    ("容積率（％）", "floor_area_ratio"),
    ("取引時期", "transaction_period"),
    ("改装", "renovation"),
    ("取引の事情等", "transaction_notes"),
)
RAW_DEAL_COLUMNS = ("id",) + tuple(name for _, name in DEAL_HEADERS)

# Headers of the yearly resident files and the count each one carries; headers drift by year.
RESIDENT_HEADER_ALIASES = {
    "区名": "ward_label",
    "外国人男": "foreign_male_counts",
    "男": "foreign_male_counts",
    "外国人女": "foreign_female_counts",
    "女": "foreign_female_counts",
    "計": "total_counts",
    "外国人を含む世帯数": "include_foreign_household_counts",
    "世帯数": "include_foreign_household_counts",
}
RESIDENT_COUNTS = (
    "foreign_male_counts",
    "foreign_female_counts",
    "total_counts",
    "include_foreign_household_counts",
)

# Headers of the published lodging list and of an event calendar, with our column names and types.
LODGING_HEADERS = {
    "業種": ("industry", "string"),
    "施設名称": ("facility_name", "string"),
    "施設所在地": ("facility_location", "string"),
    "緯度": ("latitude", "double"),
    "経度": ("longitude", "double"),
}
CALENDAR_HEADERS = {
    "municipality": ("municipality", "string"),
    "event_type": ("event_type", "string"),
    "year": ("year", "bigint"),
    "detail": ("detail", "string"),
}
# What follows the program in the name of a calendar file.
CALENDAR_SUFFIX = "_event_time_series.csv"

# Guest workbook sheet, and the column of the year total.
GUEST_SHEET = "第3表(年計)"
GUEST_TOTAL_COLUMN = 13

# Silver columns: text columns passed through, then typed ones, in table order.
SILVER_TEXT_COLUMNS = (
    "id",
    "type",
    "price_info_class",
    "municipality_code",
    "municipality",
    "nearest_station",
    "layout",
    "structure",
    "use",
    "future_use",
    "city_planning",
    "renovation",
    "transaction_notes",
)
SILVER_COLUMNS = SILVER_TEXT_COLUMNS + (
    "transaction_price",
    "coverage_ratio",
    "floor_area_ratio",
    "area_sqm",
    "area_no_max_limit_flag",
    "building_year",
    "building_before_war_flag",
    "time_range_write_flag",
    "time_no_max_limit_flag",
    "time_to_station",
    "transaction_year",
    "transaction_quarter",
)

LAG_COLUMNS = tuple(f"median_price_{k}year_ago" for k in range(1, 6))

FEATURE_COLUMNS = SILVER_COLUMNS + (
    "actual_foreign_guests",
) + RESIDENT_COUNTS + (
    "facility_count",
    "price_per_sqm",
) + LAG_COLUMNS + EVENT_FLAG_COLUMNS + ("distance_to_venue_km",)

# Columns the model never sees: target, unit price, identifiers and constant flags.
MODEL_DROPPED = (
    "transaction_price",
    "price_per_sqm",
    "id",
    "type",
    "price_info_class",
    "municipality_code",
    "area_no_max_limit_flag",
    "time_no_max_limit_flag",
    "nearest_station",
)
MODEL_FEATURES = tuple(c for c in FEATURE_COLUMNS if c not in MODEL_DROPPED)
MODEL_TEXT_FEATURES = tuple(c for c in MODEL_FEATURES if c in SILVER_TEXT_COLUMNS)
# Features that all transactions of a ward and year have in common.
MODEL_SHARED_FEATURES = (
    "municipality",
    "transaction_year",
    "actual_foreign_guests",
    *RESIDENT_COUNTS,
    "facility_count",
    *LAG_COLUMNS,
    *EVENT_FLAG_COLUMNS,
)

# Covariates that change with time and are held at their base-year ward median in scenarios.
FROZEN_COVARIATES = ("actual_foreign_guests",) + RESIDENT_COUNTS + LAG_COLUMNS

# Expanding backtest folds: (fold, first training year, last training year, first test year, last test year).
BACKTEST_FOLDS = (
    (1, 2014, 2016, 2017, 2019),
    (2, 2014, 2019, 2020, 2022),
    (3, 2014, 2022, 2023, 2025),
)

# Forecast calendar: base year, first history year, last forecast year, scenario years.
FORECAST_BASE_YEAR = 2025
HISTORY_FIRST_YEAR = 2020
FORECAST_LAST_YEAR = 2030
SCENARIO_YEARS = (2026, 2030)
CALENDAR_LAG_TARGETS = (2015, 2026)

# Trend growth: base quarter start and the target quarter starts.
GROWTH_BASE_DATE = "2023-04-01"
GROWTH_TARGET_DATES = ("2025-04-01", "2025-07-01", "2025-10-01")

# Segment labels of the host-ward report.
STATION_NEAR = "駅徒歩10分以内（駅チカ）"
STATION_FAR = "駅徒歩11分以上（駅トオ）"
BUILT_NEW = "築浅"
BUILT_OLD = "築古"
RENOVATED_VALUE = "改装済み"
RENOVATED = "リノベ済み"
NOT_RENOVATED = "未リノベ・不明"
NEAR_MINUTES = 10
NEW_BUILD_YEAR = 2000
# Layouts shown in the report, and its attribute names in report order.
REPORT_LAYOUTS = ("１Ｋ", "２ＬＤＫ", "３ＬＤＫ", "４ＬＤＫ")
REPORT_ATTRIBUTES = (
    ("layout", "間取り"),
    ("station_group", "駅距離"),
    ("build_year_group", "築年数"),
    ("renovation_group", "リノベ有無"),
)

"""Every query that SQL can state is checked against its DuckDB reference on whole tables.

The small scale and the table copy with NULLs, repeated rows and repeated keys are used.
"""

import functools
import os

import pytest

from compare import assert_same_rows, run_reference
from wardcast.plans import features, forecast, model, reports
from wardcast.plans.inputs import Inputs

CASES = [
    (features, "unit_price_table"),
    (features, "ward_yearly_median_lags"),
    (features, "attach_lag_features"),
    (features, "calendar_year_lags"),
    (features, "first_milestone_pivot"),
    (features, "event_step_flags"),
    (features, "locate_stations"),
    (features, "unlocated_stations"),
    (features, "attach_station_distance"),
    (features, "enrich_with_guests"),
    (features, "enrich_with_residents"),
    (features, "enrich_with_facility_count"),
    (features, "ingest_guest_workbooks"),
    (features, "ingest_lodging_list"),
    (features, "build_feature_table"),
    (features, "validate_raw_deals"),
    (reports, "cell_counts"),
    (reports, "missing_cells"),
    (reports, "value_counts_layout"),
    (reports, "distinct_values_report"),
    (reports, "reconcile_resident_totals"),
    (reports, "quarterly_median_panel"),
    (reports, "segment_yearly_medians"),
    (reports, "mean_area_by_ward"),
    (reports, "distance_price_correlation"),
    (reports, "flag_pivot"),
    (reports, "profile_silver_columns"),
    (model, "model_input_table"),
    (model, "expanding_folds"),
    (model, "baseline_backtest_metrics"),
    (forecast, "freeze_covariates"),
]


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    """The cleaned deals of a folder, read once; their own rules are tested on hand-made rows."""
    return functools.cache(lambda folder: Inputs(spark, os.path.join(data_dir, folder)).silver.toArrow())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_reference_sql(spark, data_dir, silver, module, name, folder):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    expected = run_reference(getattr(module, name.upper() + "_SQL"), base, silver(folder))
    actual = getattr(module, name)(spark, base).toPandas()
    assert_same_rows(actual, expected)

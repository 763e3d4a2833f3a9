"""Jobs with an exactly defined result against their reference SQL, run by DuckDB."""

import os

import pytest

from compare import assert_same, duckdb_over
from replenish.plans import blending, features, forecasting, ingest, inventory, reports
from replenish.plans.reference_sql import reference_sql

CASES = [
    (ingest.read_order_lines_job, "read_order_lines"),
    (ingest.parse_order_dates_job, "parse_order_dates"),
    (ingest.validate_order_lines_job, "validate_order_lines"),
    (ingest.dedupe_order_lines_job, "dedupe_order_lines"),
    (ingest.daily_demand_build_job, "daily_demand"),
    (ingest.daily_demand_csv_export_job, "daily_demand"),
    (reports.dataset_profile_job, "dataset_profile"),
    (reports.top_by_order_lines_job, "top_by_order_lines"),
    (reports.top_category_series_job, "top_category_series"),
    (reports.top_by_quantity_job, "top_by_quantity"),
    (reports.approx_top_categories_job, "approx_top_categories"),
    (reports.longest_series_job, "longest_series"),
    (reports.list_categories_job, "list_categories"),
    (reports.weekday_distribution_job, "weekday_distribution"),
    (reports.weekday_profile_by_category_job, "weekday_profile_by_category"),
    (reports.category_report_job, "category_report"),
    (reports.late_arrival_profile_job, "late_arrival_profile"),
    (features.calendar_features_job, "calendar_features"),
    (features.lag_features_job, "lag_features"),
    (features.rolling_means_job, "rolling_means"),
    (features.encode_category_job, "encode_category"),
    (features.build_features_job, "build_features"),
    (features.training_set_job, "training_set"),
    (features.latest_feature_row_job, "latest_feature_row"),
    (features.split_global_job, "split_global"),
    (features.split_per_series_job, "split_per_series"),
    (features.monthly_mean_demand_job, "monthly_mean_demand"),
    (features.naive_forecast_metrics_job, "naive_forecast_metrics"),
    (features.worst_predictions_job, "worst_predictions"),
    (blending.align_predictions_job, "align_predictions"),
    (blending.blend_grid_job, "blend_grid"),
    (blending.best_blend_job, "best_blend"),
    (inventory.demand_stats_job, "demand_stats"),
    (inventory.inventory_plan_job, "inventory_plan"),
    (inventory.top_inventory_plan_job, "top_inventory_plan"),
    (inventory.inventory_request_answers_job, "inventory_request_answers"),
    (inventory.inventory_plan_grid_job, "inventory_plan_grid"),
    (inventory.product_inventory_plan_job, "product_inventory_plan"),
    (inventory.reorder_point_backtest_job, "reorder_point_backtest"),
    (inventory.requests_as_known_job, "requests_as_known"),
    (forecasting.score_boosted_trees_job, "score_stand_in_trees"),
    (forecasting.tree_attributions_job, "stand_in_tree_attributions"),
    (forecasting.feature_importance_job, "stand_in_feature_importance"),
    (forecasting.predict_seasonal_job, "predict_stand_in_seasonal"),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, duckdb_over(d)


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__name__}-{s}" for j, s in CASES])
def test_job_matches_reference_sql(spark, dataset, job, sql):
    d, con = dataset
    assert_same(job(spark, d), con, reference_sql(sql)) >= 0

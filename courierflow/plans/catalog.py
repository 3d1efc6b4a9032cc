"""Catalogue of the named jobs, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courierflow.plans import blending, cleaning, encoding, features, io_jobs, modeling, monitoring, profiling, timeseries

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "duration_by_market_hour": cleaning.duration_by_market_hour_job,
    "dedupe_deliveries": cleaning.dedupe_deliveries_job,
    "drop_missing": cleaning.drop_missing_job,
    "clip_lower": cleaning.clip_lower_job,
    "duration_target": cleaning.duration_target_job,
    "iqr_filter": cleaning.iqr_filter_job,
    "chronological_split": cleaning.chronological_split_job,
    "sample_rows": cleaning.sample_rows_job,
    "kfold_assign": cleaning.kfold_assign_job,
    "hierarchical_median_impute": cleaning.hierarchical_median_impute_job,
    "group_mode_impute": cleaning.group_mode_impute_job,
    "constant_impute": cleaning.constant_impute_job,
    "telemetry_impute": cleaning.telemetry_impute_job,
    "clean_deliveries": cleaning.clean_deliveries_job,
    "convert_timezone": features.convert_timezone_job,
    "calendar_features": features.calendar_features_job,
    "cyclical_encoding": features.cyclical_encoding_job,
    "item_metrics": features.item_metrics_job,
    "fixed_bins": features.fixed_bins_job,
    "quantile_bins": features.quantile_bins_job,
    "load_ratios": features.load_ratios_job,
    "log_transform": features.log_transform_job,
    "interaction_features": features.interaction_features_job,
    "above_group_median": features.above_group_median_job,
    "store_features": features.store_features_job,
    "top_bottom_k": features.top_bottom_k_job,
    "top_category_filter": features.top_category_filter_job,
    "rolling_mean": timeseries.rolling_mean_job,
    "rolling_std": timeseries.rolling_std_job,
    "rolling_count": timeseries.rolling_count_job,
    "smoothed_momentum": timeseries.smoothed_momentum_job,
    "rolling_volatility": timeseries.rolling_volatility_job,
    "load_indices": timeseries.load_indices_job,
    "lagged_telemetry": timeseries.lagged_telemetry_job,
    "burst_features": timeseries.burst_features_job,
    "velocity_features": timeseries.velocity_features_job,
    "snapshot_asof_enrichment": timeseries.snapshot_asof_enrichment_job,
    "missing_counts": profiling.missing_counts_job,
    "column_profile": profiling.column_profile_job,
    "describe_numeric": profiling.describe_numeric_job,
    "histogram": profiling.histogram_job,
    "kernel_density": profiling.kernel_density_job,
    "box_stats": profiling.box_stats_job,
    "value_counts": profiling.value_counts_job,
    "distinct_rows": profiling.distinct_rows_job,
    "entity_volume_summary": profiling.entity_volume_summary_job,
    "correlation_matrix": profiling.correlation_matrix_job,
    "approx_duration_quantiles": profiling.approx_duration_quantiles_job,
    "approx_distinct_stores": profiling.approx_distinct_stores_job,
    "snapshot_freshness_by_market": profiling.snapshot_freshness_by_market_job,
    "align_predictions": blending.align_predictions_job,
    "ridge_cv_stack": blending.ridge_cv_stack_job,
    "stack_predict": blending.stack_predict_job,
    "ols_stack": blending.ols_stack_job,
    "positive_lasso_stack": blending.positive_lasso_stack_job,
    "nnls_stack": blending.nnls_stack_job,
    "ridge_alpha_sweep": blending.ridge_alpha_sweep_job,
    "meta_learner_comparison": blending.meta_learner_comparison_job,
    "regression_metrics": blending.regression_metrics_job,
    "model_leaderboard": blending.model_leaderboard_job,
    "residual_frame": blending.residual_frame_job,
    "mae_by_decile": blending.mae_by_decile_job,
    "mae_by_hour": blending.mae_by_hour_job,
    "lateness_by_decile": blending.lateness_by_decile_job,
    "error_analysis_report": blending.error_analysis_report_job,
    "cumulative_error_gap": blending.cumulative_error_gap_job,
    "weights_table_sink": blending.weights_table_sink_job,
    "target_encode_fit": encoding.target_encode_fit_job,
    "target_encode_apply": encoding.target_encode_apply_job,
    "target_encode_oof": encoding.target_encode_oof_job,
    "parse_timestamps": io_jobs.parse_timestamps_job,
    "ingest_delivery_export": io_jobs.ingest_delivery_export_job,
    "evaluation_dataset_sink": io_jobs.evaluation_dataset_sink_job,
    "upsert_delivery_updates": io_jobs.upsert_delivery_updates_job,
    "preprocess_deliveries": modeling.preprocess_deliveries_job,
    "build_feature_matrices": modeling.build_feature_matrices_job,
    "gbt_holdout": modeling.gbt_holdout_job,
    "gbt_oof": modeling.gbt_oof_job,
    "horizon_models": modeling.horizon_models_job,
    "feature_importance": modeling.feature_importance_job,
    "fold_feature_importance": modeling.fold_feature_importance_job,
    "model_persistence": modeling.model_persistence_job,
    "train_stacked_model": modeling.train_stacked_model_job,
    "score_new_deliveries": modeling.score_new_deliveries_job,
    "predict_incoming_orders": modeling.predict_incoming_orders_job,
    "walk_forward_backtest": modeling.walk_forward_backtest_job,
    "explain_predictions": modeling.explain_predictions_job,
    "batch_drift_report": monitoring.batch_drift_report_job,
    "store_record_at_order_time": monitoring.store_record_at_order_time_job,
    "store_support_report": monitoring.store_support_report_job,
    "courier_shortage_episodes": monitoring.courier_shortage_episodes_job,
    "promise_delivery_times": blending.promise_delivery_times_job,
    "segment_stores": monitoring.segment_stores_job,
    "lagged_telemetry_shifted": timeseries.lagged_telemetry_shifted_job,
}

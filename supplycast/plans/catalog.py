"""Every job of the library by name, with the key columns of its result.

Used by the command line (``python -m supplycast``) and the test suite.
"""

from __future__ import annotations

from supplycast.plans import allocation, evaluation, forecasting, history, ledger, linkage, panel, series, stock
from supplycast.streaming import reports as streams

JOBS = {
    "report_history": history.report_history,
    "nowcast_dispensed": history.nowcast_dispensed,
    "stockout_days_by_facility": stock.stockout_days_by_facility,
    "stock_cover": stock.stock_cover,
    "unexplained_stock": stock.unexplained_stock,
    "redistribute_stock": stock.redistribute_stock,
    "stock_needed": allocation.stock_needed,
    "compare_allocation_rules": allocation.compare_allocation_rules,
    "propose_links": linkage.propose_links,
    "quarantined_reports": panel.quarantined_reports,
    "forecast_calibration": evaluation.forecast_calibration,
    "join_crosswalk": panel.join_crosswalk,
    "ledger_flags": ledger.ledger_flags,
    "series_completeness": panel.series_completeness,
    "drop_and_fill": panel.drop_and_fill,
    "join_admin_areas": panel.join_admin_areas,
    "element_catalogue": panel.element_catalogue,
    "read_budget": allocation.read_budget,
    "dedupe_reports": panel.dedupe_reports,
    "parse_period": panel.parse_period,
    "mask_false_zeros": panel.mask_false_zeros,
    "mask_unbalanced": panel.mask_unbalanced,
    "mask_stockouts": panel.mask_stockouts,
    "unpivot_measures": panel.unpivot_measures,
    "decode_ordinal": panel.decode_ordinal,
    "resolve_metadata": linkage.resolve_metadata,
    "district_rollup": forecasting.district_rollup,
    "allocation_inputs": allocation.allocation_inputs,
    "demand_scenarios": allocation.demand_scenarios,
    "allocation_report": allocation.allocation_report,
    "arima_feature": series.arima_feature,
    "tune_forest": forecasting.tune_forest,
    "unmet_demand": allocation.unmet_demand,
    "allocate_quadratic": allocation.allocate_quadratic,
    "allocate_cvar_facilities": allocation.allocate_cvar_facilities,
    "allocate_cvar_scenarios": allocation.allocate_cvar_scenarios,
    "stream_latest_cells": streams.stream_latest_cells,
    "stream_monthly_dispensed": streams.stream_monthly_dispensed,
    "stream_ledger_upsert": streams.stream_ledger_upsert,
    "stream_late_reports": streams.stream_late_reports,
    "build_features": forecasting.build_features,
    "forecast_ensemble": forecasting.forecast_ensemble,
    "forecast": forecasting.forecast,
    "forecast_district": forecasting.forecast_district,
    "holdout_fit": forecasting.holdout_fit,
    "fit_boosted": forecasting.fit_boosted,
    "stack_trees": forecasting.stack_trees,
    "decision_aware_plan": forecasting.decision_aware_plan,
    "error_by_category": evaluation.error_by_category,
    "baseline_improvement": evaluation.baseline_improvement,
    "ingest_reports": panel.ingest_reports,
    "prepare_panel": panel.prepare_panel,
    "trim_outliers_approx": panel.trim_outliers_approx,
    "facility_completeness": panel.facility_completeness,
    "missing_rate": panel.missing_rate,
    "reported_average": panel.reported_average,
    "product_category": panel.product_category,
    "encode_ordinal": panel.encode_ordinal,
    "unpivot_keyword": panel.unpivot_keyword,
    "sum_rollup": panel.sum_rollup,
    "parse_points": linkage.parse_points,
    "geo_match": linkage.geo_match,
    "split_facility_name": linkage.split_facility_name,
    "ledger_to_panel": linkage.ledger_to_panel,
    "crosswalk_conflicts": linkage.crosswalk_conflicts,
    "unlinked_facilities": linkage.unlinked_facilities,
    "stockouts_by_district": linkage.stockouts_by_district,
    "reporting_facilities_approx": linkage.reporting_facilities_approx,
    "expanding_stat": series.expanding_stat,
    "rolling_stat": series.rolling_stat,
    "lag_features": series.lag_features,
    "lag_median_filled": series.lag_median_filled,
    "lagged_slope": series.lagged_slope,
    "lead_label": series.lead_label,
    "calendar_parts": series.calendar_parts,
    "one_hot": series.one_hot,
    "fill_gaps": series.fill_gaps,
    "impute_median": series.impute_median,
    "impute_linear": series.impute_linear,
    "resample": series.resample,
    "split_periods": series.split_periods,
    "split_origins": series.split_origins,
    "pooled_rolling": series.pooled_rolling,
    "train_group_stats": series.train_group_stats,
    "series_summary": series.series_summary,
    "oversample": series.oversample,
    "oversample_by_group": series.oversample_by_group,
    "consumption_vs_reported_average": series.consumption_vs_reported_average,
    "incomplete_period": series.incomplete_period,
    "clean_ledger": ledger.clean_ledger,
    "ledger_flag_rates": ledger.ledger_flag_rates,
    "plan_allocation": allocation.plan_allocation,
    "short_facilities": allocation.short_facilities,
    "decision_weights": allocation.decision_weights,
    "budget_coverage": allocation.budget_coverage,
    "ape": evaluation.ape,
    "wmape": evaluation.wmape,
    "forecast_metrics": evaluation.forecast_metrics,
    "median_ape": evaluation.median_ape,
    "scaled_mae": evaluation.scaled_mae,
    "asymmetric_ape": evaluation.asymmetric_ape,
    "over_under": evaluation.over_under,
    "split_metrics": evaluation.split_metrics,
}

KEYS = {
    "stockout_days_by_facility": ["org_unit", "product", "date"],
    "stock_cover": ["org_unit", "product"],
    "report_history": ["org_unit", "period", "data_element", "version"],
    "nowcast_dispensed": ["product", "date"],
    "unexplained_stock": ["org_unit", "product"],
    "redistribute_stock": ["product", "from_org_unit", "to_org_unit"],
    "stock_needed": ["date", "product"],
    "compare_allocation_rules": ["rule", "date", "product"],
    "propose_links": ["org_unit_id"],
    "quarantined_reports": ["org_unit", "period", "element", "value"],
    "forecast_calibration": ["product", "percent"],
    "join_crosswalk": ["hf_pk", "org_unit", "date", "element"],
    "ledger_flags": ["org_unit", "product", "date"],
    "series_completeness": ["hf_pk", "product"],
    "drop_and_fill": ["hf_pk", "product", "date"],
    "join_admin_areas": ["hf_pk", "product", "date"],
    "element_catalogue": ["element", "product"],
    "read_budget": ["product", "date"],
    "dedupe_reports": ["period", "org_unit", "org_unit_name", "data_element", "data_name", "value", "year", "month", "stored_at"],
    "parse_period": ["period", "year", "month"],
    "mask_false_zeros": ["hf_pk", "org_unit", "product", "date"],
    "mask_unbalanced": ["hf_pk", "org_unit", "product", "date"],
    "mask_stockouts": ["hf_pk", "org_unit", "product", "date"],
    "unpivot_measures": ["hf_pk", "date", "product"],
    "decode_ordinal": ["hf_pk", "product", "date"],
    "resolve_metadata": ["period", "org_unit", "org_unit_name", "data_element", "data_name", "value", "year", "month", "stored_at"],
    "district_rollup": ["district", "product", "date"],
    "allocation_inputs": ["date", "product", "hf_pk"],
    "demand_scenarios": ["date", "product", "hf_pk", "scenario"],
    "allocation_report": ["date", "product", "hf_pk"],
    "arima_feature": ["org_unit", "product", "date"],
    "tune_forest": ["trial"],
    "unmet_demand": ["date", "product"],
    "allocate_quadratic": ["date", "product", "hf_pk"],
    "allocate_cvar_facilities": ["date", "product", "hf_pk"],
    "allocate_cvar_scenarios": ["date", "product", "hf_pk"],
    "stream_latest_cells": ["org_unit", "period", "data_element"],
    "stream_monthly_dispensed": ["product", "date"],
    "stream_ledger_upsert": ["org_unit", "product", "date"],
    "stream_late_reports": ["org_unit", "period"],
    "build_features": ["hf_pk", "product", "date"],
    "forecast_ensemble": ["hf_pk", "product", "date"],
    "forecast": ["hf_pk", "product", "date"],
    "forecast_district": ["district", "product", "date"],
    "holdout_fit": ["hf_pk", "product", "date"],
    "fit_boosted": ["hf_pk", "product", "date"],
    "stack_trees": ["hf_pk", "product", "date"],
    "decision_aware_plan": ["date", "product", "hf_pk"],
    "error_by_category": ["category"],
    "baseline_improvement": ["product"],
    "ingest_reports": ["hf_pk", "org_unit", "date", "element"],
    "prepare_panel": ["hf_pk", "product", "date"],
    "trim_outliers_approx": ["hf_pk", "product", "date"],
    "facility_completeness": ["hf_pk"],
    "missing_rate": ["date"],
    "reported_average": ["hf_pk", "date", "product"],
    "product_category": ["hf_pk", "product", "date"],
    "encode_ordinal": ["column", "label"],
    "unpivot_keyword": ["hf_pk", "date", "element"],
    "sum_rollup": ["product", "date"],
    "parse_points": ["org_unit_id"],
    "geo_match": ["org_unit_id"],
    "split_facility_name": ["org_unit_id"],
    "ledger_to_panel": ["org_unit", "date", "product", "hf_pk"],
    "crosswalk_conflicts": ["kind", "value"],
    "unlinked_facilities": ["org_unit"],
    "stockouts_by_district": ["district", "product", "date"],
    "reporting_facilities_approx": ["district", "date"],
    "expanding_stat": ["org_unit", "product", "date"],
    "rolling_stat": ["org_unit", "product", "date"],
    "lag_features": ["org_unit", "product", "date"],
    "lag_median_filled": ["org_unit", "product", "date"],
    "lagged_slope": ["org_unit", "product", "date"],
    "lead_label": ["org_unit", "product", "date"],
    "calendar_parts": ["org_unit", "product", "date"],
    "one_hot": ["org_unit", "product", "date"],
    "fill_gaps": ["org_unit", "product", "date"],
    "impute_median": ["org_unit", "product", "date"],
    "impute_linear": ["org_unit", "product", "date"],
    "resample": ["org_unit", "product", "period"],
    "split_periods": ["org_unit", "product", "date"],
    "split_origins": ["org_unit", "product", "date"],
    "pooled_rolling": ["org_unit", "product", "date"],
    "train_group_stats": ["org_unit", "product", "date"],
    "series_summary": ["org_unit", "product", "date"],
    "oversample": ["org_unit", "product", "date", "copy"],
    "oversample_by_group": ["org_unit", "product", "date", "copy"],
    "consumption_vs_reported_average": ["org_unit", "product", "date"],
    "incomplete_period": ["frequency"],
    "clean_ledger": ["org_unit", "product", "date"],
    "ledger_flag_rates": ["product", "date"],
    "plan_allocation": ["date", "product", "hf_pk"],
    "short_facilities": ["hf_pk"],
    "decision_weights": ["hf_pk", "product", "date"],
    "budget_coverage": ["date", "product"],
    "ape": ["hf_pk", "product", "date"],
    "wmape": ["product"],
    "forecast_metrics": ["product"],
    "median_ape": ["product"],
    "scaled_mae": ["product"],
    "asymmetric_ape": ["product"],
    "over_under": ["product", "direction"],
    "split_metrics": ["split"],
}

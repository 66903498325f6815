"""Registry of queries that require only a session and a source, used by the CLI and tests."""

from parcelpace.analytics import (
    durations,
    evenings,
    hindsight,
    pace,
    service_levels,
    undelivered,
    volume,
    workforce,
)
from parcelpace.jobs import (
    archive,
    backfill,
    daily,
    history_merge,
    loading_list,
    parcel_tables,
    report,
)
from parcelpace.models import (
    budget,
    duration,
    effects,
    evaluation,
    forecast,
    lateness,
    profiles,
)
from parcelpace.plans import (
    available_time,
    capacity,
    deliveries,
    demand,
    histories,
    schedule,
    staffing,
    training,
)
from parcelpace.quality import coverage, funnel, links, orders, quarantine
from parcelpace.sources import snapshot
from parcelpace.streaming import alerts, ingest, planning, throughput

_QUERY_FUNCTIONS = (
    archive.timetable_archive,
    backfill.capacity_backfill,
    daily.daily_capacity_job,
    daily.run_summary,
    daily.run_payload,
    daily.daily_job_restart,
    history_merge.service_history_upsert,
    loading_list.tonight_round_plan,
    parcel_tables.parcel_status_upsert,
    parcel_tables.parcel_fact_table,
    report.publish_capacity_report,
    report.capacity_sheet_handover,
    snapshot.source_snapshot,
    available_time.median_available_time,
    available_time.available_time_fences,
    available_time.converged_outlier_trim,
    capacity.area_capacity,
    capacity.capacity_without_schedule,
    capacity.weekday_capacity_grid,
    deliveries.evening_deliveries,
    demand.open_volume,
    histories.service_history,
    histories.available_time_history,
    histories.unrepeated_driver_days,
    schedule.driver_schedule,
    staffing.staffing_gap,
    staffing.fixed_flex_allocation,
    training.area_day_rollup,
    training.training_set,
    training.area_day_outliers,
    training.category_codes,
    training.holdout_split,
    budget.round_time_budget,
    duration.duration_model_fit,
    duration.score_open_volume,
    duration.duration_model_metrics,
    duration.duration_forest_fit,
    effects.driver_area_effects,
    effects.area_duration_lines,
    evaluation.duration_model_tuning,
    evaluation.duration_model_backtest,
    evaluation.duration_feature_importance,
    evaluation.capacity_volume_curve,
    forecast.area_volume_forecast,
    lateness.late_parcel_risk,
    profiles.driver_profile_clusters,
    coverage.open_volume_coverage,
    funnel.multi_area_driver_days,
    funnel.history_filter_funnel,
    links.source_link_audit,
    links.reused_tracking_numbers,
    orders.order_delivery_dates,
    quarantine.timetable_quarantine,
    durations.parcel_stage_durations,
    durations.approx_delivery_quantiles,
    evenings.stop_gaps,
    evenings.evening_progress_curve,
    hindsight.capacity_outcomes,
    hindsight.capacity_changes,
    pace.trailing_area_pace,
    pace.driver_pace_ranking,
    pace.pace_drift,
    pace.pace_confidence_intervals,
    service_levels.same_day_rate_by_week,
    service_levels.same_day_rate_by_load,
    service_levels.shop_service_levels,
    undelivered.stranded_parcels,
    undelivered.redelivery_outcomes,
    volume.volume_subtotals,
    volume.open_volume_by_run_day,
    volume.approx_distinct_addresses,
    volume.approx_heavy_shop_sectors,
    workforce.dispatch_sector_coverage,
    workforce.driver_load_vs_capacity,
    workforce.dispatch_attendance,
    workforce.driver_area_pools,
    alerts.stream_overload_alerts,
    alerts.stream_late_parcels,
    ingest.stream_timetable_ingest,
    planning.stream_service_history,
    planning.stream_open_volume,
    planning.stream_capacity_refresh,
    throughput.stream_area_completions,
    throughput.stream_delivery_sessions,
)

QUERIES = {query.__name__: query for query in _QUERY_FUNCTIONS}
